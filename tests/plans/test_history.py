from rooftree.plans.history import duckdb_sql as sql
from rooftree.plans.history import queries
from rooftree.plans.history.rebuild import backfill
from rooftree.plans.history.upkeep import find_defects, repair, rewrite_history
from rooftree.plans.history.views import join_versions_as_of
from rooftree.plans.warehouse.ledger import HISTORY_TABLE
from rooftree.plans.warehouse.snapshots import filter_by_runs, build_snapshots
from rooftree.schemas import RENTAL_LISTINGS
from rooftree.sources.data_folder import read_table, create_scratch_store
from tests.builders import at, staged, table
from tests.compare import assert_matches_sql, parametrize_queries


@parametrize_queries(
    {
        queries.backfill_history: sql.REBUILT_HISTORY_SQL,
        queries.late_snapshot_repair: sql.LATE_CORRECTIONS_SQL,
        queries.history_audit: sql.HISTORY_DEFECTS_SQL,
        queries.repair_history: sql.REPAIRED_HISTORY_SQL,
        queries.compact_history: sql.COMPACTED_HISTORY_SQL,
        queries.update_where: sql.CLOSED_STALE_VERSIONS_SQL,
        queries.version_numbers: sql.NUMBERED_VERSIONS_SQL,
        queries.history_as_of: sql.VERSION_AT_PHOTO_TIME_SQL,
        queries.listing_spells: sql.MARKET_PERIODS_SQL,
        queries.rent_changes: sql.RENT_CHANGES_SQL,
    }
)
def test_query_matches_sql(spark, any_dir, query, statement):
    assert_matches_sql(query(spark, any_dir), statement, any_dir)


def test_repair_preserves_schema_fixes_defects_and_is_idempotent(spark, damaged_dir):
    store = create_scratch_store(spark, damaged_dir, HISTORY_TABLE)
    rewrite_history(store, repair)
    repaired = store.read(HISTORY_TABLE)
    assert repaired.schema == RENTAL_LISTINGS
    assert (
        find_defects(repaired)
        .where("defect in ('overlap', 'extra_current', 'bad_flag')")
        .isEmpty()
    )
    assert repair(repaired).where("was_repaired").isEmpty()


def test_backfilled_history_has_unique_keys_and_reproduces_snapshots(
    spark, damaged_dir, store, control
):
    staging = read_table(spark, damaged_dir, "rental_staging")
    backfill(staging, control, store)
    history = store.read(HISTORY_TABLE)
    assert history.schema == RENTAL_LISTINGS
    assert history.select("id_rental_listing").distinct().count() == history.count()

    snapshots = build_snapshots(filter_by_runs(staging, at(0, 5), at(3, 5), at(4, 5)))
    observations = snapshots.selectExpr(
        "listingid as id_listing_tm", "job_run_datetime", "title as staged_title"
    )
    joined = join_versions_as_of(observations, history, "job_run_datetime", ["title"])
    assert joined.where("version_id is null or not title <=> staged_title").isEmpty()
