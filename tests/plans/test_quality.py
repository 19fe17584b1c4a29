from rooftree.operators.mapping import ColumnRule, TableMapping
from rooftree.plans.quality import duckdb_sql as sql
from rooftree.plans.quality import queries
from rooftree.plans.quality.changes import find_withdrawn_photos
from rooftree.plans.quality.integrity import count_conversion_losses
from rooftree.plans.quality.staging import STAGING_RULES, validate_staging
from rooftree.schemas import RENTAL_LISTINGS
from tests.builders import round_trip_parquet, incompressible_text, staged, table
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_queries,
    get_shuffle_write_bytes,
)


@parametrize_queries(
    {
        queries.check_constraints: sql.STAGING_VIOLATIONS_SQL,
        queries.check_references: sql.ORPHAN_KEYS_SQL,
        queries.schema_diff: sql.CONVERSION_LOSSES_SQL,
        queries.clean_listing_text: sql.CLEAN_TEXT_SQL,
        queries.dedup_keep_first: sql.DELIVERIES_SQL,
        queries.change_counts: sql.RUN_CHANGES_SQL,
        queries.changed_records: sql.CHANGE_PREVIEW_SQL,
        queries.column_mismatch_profile: sql.COLUMN_MISMATCHES_SQL,
        queries.landing_delays: sql.LANDING_DELAYS_SQL,
        queries.agency_overwrites: sql.AGENCY_OVERWRITES_SQL,
        queries.withdrawn_photos: sql.WITHDRAWN_PHOTOS_SQL,
    }
)
def test_query_matches_sql(spark, any_dir, query, statement):
    assert_matches_sql(query(spark, any_dir), statement, any_dir)


def test_validation_quarantines_invalid_rows_and_counts_violations_per_rule(
    spark, store
):
    rows = [
        *[staged(1, 0, 7, title="😀" * 255, amenities="x" * 999)] * 2,
        staged(2, 0, 7, title="x" * 256),
        staged(3, 0, 8, suburbid=None, bedrooms=-1),
    ]
    validate_staging(table(spark, "rental_staging", rows), store)
    assert_rows_equal(store.read("screened_sound").select("row_id"), [(1,)])
    assert_rows_equal(
        store.read("screened_quarantine").select("row_id", "violations.rule_name"),
        [(2, ["max_length", "unique_key"]), (3, ["not_null", "non_negative"])],
    )
    assert_rows_equal(
        store.read("violation_counts").groupBy("violations").count(),
        [(1, 4), (0, len(STAGING_RULES) - 4)],
    )


def test_validation_does_not_shuffle_valid_rows_despite_many_duplicate_keys(
    spark, store, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    rows = [
        staged(n, 0, n % 1900, amenities=incompressible_text(n, 1000))
        for n in (*range(2000), 5, 1950)
    ]
    staging = round_trip_parquet(
        table(spark, "rental_staging", rows), tmp_path / "staging"
    )
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    violations = validate_staging(staging, store)
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 250 * len(rows)
    assert_rows_equal(
        violations.select("row_id", "rule_name"),
        [(n, "unique_key") for n in range(1900, 2000)],
    )
    assert store.read("screened_sound").columns == staging.columns
    assert_rows_equal(
        store.read("screened_sound").select("row_id", "amenities"),
        [(n, incompressible_text(n, 1000)) for n in range(1900)],
    )


def test_mapping_rules_for_missing_columns_are_reported_with_null_counts(spark):
    rules = [ColumnRule("rentperweek", "rent_per_week")] * 2 + [
        ColumnRule("gone", "title"),
        ColumnRule("title", "gone"),
    ]
    staging = table(
        spark,
        "rental_staging",
        [staged(1, 0, 7, rentperweek=1.5), staged(2, 0, 8, rentperweek=1e12)],
    )
    assert_rows_equal(
        count_conversion_losses(
            staging, TableMapping("rental_listings", rules), RENTAL_LISTINGS
        ),
        [
            *[("rentperweek", "rent_per_week", "double", "int", 2, 1, 1)] * 2,
            ("gone", "title", None, "string", None, None, None),
            ("title", "gone", "string", None, None, None, None),
        ],
    )


def test_photo_in_any_url_column_is_not_withdrawn(spark, control):
    snapshot = table(spark, "rental_staging", [staged(1, 0, 7, photourls_19="moved")])
    snapshot = snapshot.selectExpr("*", "'far' as photourls_27")
    stored_rows = [
        {"id_rental_listing": 7, "photo_url": url} for url in ("moved", "far", "gone")
    ]
    photos = table(spark, "rental_photo", stored_rows)
    assert_rows_equal(
        find_withdrawn_photos(snapshot, photos, control["rental_photo"]).select(
            "photo_url"
        ),
        [("gone",)],
    )
