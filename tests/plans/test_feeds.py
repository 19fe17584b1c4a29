import dataclasses

import pytest

from rooftree.functions.times import END_OF_TIME
from rooftree.operators.flatten import LeafNameError
from rooftree.plans.feeds import duckdb_sql as sql
from rooftree.plans.feeds import queries
from rooftree.plans.feeds.crawls import check_completeness, find_unprocessed_pages
from rooftree.plans.feeds.cycle import (
    RESIDENTIAL_HISTORY,
    read_feed_history,
    rental_history,
    run_feed_cycle,
)
from rooftree.plans.feeds.staging import ingest_feed
from tests.builders import at, listing, page, table
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_queries,
    collect_sorted_rows,
)


@parametrize_queries(
    {
        queries.page_completeness: sql.PAGE_COMPLETENESS_SQL,
        queries.json_pages_scan: sql.LISTING_RECORDS_SQL,
        queries.ingest_rental_listings: sql.RENTAL_STAGING_SQL,
        queries.ingest_residential_listings: sql.RESIDENTIAL_STAGING_SQL,
        queries.union_drifting_schemas: sql.ARCHIVE_COLUMN_STATS_SQL,
        queries.hourly_rental_cycle: sql.RENTAL_SEARCH_HISTORY_SQL,
        queries.residential_history: sql.RESIDENTIAL_SEARCH_HISTORY_SQL,
        queries.flatten_paths: sql.LEAF_VALUES_SQL,
        queries.feed_schema_drift: sql.FIELD_PROFILE_SQL,
    }
)
def test_query_matches_sql(spark, any_dir, query, statement):
    assert_matches_sql(query(spark, any_dir), statement, any_dir)


def test_missing_pages_are_listed_for_refetch(spark, store):
    pages = [
        page(1, 0, [listing(7)], total=1001, page_size=500),
        page(2, 0, [listing(8)], page_no=3),
        page(3, 0, [listing(9)], page_no=2, page_size=0),
        page(4, 0, [listing(9)], page_no=4),
        page(5, 1, [listing(7)], status_code=429),
    ]
    report = check_completeness(table(spark, "listing_pages", pages), store)
    assert_rows_equal(
        report.select("expected_pages", "missing_pages", "listings", "bad_pages"),
        [(3, [2], 2, 1), (None, [1], 0, 1)],
    )
    assert_rows_equal(
        store.read("pages_to_refetch").drop("feed", "search_id"),
        [(at(0, 5), 2, 2), (at(1, 5), 1, 1)],
    )


def test_ingest_stages_latest_complete_crawl_and_preserves_it_on_failure(spark, store):
    pages = [
        page(1, 0, [listing(7, Tour={"Floors": [[1], [2]]})]),
        page(2, 1, [], total=9),
        page(3, 2, [], body="<html>"),
    ]
    staging = ingest_feed(table(spark, "listing_pages", pages), store, "rental")
    assert_rows_equal(
        staging.select("listingid", "tour_floors_1_0", "leaf_count"), [(7, 2, 4)]
    )
    assert_rows_equal(
        store.read("rental_rejected_pages").select("page_id", "reason"),
        [(3, "malformed_body")],
    )
    assert_rows_equal(
        store.read("rental_held_crawls").select("reason"),
        [("missing_pages",), ("no_good_first_page",)],
    )

    name_collision_page = page(4, 3, [listing(8, Agency_Id=1, Agency={"Id": 2})])
    with pytest.raises(LeafNameError, match="agency_id"):
        ingest_feed(
            table(spark, "listing_pages", [name_collision_page]), store, "rental"
        )
    assert_rows_equal(store.read("rental_latest").select("listingid"), [(7,)])


def test_dry_run_does_not_write_to_store(spark, store, tmp_path):
    staging = ingest_feed(
        table(spark, "listing_pages", [page(1, 0, [listing(7)])]),
        store,
        "rental",
        dry_run=True,
    )
    assert staging.count() == 1
    assert not list(tmp_path.iterdir())


def test_feed_cycle_is_incremental_and_backfills_late_crawl(spark, store):
    history = dataclasses.replace(RESIDENTIAL_HISTORY, feed="rental", staged_paths=None)
    landed_pages = []

    def ingest_pages(*pages):
        landed_pages.extend(pages)
        release = run_feed_cycle(
            table(spark, "listing_pages", landed_pages), store, history
        )
        return read_feed_history(release, history)

    def select_versions(df):
        return df.select(
            "id_listing_tm", "version_no", "title", "valid_from", "valid_to"
        )

    other_search_page = page(9, 0, [listing(9, Title="far")], search_id=2)
    ingest_pages(page(1, 0, [listing(7, Title="a", Size=1)]), other_search_page)
    before_backfill = ingest_pages(
        page(2, 1, [listing(7, Title="b")], total=6),
        page(3, 2, [listing(7, Title="c", Size="big")]),
    )
    unaffected_row = (9, 1, "far", at(0), END_OF_TIME)
    assert_rows_equal(
        select_versions(before_backfill),
        [(7, 1, "a", at(0), at(2)), (7, 2, "c", at(2), END_OF_TIME), unaffected_row],
    )

    after_backfill = ingest_pages(page(4, 1, [], page_no=2))
    assert_rows_equal(
        select_versions(after_backfill),
        [
            (7, 1, "a", at(0), at(1)),
            (7, 2, "b", at(1), at(2)),
            (7, 3, "c", at(2), END_OF_TIME),
            unaffected_row,
        ],
    )
    assert_rows_equal(ingest_pages(), collect_sorted_rows(after_backfill))
    assert store.read("rental_held_crawls").isEmpty()
    assert store.read("rental_crawl_staging").count() == 4


def test_response_body_must_be_exactly_one_json_value(spark, store, configure):
    configure("spark.sql.variant.allowDuplicateKeys", False)
    # These responses are synthetic; all but the first two are deliberately malformed.
    empty_response = '{"TotalCount":0,"List":[]}'
    valid_bodies = [
        f" {empty_response}\n",
        '{"TotalCount":1,"List":[{"ListingId":7,"Title":"a","Title":"b"}]}',
    ]
    malformed_bodies = [
        empty_response + suffix
        for suffix in ('{"Error":"timeout"}', "]", " }", ",0]", ',{"Error":1}', "x")
    ]
    pages = [
        page(i, i, [], body=body)
        for i, body in enumerate([*valid_bodies, *malformed_bodies])
    ]
    report = (
        check_completeness(table(spark, "listing_pages", pages), store)
        .orderBy("run_ts")
        .collect()
    )
    assert [(row.is_complete, row.listings) for row in report] == [
        (True, 0),
        (True, 1),
        *[(False, 0)] * len(malformed_bodies),
    ]


def test_extreme_total_count_is_reported_without_affecting_other_crawls(spark, store):
    pages = [
        page(1, 0, [], total=10**10),
        page(2, 1, [], total=2**63 - 1, page_size=1),
        page(3, 2, [], total=11),
    ]
    report = check_completeness(table(spark, "listing_pages", pages), store)
    assert_rows_equal(
        report.select(
            "expected_pages", "missing_pages", "is_complete", "gap_starts", "gap_ends"
        ),
        [
            (3, [2, 3], False, [2], [3]),
            *(
                (last_page, None, False, [2], [last_page])
                for last_page in (2 * 10**9, 2**63 - 1)
            ),
        ],
    )
    gaps = store.read("pages_to_refetch").select("first_page", "last_page")
    assert_rows_equal(gaps, [(2, 2 * 10**9), (2, 2**63 - 1), (2, 3)])


def test_over_a_million_missing_pages_are_all_listed(spark, store, split_keys):
    landed_page_numbers = [*range(1, 20), 21, 700_000, 700_001, 1_200_000, 1_200_007]
    pages = [
        page(page_no, 0, [], total=6_000_000, page_no=page_no)
        for page_no in landed_page_numbers
    ]
    [crawl] = (
        check_completeness(table(spark, "listing_pages", pages), store)
        .toArrow()
        .to_pylist()
    )
    assert crawl["missing_pages"] == sorted(
        set(range(1, 1_200_001)) - set(landed_page_numbers)
    )
    assert (crawl["gap_starts"], crawl["gap_ends"]) == (
        [20, 22, 700_002],
        [20, 699_999, 1_199_999],
    )
    assert store.read("pages_to_refetch").count() == 3


def test_ingest_deduplicates_equivalent_numeric_literals(spark, store):
    rents = [
        "450",
        "450.0",
        "4.5e2",
        "450.50",
        "4505e-1",
        "9007199254740992",
        "9007199254740993",
    ]
    listings = ",".join(f'{{"ListingId":7,"RentPerWeek":{rent}}}' for rent in rents)
    pages_df = table(
        spark,
        "listing_pages",
        [page(1, 0, [], body=f'{{"TotalCount":1,"List":[{listings}]}}')],
    )
    assert_rows_equal(
        ingest_feed(pages_df, store, "rental", dry_run=True).select("list_pos"),
        [(0,), (3,), (5,), (6,)],
    )


def test_feed_cycle_handles_edge_case_fields_and_rerun_skips_processed_crawls(
    spark, store, control
):
    edge_case_listing = listing(
        7,
        Title="a",
        Feed="own",
        Tags=[f"t{i}" for i in range(10_001)],
        A_b=1,
        a={"b": 2},
    )
    malformed_page = page(
        3, 1, [], body='{"TotalCount":0,"List":[]}{"Error":"made up"}'
    )
    pages = [
        page(1, 0, [edge_case_listing]),
        page(2, 0, [], status_code=500),
        malformed_page,
    ]
    history = rental_history(control)
    release = run_feed_cycle(table(spark, "listing_pages", pages), store, history)
    assert_rows_equal(
        release.read(history.table).select("id_listing_tm", "title", "is_current"),
        [(7, "a", 1)],
    )

    staging = release.read("rental_crawl_staging")
    assert_rows_equal(
        staging.select("feed", "leaf_feed", "tags_0", "a_b", "leaf_copy2_a_b"),
        [("rental", "own", "t0", 1, 2)],
    )
    column_groups = [
        name for name in release.table_names if name.startswith("rental_crawl_staging")
    ]
    staged_values = {
        name: value
        for group in column_groups
        for name, value in release.read(group).first().asDict().items()
    }
    assert [staged_values[f"tags_{i}"] for i in range(10_001)] == edge_case_listing[
        "Tags"
    ] and len(staging.columns) < 200

    def get_unprocessed_page_ids(*extra_pages):
        pages_df = table(spark, "listing_pages", [*pages, *extra_pages])
        return find_unprocessed_pages(
            pages_df, release, history.feed, history.name
        ).select("page_id")

    assert_rows_equal(get_unprocessed_page_ids(malformed_page), [])
    assert_rows_equal(
        get_unprocessed_page_ids(page(4, 0, []), page(5, 1, []), page(6, 2, [])),
        [(3,), (5,), (6,)],
    )
