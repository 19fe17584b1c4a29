"""Tests for table state between micro-batches, including late-arriving data and crash recovery."""

import pytest
from pyspark.errors import StreamingQueryException
from rooftree.plans.rates.duckdb_sql import OFFER_ROWS_SQL
from rooftree.sources.data_folder import read_table
from rooftree.sources.landing import stream_landing_files
from rooftree.sources.store import Release
from rooftree.streaming.pages import (
    COMPLETED_CRAWLS_TABLE,
    PAGE_QUARANTINE_TABLE,
    RATES_TABLE,
    RECORDS_TABLE,
    append_listing_records,
    append_rates,
    track_crawls,
)
from rooftree.streaming.sink import RUN_LABEL_COLUMN, start_publish_stream
from rooftree.streaming.staging import (
    ALERTS_TABLE,
    NEW_PHOTOS_TABLE,
    SUPPLY_TABLE,
    append_new_photos,
    raise_rent_alerts,
    track_hourly_supply,
    upsert_agencies,
)
from tests.builders import at, listing, page, make_rate_page, staged, table
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.stored_files import list_table_files, unreadable


@pytest.fixture
def land(spark, tmp_path):
    """Provide a helper that appends rows to a table's landing folder and returns a stream over that folder."""

    def append_and_stream(name, *rows):
        table(spark, name, rows).write.mode("append").parquet(str(tmp_path / name))
        return stream_landing_files(spark, name, str(tmp_path / name))

    return append_and_stream


def test_batch_replay_after_crash_is_idempotent(land, store):
    def append_batch(draft, batch_df):
        draft.append("seen", batch_df)

    def simulate_crash():
        raise OSError("made-up crash between publishing and committing")

    stream_df = land("rental_staging", staged(1, 0, 7)).select("row_id").distinct()
    with pytest.raises(StreamingQueryException):
        start_publish_stream(
            stream_df, store, "seen", append_batch, None, afterwards=simulate_crash
        ).awaitTermination()
    start_publish_stream(
        stream_df, store, "seen", append_batch, None
    ).awaitTermination()
    assert_rows_equal(store.read("seen"), [(1,)])


def test_late_row_recomputes_rent_alerts(land, store):
    def ingest_and_get_alerts(*rows):
        raise_rent_alerts(land("rental_staging", *rows), store).awaitTermination()
        return store.read(ALERTS_TABLE).select(
            "job_run_datetime", "old_rent", "new_rent"
        )

    assert_rows_equal(
        ingest_and_get_alerts(
            staged(1, 0, 7, rentperweek=400.0), staged(9, 2, 7, rentperweek=450.0)
        ),
        [(at(2, 5), 400.0, 450.0)],
    )
    assert_rows_equal(
        ingest_and_get_alerts(staged(5, 1, 7, rentperweek=450.0)),
        [(at(1, 5), 400.0, 450.0)],
    )


def test_last_rents_state_advances_and_handles_late_rows(land, store):
    for row_id, (hour, listing_id, rent) in enumerate(
        [(0, 7, 400.0), (2, 7, 450.0), (1, 7, 420.0), (2, 8, 300.0)]
    ):
        stream_df = land(
            "rental_staging", staged(row_id, hour, listing_id, rentperweek=rent)
        )
        raise_rent_alerts(stream_df, store).awaitTermination()
    assert_rows_equal(store.read("last_rents").select("new_rent"), [(420.0,)])
    assert_rows_equal(
        store.read(ALERTS_TABLE).select("old_rent", "new_rent"),
        [(400.0, 420.0), (420.0, 450.0)],
    )


def test_agency_upsert_ignores_stale_rows_and_preserves_surrogate_keys(
    land, store, control
):
    def ingest_and_get_agencies(*rows):
        upsert_agencies(
            land("rental_staging", *rows), store, control["agency"]
        ).awaitTermination()
        return {
            row.id_agency_tm: (row.id_agency, row.agency_name)
            for row in store.read("agency").collect()
        }

    first = ingest_and_get_agencies(
        staged(5, 1, 7, agency_id=1, agency_name="new"),
        staged(6, 1, 8, agency_id=2, agency_name="b"),
    )
    second = ingest_and_get_agencies(
        staged(1, 0, 7, agency_id=1, agency_name="old"), staged(9, 2, 8, agency_id=2)
    )
    assert second == {1: first[1], 2: (first[2][0], None)}


def test_crawl_is_marked_complete_once_when_last_page_arrives(land, store):
    def ingest_and_get_completed_crawls(*pages):
        track_crawls(land("listing_pages", *pages), store).awaitTermination()
        return store.read(COMPLETED_CRAWLS_TABLE).select("search_id", "completed_at")

    last_page = page(3, 0, [], page_no=2, landed_at=at(30))
    assert_rows_equal(
        ingest_and_get_completed_crawls(
            page(1, 0, [], total=6), page(2, 0, [], page_no=2, status_code=500)
        ),
        [],
    )
    assert_rows_equal(ingest_and_get_completed_crawls(last_page), [(1, at(30))])
    assert_rows_equal(ingest_and_get_completed_crawls(last_page), [(1, at(30))])


def test_quarantines_invalid_pages_and_partitions_records_by_feed_and_run(land, store):
    pages = [
        page(1, 0, [listing(7)]),
        page(2, 0, [listing(8)], status_code=500),
        page(3, 0, [], body='{"Error": 1}'),
    ]
    append_listing_records(
        land("listing_pages", *pages, *pages), store
    ).awaitTermination()
    assert_rows_equal(
        store.read(PAGE_QUARANTINE_TABLE).select("page_id", "reason"),
        [(2, "bad_status"), (3, "no_list")],
    )
    assert_rows_equal(store.read(RECORDS_TABLE).select("listingid"), [(7,)])
    assert (
        "/feed=rental/run_label=2024-07-01" in store.read(RECORDS_TABLE).inputFiles()[0]
    )


def test_rates_match_sql_with_out_of_order_and_duplicate_pages(
    spark, land, store, damaged_dir
):
    pages = read_table(spark, damaged_dir, "rate_pages").toArrow().to_pylist()
    for batch in (pages[1::2], pages[::3], pages):
        append_rates(land("rate_pages", *batch), store).awaitTermination()
    assert_matches_sql(
        store.read(RATES_TABLE).drop(RUN_LABEL_COLUMN), OFFER_ROWS_SQL, damaged_dir
    )


def test_drops_late_duplicate_rate_page_without_state_or_reading_other_runs(
    land, store
):
    first, second, late = (
        make_rate_page(page_id, [["Bank", "Fixed", *"5678"]], page_id % 2)
        for page_id in range(3)
    )
    append_rates(land("rate_pages", first, first, second), store).awaitTermination()
    with unreadable(
        path for path in list_table_files(store, RATES_TABLE) if "01_00_00" in str(path)
    ):
        query = append_rates(land("rate_pages", first, late), store)
        query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
    assert_rows_equal(
        store.read(RATES_TABLE).select("page_id", "rate_1y"),
        [(0, 6.0), (1, 6.0), (2, 6.0)],
    )


def test_drops_late_duplicate_listing_page_without_reading_other_runs(land, store):
    first, second, late = (page(i, i % 2, [listing(i)]) for i in range(3))
    append_listing_records(
        land("listing_pages", first, second), store
    ).awaitTermination()
    with unreadable(
        path
        for path in list_table_files(store, "listing_record_pages")
        if "01_05_00" in str(path)
    ):
        append_listing_records(
            land("listing_pages", first, late), store
        ).awaitTermination()
    assert_rows_equal(store.read(RECORDS_TABLE).select("listingid"), [(0,), (1,), (2,)])


def test_photo_is_emitted_once_and_only_if_not_in_warehouse(spark, land, store):
    draft = store.draft()
    draft.replace(
        "rental_photo",
        table(spark, "rental_photo", [{"id_rental_listing": 7, "photo_url": "a"}]),
    )
    draft.publish()
    first = staged(
        1,
        0,
        7,
        photourls_0="a",
        photourls_1="b",
        photourls_2="b",
        photourls_19="not loaded",
    )
    for rows in (
        [first, staged(2, 0, None, photourls_0="c")],
        [first, staged(3, 1, 8, photourls_0="a")],
    ):
        append_new_photos(land("rental_staging", *rows), store).awaitTermination()
    assert_rows_equal(store.read(NEW_PHOTOS_TABLE), [(7, "b"), (8, "a")])


def test_hourly_supply_includes_late_rows_and_excludes_duplicates(land, store):
    first = staged(1, 0, 7, agency_id=3, rentperweek=400.0)
    next_hour_row = staged(2, 1, 7, rentperweek=0.0)
    for rows in (
        [first, next_hour_row],
        [first, staged(3, 0.5, 7, agency_id=3, rentperweek=500.0)],
    ):
        track_hourly_supply(land("rental_staging", *rows), store).awaitTermination()
    assert_rows_equal(
        store.read(SUPPLY_TABLE).drop(RUN_LABEL_COLUMN),
        [(at(0), 3, 2, 1, 450.0, 400.0), (at(1), None, 1, 1, None, None)],
    )


@pytest.mark.parametrize(
    ("start", "source", "row_of_hour"),
    [
        (
            append_rates,
            "rate_pages",
            lambda hour: make_rate_page(hour, [["Bank", "Fixed", *"5678"]], hour),
        ),
        (
            append_listing_records,
            "listing_pages",
            lambda hour: page(hour, hour, [listing(7)]),
        ),
        (track_crawls, "listing_pages", lambda hour: page(hour, hour, [listing(7)])),
        (track_hourly_supply, "rental_staging", lambda hour: staged(hour, hour, 7)),
    ],
)
def test_batch_does_not_list_partitions_of_other_runs(
    land, store, monkeypatch, start, source, row_of_hour
):
    start(land(source, row_of_hour(0)), store).awaitTermination()
    previous_release = store.current()
    listed_folders = set()
    original_read_folders = Release.read_folders

    def spy_read_folders(release, name, folders):
        listed_folders.update(folders)
        return original_read_folders(release, name, folders)

    monkeypatch.setattr(Release, "read_folders", spy_read_folders)
    start(land(source, row_of_hour(1)), store).awaitTermination()
    assert store.current().number > previous_release.number
    assert listed_folders.isdisjoint(
        folder
        for name in previous_release.table_names
        for folder in previous_release.folders(name)
    )
