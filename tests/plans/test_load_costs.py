"""Test that load cost scales with batch size, not with existing table size. All rows are synthetic."""

import dataclasses
import random

import pytest
from pyspark.sql import functions as F

from rooftree.operators.columns import conform_to_schema
from rooftree.operators.joins import MAX_KEY_RANGES, filter_by_parent_keys
from rooftree.plans.feeds.cycle import (
    RESIDENTIAL_HISTORY,
    read_feed_history,
    run_feed_cycle,
)
from rooftree.plans.normalised.model import build_normalised_model
from rooftree.plans.warehouse.loads import Batch, load_history
from rooftree.schemas import TABLE_SCHEMAS
from rooftree.sources.store import TableStore
from tests.builders import at, frame, listing, page, staged, table
from tests.compare import assert_rows_equal, with_read_counter, collect_sorted_rows
from tests.stored_files import list_table_files

HISTORY = dataclasses.replace(RESIDENTIAL_HISTORY, feed="rental")


def make_populated_store(spark, store_dir, table_name, row_count, text_column):
    """Create a store whose table has one row per listing ID in `range(row_count)`."""
    store = TableStore(spark, str(store_dir))
    key = TABLE_SCHEMAS[table_name].names[0]
    column_exprs = {
        key: F.col("id") + 1,
        "id_rental_listing": F.col("id") * 7919 % row_count,
        "row_insert_date": F.lit(at(-9)),
    }
    df = spark.range(row_count).withColumns(
        {**column_exprs, text_column: F.sha2(F.col("id").cast("string"), 256)}
    )
    draft = store.draft()
    draft.replace(table_name, conform_to_schema(df, TABLE_SCHEMAS[table_name]))
    draft.publish()
    return store


def version(key, listing_id, title, is_current):
    """Build a history row dated before the test day."""
    timestamps = dict.fromkeys(["valid_from", "valid_to", "row_insert_date"], at(-9))
    ids = {"id_rental_listing": key, "id_listing_tm": listing_id, "id_suburb_tm": 1}
    return {**ids, "title": title, "is_current": is_current, **timestamps}


def test_partial_load_avoids_rescan_for_run_order_with_null_or_duplicate_keys(
    spark, store, control
):
    draft = store.draft()
    runs = [at(hour, 5) for hour in range(3)]
    history_rows = [
        version(1, 7, "a", 1),
        version(2, 7, "b", 1),
        version(3, None, None, 1),
        version(4, 8, "a", None),
    ]
    draft.replace(
        "rental_listings",
        table(spark, "rental_listings", [*history_rows, version(5, 9, "unseen", 1)]),
    )
    observations = [
        (0, 7, "a"),
        (2, 7, None),
        (1, None, None),
        (2, None, "c"),
        (0, 8, "a"),
        (2, 8, "a"),
    ]
    rows = [
        staged(i, hour, listing_id, title=title)
        for i, (hour, listing_id, title) in enumerate(observations)
    ]
    snapshots, read_counter = with_read_counter(table(spark, "rental_staging", rows))
    load_history(draft, Batch(snapshots, runs, control, is_partial=True), 5)
    closed_at = F.when(F.col("is_current") == 0, F.col("valid_to"))
    assert_rows_equal(
        draft.read("rental_listings").select(
            "id_listing_tm", "title", "is_current", closed_at
        ),
        [
            (7, "a", 0, at(2)),
            (7, "b", 0, at(2)),
            (7, None, 1, None),
            (None, None, 0, at(2)),
            (None, "c", 1, None),
            (8, "a", None, None),
            (8, "a", 1, None),
            (9, "unseen", 1, None),
        ],
    )
    # Allow one scan each for row hashes, the range count, the range bounds and the new versions.
    assert read_counter.value <= 4 * len(rows)


def make_edge_case_runs(spark):
    """Build three runs with a duplicate row, a listing repeated in one run, an agency change, and null IDs and photos."""
    observations = [
        (0, 7, 1, "a"),
        (0, 7, 9, "x"),
        (0, 8, None, None),
        (1, 7, 2, "a"),
        (1, 8, 2, "b"),
        (1, None, 3, "y"),
    ]
    rows = [
        staged(i, hour, listing_id, agency_id=agency_id, photourls_0=url)
        for i, (hour, listing_id, agency_id, url) in enumerate(
            [*observations, (2, 7, 1, "c")]
        )
    ]
    return table(spark, "rental_staging", [*rows, rows[0]])


def assert_edge_case_runs_loaded(store):
    entries = store.read("load_ledger").select(
        "table_name", F.hour("job_run_datetime"), "inserted", "updated"
    )
    agency_entries = [("agency", 0, 1, 0), ("agency", 1, 1, 0), ("agency", 2, 0, 1)]
    assert_rows_equal(
        entries, [*agency_entries, *(("rental_photo", hour, 1, 0) for hour in range(3))]
    )
    assert_rows_equal(
        store.read("rental_photo").select("id_rental_listing", "photo_url"),
        [(7, "a"), (8, "b"), (7, "c")],
    )


def test_key_range_filter_keeps_all_matching_children(spark):
    rng = random.Random(1)
    keys = [rng.randrange(-(2**bits), 2**bits) for bits in range(64) for _ in range(4)]
    keys += [2**63 - 1, 2**63 - 2, -(2**63)]
    children = frame(spark, "key long", [(key,) for key in [*keys, None]])
    for parent_keys in (keys, keys[::2], keys[:MAX_KEY_RANGES], []):
        matched = filter_by_parent_keys(
            children, frame(spark, "key long", [(key,) for key in parent_keys])
        )
        assert_rows_equal(matched, [(key,) for key in keys if key in parent_keys])


def random_crawls(seed):
    """Generate crawls of three searches where listings appear, change and disappear. Two runs share an hour."""
    rng, pages = random.Random(seed), []

    def make_random_listing(listing_id):
        agency = {"Id": 3, "Agents": [{"FullName": rng.choice(["Ann", "Bo", "Cy"])}]}
        photos = [
            f"https://img.example/photos/full/{rng.randrange(4)}.jpg",
            f"odd{rng.randrange(3)}",
        ]
        return listing(
            listing_id, Title=rng.choice("aab"), Agency=agency, PhotoUrls=photos
        )

    for hour in (0, 1, 2, 2.5, 3, 4):
        for search_id in (1, 2, 9):
            pages.append(
                page(
                    len(pages),
                    hour,
                    [make_random_listing(n) for n in range(5) if rng.random() < 0.8],
                    search_id=search_id,
                )
            )
    return pages


def test_history_is_independent_of_crawl_arrival_order(spark, store, tmp_path):
    pages = random_crawls(1)
    full_load = run_feed_cycle(
        table(spark, "listing_pages", pages),
        TableStore(spark, str(tmp_path / "once")),
        HISTORY,
    )
    random.Random(2).shuffle(pages)
    for page_count in (8, 14, 17, 18):
        release = run_feed_cycle(
            table(spark, "listing_pages", pages[:page_count]), store, HISTORY
        )
    key = HISTORY.layout.surrogate_key
    assert_rows_equal(
        read_feed_history(release, HISTORY).drop(key),
        collect_sorted_rows(read_feed_history(full_load, HISTORY).drop(key)),
    )


def test_late_crawl_does_not_rewrite_files_for_other_search_groups_or_earlier_hours(
    spark, store, tmp_path
):
    def build_model(target_store, pages):
        return build_normalised_model(
            table(spark, "listing_pages", pages),
            table(spark, "locality_docs"),
            target_store,
        )

    def read_without_surrogate_keys(release, name):
        natural_key = F.array("search_id", "id_listing_tm", "version_no").alias(
            "version"
        )
        versions = release.read("rental_history").select("id_listing", natural_key)
        df = (
            release.read(name)
            .join(versions, "id_listing", "left")
            .drop("id_listing", "id_agency", "id_photo_type")
        )
        return (
            df.join(release.read("agent"), "id_agent").drop("id_agent")
            if "id_agent" in df.columns
            else df
        )

    pages = random_crawls(3)
    [late_crawl] = [
        crawl
        for crawl in pages
        if (crawl["search_id"], crawl["run_ts"]) == (1, at(2.5, 5))
    ]
    table_suffixes = "core history main_detail site_detail location agent_bridge photo_key irregular_photo".split()
    table_names = [
        "normalising_rental_search_history",
        *(f"rental_{suffix}" for suffix in table_suffixes),
    ]
    build_model(store, pages[:6])
    initial_files = {name: list_table_files(store, name) for name in table_names}
    before_backfill = build_model(
        store, [crawl for crawl in pages if crawl is not late_crawl]
    )
    files_before = {name: list_table_files(store, name) for name in table_names}
    after_backfill = build_model(store, pages)
    full_load = build_model(TableStore(spark, str(tmp_path / "once")), pages)

    for name in table_names:
        rewritten = files_before[name] - list_table_files(store, name)
        assert (
            rewritten
            and all(path.parent.name.endswith("-1") for path in rewritten)
            and not rewritten & initial_files[name]
        )
        assert_rows_equal(
            read_without_surrogate_keys(after_backfill, name),
            collect_sorted_rows(read_without_surrogate_keys(full_load, name)),
        )
    is_unaffected = (F.col("search_id") != 1) | (F.col("valid_from") < at(2))
    unaffected_versions = [
        release.read("rental_history").where(is_unaffected).drop("valid_to")
        for release in (before_backfill, after_backfill)
    ]
    assert_rows_equal(
        unaffected_versions[1], collect_sorted_rows(unaffected_versions[0])
    )
