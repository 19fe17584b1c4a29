"""Test that schema drift (new fields, longer arrays, type changes) loses no values. All listings are synthetic."""

from pathlib import Path

import pytest

from rooftree.cli import main
from rooftree.operators.flatten import LeafNameError
from rooftree.plans.feeds.archive import (
    archive_crawls,
    compute_column_stats,
    feed_archive,
    read_archive,
)
from rooftree.plans.feeds.crawls import CrawlAudit
from rooftree.plans.feeds.staging import (
    add_staging_run_columns,
    ingest_feed,
    write_staging_run,
)
from rooftree.plans.normalised.model import build_normalised_model
from rooftree.sources.landing import read_landing_files
from rooftree.sources.store import TableStore
from tests.builders import at, listing, page, table
from tests.compare import assert_rows_equal, with_read_counter, collect_sorted_rows
from tests.stored_files import list_table_files, unreadable

DOUBLE_UNSAFE_INT = 2**53 + 1
SCHEMA_DRIFT_PAGES = [
    page(
        1,
        0,
        [
            {
                "Unit": 12,
                "Rent": 400,
                "Sunny": True,
                "Code": DOUBLE_UNSAFE_INT,
                "Later": None,
            }
        ]
        * 2,
    ),
    page(
        2,
        1,
        [
            {"Unit": 12.5, "Rent": 450.5, "Sunny": False, "Code": 1e-5, "Never": None},
            {"Unit": 12.0},
        ],
    ),
    page(3, 2, [{"Unit": "12B", "Code": True, "Later": 7}]),
]


@pytest.fixture
def small_groups(monkeypatch):
    monkeypatch.setattr("rooftree.sources.leaf_table.GROUP_LEAVES", 40)


def archive_batches(store, *batches):
    for pages in batches:
        archive_crawls(table(store.spark, "listing_pages", pages), store, "rental")
    return store.current()


@pytest.mark.parametrize(
    "order", [[[0], [1], [2]], [[1], [2], [0]], [[0, 1], [2, 0]]], ids=str
)
def test_archive_preserves_values_regardless_of_arrival_order(store, order):
    release = archive_batches(
        store, *([SCHEMA_DRIFT_PAGES[i] for i in batch] for batch in order)
    )
    assert_rows_equal(
        read_archive(release, "rental").select(
            "unit", "rent", "sunny", "code", "later"
        ),
        [
            ("12", 400.0, True, str(DOUBLE_UNSAFE_INT), None),
            ("12.5", 450.5, False, "0.00001", None),
            ("12", None, None, None, None),
            ("12B", None, None, "true", 7),
        ],
    )
    assert_rows_equal(
        compute_column_stats(release, "rental")
        .where("hour(run_ts) = 1")
        .drop("feed", "run_ts"),
        [
            ("unit", "string", 2, 2, None, "12", "12.5"),
            ("rent", "double", 1, 1, 450.5, None, None),
            ("sunny", "boolean", 1, 1, 0.0, None, None),
            ("code", "string", 1, 1, None, "0.00001", "0.00001"),
            ("later", "bigint", 0, 0, None, None, None),
        ],
    )


def test_archive_writes_complete_crawls_once_and_aborts_on_name_collision(
    spark, store, tmp_path
):
    pages = [
        page(page_no, 0, [{"Run": {"Ts": page_no}}], total=6, page_no=page_no)
        for page_no in (1, 2)
    ]
    assert (
        collect_sorted_rows(
            compute_column_stats(archive_batches(store, pages[:1]), "rental")
        )
        == []
    )
    table(spark, "listing_pages", pages).write.parquet(str(tmp_path / "pages"))
    for _ in range(2):
        main(
            [
                "archive-feed",
                "--input",
                str(tmp_path / "pages"),
                "--store",
                store.root,
                "--feed",
                "rental",
            ],
            spark,
        )
    with pytest.raises(LeafNameError, match="a_b"):
        archive_batches(store, [page(3, 1, [{"a_b": 1, "A": {"B": None}}])])
    expected = ("rental", at(0, 5), "run_ts", "bigint", 2, 2, 3.0, None, None)
    assert_rows_equal(compute_column_stats(store.current(), "rental"), [expected])


def test_column_stats_scan_archive_once_and_include_all_null_runs(store, monkeypatch):
    release = archive_batches(
        store,
        [
            page(1, 0, [{"A": 1}, {"B": "x"}]),
            page(2, 1, [{"A": None}, {}]),
            page(3, 2, []),
        ],
    )
    archive_df, read_counter = with_read_counter(release.read("rental_archive"))
    monkeypatch.setattr(release, "read", lambda name: archive_df)
    assert_rows_equal(
        compute_column_stats(release, "rental").drop("feed"),
        [
            (at(0, 5), "a", "bigint", 1, 1, 1.0, None, None),
            (at(0, 5), "b", "string", 1, 1, None, "x", "x"),
            (at(1, 5), "a", "bigint", 0, 0, None, None, None),
            (at(1, 5), "b", "string", 0, 0, None, None, None),
        ],
    )
    assert read_counter.value == 3


def test_audit_reuses_materialised_results_with_duplicate_pages_and_nulls(spark):
    def get_input_files(df):
        return [Path(path.removeprefix("file:")) for path in df.inputFiles()]

    refetched = [
        page(1, 0, [], body=None),
        *[page(2, 0, [{}])] * 2,
        page(3, 0, [{}, {}]),
    ]
    pages = [*refetched, page(4, 0, [{}], search_id=None), page(5, 1, [{}], total=6)]
    audit = CrawlAudit.with_listings(table(spark, "listing_pages", pages))
    with unreadable(get_input_files(audit.replies)):
        listings = audit.listings_of(audit.complete_crawls())
        assert_rows_equal(
            listings.select("search_id", "page_id", "list_pos"),
            [(1, 2, 0), (None, 4, 0)],
        )
    with unreadable(get_input_files(audit.numbers)):
        assert_rows_equal(
            audit.complete_crawls().drop("feed"), [(1, at(0, 5)), (None, at(0, 5))]
        )
        assert_rows_equal(
            audit.held_crawls().select("run_ts", "reason"),
            [(at(1, 5), "missing_pages")],
        )


def test_long_array_leaves_room_for_new_fields_in_first_column_group(
    store, small_groups
):
    archive_batches(
        store, [page(1, 0, [{"Id": 1, "Tags": list(range(100))}, {"Id": 2}])]
    )
    files_before = list_table_files(store, "rental_archive") | list_table_files(
        store, "rental_archive_3"
    )
    release = archive_batches(
        store, [page(2, 1, [{"Id": 3, "Area": 80, "Tags": [None] * 99 + ["last"]}])]
    )

    column_groups = [
        release.read(name) for name in feed_archive("rental").groups(release)
    ]
    assert [group.count() for group in column_groups] == [
        3,
        2,
        2,
    ] and "area" in column_groups[0].columns
    assert files_before < list_table_files(store, "rental_archive") | list_table_files(
        store, "rental_archive_3"
    )
    archive_df = read_archive(release, "rental").select(
        "id", "area", "tags_40", "tags_99"
    )
    assert_rows_equal(
        archive_df, [(1, None, 40, "99"), (2, *[None] * 3), (3, 80, None, "last")]
    )
    assert compute_column_stats(release, "rental").count() == 2 * 102
    assert "tags_40" not in read_archive(release, "rental", "tags_99").columns


def test_staging_includes_every_leaf_and_drops_unused_column_groups(
    spark, store, small_groups
):
    pages = [page(1, 0, [listing(7, Tags=list(range(50)))]), page(2, 1, [listing(8)])]
    staging = ingest_feed(table(spark, "listing_pages", pages[:1]), store, "rental")
    assert_rows_equal(
        staging.select("listingid", *(f"tags_{i}" for i in range(50))),
        [(7, *range(50))],
    )
    assert "rental_latest_3" in store.current()
    ingest_feed(table(spark, "listing_pages", pages), store, "rental")
    assert "rental_latest_2" not in store.current()


def test_normalised_model_reads_photos_from_all_column_groups(spark, store):
    photos = [f"https://img.example/photos/full/{i}.jpg" for i in range(70)]
    pages = table(
        spark, "listing_pages", [page(1, 0, [listing(7, PhotoUrls=[*photos, 404])])]
    )
    release = build_normalised_model(pages, table(spark, "locality_docs"), store)
    assert_rows_equal(
        release.read("rental_photo_key").select("photo_key"),
        [(str(i),) for i in range(70)],
    )
    assert_rows_equal(
        release.read("rental_irregular_photo").select("photo_url"), [("404",)]
    )


def test_staging_runs_preserve_values_when_leaf_type_changes(spark, tmp_path):
    feed_store = TableStore(spark, str(tmp_path / "feeds"))
    pages = []
    for hour, (unit, size, bedrooms) in enumerate(
        [(12, 1, 2), ("12B", 1.5, "3+"), (13, 2, 4)]
    ):
        pages.append(
            page(hour, hour, [listing(7, Unit=unit, Size=size, Bedrooms=bedrooms)])
        )
        write_staging_run(
            ingest_feed(table(spark, "listing_pages", pages), feed_store, "rental"),
            str(tmp_path),
        )
    staging = read_landing_files(
        spark, "rental_staging", str(tmp_path / "rental_staging")
    )
    assert_rows_equal(
        staging.select("unit", "size", "bedrooms", "leaf_string_bedrooms"),
        [("12", 1.0, 2, None), ("12B", 1.5, None, "3+"), ("13", 2.0, 4, None)],
    )


@pytest.mark.parametrize("survivors", ["listingid = 8", "true"])
def test_interrupted_staging_write_is_completed_before_manifest_is_written(
    spark, store, tmp_path, survivors
):
    pages = table(
        spark,
        "listing_pages",
        [page(1, 0, [listing(7), listing(8), listing(9, Unit="12B")])],
    )
    latest = ingest_feed(pages, store, "rental")
    staging_path = str(tmp_path / "rental_staging")
    add_staging_run_columns(latest, at(0, 5)).where(survivors).write.parquet(
        staging_path
    )

    write_staging_run(latest, str(tmp_path))
    landed = read_landing_files(spark, "rental_staging", staging_path)
    assert_rows_equal(
        landed.select("listingid", "unit"), [(7, None), (8, None), (9, "12B")]
    )
    assert_rows_equal(
        read_landing_files(spark, "run_manifests", str(tmp_path / "run_manifests")),
        [(at(0, 5), 3)],
    )
