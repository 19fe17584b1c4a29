"""Tests for CSV archives and JSON landing files."""

import math
from datetime import timedelta
from itertools import product

import pytest

from rooftree.schemas import RUN_COLUMN
from rooftree.sources.csv_archive import read_archive, write_archive
from rooftree.sources.landing import read_landing_files
from tests.builders import at, frame, listing, page, table
from tests.compare import assert_rows_equal, collect_sorted_rows

# CSV parser edge cases: null markers, non-ASCII text and every string of up to four special characters.
EDGE_CASE_STRINGS = [None, "\\N", "null", "é😀"] + [
    "".join(characters)
    for length in range(5)
    for characters in product(' ,"\\\n\r#a\0\ufeff', repeat=length)
]


def test_archive_round_trips_edge_case_strings(spark, tmp_path):
    df = frame(
        spark,
        f"first string, {RUN_COLUMN} timestamp, last string",
        [(text, at(0), text) for text in EDGE_CASE_STRINGS],
    )
    path = str(tmp_path)
    write_archive(df, path)
    assert_rows_equal(
        read_archive(spark, path, df.schema).drop("run_label"), collect_sorted_rows(df)
    )


def test_archive_preserves_double_and_timestamp_precision(spark, tmp_path):
    run_time = at(0, 5) + timedelta(seconds=7, microseconds=123_456)
    values = [0.1 + 0.2, 5e-324, -math.inf, math.nan, None]
    df = frame(
        spark,
        f"{RUN_COLUMN} timestamp, x double",
        [(run_time, value) for value in values],
    )
    write_archive(df, str(tmp_path))
    restored = collect_sorted_rows(read_archive(spark, str(tmp_path), df.schema))
    assert sorted(map(repr, restored)) == sorted(
        repr((run_time, value, "2024-07-01 00_05_07")) for value in values
    )


def test_rearchiving_run_overwrites_only_its_partition(spark, tmp_path):
    schema = f"{RUN_COLUMN} timestamp, x int"
    write_archive(frame(spark, schema, [(at(0), 1), (at(1), 2)]), str(tmp_path))
    rerun_df = frame(spark, schema, [(at(1), 3)])
    write_archive(rerun_df, str(tmp_path))
    assert_rows_equal(
        read_archive(spark, str(tmp_path), rerun_df.schema).select("x"), [(1,), (3,)]
    )


def test_read_archive_rejects_mismatched_columns(spark, tmp_path):
    df = frame(spark, f"{RUN_COLUMN} timestamp, x int", [(at(0), 1)])
    write_archive(df, str(tmp_path))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_archive(
            spark, str(tmp_path), df.withColumnRenamed("x", "y").schema
        ).collect()


def test_read_landing_files_supports_json_lines(spark, tmp_path):
    pages = table(
        spark,
        "listing_pages",
        [page(1, 0, [listing(7)]), page(2, 0, [], body=None, status_code=None)],
    )
    pages.write.json(str(tmp_path / "pages"))
    assert_rows_equal(
        read_landing_files(spark, "listing_pages", str(tmp_path / "pages"), "json"),
        collect_sorted_rows(pages),
    )
