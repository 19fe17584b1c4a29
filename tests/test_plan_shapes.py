"""Tests for physical plan properties that results and timings on small datasets cannot reveal.

The test session is also configured to fail on accidental cross joins.
"""

import re

import pytest
from pyspark.sql import functions as F

from rooftree.cli import discover_queries
from rooftree.operators.dedup import deduplicate_documents
from rooftree.operators.joins import filter_by_parent_keys
from rooftree.sources.data_folder import read_table
from tests.compare import assert_rows_equal, get_physical_plan


@pytest.fixture
def plan_of(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.debug.maxToStringFields", 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return lambda name: get_physical_plan(discover_queries()[name](spark, small_dir))


@pytest.mark.parametrize(
    "name", ["flatten_paths", "table_lookup", "history_as_of", "changed_records"]
)
def test_plan_has_no_python_udf_single_partition_broadcast_or_cross_join(plan_of, name):
    assert not re.findall(
        "Python|Pandas|SinglePartition|Broadcast|Cartesian", plan_of(name)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    scans = [
        line for line in plan_of("table_lookup").splitlines() if "FileScan" in line
    ]
    assert scans
    for scan in scans:
        assert scan.partition("ReadSchema: ")[2].count(":") <= 6
        assert re.search(
            r"PushedFilters: .*Equal\w+\((job_run_datetime|is_current),", scan
        )


@pytest.mark.parametrize(("name", "costly_step"), [("flatten_paths", "parseJson")])
def test_documents_are_parsed_once(plan_of, name, costly_step):
    assert sum(costly_step in line for line in plan_of(name).splitlines()) == 1


@pytest.mark.parametrize(("name", "costly_step"), [("json_pages_scan", "parseJson")])
def test_pages_are_deduplicated_after_parsing(plan_of, name, costly_step):
    plan = plan_of(name)
    assert plan.rindex("hashpartitioning(page_id") < plan.index(costly_step)


def test_parent_key_range_is_pushed_down_to_photo_scan(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    photos = filter_by_parent_keys(
        read_table(spark, small_dir, "rental_photo"),
        spark.range(7, 10).toDF("id_rental_listing"),
    )
    assert (
        "GreaterThanOrEqual(id_rental_listing,7), LessThanOrEqual(id_rental_listing,9)"
        in get_physical_plan(photos)
    )


@pytest.mark.parametrize("masks_per_broadcast", [10**6, 50])
def test_deduplication_does_not_shuffle_bodies_despite_many_duplicate_ids(
    spark, tmp_path, configure, masks_per_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    page_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 3001)
    path = str(tmp_path / "pages")
    spark.range(0, 9000, 1, 6).select(
        page_id.alias("page_id"), F.hex(page_id).alias("body")
    ).write.parquet(path)
    deduplicated_df = deduplicate_documents(
        spark.read.parquet(path).where("page_id != 7"), "page_id", masks_per_broadcast
    )
    assert_rows_equal(deduplicated_df, [(i, f"{i:X}") for i in range(3001) if i != 7])
    assert not re.search(r"\bExchange", get_physical_plan(deduplicated_df))


@pytest.mark.parametrize(("file_format", "times_listed"), [("json", 1), ("parquet", 2)])
def test_rows_without_unique_file_position_are_not_lost_or_shuffled(
    spark, tmp_path, file_format, times_listed
):
    path = str(tmp_path / "pages")
    pages = spark.range(0, 600, 1, 4).selectExpr(
        "id % 500 as page_id", "hex(id % 500) as body"
    )
    pages.write.format(file_format).save(path)
    source_df = (
        spark.read.format(file_format).schema(pages.schema).load([path] * times_listed)
    )
    deduplicated_df = deduplicate_documents(source_df, "page_id")
    assert_rows_equal(deduplicated_df, [(i, f"{i:X}") for i in range(500)])
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
