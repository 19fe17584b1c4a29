"""Tests for deduplication, reshaping and surrogate key assignment."""

import pytest
from pyspark.sql import functions as F

from rooftree.operators.columns import columns_matching, conform_to_schema
from rooftree.operators.dedup import first_per_key, number_duplicates
from rooftree.operators.keys import assign_consecutive_keys, assign_keys, max_key
from rooftree.operators.reshape import (
    RANGE_BLOCK_SIZE,
    explode_range,
    melt,
    unpivot_slots,
)
from rooftree.schemas import BIGINT, STRING, build_schema
from tests.builders import frame
from tests.compare import assert_rows_equal, get_physical_plan, collect_sorted_rows


def test_first_per_key_preserves_nulls(spark):
    df = frame(
        spark,
        "key int, seq int, text string",
        [(1, 2, "x"), (1, 1, None), (None, 3, "y"), (None, 4, "z")],
    )
    assert_rows_equal(
        first_per_key(df, ["key"], ["seq"]), [(1, 1, None), (None, 3, "y")]
    )


def test_first_per_key_partially_deduplicates_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("key", F.col("id") % 2)
    plan = get_physical_plan(first_per_key(df, ["key"], ["id"]))
    assert plan.index("Exchange") < plan.index("Partial")


def test_duplicates_are_numbered(spark):
    df = frame(spark, "text string", [("a",), ("a",), (None,)])
    assert_rows_equal(number_duplicates(df, "copy_no"), [("a", 1), ("a", 2), (None, 1)])


def test_explode_range_is_complete_across_multiple_blocks(spark):
    count = 2 * RANGE_BLOCK_SIZE + 1
    numbers = explode_range(frame(spark, "n bigint", [(count,)]), F.col("n"), "number")
    assert_rows_equal(
        numbers.agg(F.count("*"), F.count_distinct("number"), F.max("number")),
        [(count, count, count)],
    )


def test_melt_drops_nulls_and_keeps_duplicates(spark):
    df = frame(
        spark,
        "id int, url_0 string, url_1 string, other string",
        [(1, "a", "a", "x"), (2, None, "b", "y")],
    )
    assert_rows_equal(
        melt(df, ["id"], columns_matching(df.columns, r"URL_\d+"), "url"),
        [(1, "a"), (1, "a"), (2, "b")],
    )
    assert_rows_equal(melt(df, ["id"], [], "url"), [])


def test_unpivot_slots_fills_missing_columns_with_null(spark):
    df = frame(spark, "id int, name_0 string", [(1, "Ann")])
    assert_rows_equal(
        unpivot_slots(df, ["id"], [{"name": "name_0"}, {"name": "name_1"}]),
        [(1, 0, "Ann"), (1, 1, None)],
    )


def test_conform_to_schema_selects_casts_and_fills_columns(spark):
    df = conform_to_schema(
        frame(spark, "extra int, id int", [(9, 1)]),
        build_schema(id=BIGINT, name=STRING),
    )
    assert df.dtypes == [("id", "bigint"), ("name", "string")]
    assert_rows_equal(df, [(1, None)])


@pytest.mark.parametrize("partitions", [1, 7])
def test_consecutive_keys_follow_sort_order_across_partitions(
    spark, configure, partitions
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(0, 3000, 3).repartition(partitions)
    assert_rows_equal(
        assign_consecutive_keys(df, "key", ["id"], after=10),
        [(3 * n, 11 + n) for n in range(1000)],
    )


def test_key_operators_handle_empty_input(spark):
    assert_rows_equal(assign_consecutive_keys(spark.range(0), "key", ["id"]), [])
    assert max_key(spark.range(0), "id") == 0


def test_assigned_keys_are_unique_above_offset_and_independent_of_partitioning(spark):
    df = spark.range(100_000)
    keyed = assign_keys(df, "key", ["id"], after=50)
    [(distinct_count, min_key)] = collect_sorted_rows(
        keyed.agg(F.count_distinct("key"), F.min("key"))
    )
    assert distinct_count == 100_000 and min_key > 50
    assert keyed.exceptAll(
        assign_keys(df.repartition(5), "key", ["id"], after=50)
    ).isEmpty()
