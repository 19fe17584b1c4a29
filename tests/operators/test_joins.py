import pytest
from pyspark.sql import functions as F

from rooftree.operators.joins import (
    join_lookup,
    bloom_prefilter,
    matched_records,
    missing_records,
    new_records,
    table_lookup,
)
from tests.builders import frame
from tests.compare import assert_rows_equal, get_physical_plan

MATCHED_ROWS = [
    (1, "one", "uno", "both"),
    (1, "one", "eins", "both"),
    (None, "none", "nada", "both"),
]
LEFT_ONLY_ROWS = [(2, "two", None, "left_only")]
RIGHT_ONLY_ROWS = [(3, None, "tres", "right_only")]


@pytest.fixture
def batch(spark):
    return frame(spark, "id int, name string", [(1, "one"), (2, "two"), (None, "none")])


@pytest.fixture
def stored(spark):
    return frame(
        spark,
        "id int, name string",
        [(1, "uno"), (1, "eins"), (None, "nada"), (3, "tres")],
    )


@pytest.mark.parametrize(
    ("how", "unmatched"),
    [
        ("inner", []),
        ("left", LEFT_ONLY_ROWS),
        ("right", RIGHT_ONLY_ROWS),
        ("full", LEFT_ONLY_ROWS + RIGHT_ONLY_ROWS),
    ],
)
def test_lookup_matches_null_keys_and_fans_out(batch, stored, how, unmatched):
    joined_df = table_lookup(
        batch.toDF("code", "name"),
        stored,
        {"code": "id"},
        ["name"],
        how=how,
        suffix="_stored",
    )
    assert joined_df.columns == ["id", "name", "name_stored", "match_state"]
    assert_rows_equal(joined_df, MATCHED_ROWS + unmatched)


def test_empty_lookup_preserves_batch_rows(batch, stored):
    joined_df = table_lookup(batch, stored, {"id": "id"}, condition=F.col("id") > 9)
    assert_rows_equal(joined_df.select("match_state"), [("left_only",)] * 3)


def test_rejects_unknown_join_type(batch, stored):
    with pytest.raises(ValueError, match="sideways"):
        table_lookup(batch, stored, {"id": "id"}, how="sideways")


def test_new_matched_and_missing_records(batch, stored):
    assert_rows_equal(new_records(batch, stored, ["id"]), [(2, "two")])
    assert_rows_equal(
        matched_records(batch, stored, ["id"]), [(1, "one"), (None, "none")]
    )
    assert_rows_equal(missing_records(stored, batch, ["id"]), [(3, "tres")])


def test_splits_skewed_key_when_joined_to_its_own_aggregate(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(30_000, numPartitions=6).selectExpr(
        "id", "if(id % 4 = 0, id, -1) as key"
    )
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(("words", "most_rows"), [(1, 2001), (64, 150)])
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, words, most_rows
):
    df = frame(
        spark,
        "id int, name string",
        [(None, "none"), *((n, str(n)) for n in range(-1000, 1000))],
    )
    expected_keys = [None, *range(-1000, 1000, 20)]
    lookup_df = frame(
        spark, "id long", [(key,) for key in [*expected_keys, *expected_keys, 2**40]]
    )
    actual_keys = [
        key for key, _ in bloom_prefilter(df, lookup_df, ["id"], words).collect()
    ]
    assert (
        set(expected_keys) <= set(actual_keys)
        and len(set(actual_keys)) == len(actual_keys) <= most_rows
    )
