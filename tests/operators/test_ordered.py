"""Compare ordered scans, medians and as-of joins with brute-force results, with and without key splitting."""

import statistics
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from rooftree.operators import ordered
from rooftree.operators.intervals import as_of_join
from rooftree.operators.medians import summarise
from tests.builders import frame
from tests.compare import assert_rows_equal


@pytest.fixture(params=["whole", "split"])
def either_way(request):
    if request.param == "split":
        request.getfixturevalue("split_keys")
    return request.param


@pytest.fixture
def groups():
    rng = Random(3)
    sizes = {None: 40, 1: 120, 2: 1, 3: 5, 4: 9}
    return {
        key: [rng.choice([None, 1, 1, 2, rng.randrange(50)]) for _ in range(size)]
        for key, size in sizes.items()
    }


@pytest.fixture
def rows(spark, groups):
    records = [
        (key, seq, value)
        for key, values in groups.items()
        for seq, value in enumerate(values)
    ]
    return frame(
        spark, "key int, seq int, value int", Random(4).sample(records, len(records))
    )


def _max_ignoring_nulls(values):
    return max((value for value in values if value is not None), default=None)


def test_scans_match_brute_force(rows, groups, either_way):
    ordered_groups = ordered.OrderedGroups.of(rows, ["key"], ["seq"])
    assert ordered_groups.is_split == (either_way == "split")
    scanned = ordered_groups.scan(
        before=ordered.lag_value("value"),
        after=ordered.lead_value("value"),
        first=ordered.group_first("value"),
        last=ordered.group_last("value"),
        highest=ordered.group_aggregate(F.max, "value"),
        highest_before=ordered.preceding_max("value"),
        position=ordered.position(),
        size=ordered.group_size(),
    )
    expected = [
        (
            key,
            seq,
            value,
            [None, *values][seq],
            [*values, None][seq + 1],
            values[0],
            values[-1],
        )
        + (
            _max_ignoring_nulls(values),
            _max_ignoring_nulls(values[:seq]),
            seq + 1,
            len(values),
        )
        for key, values in groups.items()
        for seq, value in enumerate(values)
    ]
    assert_rows_equal(scanned.frame(), expected)


def test_hot_key_is_split_into_multiple_partitions(rows, split_keys):
    partition_keys = ordered.OrderedGroups.of(rows, ["key"], ["seq"]).rows.drop(
        "seq", "value"
    )
    assert (
        partition_keys.groupBy(*partition_keys.columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 60
    )


def test_stretches_group_consecutive_equal_values(rows, groups, either_way):
    lagged = ordered.OrderedGroups.of(rows, ["key"], ["seq"]).scan(
        before=ordered.lag_value(F.struct("value"))
    )
    islands = lagged.stretches(
        F.col("before") == F.struct("value"), closing="seq"
    ).frame()
    expected = []
    for key, values in groups.items():
        for _, members in groupby(range(len(values)), values.__getitem__):
            indices = list(members)
            expected.append((key, indices[0], len(indices), indices[-1]))
    assert_rows_equal(
        islands.select("key", "seq", "stretch_rows", "stretch_end"), expected
    )


def test_medians_match_brute_force(spark, rows, groups, either_way):
    expected = [(5, 1, 0, None, None)]
    for key, values in groups.items():
        non_null = [float(value) for value in values if value is not None]
        mean_and_median = (
            (statistics.fmean(non_null), statistics.median(non_null))
            if non_null
            else (None, None)
        )
        expected.append((key, len(values), len(non_null), *mean_and_median))
    all_null_group = frame(spark, "key int, seq int, value int", [(5, 0, None)])
    assert_rows_equal(summarise(rows.union(all_null_group), ["key"], "value"), expected)


@pytest.mark.parametrize("max_compared", [3, 1000])
def test_as_of_join_selects_highest_priority_interval(spark, either_way, max_compared):
    rng = Random(5)
    intervals = []
    for priority in rng.sample(range(80), 80):
        start = rng.randrange(-60, 60)
        intervals.append(
            (
                rng.choice([1] * 20 + [2, 3]),
                priority,
                start,
                start + rng.choice([-3, 0, 1, 2, 7, 40]),
            )
        )
    events = [(key, ts) for key in (1, 2, 3, 4) for ts in range(-65, 105)] + [(1, 0)]
    joined = as_of_join(
        frame(spark, "key int, moment bigint", events),
        frame(spark, "key int, priority int, opens bigint, closes bigint", intervals),
        ["key"],
        at=F.col("moment"),
        start=F.col("opens"),
        end=F.col("closes"),
        values=["priority"],
        max_compared=max_compared,
    )
    expected = [
        (
            key,
            ts,
            _max_ignoring_nulls(
                rank
                for interval_key, rank, start, end in intervals
                if interval_key == key and start <= ts < end
            ),
        )
        for key, ts in events
    ]
    assert_rows_equal(joined, expected)
