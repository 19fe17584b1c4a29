"""Compare SCD Type 2 merges with a pure-Python reference that applies one run at a time."""

from random import Random

import pytest
from pyspark.sql import functions as F

from rooftree.functions.times import END_OF_TIME
from rooftree.operators.calendar import RunCalendar
from rooftree.operators.versions import (
    ExpiryPolicy,
    HistoryLayout,
    build_history,
    expire_missing,
    merge_history,
)
from rooftree.schemas import RUN_COLUMN
from tests.builders import at, frame
from tests.compare import assert_rows_equal, collect_sorted_rows

LAYOUT = HistoryLayout("version", ["key"], ["a", "b"])
HISTORY_SCHEMA = "version bigint, key int, a string, b string, is_current smallint, valid_from timestamp, valid_to timestamp"
OBSERVATIONS_SCHEMA = f"{RUN_COLUMN} timestamp, key int, a string, b string"
RUN_TIMES = [at(0, 5), at(1, 5), at(1, 40), at(3, 5), at(4, 5)]
ATTRIBUTE_VALUES = [("x", None), ("x", None), (None, "x"), (None, None)]


def _generate_random_case(seed):
    rng = Random(seed)
    history_rows = [
        (
            version,
            rng.randrange(60),
            *rng.choice(ATTRIBUTE_VALUES),
            rng.choice([1, 1, 0, None]),
            at(-9),
            END_OF_TIME,
        )
        for version in range(100)
    ]
    observations = [
        (run_ts, key, *rng.choice(ATTRIBUTE_VALUES))
        for run_ts in RUN_TIMES
        for key in range(80)
        if rng.random() < 0.8
    ]
    return history_rows, observations


def _apply_runs_sequentially(history_rows, observations, *, close_missing=True):
    rows = [
        {
            "key": key,
            "values": (a, b),
            "flag": is_current,
            "from": valid_from,
            "to": valid_to,
        }
        for _, key, a, b, is_current, valid_from, valid_to in history_rows
    ]
    changes = []
    for run_ts in RUN_TIMES:
        run_hour = run_ts.replace(minute=0)
        snapshot = {
            key: (a, b)
            for observed_at, key, a, b in observations
            if observed_at == run_ts
        }
        current_rows = [row for row in rows if row["flag"] == 1]
        unchanged_keys = {
            row["key"]
            for row in current_rows
            if snapshot.get(row["key"]) == row["values"]
        }
        rows_to_close = [
            row
            for row in current_rows
            if row["key"] not in unchanged_keys
            and (close_missing or row["key"] in snapshot)
        ]
        for row in rows_to_close:
            row.update(flag=0, to=run_hour)
        for key in snapshot.keys() - unchanged_keys:
            rows.append(
                {
                    "key": key,
                    "values": snapshot[key],
                    "flag": 1,
                    "from": run_hour,
                    "to": END_OF_TIME,
                }
            )
        changes.append(
            (run_ts, len(snapshot) - len(unchanged_keys), len(rows_to_close))
        )
    return [
        (row["key"], *row["values"], row["flag"], row["from"], row["to"])
        for row in rows
    ], changes


@pytest.mark.parametrize("close_missing", [True, False])
def test_multi_run_merge_matches_sequential_merges(spark, close_missing):
    history_rows, observations = _generate_random_case(1)
    observations_df = frame(spark, OBSERVATIONS_SCHEMA, observations)
    calendar = (
        RunCalendar.of(spark, RUN_TIMES)
        if close_missing
        else RunCalendar.per(observations_df, ["key"])
    )
    merged = merge_history(
        frame(spark, HISTORY_SCHEMA, history_rows),
        observations_df,
        calendar,
        LAYOUT,
        last_key=99,
    )
    expected_rows, expected_changes = _apply_runs_sequentially(
        history_rows, observations, close_missing=close_missing
    )
    assert_rows_equal(merged.rows.drop("version"), expected_rows)
    assert_rows_equal(merged.changes, expected_changes)
    keys = [key for (key,) in collect_sorted_rows(merged.rows.select("version"))]
    assert len(set(keys)) == len(keys) and sorted(keys)[:100] == list(range(100))


def test_merge_matches_reference_when_closed_versions_exceed_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr("rooftree.operators.versions.FEW_CLOSINGS", 0)
    history_rows, observations = _generate_random_case(3)
    observations_df = frame(spark, OBSERVATIONS_SCHEMA, observations)
    calendar = RunCalendar.of(spark, RUN_TIMES)
    merged = merge_history(
        frame(spark, HISTORY_SCHEMA, history_rows),
        observations_df,
        calendar,
        LAYOUT,
        last_key=99,
    )
    assert_rows_equal(
        merged.rows.drop("version"),
        _apply_runs_sequentially(history_rows, observations)[0],
    )


def test_build_history_matches_merge_into_empty_history(spark):
    _, observations = _generate_random_case(2)
    history = build_history(
        frame(spark, OBSERVATIONS_SCHEMA, observations),
        RunCalendar.of(spark, RUN_TIMES),
        LAYOUT,
    )
    assert_rows_equal(
        history.select("key", "a", "b", "is_current", "valid_from", "valid_to"),
        _apply_runs_sequentially([], observations)[0],
    )


def test_runs_do_not_close_versions_in_other_scopes(spark):
    observations_df = frame(
        spark,
        f"area int, {OBSERVATIONS_SCHEMA}",
        [(1, at(0), 7, "x", None), (2, at(1), 8, "x", None)],
    )
    layout = HistoryLayout("version", ["area", "key"], ["a", "b"])
    history = build_history(
        observations_df, RunCalendar.per(observations_df, ["area"]), layout
    )
    assert_rows_equal(history.select("key", "is_current"), [(7, 1), (8, 1)])


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (ExpiryPolicy.CLOSE, [(0, at(1)), (0, at(2))]),
        (ExpiryPolicy.FLAG, [(0, END_OF_TIME), (0, END_OF_TIME)]),
        (ExpiryPolicy.KEEP, [(0, at(1)), (1, END_OF_TIME)]),
    ],
)
def test_expiry_policies(spark, policy, expected):
    missing_key_versions = [
        (1, 7, "x", None, 0, at(0), at(1)),
        (2, 7, "y", None, 1, at(1), END_OF_TIME),
    ]
    present_key_version = (3, 8, "x", None, 1, at(0), END_OF_TIME)
    history = frame(spark, HISTORY_SCHEMA, [*missing_key_versions, present_key_version])
    expired = expire_missing(
        history,
        frame(spark, "key int", [(8,), (None,)]),
        ["key"],
        F.lit(at(2, 5)),
        policy,
    )
    assert_rows_equal(
        expired.where("key = 7").select("is_current", "valid_to"), expected
    )
    assert_rows_equal(expired.where("key = 8"), [present_key_version])
