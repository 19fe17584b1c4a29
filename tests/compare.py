"""Helpers for comparing query results with DuckDB output and expected rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.schemas import TABLE_SCHEMAS
from rooftree.sources.data_folder import get_table_path


def parametrize_queries(sql_by_query: Mapping[Callable, str]) -> pytest.MarkDecorator:
    """Parametrize a test over each `query` and its reference SQL `statement`."""
    test_ids = [query.__name__ for query in sql_by_query]
    return pytest.mark.parametrize(
        ("query", "statement"), list(sql_by_query.items()), ids=test_ids
    )


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS.keys() - {"run_manifests"}:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{get_table_path(data_dir, table)}'"
            )
        return connection.sql(sql).to_arrow_table()


def _plain(value: Any) -> Any:
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: Sequence[Any]) -> tuple[str, str]:
    """Build a sort key with floats rounded and compared last, so floating-point error does not affect the order."""
    return (
        repr([value for value in row if not isinstance(value, float)]),
        repr([f"{value:.7g}" for value in row if isinstance(value, float)]),
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps converted to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(map(_plain, column.to_pylist()) for column in table.columns)),
        key=_sort_key,
    )


def _same(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that the result contains exactly the expected rows, ignoring order."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_same, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus {actual_rows[len(expected_rows):][:3]}, missing {expected_rows[len(actual_rows):][:3]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = run_duckdb_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows_equal(actual, collect_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of `explain`. After an action, this is the final executed plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def mask_new_surrogate_keys(result: DataFrame, table: str, data_dir: str) -> DataFrame:
    """Assert that keys are unique and non-null, then null those above the stored maximum to match the reference SQL."""
    key_column = TABLE_SCHEMAS[table].names[0]
    keys = result.select(key_column).toArrow().column(0).to_pylist()
    assert None not in keys and len(set(keys)) == len(keys)
    [(max_existing_key,)] = collect_sorted_rows(
        run_duckdb_sql(f"SELECT coalesce(max({key_column}), 0) FROM {table}", data_dir)
    )
    return result.withColumn(
        key_column, F.when(F.col(key_column) <= max_existing_key, F.col(key_column))
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator that is incremented each time a job reads a row."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    @F.udf("boolean")
    def increment_read_count() -> bool:
        read_count.add(1)
        return True

    return df.where(increment_read_count.asNondeterministic()()), read_count


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session's jobs so far."""
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()
