"""Helpers for running Python inside Spark tasks, on Arrow batches split into chunks of bounded size."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import batched, pairwise
from pathlib import Path
from typing import Any
from urllib.parse import quote
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rooftree.llm.ragged import run_offsets
from rooftree.runtime import new_folder_path, scratch_space

DEFAULT_CHUNK_SIZE = 1 << 20
_ROW_OVERHEAD = 16
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Mapping[str, Any]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so that they don't need it installed."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = spark._jvm.org.apache.hadoop.fs.Path(
            new_folder_path(spark, "library"), f"rooftree-{uuid.uuid4().hex}.zip"
        )
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        stream = fs.create(path)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        fs.deleteOnExit(path.getParent())
        context.addPyFile(fs.makeQualified(path).toString())
    _contexts_with_library.add(context)


@contextmanager
def written_steps(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle cleanup for a job that writes each step to shared storage and checkpoints the last one.

    Retries never need the shuffle files of a written step, so Spark can delete them immediately. The intermediate
    outputs are deleted on exit.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_space(spark):
            yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int = DEFAULT_CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of whole rows whose first column holds about `chunk_size` bytes or elements."""
    for batch in batches:
        cumulative_sizes = np.cumsum(_lengths(batch.column(0)) + _ROW_OVERHEAD)
        for start, stop in pairwise(
            run_offsets(cumulative_sizes // chunk_size).tolist()
        ):
            yield batch.slice(start, stop - start)


def _lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(values.type):
        return np.ones(len(values), np.int64)
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return lengths.fill_null(0).to_numpy()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield rows as dictionaries, converting one chunk at a time to bound memory use."""
    return (row for chunk in iter_chunks(batches) for row in chunk.to_pylist())


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the integer column `key`. The input must be sorted by `key`."""
    slices: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        keys = batch.column(key).to_numpy()
        for start, stop in pairwise(run_offsets(keys).tolist()):
            if slices and keys[start] != current_key:
                yield pa.concat_batches(slices)
                slices = []
            current_key = keys[start]
            slices.append(batch.slice(start, stop - start))
    if slices:
        yield pa.concat_batches(slices)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. `func` yields mappings from column name to values."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Apply `func` to each chunk of `df` and return the resulting rows."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, chunk_size)), schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Repartition by `key` and apply `func` to each partition's groups. The caller must keep group sizes bounded.

    With many small groups, this is far cheaper than one JVM-to-Python call per group.
    """
    partitioned_df = df.repartition(key).sortWithinPartitions(key)
    return map_batches(
        partitioned_df, lambda batches: func(groups(batches, key)), schema
    )


def rows_to_column_batches(
    rows: Iterable[Mapping[str, Any]], batch_size: int = 256
) -> Iterator[Columns]:
    """Convert a stream of rows into columnar batches."""
    for batch in batched(rows, batch_size):
        yield {name: [row[name] for row in batch] for name in batch[0]}


def with_computed_columns(
    df: DataFrame,
    input_cols: list[Column],
    func: Callable[..., Columns],
    schema: str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to chunks of `input_cols`, with one output row per input row.

    Only the input columns leave the JVM. Existing columns that are named in `schema` are replaced.
    """
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_columns(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            map(pa.RecordBatch.from_struct_array, structs), chunk_size
        ):
            yield _to_record_batch(func(*chunk.columns), arrow_schema).to_struct_array()

    result_col = temp_column_name()
    input_struct = F.struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(input_cols))
    )
    # Wrap the UDF in explode so that it runs once; filter pushdown through a projection would evaluate it again.
    result_df = df.withColumn(
        result_col, F.explode(F.array(compute_columns(input_struct)))
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path for use inside a task.

    Hadoop leaves URIs unescaped, and PyArrow expects `s3://` rather than `s3a://`.
    """
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def temp_column_name() -> str:
    """Return a random column name that won't collide with existing columns."""
    return f"_{uuid.uuid4().hex[:12]}"
