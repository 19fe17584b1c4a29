"""Helpers for jobs that run several Spark actions: intermediate results and parallel steps.

Intermediate results are written to the shared directory set by `spark.checkpoint.dir`, so they
survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_PARALLEL_STEPS = 8

_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_task_count(spark: SparkSession) -> int:
    """Return the parallelism to use for a step that is compute-heavy relative to its input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rooftree-")
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/rooftree/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a path from `new_folder_path` that is deleted when the enclosing `scratch_space` exits."""
    path = new_folder_path(spark, prefix)
    _scratch_folders.get([]).append(path)
    return path


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to avoid recomputation in a plan that reads them more than once."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, reader_session: SparkSession | None = None) -> DataFrame:
    """Materialise `rows` as Parquet and read them back in `reader_session` (by default, their own session).

    This costs slightly more than `materialise`, but enables column pruning and lets Spark plan downstream
    joins from actual file sizes, which suits wide tables and iterative jobs. The files are deleted when the
    enclosing `scratch_space` exits or, if there is none, when the application ends.
    """
    spark = reader_session or rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    if _scratch_folders.get(None) is None:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
            hadoop_path
        )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that `written` and `new_scratch_path` registered inside this block."""
    scratch_paths: list[str] = []
    token = _scratch_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for hadoop_path in map(spark._jvm.org.apache.hadoop.fs.Path, scratch_paths):
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a ledger entry, through Arrow so that it needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a result whose size doesn't grow with the data. Raise rather than truncate if it exceeds `limit` rows."""
    collected_rows = rows.take(limit + 1)
    if len(collected_rows) > limit:
        raise ValueError(f"There are more than {limit} {description}")
    return collected_rows


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    All steps finish before the first error, if any, is raised, so no writes are left in progress.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
