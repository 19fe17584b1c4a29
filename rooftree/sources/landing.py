"""Batch and streaming readers that apply declared schemas to landing files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rooftree.operators.flatten import widen_leaves
from rooftree.runtime import create_local_df
from rooftree.schemas import OPEN_SCHEMA_TABLES, TABLE_SCHEMAS, merge_schemas
from rooftree.sources.files import HadoopFolder

FILE_FORMATS = ("parquet", "json")


def infer_landing_schema(
    spark: SparkSession, table: str, path: str, file_format: str = "parquet"
) -> StructType:
    """Return a table's declared schema plus, for staging, any extra columns inferred from the current files."""
    if table not in OPEN_SCHEMA_TABLES:
        return TABLE_SCHEMAS[table]
    try:
        inferred_schema = (
            spark.read.format(file_format)
            .option("mergeSchema", "true")
            .load(path)
            .schema
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return TABLE_SCHEMAS[table]
    return merge_schemas(TABLE_SCHEMAS[table], inferred_schema)


def read_landing_files(
    spark: SparkSession, table: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet or JSON Lines files as one of the declared tables.

    An undeclared column whose type changed between runs is widened to a type that fits all its values.
    """
    schema = infer_landing_schema(spark, table, path, file_format)
    df = (
        spark.read.format(file_format)
        .schema(schema)
        .option("mode", "FAILFAST")
        .load(path)
    )
    return widen_leaves(df, fixed=TABLE_SCHEMAS[table].names)


def read_landing_files_or_empty(
    spark: SparkSession, table: str, path: str
) -> DataFrame:
    """Read Parquet landing files, or return an empty DataFrame if the directory is missing or empty."""
    return (
        read_landing_files(spark, table, path)
        if HadoopFolder(spark, path).names()
        else create_local_df(spark, [], TABLE_SCHEMAS[table])
    )


def stream_landing_files(
    spark: SparkSession,
    table: str,
    path: str,
    file_format: str = "parquet",
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Stream files as they arrive in a directory, reading at most `max_files_per_trigger` per micro-batch.

    The schema is fixed when the stream starts, so restart it to pick up new columns.
    """
    reader = spark.readStream.format(file_format).schema(
        infer_landing_schema(spark, table, path, file_format)
    )
    return reader.options(
        mode="FAILFAST", maxFilesPerTrigger=max_files_per_trigger
    ).load(path)
