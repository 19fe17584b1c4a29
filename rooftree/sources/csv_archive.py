"""A CSV archive, partitioned by run, that round-trips all values losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rooftree.functions.times import run_label
from rooftree.schemas import RUN_COLUMN, STRING, build_schema, get_column_types

# Quotes inside quoted fields are escaped by doubling; there is no other escape character.
# An explicit line separator preserves carriage returns inside values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_archive(rows: DataFrame, path: str) -> None:
    """Archive rows under `run_label=<run time>`, overwriting only the partitions for those runs.

    Nulls are written as empty fields and empty strings as "".
    """
    writer = rows.withColumn("run_label", run_label(RUN_COLUMN)).write.partitionBy(
        "run_label"
    )
    writer.mode("overwrite").options(
        partitionOverwriteMode="dynamic", **_CSV_OPTIONS
    ).csv(path)


def read_archive(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read archived rows with their `run_label` column. Filtering on it enables partition pruning."""
    return read_csv(
        spark, path, build_schema(**get_column_types(schema), run_label=STRING)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header, failing on malformed rows or a header that doesn't match the schema."""
    # Spark reads a field equal to `nullValue` as null even if quoted, so use a sentinel that won't occur in the data.
    options = {
        **_CSV_OPTIONS,
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "enforceSchema": False,
    }
    return spark.read.schema(schema).options(mode="FAILFAST", **options).csv(path)
