"""Read query inputs from a data directory: either a table store or a directory of `<table>.parquet` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rooftree.runtime import new_folder_path
from rooftree.schemas import TABLE_SCHEMAS
from rooftree.sources.landing import read_landing_files
from rooftree.sources.store import TableStore


def get_table_path(data_dir: str, table: str) -> str:
    """Return a table's Parquet path in a plain data directory."""
    return f"{data_dir}/{table}.parquet"


def read_tables(
    spark: SparkSession, data_dir: str, *tables: str, as_declared: bool = True
) -> list[DataFrame]:
    """Read tables in the given order. If `as_declared` is false, plain Parquet files are read with their own schema."""
    release = TableStore(spark, data_dir).current()

    def read(table: str) -> DataFrame:
        if table in release:
            return release.read(table)
        path = get_table_path(data_dir, table)
        return (
            read_landing_files(spark, table, path)
            if as_declared
            else spark.read.parquet(path)
        )

    return [read(table) for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table."""
    return read_tables(spark, data_dir, table)[0]


def create_scratch_store(
    spark: SparkSession, data_dir: str, *tables: str
) -> TableStore:
    """Create a store with shallow clones of the given tables, so a job can run without modifying the originals."""
    source_release = TableStore(spark, data_dir).current()
    store = TableStore(spark, new_folder_path(spark, "store"))
    draft = store.draft()
    for table in tables:
        source_paths = (
            source_release.folders(table)
            if table in source_release
            else [get_table_path(data_dir, table)]
        )
        draft.adopt(table, TABLE_SCHEMAS[table], *source_paths)
    draft.publish()
    return store
