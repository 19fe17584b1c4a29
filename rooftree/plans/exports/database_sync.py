"""Mirror warehouse tables to a SQL database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rooftree.operators.versions import is_current
from rooftree.runtime import is_local
from rooftree.sources.database import Database

SETTINGS_PREFIX = "spark.rooftree.jdbc."
STAGING_SETTINGS_PREFIX = "spark.rooftree.stagingJdbc."
TRIAL_SETTINGS_PREFIX = "spark.rooftree.trialJdbc."


def get_configured_database(
    spark: SparkSession, prefix: str = SETTINGS_PREFIX
) -> Database | None:
    """Return the database configured by the Spark setting `<prefix>url`, or None if it is unset.

    Other settings with that prefix, such as `user` and `password`, become connection properties.
    """
    settings = {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }
    url = settings.pop("url", None)
    return Database(url, settings) if url else None


def get_scratch_database(
    spark: SparkSession, prefix: str = SETTINGS_PREFIX
) -> Database:
    """Return the configured database, falling back to a process-local in-memory database in local mode."""
    database = get_configured_database(spark, prefix)
    if database is None and not is_local(spark):
        raise ValueError(f"Name a database that all executors can reach in {prefix}url")
    return database or Database.in_memory()


def mirror_history(
    history_df: DataFrame,
    database: Database,
    table: str,
    column_types: Mapping[str, str] | None = None,
) -> None:
    """Overwrite a database table with the closed versions, then append the current ones."""
    current_df = history_df.where(is_current()).select(*sorted(history_df.columns))
    database.fill(table, [history_df.where(~is_current()), current_df], column_types)
