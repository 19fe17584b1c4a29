"""Entry points that run the mortgage rate jobs and reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from rooftree.plans.exports.database_sync import (
    TRIAL_SETTINGS_PREFIX,
    get_scratch_database,
)
from rooftree.plans.rates.analysis import (
    get_cheapest_lenders,
    get_rate_periods,
    with_market_rate,
)
from rooftree.plans.rates.ingest import RATE_HISTORY_TABLE, ingest_rates
from rooftree.runtime import new_folder_path
from rooftree.sources.data_folder import read_table, create_scratch_store


def ingest_mortgage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, archive and append all landed pages, then return the rate history."""
    store = create_scratch_store(spark, data_dir)
    ingest_rates(
        read_table(spark, data_dir, "rate_pages"),
        store,
        new_folder_path(spark, "rate-archive"),
    )
    return store.read(RATE_HISTORY_TABLE)
