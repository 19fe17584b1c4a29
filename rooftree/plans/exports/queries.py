"""Run the exports on a directory of tables and read the results back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.operators.columns import conform_to_schema
from rooftree.plans.exports.database_sync import mirror_history, get_scratch_database
from rooftree.plans.exports.documents import SOURCE_TABLES, publish_documents
from rooftree.plans.history.views import VERSION_KEY
from rooftree.runtime import new_folder_path
from rooftree.sources.csv_archive import read_archive, write_archive
from rooftree.sources.data_folder import read_table, create_scratch_store

MIRRORED_COLUMNS = (
    VERSION_KEY,
    "id_listing_tm",
    "title",
    "rent_per_week",
    "bedrooms",
    "latitude",
    "has_gallery",
    "start_date",
    "is_current",
)


def archive_snapshots_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every staging run as CSV, read the archive back and return a subset of its columns."""
    staging_df = read_table(spark, data_dir, "rental_staging")
    archive_path = new_folder_path(spark, "staging-archive")
    write_archive(staging_df, archive_path)
    return read_archive(spark, archive_path, staging_df.schema).select(
        "run_label",
        "row_id",
        "landed_at",
        "listingid",
        "title",
        "address",
        "amenities",
        "parking",
        "rentperweek",
        "geographiclocation_latitude",
        "isboosted",
    )


def publish_listing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one nested document per active listing, with its agency, suburb, agents and photos."""
    return publish_documents(create_scratch_store(spark, data_dir, *SOURCE_TABLES))
