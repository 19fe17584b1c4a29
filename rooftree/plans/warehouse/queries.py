"""Queries that run the warehouse loads and their underlying operators against a data directory."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.times import HOUR, floor_time
from rooftree.operators import joins, merge, versions
from rooftree.operators.dedup import deduplicate_by_id
from rooftree.operators.keys import assign_consecutive_keys, max_key
from rooftree.operators.mapping import Control
from rooftree.plans.exports.database_sync import (
    TRIAL_SETTINGS_PREFIX,
    get_scratch_database,
)
from rooftree.plans.warehouse.ledger import (
    HISTORY_TABLE,
    LEDGER_TABLE,
    LEDGER_SCHEMA,
    summarise_ledger_by_run,
)
from rooftree.plans.warehouse.loads import TABLE_LOADERS, Batch
from rooftree.plans.warehouse.snapshots import (
    get_earliest_run,
    get_latest_run,
    get_loadable_runs,
    filter_by_runs,
    build_snapshots,
)
from rooftree.plans.warehouse.widening import widen
from rooftree.runtime import create_local_df
from rooftree.schemas import (
    CONTROL_MAP,
    RENTAL_LISTINGS,
    RUN_COLUMN,
    STRING,
    build_schema,
)
from rooftree.sources.data_folder import read_table, read_tables, create_scratch_store
from rooftree.sources.store import TableStore

VERSION_SUMMARY_COLUMNS = (
    "id_rental_listing",
    "id_listing_tm",
    "id_agency_tm",
    "id_suburb_tm",
    "title",
    "rent_per_week",
    "bedrooms",
    "end_date",
    "is_current",
    "valid_from",
    "valid_to",
)
# Columns and control rows needed to track the lead agent, store agency brand colours and load the twentieth photo.
ADDED_COLUMNS = {
    HISTORY_TABLE: build_schema(lead_agent=STRING),
    "agency": build_schema(brand_background_color=STRING),
}
ADDED_CONTROL_ROWS = (
    (HISTORY_TABLE, "Agency_Agents_0_FullName", "lead_agent", "attribute"),
    (
        "agency",
        "Agency_Branding_BackgroundColor",
        "brand_background_color",
        "attribute",
    ),
    ("rental_photo", "PhotoUrls_19", "photo_url", "attribute"),
)


def load_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the earliest run's agencies and return the SCD Type 1 agency dimension."""
    return _load_earliest_run(spark, data_dir, "agency")


def load_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the agents of the listings in the earliest run and return the agent table."""
    return _load_earliest_run(spark, data_dir, "rental_agent")


def load_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the earliest run's new photos and return the photo table."""
    return _load_earliest_run(spark, data_dir, "rental_photo")


def control_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staging rows, map them to the history schema using the control table, and add audit columns."""
    staging_df, control_map_df = read_tables(
        spark, data_dir, "rental_staging", "control_map"
    )
    mapping = Control.read(control_map_df)[HISTORY_TABLE]
    history_df = TableStore(spark, data_dir).read(HISTORY_TABLE, RENTAL_LISTINGS)
    mapped_df = mapping.project(
        deduplicate_by_id(staging_df, "row_id"),
        history_df.schema,
        keep=["row_id", RUN_COLUMN],
    )
    return versions.add_validity_columns(mapped_df).drop(RUN_COLUMN)


def table_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the earliest run to the current listings on listing, agency and suburb IDs."""
    staging_df, history_df = read_tables(
        spark, data_dir, "rental_staging", "rental_listings"
    )
    join_keys = {
        "listingid": "id_listing_tm",
        "agency_id": "id_agency_tm",
        "suburbid": "id_suburb_tm",
    }
    batch_df = filter_by_runs(staging_df, get_earliest_run(staging_df)).select(
        *join_keys, "row_id", "title"
    )
    return joins.table_lookup(
        batch_df,
        history_df,
        join_keys,
        ["id_rental_listing", "title"],
        condition=versions.is_current(),
        how="full",
    )


def missing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored versions of the listings missing from the earliest run."""
    staging_df, history_df = read_tables(
        spark, data_dir, "rental_staging", "rental_listings"
    )
    batch_df = filter_by_runs(staging_df, get_earliest_run(staging_df)).selectExpr(
        "listingid as id_listing_tm"
    )
    return joins.missing_records(
        history_df.select("id_rental_listing", "id_listing_tm", "is_current"),
        batch_df,
        batch_df.columns,
    )


def expire_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each expiry policy to the listings missing from the earliest run and union the results."""
    staging_df, history_df = read_tables(
        spark, data_dir, "rental_staging", "rental_listings"
    )
    run = get_earliest_run(staging_df)
    batch_df = filter_by_runs(staging_df, run).selectExpr("listingid as id_listing_tm")
    version_state = F.struct("is_current", "valid_to")
    missing_df = joins.missing_records(
        history_df, batch_df, batch_df.columns
    ).withColumn("stored_state", version_state)
    policy_results = (
        versions.expire_missing(
            missing_df, batch_df, batch_df.columns, F.lit(run).cast("timestamp"), policy
        ).select(
            F.lit(policy.value).alias("expiry_policy"),
            "id_rental_listing",
            "id_listing_tm",
            "is_current",
            "valid_to",
            (version_state != F.col("stored_state")).alias("was_changed"),
        )
        for policy in versions.ExpiryPolicy
    )
    return reduce(DataFrame.union, policy_results)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive keys to all staged listings in extraction order, starting after the history's maximum key."""
    staging_df, history_df = read_tables(
        spark, data_dir, "rental_staging", "rental_listings"
    )
    batch_df = staging_df.select("row_id", "listingid").dropna().distinct()
    return assign_consecutive_keys(
        batch_df,
        "id_rental_listing",
        ["row_id"],
        max_key(history_df, "id_rental_listing"),
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the latest run's new lead agents into the agent table and return them. Existing rows are not updated."""
    staging_df = read_table(spark, data_dir, "rental_staging")
    batch_df = filter_by_runs(staging_df, get_latest_run(staging_df)).select(
        F.col("listingid").alias("id_rental_listing"),
        F.col("agency_agents_0_fullname").alias("fullname"),
        F.col("agency_agents_0_mobilephonenumber").alias("mobile"),
        F.col("agency_agents_0_officephonenumber").alias("office_phone"),
        floor_time(RUN_COLUMN, HOUR).alias("row_insert_date"),
    )
    table = "rental_agent"
    surrogate_key = "id_agent_rental"
    natural_key = ["id_rental_listing", "fullname", "mobile"]
    draft = create_scratch_store(spark, data_dir, table).draft()
    last_key = draft.last_key(table, surrogate_key)
    new_agents_df = merge.insert_if_absent(
        draft.read(table),
        batch_df.dropna(subset="fullname"),
        natural_key,
        surrogate_key,
        last_key,
    )
    appended_df = draft.append(table, new_agents_df)
    draft.publish()
    return appended_df.select(surrogate_key, *batch_df.columns)


def _read_listing_tables(store: TableStore) -> dict[str, DataFrame]:
    release = store.current()
    return {table: release.read(table) for table in TABLE_LOADERS}


def _load_earliest_run(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load the earliest run into a single table, skipping the full job's ledger and validation."""
    staging_df, control_map_df = read_tables(
        spark, data_dir, "rental_staging", "control_map"
    )
    control_table = Control.read(control_map_df)
    run = get_earliest_run(staging_df)
    batch = Batch(
        build_snapshots(filter_by_runs(staging_df, run)), [run], control_table
    )
    draft = create_scratch_store(spark, data_dir, table).draft()
    TABLE_LOADERS[table](
        draft, batch, draft.last_key(table, control_table[table].surrogate_key)
    )
    return draft.publish().read(table)
