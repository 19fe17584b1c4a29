"""Queries that run the normalisation jobs on a data directory and read back the results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rooftree.operators.joins import join_lookup
from rooftree.plans.normalised import children, details
from rooftree.plans.normalised.model import WORKING_PREFIX, build_normalised_model
from rooftree.runtime import materialise
from rooftree.sources.data_folder import read_table, read_tables, create_scratch_store

_VERSION_KEY = "id_rental_listing"


def load_normalised_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalised model of both feeds and return the row count of each table."""
    release = build_normalised_model(
        *read_tables(spark, data_dir, "listing_pages", "locality_docs"),
        create_scratch_store(spark, data_dir),
    )
    row_counts = (
        release.read(name).selectExpr(
            f"'{name}' as table_name", "count(*) as row_count"
        )
        for name in release.table_names
        if not name.startswith(WORKING_PREFIX)
    )
    return reduce(DataFrame.union, row_counts)


def agent_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise agent details into a dimension and a bridge table, and return each listing's agents."""
    agents = read_table(spark, data_dir, "rental_agent").dropna(subset=_VERSION_KEY)
    draft = create_scratch_store(spark, data_dir).draft()
    draft.replace("agent", children.build_agent_dimension(agents))
    draft.replace(
        "agent_bridge",
        children.build_agent_bridge(agents, draft.read("agent"), [_VERSION_KEY]),
    )
    release = draft.publish()

    bridge = release.read("agent_bridge")
    listing_counts = (
        bridge.groupBy("id_agent").count().withColumnRenamed("count", "agent_listings")
    )
    enriched_df = join_lookup(
        bridge, release.read("agent").join(listing_counts, "id_agent"), ["id_agent"]
    )
    return enriched_df.select(
        _VERSION_KEY,
        "id_agent",
        *children.AGENT_DETAIL_COLUMNS,
        "agent_listings",
        "last_updated",
    )


def photo_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise photo URLs into short keys and a photo type dimension, and return each URL's key and type."""
    photos = materialise(
        children.with_photo_keys(
            read_table(spark, data_dir, "rental_photo")
            .select(_VERSION_KEY, "photo_url")
            .distinct()
        )
    )
    draft = create_scratch_store(spark, data_dir).draft()
    draft.replace("photo_type", children.build_photo_type_dimension(photos))
    draft.replace_all(
        {
            "photo_key": children.build_photo_bridge(
                photos, draft.read("photo_type"), [_VERSION_KEY]
            ),
            "irregular_photo": photos.where("photo_key is null").select(
                _VERSION_KEY, "photo_url"
            ),
        }
    )
    return join_lookup(photos, draft.publish().read("photo_type"), ["url_name"])
