"""Dimension and bridge tables for agents and photos."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.text import empty_to_null
from rooftree.operators.joins import join_lookup
from rooftree.operators.keys import assign_keys, reuse_or_assign_keys
from rooftree.schemas import AGENT_LEAVES

AGENT_DETAIL_COLUMNS = list(AGENT_LEAVES.values())
# Matches the end of a standard photo URL, capturing the variant and the photo key.
_PHOTO_PATH_PATTERN = r"/photos/([A-Za-z]+)/([0-9]+)\.[A-Za-z]+\z"


def _with_surrogate_keys(
    df: DataFrame, existing: DataFrame | None, key: str, natural_key: Sequence[str]
) -> DataFrame:
    return (
        assign_keys(df, key, natural_key)
        if existing is None
        else reuse_or_assign_keys(df, existing, key, natural_key)
    )


def build_agent_dimension(
    agents: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Deduplicate agent details into a dimension with a surrogate key and a last-seen timestamp.

    Agents in the `existing` dimension are retained and keep their keys.
    """
    observations = agents.select(
        *AGENT_DETAIL_COLUMNS, F.col("row_insert_date").alias("last_updated")
    )
    observations = (
        observations
        if existing is None
        else observations.union(existing.select(observations.columns))
    )
    distinct_agents = observations.groupBy(*AGENT_DETAIL_COLUMNS).agg(
        F.max("last_updated").alias("last_updated")
    )
    return _with_surrogate_keys(
        distinct_agents, existing, "id_agent", AGENT_DETAIL_COLUMNS
    )


def build_agent_bridge(
    agents: DataFrame, dimension: DataFrame, listing_key: Sequence[str]
) -> DataFrame:
    """Build the bridge table, with one row per distinct listing and `id_agent`."""
    return (
        join_lookup(agents, dimension, AGENT_DETAIL_COLUMNS, "inner")
        .select(*listing_key, "id_agent")
        .distinct()
    )


def with_photo_keys(photos: DataFrame) -> DataFrame:
    """Extract `photo_key` and the variant `url_name` from `photo_url`; both are null for non-standard URLs."""
    path = F.substring_index("photo_url", "?", 1)
    capture_groups = {"photo_key": 2, "url_name": 1}
    return photos.withColumns(
        {
            name: empty_to_null(F.regexp_extract(path, _PHOTO_PATH_PATTERN, group))
            for name, group in capture_groups.items()
        }
    )


def build_photo_type_dimension(
    keyed_photos: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Assign an `id_photo_type` to each URL variant. The `existing` types are retained and keep their keys."""
    url_names = keyed_photos.select("url_name").dropna()
    url_names = (
        url_names if existing is None else url_names.union(existing.select("url_name"))
    )
    variants = _with_surrogate_keys(
        url_names.distinct(), existing, "id_photo_type", ["url_name"]
    )
    return variants.selectExpr("int(id_photo_type) as id_photo_type", "url_name")


def build_photo_bridge(
    keyed_photos: DataFrame, photo_types: DataFrame, listing_key: Sequence[str]
) -> DataFrame:
    """Build the bridge table for standard URLs, with one row per distinct listing, `photo_key` and `id_photo_type`."""
    return (
        join_lookup(keyed_photos, photo_types, ["url_name"], "inner")
        .select(*listing_key, "photo_key", "id_photo_type")
        .distinct()
    )
