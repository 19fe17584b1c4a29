"""Data profiling of the raw feeds, without a predefined schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.operators.flatten import explode_leaves
from rooftree.plans.feeds.pages import is_success, read_listings


def extract_leaf_values(pages: DataFrame) -> DataFrame:
    """Return one row per leaf of each listing, with its value in the column matching its JSON type."""
    json_type, value = F.col("kind"), F.col("value")
    return explode_leaves(read_listings(pages, ["page_id"]), "listing").select(
        "page_id",
        "list_pos",
        F.col("path").alias("leaf_path"),
        json_type,
        F.when(json_type == "string", value).alias("text_value"),
        F.when(json_type == "number", value.try_cast("double")).alias("number_value"),
        F.when(json_type == "boolean", value == "true").alias("bool_value"),
    )


def profile_fields(pages: DataFrame) -> DataFrame:
    """Return the occurrence count, first and last run, and maximum array length per feed, field and JSON type.

    A late `first_run` indicates a new field and an early `last_run` a dropped one. `mixed_types` flags fields
    with more than one non-null JSON type.
    """
    leaves = explode_leaves(
        read_listings(pages.where(is_success()), ["feed", "run_ts"]),
        "listing",
        hide_indexes=True,
    )
    field_stats = leaves.groupBy("feed", F.col("path").alias("field_path"), "kind").agg(
        F.count("*").alias("leaves"),
        F.min("run_ts").alias("first_run"),
        F.max("run_ts").alias("last_run"),
        (F.max("slot") + 1).alias("slots"),
    )
    type_count = F.count_if(F.col("kind") != "null").over(
        Window.partitionBy("feed", "field_path")
    )
    return field_stats.withColumn("mixed_types", type_count > 1)
