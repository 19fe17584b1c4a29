"""Queries that fit the models to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rooftree.plans.models.quick_let import train_and_score_quick_lets
from rooftree.plans.models.rent import train_and_score_rents
from rooftree.plans.models.rent_index import fit_index, build_repeat_pairs
from rooftree.plans.models.segments import segment_suburbs, build_suburb_profiles
from rooftree.sources.data_folder import read_table, create_scratch_store


def rent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual weekly rent of each listing."""
    return train_and_score_rents(
        read_table(spark, data_dir, "rental_listings"),
        create_scratch_store(spark, data_dir),
    )


def quick_let_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's probability of leaving the market within three weeks, and the actual outcome."""
    return train_and_score_quick_lets(
        read_table(spark, data_dir, "rental_listings"),
        create_scratch_store(spark, data_dir),
    )


def suburb_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster suburbs into five market segments."""
    return segment_suburbs(
        build_suburb_profiles(read_table(spark, data_dir, "rental_listings"))
    )


def repeat_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly rent index from homes that were listed more than once."""
    return fit_index(build_repeat_pairs(read_table(spark, data_dir, "rental_listings")))
