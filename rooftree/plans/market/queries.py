"""Entry points that run the market reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.plans.geography.network import SuburbGraph
from rooftree.plans.market import homes, neighbourhoods, regions, sketches, trends
from rooftree.sources.data_folder import read_table, read_tables, create_scratch_store


def group_mean_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean rent and size by suburb and property type, and flag family-sized groups."""
    return regions.summarise_typical_homes(
        read_table(spark, data_dir, "rental_listings")
    )


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of listings still on the market, by days listed and bedroom count."""
    return trends.estimate_survival_curve(
        read_table(spark, data_dir, "rental_listings")
    )


def neighbour_rent_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rents of each suburb's active listings with those in adjacent suburbs."""
    return neighbourhoods.compute_neighbour_rent_gap(
        *read_tables(spark, data_dir, "rental_listings", "geo_dim", "adjacent_suburbs")
    )


def nearby_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each active listing's five nearest neighbours with the same bedroom count within two kilometres."""
    return neighbourhoods.find_comparables(
        read_table(spark, data_dir, "rental_listings")
    )


def suburb_hops_to_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each suburb, find the nearest suburb with a pet-friendly listing of four or more bedrooms."""
    return neighbourhoods.compute_hops_to_supply(
        *_load_graph_and_history(spark, data_dir),
        F.expr("bedrooms >= 4 and pets_okay = 1"),
    )


def suburb_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the active listings within zero to three hops of each suburb."""
    return neighbourhoods.compute_catchments(*_load_graph_and_history(spark, data_dir))


def suburb_rent_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed rent for every suburb, relying more on its neighbours where it has few listings."""
    return neighbourhoods.smooth_rents(*_load_graph_and_history(spark, data_dir))


def relisted_property_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings that advertise the same property."""
    return homes.cluster_listings_by_property(
        *read_tables(spark, data_dir, "rental_listings", "rental_photo")
    )


def gross_yield_by_suburb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gross rental yield per suburb from the rental and for-sale feeds."""
    return homes.compute_gross_yields(read_table(spark, data_dir, "listing_pages"))


def open_homes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the viewings of homes for sale per suburb and day."""
    return homes.count_open_homes_by_day(read_table(spark, data_dir, "listing_pages"))


def approx_rent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of all staged rents, by bedroom count."""
    return sketches.estimate_rent_quantiles(
        read_table(spark, data_dir, "rental_staging")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct listings, agencies and photos, per run and across all runs."""
    return sketches.estimate_distinct_counts(
        read_table(spark, data_dir, "rental_staging"),
        create_scratch_store(spark, data_dir),
    )


def approx_frequent_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock and placeholder images: URLs that account for a significant share of all photo occurrences."""
    return sketches.find_frequent_photos(read_table(spark, data_dir, "rental_staging"))


def _load_graph_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[SuburbGraph, DataFrame]:
    geo_dim, edges, history = read_tables(
        spark, data_dir, "geo_dim", "adjacent_suburbs", "rental_listings"
    )
    return SuburbGraph.of(geo_dim, edges), history
