"""Reports on active listings by location. `locations` is the output of `suburb_locations`.

Listings whose suburb is unknown or missing from the geographic hierarchy are grouped under null ids, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.numbers import positive_or_null
from rooftree.operators.dedup import top_n_per_key
from rooftree.operators.joins import join_lookup
from rooftree.operators.medians import summarise_counts
from rooftree.operators.versions import is_current
from rooftree.plans.geography.places import locate
from rooftree.plans.history.views import LISTING_KEY, RENT_COLUMN, live_listings
from rooftree.plans.warehouse.agencies import build_agency_lookup
from rooftree.runtime import materialise

FAMILY_BEDROOMS = 2


def summarise_regions(
    history: DataFrame, locations: DataFrame, geo_dim: DataFrame
) -> DataFrame:
    """Compute each region's total version count, active listing count and mean weekly rent of active listings."""
    version_counts = history.groupBy("id_suburb_tm").agg(F.count("*").alias("versions"))
    active_totals = (
        live_listings(history)
        .groupBy("id_suburb_tm")
        .agg(
            F.count("*").alias("live"),
            F.count(RENT_COLUMN).alias("rents"),
            F.sum(RENT_COLUMN).alias("rent_total"),
        )
    )
    region_stats = (
        locate(version_counts.join(active_totals, "id_suburb_tm", "left"), locations)
        .groupBy("id_region")
        .agg(
            F.sum("versions").alias("versions"),
            F.coalesce(F.sum("live"), F.lit(0)).alias("live_listings"),
            F.try_divide(F.sum("rent_total"), F.sum("rents")).alias("mean_rent"),
        )
    )
    region_names = geo_dim.selectExpr(
        "id_place as id_region", "place_name as region_name"
    )
    return region_stats.join(region_names, "id_region", "left").select(
        "id_region", "region_name", "versions", "live_listings", "mean_rent"
    )


def roll_up_rents(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up active listing counts and mean and median rent by suburb, district, region and overall."""
    geo_keys = ["id_region", "id_district", "id_suburb"]
    rent_counts = (
        live_listings(history)
        .groupBy(
            "id_suburb_tm", positive_or_null(F.col(RENT_COLUMN)).alias(RENT_COLUMN)
        )
        .count()
    )
    geo_level = (
        F.when(F.grouping("id_region") == 1, "all")
        .when(F.grouping("id_district") == 1, "region")
        .when(F.grouping("id_suburb") == 1, "district")
        .otherwise("suburb")
    )
    grouped = locate(rent_counts, locations).groupingSets(
        [[*geo_keys[:depth], RENT_COLUMN] for depth in range(len(geo_keys) + 1)],
        *geo_keys,
        RENT_COLUMN,
    )
    counts = grouped.agg(geo_level.alias("geo_level"), F.sum("count").alias("count"))
    return summarise_counts(
        counts, ["geo_level", *geo_keys], RENT_COLUMN
    ).withColumnsRenamed(
        {
            "row_count": "listings",
            "value_count": "priced",
            "mean": "mean_rent",
            "median": "median_rent",
        }
    )


def get_largest_agencies(
    history: DataFrame, locations: DataFrame, agencies: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each region's `top_n` largest agencies, with their share of the region's active listings."""
    per_suburb = live_listings(history).groupBy("id_suburb_tm", "id_agency_tm").count()
    agency_counts = materialise(
        locate(per_suburb, locations)
        .groupBy("id_region", "id_agency_tm")
        .agg(F.sum("count").alias("listings"))
    )
    top_agencies = top_n_per_key(
        agency_counts.dropna(subset="id_agency_tm"),
        ["id_region"],
        [F.desc("listings"), "id_agency_tm"],
        top_n,
    )
    region_totals = agency_counts.groupBy("id_region").agg(
        F.sum("listings").alias("market")
    )
    enriched = join_lookup(
        join_lookup(top_agencies, region_totals, ["id_region"]),
        build_agency_lookup(agencies, "agency_name"),
        ["id_agency_tm"],
    )
    return enriched.selectExpr(
        "id_region",
        "rank_no",
        "id_agency_tm",
        "agency_name",
        "listings",
        "listings / market as market_share",
    )


def find_rent_outliers(
    history: DataFrame,
    locations: DataFrame,
    mad_threshold: float = 5,
    min_listings: int = 5,
) -> DataFrame:
    """Find active listings whose rent is more than `mad_threshold` median absolute deviations (MAD) from the median.

    The median and MAD are computed per region and bedroom count.
    """
    group_keys = ["id_region", "bedrooms"]
    listings = materialise(
        locate(live_listings(history).dropna(subset=RENT_COLUMN), locations).select(
            LISTING_KEY, *group_keys, RENT_COLUMN
        )
    )
    rent_counts = listings.groupBy(*group_keys, RENT_COLUMN).count()
    medians = summarise_counts(rent_counts, group_keys, RENT_COLUMN).where(
        F.col("row_count") >= min_listings
    )

    abs_deviation = F.abs(F.col(RENT_COLUMN) - F.col("median_rent"))
    deviation_counts = (
        join_lookup(
            rent_counts,
            medians.select(*group_keys, F.col("median").alias("median_rent")),
            group_keys,
            "inner",
        )
        .groupBy(*group_keys, "median_rent", abs_deviation.alias("distance"))
        .agg(F.sum("count").alias("count"))
    )
    mad_stats = summarise_counts(
        deviation_counts, [*group_keys, "median_rent"], "distance"
    ).where("median > 0")
    with_mad = join_lookup(
        listings,
        mad_stats.selectExpr(*group_keys, "median_rent", "median as median_deviation"),
        group_keys,
        "inner",
    )
    return with_mad.where(abs_deviation > mad_threshold * F.col("median_deviation"))


def summarise_typical_homes(history: DataFrame) -> DataFrame:
    """Average the rent and size of current rows per suburb and property type, and flag family-sized groups."""
    mean_columns = {
        "mean_rent": RENT_COLUMN,
        "mean_bedrooms": "bedrooms",
        "mean_bathrooms": "bathrooms",
        "mean_max_tenants": "max_tenants",
    }
    return (
        history.where(is_current())
        .groupBy("id_suburb_tm", "property_type")
        .agg(
            F.count("*").alias("current_rows"),
            *(F.avg(column).alias(name) for name, column in mean_columns.items()),
        )
        .withColumn("family_sized", F.col("mean_bedrooms") >= FAMILY_BEDROOMS)
    )
