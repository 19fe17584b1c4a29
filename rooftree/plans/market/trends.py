"""Time series reports on the rental market.

Window functions here run over rows already aggregated to one per day or week, so partition size depends on
the date range rather than the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.numbers import positive_or_null
from rooftree.functions.times import (
    DAY,
    end_of_time,
    units_between,
    week_start,
    micros_to_units,
)
from rooftree.operators.intervals import as_of_join
from rooftree.operators.medians import summarise
from rooftree.plans.geography.places import locate
from rooftree.plans.history.views import (
    LISTING_KEY,
    RENT_COLUMN,
    VERSION_KEY,
    VERSION_ORDER,
    get_first_versions,
    max_valid_from,
)
from rooftree.runtime import materialise

DAYS_PER_WEEK = 7


def compute_daily_inventory(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the active listing count and mean rent per region as of each midnight.

    Each version emits a positive delta on its first day and a negative delta after its last, and daily values
    are running totals of the deltas. Cost therefore scales with the number of versions, not their duration.
    """
    measures = {
        "listings": "sign",
        "priced": "nvl2(rent, sign, 0)",
        "rent_total": "sign * coalesce(rent, 0)",
    }
    deltas = _get_active_day_ranges(history).selectExpr(
        "id_suburb_tm", "rent", "stack(2, day, 1L, until_day, -1L) as (day, sign)"
    )
    per_suburb = deltas.groupBy("id_suburb_tm", "day").agg(
        *(F.expr(f"sum({sql}) as {name}") for name, sql in measures.items())
    )
    per_region = (
        locate(per_suburb, locations)
        .groupBy("id_region", "day")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )

    region_window = Window.partitionBy("id_region").orderBy("day")
    running_totals = per_region.withColumns(
        {
            "until_day": F.lead("day").over(region_window),
            **{name: F.sum(name).over(region_window) for name in measures},
        }
    )
    daily_totals = running_totals.where("listings > 0").withColumn(
        "day", F.explode(F.sequence("day", F.col("until_day") - 1))
    )
    return daily_totals.select(
        F.date_from_unix_date("day").alias("as_of_date"),
        "id_region",
        "listings",
        F.try_divide("rent_total", "priced").alias("mean_rent"),
    )


def _get_active_day_ranges(history: DataFrame) -> DataFrame:
    """Return the non-overlapping epoch-day ranges [`day`, `until_day`) in which each listing is active."""

    def ceil_to_epoch_day(timestamp_column: str) -> Column:
        return -micros_to_units(-F.unix_micros(timestamp_column), DAY).cast("int")

    cutoff_day = (
        micros_to_units(F.unix_micros(max_valid_from(history)), DAY).cast("int") + 1
    )
    intervals = materialise(
        history.select(
            LISTING_KEY,
            VERSION_KEY,
            "id_suburb_tm",
            positive_or_null(F.col(RENT_COLUMN)).alias("rent"),
            ceil_to_epoch_day("valid_from").alias("from_day"),
            F.least(ceil_to_epoch_day("valid_to"), cutoff_day).alias("to_day"),
        ).where("from_day < to_day")
    )
    boundaries = intervals.select(
        LISTING_KEY, F.explode(F.array("from_day", "to_day")).alias("day")
    ).distinct()
    effective_versions = as_of_join(
        boundaries,
        intervals,
        [LISTING_KEY],
        at=F.col("day"),
        start=F.col("from_day"),
        end=F.col("to_day"),
        values=[VERSION_KEY, "id_suburb_tm", "rent"],
    )
    next_boundary = F.lead("day").over(Window.partitionBy(LISTING_KEY).orderBy("day"))
    return effective_versions.withColumn("until_day", next_boundary).dropna(
        subset=VERSION_KEY
    )


def compute_weekly_asking_rent(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute new listings' median rent per region and week, its week-over-week ratio and four-week rolling mean."""
    priced = get_first_versions(history).where(F.col(RENT_COLUMN) > 0)
    new_listings = locate(priced, locations).withColumn(
        "week_start", week_start("valid_from")
    )
    region_window = Window.partitionBy("id_region").orderBy(F.unix_date("week_start"))
    previous_week_median = F.max("median").over(
        region_window.rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    return summarise(new_listings, ["id_region", "week_start"], RENT_COLUMN).select(
        "id_region",
        "week_start",
        F.col("row_count").alias("new_listings"),
        F.col("median").alias("median_rent"),
        (F.col("median") / previous_week_median).alias("week_ratio"),
        F.avg("median")
        .over(region_window.rangeBetween(-3 * DAYS_PER_WEEK, 0))
        .alias("four_week_mean"),
    )


def estimate_survival_curve(history: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of listings still listed, by bedroom count and days listed.

    Active listings are right-censored: they count as at risk while observed, but never as exits.
    """
    last_version = F.max_by(F.struct("valid_to", "bedrooms"), F.struct(*VERSION_ORDER))
    listings = history.groupBy(LISTING_KEY).agg(
        F.min("valid_from").alias("start"), last_version.alias("last")
    )
    is_delisted = F.col("last.valid_to") < end_of_time()
    end_time = F.when(is_delisted, F.col("last.valid_to")).otherwise(
        max_valid_from(history)
    )
    days_listed = F.greatest(F.lit(0), units_between("start", end_time, DAY)).cast(
        "int"
    )
    per_day = listings.groupBy("last.bedrooms", days_listed.alias("days_listed")).agg(
        F.count("*").alias("ended"), F.count_if(is_delisted).alias("exits")
    )
    bedrooms_window = Window.partitionBy("bedrooms")
    risk_table = per_day.withColumn(
        "at_risk", F.sum("ended").over(bedrooms_window.orderBy(F.desc("days_listed")))
    )
    survival_probability = F.product(1 - F.col("exits") / F.col("at_risk")).over(
        bedrooms_window.orderBy("days_listed")
    )
    return risk_table.where("exits > 0").select(
        "bedrooms",
        "days_listed",
        "at_risk",
        "exits",
        survival_probability.alias("share_remaining"),
    )
