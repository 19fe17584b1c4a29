"""A weekly repeat-rent index from homes that were listed more than once (Bailey, Muth and Nourse, 1963).

Comparing each home with itself controls for changes in the mix of listed homes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rooftree.functions.times import week_start
from rooftree.operators.ordered import OrderedGroups, lag_value
from rooftree.plans.history.views import LISTING_KEY, get_first_versions
from rooftree.runtime import materialise, collect_bounded, create_local_df
from rooftree.schemas import BIGINT, DATE, DOUBLE, build_schema

BASE_INDEX = 100.0
MAX_RENT_RATIO = 2.0
# Enough for every pair of weeks in nearly forty years of data.
MAX_WEEK_PAIRS = 2_000_000


def build_repeat_pairs(history: DataFrame) -> DataFrame:
    """Pair each listing with the same home's previous listing, excluding same-week pairs and outlier rent ratios."""
    listings = get_first_versions(history).where(
        "rent_per_week > 0 and property_id != ''"
    )
    rents = materialise(
        listings.select(
            "property_id",
            "valid_from",
            LISTING_KEY,
            "rent_per_week",
            week_start("valid_from").alias("later"),
        )
    )
    pairs = OrderedGroups.of(rents, ["property_id"], ["valid_from", LISTING_KEY]).scan(
        earlier=lag_value("later"), earlier_rent=lag_value("rent_per_week")
    )
    ratio = F.col("rent_per_week") / F.col("earlier_rent")
    valid_pairs = pairs.frame().where(
        (F.col("earlier") != F.col("later"))
        & ratio.between(1 / MAX_RENT_RATIO, MAX_RENT_RATIO)
    )
    return valid_pairs.select("earlier", "later", F.log(ratio).alias("growth"))


def fit_index(pairs: DataFrame) -> DataFrame:
    """Fit the weekly index by least squares. It is null for weeks that no chain of pairs connects to the first week.

    Spark aggregates the pairs into the normal equations, whose size depends only on the number of weeks.
    """
    pair_totals = pairs.groupBy("earlier", "later").agg(
        F.count("*").alias("pairs"), F.sum("growth").alias("growth")
    )
    schema = build_schema(week_start=DATE, pairs=BIGINT, rent_index=DOUBLE)
    return create_local_df(
        pairs.sparkSession,
        _solve_normal_equations(
            collect_bounded(pair_totals, MAX_WEEK_PAIRS, "pairs of weeks")
        ),
        schema,
    )


def _solve_normal_equations(
    pair_totals: Sequence[Row],
) -> list[tuple[date, int, float | None]]:
    weeks = sorted({week for row in pair_totals for week in (row.earlier, row.later)})
    week_positions = {week: position for position, week in enumerate(weeks)}
    adjacency = np.zeros((len(weeks), len(weeks)))
    growth = np.zeros(len(weeks))
    for row in pair_totals:
        endpoints = [week_positions[row.earlier], week_positions[row.later]]
        adjacency[endpoints, endpoints[::-1]] += row.pairs
        growth[endpoints] += (-row.growth, row.growth)
    degrees = adjacency.sum(axis=1)

    is_base_week = np.arange(len(weeks)) == 0
    connected = is_base_week
    while (
        expanded := connected | adjacency[connected].any(axis=0)
    ).sum() > connected.sum():
        connected = expanded
    is_estimated = connected & ~is_base_week
    log_levels = np.zeros(len(weeks))
    log_levels[is_estimated] = np.linalg.solve(
        (np.diag(degrees) - adjacency)[np.ix_(is_estimated, is_estimated)],
        growth[is_estimated],
    )
    rent_index = BASE_INDEX * np.exp(log_levels)
    return [
        (week, int(degrees[i]), float(rent_index[i]) if connected[i] else None)
        for week, i in week_positions.items()
    ]
