"""Reports on active listings near each suburb and each listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.numbers import is_finite, positive_or_null
from rooftree.operators.graph import nearest_sources, neighbourhood_totals
from rooftree.operators.joins import join_lookup
from rooftree.operators.medians import summarise_counts
from rooftree.operators.nearest import nearest_neighbours
from rooftree.operators.versions import is_current
from rooftree.plans.geography.network import SuburbGraph
from rooftree.plans.geography.places import place_keys
from rooftree.plans.history.views import LISTING_KEY, RENT_COLUMN, live_listings
from rooftree.runtime import materialise, written


def compute_neighbour_rent_gap(
    history: DataFrame, geo_dim: DataFrame, edges: DataFrame
) -> DataFrame:
    """Compare each suburb's mean active rent with that of its neighbours (outgoing edges only), by bedroom count."""
    priced = live_listings(history).where(f"bedrooms is not null and {RENT_COLUMN} > 0")
    totals = priced.groupBy("id_suburb_tm", "bedrooms").agg(
        F.count("*").alias("listings"), F.sum(RENT_COLUMN).alias("rent_total")
    )
    suburb_totals = totals.join(place_keys(geo_dim, "suburb"), "id_suburb_tm")
    pairs = (
        edges.where("id_suburb != id_suburb_adjacent")
        .select("id_suburb", "id_suburb_adjacent")
        .distinct()
    )
    neighbour_stats = (
        join_lookup(
            pairs,
            suburb_totals.withColumnRenamed("id_suburb", "id_suburb_adjacent"),
            ["id_suburb_adjacent"],
            "inner",
        )
        .groupBy("id_suburb", "bedrooms")
        .agg(
            F.sum("listings").alias("pooled"),
            (F.sum("rent_total") / F.sum("listings")).alias("neighbour_mean_rent"),
        )
    )
    return suburb_totals.join(
        neighbour_stats, ["id_suburb", "bedrooms"], "left"
    ).selectExpr(
        "id_suburb",
        "bedrooms",
        "listings",
        "rent_total / listings as mean_rent",
        "coalesce(pooled, 0) as neighbour_listings",
        "neighbour_mean_rent",
        "rent_total / listings / neighbour_mean_rent as rent_ratio",
    )


def find_comparables(
    history: DataFrame, k: int = 5, max_metres: float = 2000.0
) -> DataFrame:
    """Find each priced active listing's `k` nearest neighbours with the same bedroom count.

    Coordinates of (0, 0) are treated as missing.
    """
    has_position = (
        is_finite(F.col("easting"))
        & is_finite(F.col("northing"))
        & F.expr("easting != 0 or northing != 0")
    )
    points = (
        live_listings(history)
        .where(has_position)
        .where(f"bedrooms is not null and {RENT_COLUMN} > 0")
    )
    nearest = nearest_neighbours(
        points.selectExpr(
            f"{LISTING_KEY} as id",
            "bedrooms as kind",
            "easting as x",
            "northing as y",
            f"{RENT_COLUMN} as value",
        ),
        k,
        max_metres,
    )
    return nearest.selectExpr(
        f"id as {LISTING_KEY}",
        "rank_no",
        "neighbour as comparable_id",
        "neighbour_value as comparable_rent",
        "distance as distance_m",
    )


def compute_hops_to_supply(
    graph: SuburbGraph, history: DataFrame, condition: Column
) -> DataFrame:
    """For each suburb, find the nearest suburb by hop count that has a current row matching `condition`."""
    sources = graph.nodes.join(
        history.where(is_current() & condition).select("id_suburb_tm").distinct(),
        "id_suburb_tm",
    )
    routes = graph.nodes.join(nearest_sources(sources, graph.links), "node", "left")
    return routes.selectExpr("node as id_suburb", "hops", "nearest as nearest_suburb")


def compute_catchments(
    graph: SuburbGraph, history: DataFrame, max_hops: int = 3
) -> DataFrame:
    """Compute the suburb count, active listing count and lowest rent within 0 to `max_hops` hops of each suburb."""
    supply = (
        live_listings(history)
        .groupBy("id_suburb_tm")
        .agg(
            F.count("*").alias("listings"),
            F.min(positive_or_null(F.col(RENT_COLUMN))).alias("lowest_rent"),
        )
    )
    nodes = graph.nodes.join(supply, "id_suburb_tm", "left").selectExpr(
        "node", "1L as suburbs", "coalesce(listings, 0) as listings", "lowest_rent"
    )
    aggregations = {"suburbs": F.sum, "listings": F.sum, "lowest_rent": F.min}
    catchments = neighbourhood_totals(
        materialise(nodes), graph.links, max_hops, aggregations
    )
    return catchments.withColumnsRenamed({"origin": "id_suburb", "radius": "max_hops"})


def smooth_rents(
    graph: SuburbGraph, history: DataFrame, iterations: int = 10
) -> DataFrame:
    """Estimate a smoothed rent for every suburb, including those with few or no listings.

    Estimates are initialised to the overall median. Each iteration takes the weighted mean of the neighbours'
    estimates (weight 1 each) and the suburb's own median (weighted by its listing count).
    """
    rent_counts = (
        live_listings(history)
        .where(F.col(RENT_COLUMN) > 0)
        .groupBy("id_suburb_tm", RENT_COLUMN)
        .count()
    )
    node_rent_counts = join_lookup(rent_counts, graph.nodes, ["id_suburb_tm"], "inner")
    grouped = node_rent_counts.groupingSets(
        [["node", RENT_COLUMN], [RENT_COLUMN]], "node", RENT_COLUMN
    )
    medians = materialise(
        summarise_counts(
            grouped.agg(F.sum("count").alias("count")), ["node"], RENT_COLUMN
        )
    )
    overall_median = F.lit(
        medians.where("node is null").agg(F.max("median")).first()[0]
    ).cast("double")

    weighted_medians = materialise(
        graph.nodes.join(medians, "node", "left").selectExpr(
            "node", "row_count * median as total", "coalesce(row_count, 0) as weight"
        )
    )
    edges = written(graph.links)
    estimates = weighted_medians.select("node", overall_median.alias("level"))
    for _ in range(iterations):
        neighbour_contributions = join_lookup(
            edges, estimates, ["node"], "inner"
        ).selectExpr("neighbour as node", "level as total", "1L as weight")
        weighted_mean = F.try_divide(F.sum("total"), F.sum("weight"))
        estimates = (
            weighted_medians.union(neighbour_contributions)
            .groupBy("node")
            .agg(F.coalesce(weighted_mean, overall_median).alias("level"))
        )
    return weighted_medians.join(estimates, "node").selectExpr(
        "node as id_suburb", "weight as listings", "level as smoothed_rent"
    )
