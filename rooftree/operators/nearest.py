"""Exact 2D k-nearest-neighbour search that scales linearly regardless of how points are clustered."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.operators.dedup import top_n_per_key
from rooftree.operators.joins import join_lookup
from rooftree.operators.ordered import find_skewed_keys
from rooftree.runtime import materialise, get_task_count

_GRID_DEPTHS = (4, 8, 16, 32, 52)
_DENSE_CELL_FACTOR = 8
_LOCATION_KEY = ["kind", "x", "y"]
_CELL_KEY = ["kind", "level", "cell_x", "cell_y"]
# Clamp cell indices so that extreme coordinates don't overflow a bigint.
_MAX_CELL_INDEX = float(1 << 62)


def nearest_neighbours(points_df: DataFrame, k: int, max_distance: float) -> DataFrame:
    """Find each point's `k` nearest neighbours of the same kind within `max_distance`, breaking ties by lower id.

    `points_df` must have a unique `id`, a `kind`, finite `x` and `y`, and a `value`. The result has `id`,
    `rank_no`, `neighbour`, `neighbour_value` and `distance`.

    Points at the same location share one search, and only the first `k + 1` of them are neighbour candidates.
    Each location searches the finest grid level at which its own cell holds at least `k + 1` points, which
    guarantees that its neighbours are no further away than that cell's farthest corner. Only points in dense
    cells are indexed at finer levels; a fine-level search finds the remaining points in their leaf cells.
    """
    candidate_count = k + 1
    points_df = materialise(points_df)
    candidates_df = materialise(
        top_n_per_key(points_df, _LOCATION_KEY, ["id"], candidate_count)
    )
    grid_index_df = build_grid_index(
        candidates_df, max_distance, _DENSE_CELL_FACTOR * candidate_count
    )

    location_cells_df = grid_index_df.where("rank_no = 1")
    filled_cells_df = find_skewed_keys(grid_index_df, _CELL_KEY, k).withColumn(
        "is_filled", F.lit(True)
    )
    filled_locations_df = join_lookup(
        location_cells_df, filled_cells_df, _CELL_KEY, "inner"
    )
    searches_df = (
        filled_locations_df.unionByName(
            location_cells_df.where("level = 0"), allowMissingColumns=True
        )
        .groupBy(*_LOCATION_KEY)
        .agg(F.max("level").alias("level"), F.max("is_filled").alias("is_filled"))
        .repartition(get_task_count(points_df.sparkSession))
    )
    neighbours_df = grid_index_df.selectExpr(
        *_CELL_KEY,
        "explode(if(level = depth, array(false, true), array(false))) as is_last",
        "id as neighbour",
        "value as neighbour_value",
        "x as other_x",
        "y as other_y",
    )
    dx = F.col("x") - F.col("other_x")
    dy = F.col("y") - F.col("other_y")
    in_range_df = (
        join_lookup(
            _cells_to_search(searches_df, max_distance),
            neighbours_df,
            [*_CELL_KEY, "is_last"],
            "inner",
        )
        .select(
            *_LOCATION_KEY,
            "neighbour",
            "neighbour_value",
            F.sqrt(dx * dx + dy * dy).alias("distance"),
        )
        .where(F.col("distance") <= max_distance)
    )
    order_by = ["distance", "neighbour"]
    nearest_df = top_n_per_key(
        in_range_df, _LOCATION_KEY, order_by, candidate_count
    ).drop("rank_no")
    pairs_df = join_lookup(points_df, nearest_df, _LOCATION_KEY, "inner").where(
        "id != neighbour"
    )
    return top_n_per_key(
        pairs_df.select("id", "neighbour", "neighbour_value", "distance"),
        ["id"],
        order_by,
        k,
    )


def _cell_size(max_distance: float) -> Column:
    return F.lit(max_distance) / F.pow(F.lit(2), "level")


def _cell_index(coordinate: Column, max_distance: float) -> Column:
    scaled_coordinate = coordinate / _cell_size(max_distance)
    return F.floor(
        F.greatest(
            F.lit(-_MAX_CELL_INDEX), F.least(F.lit(_MAX_CELL_INDEX), scaled_coordinate)
        )
    )


def _assign_cells(
    points_df: DataFrame, level: Column, max_distance: float
) -> DataFrame:
    cell_columns = {
        f"cell_{axis}": _cell_index(F.col(axis), max_distance) for axis in "xy"
    }
    return points_df.withColumn("level", level).withColumns(cell_columns)


def build_grid_index(
    points_df: DataFrame, max_distance: float, limit: int
) -> DataFrame:
    """Assign each point a cell at every `level` down to its `depth`, where the cell holds at most `limit` points.

    The cell width halves at each level.
    """
    leaf_dfs = []
    for depth in _GRID_DEPTHS:
        cells_df = _assign_cells(points_df, F.lit(depth), max_distance)
        dense_cells_df = find_skewed_keys(cells_df, _CELL_KEY, limit).withColumn(
            "goes_on", F.lit(depth < _GRID_DEPTHS[-1])
        )
        flagged_df = materialise(
            join_lookup(cells_df, dense_cells_df, _CELL_KEY).select(
                *points_df.columns, "goes_on"
            )
        )
        leaf_dfs.append(
            flagged_df.where("goes_on is not true").select(
                *points_df.columns, F.lit(depth).alias("depth")
            )
        )
        points_df = flagged_df.where("goes_on").drop("goes_on")
        if points_df.isEmpty():
            break
    return _assign_cells(
        reduce(DataFrame.union, leaf_dfs),
        F.explode(F.sequence(F.lit(0), "depth")),
        max_distance,
    )


def _cells_to_search(searches_df: DataFrame, max_distance: float) -> DataFrame:
    """Return the cells (at most 4x4) in each location's search radius, at its own level and each coarser depth."""
    cell_size = _cell_size(max_distance)
    far_edge_distances = [
        F.greatest(
            F.pmod(F.col(axis), cell_size), cell_size - F.pmod(F.col(axis), cell_size)
        )
        for axis in "xy"
    ]
    radius = F.least(
        F.lit(max_distance), F.when(F.col("is_filled"), F.hypot(*far_edge_distances))
    )
    # Pad the radius to allow for floating-point error at cell boundaries.
    cells_df = searches_df.withColumn("radius", radius * (1 + math.ldexp(1, -20)))
    search_level = F.col("level")
    coarser_depths = F.filter(
        F.lit(list(_GRID_DEPTHS)), lambda depth: depth < search_level
    )
    cells_df = cells_df.withColumn(
        "depth", F.explode(F.array_append(coarser_depths, search_level))
    )
    cells_df = cells_df.withColumns(
        {"is_last": F.col("depth") < search_level, "level": F.col("depth")}
    )
    for axis in "xy":
        min_index, max_index = (
            _cell_index(F.col(axis) + sign * F.col("radius"), max_distance)
            for sign in (-1, 1)
        )
        cells_df = cells_df.withColumn(
            f"cell_{axis}", F.explode(F.sequence(min_index, max_index))
        )
    return cells_df.drop("radius", "is_filled", "depth")
