"""Join-based algorithms on undirected graphs.

`nodes` has the bigint column `node`; `edges` has `node` and `neighbour`. Iterative algorithms write each
intermediate result to the shared directory, which truncates lineage and limits recomputation after an
executor failure to one step. Intermediate results are deleted once the final result is checkpointed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.operators.joins import join_lookup
from rooftree.operators.ordered import find_skewed_keys
from rooftree.runtime import materialise, scratch_space, written

STEPS_PER_CONTRACTION = 3
STEPS_PER_WAVE = 8
MAX_PLAIN_DEGREE = 32


def _with_checkpoint_cleanup[**P](
    search: Callable[P, DataFrame],
) -> Callable[P, DataFrame]:
    @wraps(search)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        first_df = next(iter([*args, *kwargs.values()]))
        with scratch_space(first_df.sparkSession):
            return materialise(search(*args, **kwargs))

    return wrapper


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Convert two columns of node ids to distinct edges in both directions, dropping self-loops."""
    pairs = edges.toDF("a", "b").where("a != b")
    return pairs.selectExpr("stack(2, a, b, b, a) as (node, neighbour)").distinct()


def _add_self_loops(edges: DataFrame) -> DataFrame:
    """Give every edge a `length` of 1 and add a self-loop of length 0 to each node that has an edge.

    Each iteration can then reference the previous state once; referencing it twice would double the plan every time.
    """
    self_loops = edges.selectExpr("node", "node as neighbour", "0 as length").distinct()
    return edges.withColumn("length", F.lit(1)).unionByName(self_loops)


@_with_checkpoint_cleanup
def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its `component` (the smallest reachable node id) and `component_size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nearby nodes merge into the one with
    the smallest hash, and the remaining graph is contracted again. The graph shrinks by a constant
    factor each round, so the number of rounds is logarithmic regardless of its diameter.
    """
    leader_mappings = []
    edges = written(edges)
    while not edges.isEmpty():
        leader_mappings.append(
            written(_find_local_leaders(edges, seed=len(leader_mappings)))
        )
        edges = written(_contract_edges(edges, leader_mappings[-1]))

    leaders = reduce(
        _compose_leader_mappings,
        reversed([nodes.withColumn("leader", F.col("node")), *leader_mappings]),
    )
    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return join_lookup(leaders, components, ["leader"]).drop("leader")


def _find_local_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each non-isolated node to its `leader`, the node with the smallest hash within `STEPS_PER_CONTRACTION` hops."""

    def select_min_hash_leader(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("node").agg(
            F.min_by("leader", F.xxhash64("leader", F.lit(seed))).alias("leader")
        )

    leaders = select_min_hash_leader(
        edges.select("node", F.explode(F.array("node", "neighbour")).alias("leader"))
    )
    for _ in range(STEPS_PER_CONTRACTION - 1):
        labelled_edges = join_lookup(edges, leaders, ["node"], "inner")
        leaders = select_min_hash_leader(
            labelled_edges.select(
                F.explode(F.array("node", "neighbour")).alias("node"), "leader"
            )
        )
    return leaders


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    partially_contracted = edges.join(leaders, "node").selectExpr(
        "neighbour as node", "leader as neighbour"
    )
    return (
        partially_contracted.join(leaders, "node")
        .selectExpr("leader as node", "neighbour")
        .where("node != neighbour")
        .distinct()
    )


def _compose_leader_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map each node in `earlier` to the node its leader was merged into in `later`, if any."""
    final_leaders = later.selectExpr("node as leader", "leader as last_leader")
    return join_lookup(earlier, final_leaders, ["leader"]).select(
        "node", F.coalesce("last_leader", "leader").alias("leader")
    )


@_with_checkpoint_cleanup
def nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node that can reach a source, with its `nearest` source and the `hops` to it.

    Ties go to the smallest source id. Runs a multi-source breadth-first search that expands only the
    frontier, in waves of `STEPS_PER_WAVE` hops, until no new nodes are reached.
    """
    weighted_edges = written(_add_self_loops(edges))
    waves = [
        written(sources.selectExpr("node", "0 as hops", "node as nearest").distinct())
    ]
    frontier = waves[0]
    while not frontier.isEmpty():
        for _ in range(STEPS_PER_WAVE):
            route = F.struct((F.col("hops") + F.col("length")).alias("hops"), "nearest")
            routes_by_node = join_lookup(
                weighted_edges, frontier, ["node"], "inner"
            ).groupBy(F.col("neighbour").alias("node"))
            frontier = routes_by_node.agg(F.min(route).alias("route")).select(
                "node", "route.*"
            )
        # A wave also expands backwards, but can only revisit nodes from the previous two waves.
        visited = reduce(DataFrame.unionByName, waves[-2:])
        waves.append(written(frontier.join(visited, "node", "left_anti")))
        frontier = waves[-1].where(F.col("hops") == STEPS_PER_WAVE * (len(waves) - 1))
    return reduce(DataFrame.unionByName, waves)


@_with_checkpoint_cleanup
def neighbourhood_totals(
    nodes: DataFrame,
    edges: DataFrame,
    max_hops: int,
    aggregations: Mapping[str, Callable[[str], Column]],
    max_degree: int = MAX_PLAIN_DEGREE,
) -> DataFrame:
    """Aggregate columns of `nodes` over the neighbourhood of each `origin`, for each `radius` from 0 to `max_hops`.

    `aggregations` maps each column to `F.sum`, `F.min` or `F.max`. Every node counts once per origin
    and radius, regardless of how many paths lead to it.

    Traversing a hub (a node with more than `max_degree` edges) would produce every pair of its neighbours,
    so traversal stops at hubs. Origins that reach the same hubs with the same remaining hops form an
    equivalence class, as do nodes at the same distances from the same hubs; only these classes are joined.
    """
    edges = written(edges)
    hubs = find_skewed_keys(edges, ["node"], max_degree)
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    group_keys = ["origin", "radius"]

    def find_reachable_by_radius(traversable_edges: DataFrame) -> DataFrame:
        reached = _breadth_first_search(nodes, traversable_edges, max_hops)
        return reached.withColumn(
            "radius", F.explode(F.sequence("hops", F.lit(max_hops)))
        )

    if hubs.isEmpty():
        return (
            join_lookup(find_reachable_by_radius(edges), nodes, ["node"])
            .groupBy(*group_keys)
            .agg(*agg_exprs)
        )

    local_paths = written(
        find_reachable_by_radius(join_lookup(edges, hubs, ["node"], "left_anti"))
    )
    paths_to_hubs = join_lookup(local_paths, hubs, ["node"], "left_semi")
    reached_hubs = paths_to_hubs.selectExpr(
        *group_keys, "node as hub", "radius - hops as spare"
    )
    origin_classes, origin_class_hubs = _equivalence_classes(
        reached_hubs, group_keys, "entrance"
    )
    node_classes, node_class_hubs = _equivalence_classes(
        _breadth_first_search(hubs, edges, max_hops).withColumnRenamed("origin", "hub"),
        ["node"],
        "exit",
    )
    paths_via_hubs = join_lookup(
        origin_class_hubs, node_class_hubs, ["hub"], "inner"
    ).where("hops <= spare")
    class_pairs = written(paths_via_hubs.select("entrance", "exit").distinct())
    class_totals = (
        join_lookup(node_classes, nodes, ["node"]).groupBy("exit").agg(*agg_exprs)
    )
    totals_via_hubs = (
        join_lookup(class_pairs, class_totals, ["exit"])
        .groupBy("entrance")
        .agg(*agg_exprs)
    )
    classified_paths = join_lookup(
        join_lookup(local_paths, origin_classes, group_keys), node_classes, ["node"]
    )
    partial_totals = join_lookup(
        join_lookup(classified_paths, class_pairs, ["entrance", "exit"], "left_anti"),
        nodes,
        ["node"],
    ).unionByName(
        join_lookup(origin_classes, totals_via_hubs, ["entrance"]),
        allowMissingColumns=True,
    )
    return partial_totals.groupBy(*group_keys).agg(*agg_exprs)


def _equivalence_classes(
    df: DataFrame, keys: list[str], class_column: str
) -> tuple[DataFrame, DataFrame]:
    """Group keys that have the same set of rows into classes. Return the class of each key and the rows of each class.

    The class id is a 128-bit XOR of row hashes, so the sets never need to be collected.
    """
    df = written(df)
    value_columns = df.drop(*keys).columns
    hash_halves = (
        F.bit_xor(F.xxhash64(F.lit(half), *value_columns)).alias(half)
        for half in ("high", "low")
    )
    classes = written(df.groupBy(*keys).agg(F.struct(*hash_halves).alias(class_column)))
    return (
        classes,
        join_lookup(df, classes, keys, "inner")
        .select(class_column, *value_columns)
        .distinct(),
    )


def _breadth_first_search(
    origins: DataFrame, edges: DataFrame, max_hops: int
) -> DataFrame:
    """Return every node within `max_hops` of each `origin`, with the shortest distance in `hops`."""
    reached = origins.selectExpr("node as origin", "node", "0 as hops")
    for hops in range(1, max_hops + 1):
        frontier_edges = join_lookup(
            reached.where(F.col("hops") == hops - 1), edges, ["node"], "inner"
        )
        neighbours = frontier_edges.select(
            "origin", F.col("neighbour").alias("node"), F.lit(hops).alias("hops")
        )
        reached = (
            reached.unionByName(neighbours)
            .groupBy("origin", "node")
            .agg(F.min("hops").alias("hops"))
        )
    return reached
