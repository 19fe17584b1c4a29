"""The suburb adjacency graph."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.operators.graph import symmetrize_edges, connected_components
from rooftree.operators.joins import join_lookup
from rooftree.plans.geography.places import newest_locations

_EDGE_COLUMNS = ["id_suburb", "id_suburb_adjacent"]


@dataclass(frozen=True)
class SuburbGraph:
    """Undirected graph of suburb `nodes`, with their `id_suburb_tm`, and the `links` between distinct suburbs."""

    nodes: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, geo_dim: DataFrame, edges: DataFrame) -> SuburbGraph:
        """Build the graph, treating edges as undirected and dropping duplicates, self-loops and dangling edges."""
        nodes = geo_dim.where("geo_level = 'suburb'").selectExpr(
            "id_place as node", "id_tm as id_suburb_tm"
        )
        for endpoint in _EDGE_COLUMNS:
            edges = edges.join(
                nodes.select(F.col("node").alias(endpoint)), endpoint, "left_semi"
            )
        return cls(nodes, symmetrize_edges(edges.select(*_EDGE_COLUMNS)))

    def components(self) -> DataFrame:
        """Return each suburb's connected component (e.g. an island), identified by its minimum suburb key."""
        components = connected_components(self.nodes.select("node"), self.links)
        return components.selectExpr(
            "node as id_suburb", "component as component_id", "component_size"
        )


def check_edge_quality(
    edges: DataFrame, geo_dim: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Return each distinct edge with its `copies` count and whether it has a reverse, is dangling or crosses regions."""
    edge_counts = edges.groupBy(*_EDGE_COLUMNS).agg(F.count("*").alias("copies"))
    enriched = join_lookup(
        edge_counts,
        edge_counts.toDF(*reversed(_EDGE_COLUMNS), "reverse_copies"),
        _EDGE_COLUMNS,
    )
    suburbs = geo_dim.where("geo_level = 'suburb'").select("id_place", "id_tm")
    regions = newest_locations(bridge).select("id_suburb", "id_region")
    for endpoint, prefix in zip(_EDGE_COLUMNS, ("own", "other")):
        enriched = join_lookup(
            enriched, suburbs.toDF(endpoint, f"{prefix}_id"), [endpoint]
        )
        enriched = join_lookup(
            enriched, regions.toDF(endpoint, f"{prefix}_region"), [endpoint]
        )
    return enriched.selectExpr(
        *_EDGE_COLUMNS,
        "copies",
        "reverse_copies is not null as has_reverse",
        "own_id is null or other_id is null as is_dangling",
        "own_region != other_region as crosses_region",
    )
