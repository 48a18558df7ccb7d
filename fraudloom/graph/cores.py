"""K-core extraction by iterative peeling."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fraudloom.graph.components import connected_components
from fraudloom.graph.edges import join_node_attributes, symmetrize_edges
from fraudloom.storage.scratch import Scratch, pin

# Plain peeling is cheap and usually enough. Slow convergence indicates long chains, so cascade removals periodically.
_PASSES_PER_CASCADE = 8


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return the k-core of distinct undirected `edges` by repeatedly removing nodes with degree below `k`."""
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.pin(edges)
        edge_count = edges.count()
        for iteration in count(1):
            degrees = (
                symmetrize_edges(edges)
                .groupBy("node")
                .agg(F.count("*").alias("degree"))
            )
            below_k = degrees.filter(col("degree") < k).select("node")
            if iteration % _PASSES_PER_CASCADE == 0:
                below_k = scratch.pin(
                    below_k.union(
                        _cascade_removals(
                            edges, below_k, degrees.filter(col("degree") <= k)
                        )
                    )
                )
            edges = scratch.pin(_join_on_both_endpoints(edges, below_k, "left_anti"))
            prev_edge_count, edge_count = edge_count, edges.count()
            if edge_count == prev_edge_count:
                return pin(edges)


def _cascade_removals(
    edges: DataFrame, below_k: DataFrame, at_most_k: DataFrame
) -> DataFrame:
    """Return the nodes in components of the `at_most_k` subgraph that contain a `below_k` node.

    A node of degree k or less cannot lose an edge and stay in the core, so one removal cascades through its component.
    """
    components = connected_components(
        _join_on_both_endpoints(edges, at_most_k.select("node"), "left_semi")
    )
    return join_node_attributes(
        components,
        components.join(below_k, "node").select("component").distinct(),
        "component",
    ).select("node")


def _join_on_both_endpoints(edges: DataFrame, nodes: DataFrame, how: str) -> DataFrame:
    joined = join_node_attributes(
        join_node_attributes(edges, nodes, "node", how),
        nodes.toDF("neighbour"),
        "neighbour",
        how,
        like=edges,
    )
    return joined.select("node", "neighbour")
