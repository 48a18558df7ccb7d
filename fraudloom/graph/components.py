"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, xxhash64

from fraudloom.graph.edges import symmetrize_edges, relabel_nodes
from fraudloom.storage.scratch import Scratch, pin


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of an undirected graph with its `component`, identified by an arbitrary member node.

    Each iteration contracts a node into the lowest-ranked of itself and its neighbours. Ranks are re-randomised each
    time, so the graph shrinks by a constant factor in expectation and even a long chain takes O(log n) iterations.
    """
    with Scratch(edges.sparkSession) as scratch:
        remaining_edges, mappings = scratch.pin(symmetrize_edges(edges)), []
        while not mappings or not remaining_edges.isEmpty():
            min_key = least(
                F.min(_node_sort_key("neighbour", len(mappings))),
                _node_sort_key("node", len(mappings)),
            )
            representatives = scratch.pin(
                remaining_edges.groupBy("node").agg(min_key["name"].alias("component"))
            )
            contracted_edges = relabel_nodes(
                remaining_edges, representatives, "node", "neighbour"
            )
            remaining_edges = scratch.pin(
                contracted_edges.filter(col("node") != col("neighbour")).distinct()
            )
            mappings.append(representatives)
        components = mappings.pop()
        while mappings:
            components = relabel_nodes(mappings.pop(), components, "component")
        return pin(components)


def _node_sort_key(node_column: str, iteration: int) -> Column:
    """Build a hash-based sort key. Iteration 0 sorts by name, contracting a star around its smallest node at once."""
    rank = xxhash64(node_column, lit(iteration)) if iteration else lit(0)
    return struct(rank.alias("rank"), col(node_column).alias("name"))
