"""Community detection in bipartite graphs by greedy modularity optimisation (Barber, Phys. Rev. E 2007).

Modularity is the fraction of edge weight within communities minus the fraction expected under a random null model.
The second term prevents a highly connected hub from merging the whole graph into one community.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, struct, when

from fraudloom.graph.edges import join_node_attributes, symmetrize_edges, relabel_nodes
from fraudloom.storage.scratch import Scratch, pin


def detect_communities(
    edges: DataFrame, min_gain: float = 0.002, refinement_rounds: int = 2
) -> DataFrame:
    """Assign each `node` a `community`. `edges` must be materialised, point left to right and have an integer `weight`.

    Each right node seeds a community, and each left node joins one. Communities are then merged on successively
    coarser graphs while the modularity gain exceeds `min_gain`. Finally, nodes are reassigned on alternating sides.
    """
    edges = edges.select("node", "neighbour", "weight")
    reverse = edges.select("neighbour", "node", "weight").toDF(*edges.columns)
    total_weight = float(edges.agg(F.sum("weight")).first()[0] or 1)
    with Scratch(edges.sparkSession) as scratch:

        def reassign_nodes(side_edges: DataFrame, fixed_labels: DataFrame) -> DataFrame:
            weights = scratch.pin(
                _sum_edge_weights(
                    relabel_nodes(side_edges, fixed_labels, "neighbour"), "strength"
                )
            )
            return _select_best_communities(weights, total_weight, scratch)

        forward, reverse = (
            scratch.pin(_with_strength(side)) for side in (edges, reverse)
        )
        left_labels = _select_best_communities(forward, total_weight, scratch)
        for merges in _merge_levels(
            _sum_edge_weights(relabel_nodes(edges, left_labels, "node")),
            total_weight,
            min_gain,
            scratch,
        ):
            left_labels = scratch.pin(relabel_nodes(left_labels, merges, "community"))
        for _ in range(max(refinement_rounds, 1)):
            right_labels = reassign_nodes(reverse, left_labels)
            left_labels = reassign_nodes(forward, right_labels)
        return pin(left_labels.union(right_labels))


def _sum_edge_weights(edges: DataFrame, *extra_keys: str) -> DataFrame:
    return edges.groupBy("node", "neighbour", *extra_keys).agg(
        F.sum("weight").alias("weight")
    )


def _with_strength(edges: DataFrame) -> DataFrame:
    """Add the `strength` (weighted degree) of each `node`, which is independent of community assignments."""
    return join_node_attributes(
        edges, edges.groupBy("node").agg(F.sum("weight").alias("strength")), "node"
    )


def _select_best_communities(
    edges: DataFrame, total_weight: float, scratch: Scratch
) -> DataFrame:
    """Select each node's highest-gain community from node-to-community `edges`, holding the opposite side fixed."""
    shares = scratch.pin(
        edges.groupBy("neighbour").agg((F.sum("weight") / total_weight).alias("share"))
    )
    gain = col("weight") - col("strength") * col("share")
    best = F.max(struct(gain, "neighbour"))["neighbour"]
    return scratch.pin(
        join_node_attributes(edges, shares, "neighbour")
        .groupBy("node")
        .agg(best.alias("community"))
    )


def _merge_levels(
    edges: DataFrame, total_weight: float, min_gain: float, scratch: Scratch
) -> Iterator[DataFrame]:
    """Coarsen the community graph `edges`, yielding an old-to-new label mapping per level that improves modularity."""
    modularity, merges = -math.inf, None
    while True:
        edges = scratch.pin(edges)
        volumes = scratch.pin(_compute_volumes(edges))
        prev_modularity = modularity
        modularity = _compute_modularity(volumes, total_weight)
        if merges is not None and modularity > prev_modularity:
            yield merges
        if modularity - prev_modularity <= min_gain:
            return
        merges = scratch.pin(_select_merges(edges, volumes, total_weight))
        edges = _sum_edge_weights(relabel_nodes(edges, merges, "node", "neighbour"))


def _compute_volumes(edges: DataFrame) -> DataFrame:
    """Compute each community's left (`first`) and right (`second`) volumes and internal edge weight (`inside`)."""
    inside = when(col("node") == col("neighbour"), col("weight")).otherwise(0)
    stacked = stack(
        lit(2),
        "node",
        "weight",
        lit(None),
        inside,
        "neighbour",
        lit(None),
        "weight",
        lit(None),
    )
    volume_cols = ["first", "second", "inside"]
    sums = (F.sum(name).cast("double").alias(name) for name in volume_cols)
    return (
        edges.select(stacked.alias("node", *volume_cols))
        .groupBy("node")
        .agg(*sums)
        .fillna(0, volume_cols)
    )


def _compute_modularity(volumes: DataFrame, total_weight: float) -> float:
    excess_weight = col("inside") - col("first") * col("second") / total_weight
    return (volumes.agg(F.sum(excess_weight)).first()[0] or 0) / total_weight


def _select_merges(
    edges: DataFrame, volumes: DataFrame, total_weight: float
) -> DataFrame:
    """Map each community to its best neighbour if the gain is positive and the neighbour is larger and not remapped."""
    volumes = volumes.select("node", struct("first", "second").alias("own"))
    expected = (
        col("own.first") * col("other.second") + col("own.second") * col("other.first")
    ) / total_weight
    own_volume, other_volume = (
        col(f"{side}.first") + col(f"{side}.second") for side in ("own", "other")
    )
    is_larger = (other_volume > own_volume) | (
        (other_volume == own_volume) & (col("neighbour") < col("node"))
    )
    best = F.max(
        struct(
            (col("weight") - expected).alias("gain"),
            "neighbour",
            is_larger.alias("is_larger"),
        )
    )
    cut_edges = symmetrize_edges(edges.filter(col("node") != col("neighbour")))
    candidates = join_node_attributes(
        _sum_edge_weights(cut_edges),
        volumes.toDF("neighbour", "other"),
        "neighbour",
        like=cut_edges,
    )
    merges = (
        join_node_attributes(candidates, volumes, "node", like=cut_edges)
        .groupBy("node")
        .agg(best.alias("best"))
        .filter((col("best.gain") > 0) & col("best.is_larger"))
        .select("node", "best.neighbour")
    )
    return merges.join(
        merges.select("node").toDF("neighbour"), "neighbour", "left_anti"
    ).select("node", "neighbour")
