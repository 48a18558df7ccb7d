"""Personalised PageRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fraudloom.graph.edges import (
    join_node_attributes,
    symmetrize_edges,
    restore_node_names,
    index_nodes,
)
from fraudloom.storage.scratch import Scratch

_PASSES_PER_PIN = 5
# A hub's adjacency list is split into chunks of about this size to spread it across tasks.
_LIST_LENGTH = 4096


def personalised_pagerank(
    edges: DataFrame, sources: DataFrame, iterations: int, restart_prob: float
) -> DataFrame:
    """Return each `node` of an undirected graph with its PageRank `score` after a fixed number of iterations.

    Sources present in the graph split a base score of 1 equally. In each iteration a node gets `restart_prob` times
    its base score plus `1 - restart_prob` times its neighbours' scores, each divided by that neighbour's degree.
    """
    scratch = Scratch(edges.sparkSession)
    edges, node_index = index_nodes(scratch.pin(edges), scratch)
    adjacency = _build_adjacency_lists(edges, node_index, scratch)
    source_flags = (
        sources.select(col("node").alias("name"))
        .distinct()
        .withColumn("is_source", lit(True))
    )
    nodes = scratch.pin(node_index.join(source_flags, "name", "left").drop("name"))
    source_score = 1 / max(nodes.filter("is_source").count(), 1)
    base_scores = nodes.select(
        "node",
        when(col("is_source"), source_score).otherwise(0.0).alias("score"),
        "degree",
    )

    # Storing degree with score leaves one join per iteration. Iterations between pins reuse the adjacency shuffle.
    restart_scores = base_scores.withColumn("score", restart_prob * col("score"))
    scores = base_scores
    for iteration in range(iterations):
        if iteration and iteration % _PASSES_PER_PIN == 0:
            scores = scratch.pin(scores)
        contribution = (1 - restart_prob) * col("score") / col("degree")
        senders = scores.filter(col("score") != 0).select(
            "node",
            contribution.alias("passed_on"),
            explode(sequence(lit(0), _list_count() - 1)).alias("part"),
        )
        messages = adjacency.join(senders, ["node", "part"]).select(
            explode("neighbours"), "passed_on", lit(0)
        )
        aggregations = F.sum("score").alias("score"), F.max("degree").alias("degree")
        scores = restart_scores.union(messages).groupBy("node").agg(*aggregations)
    return restore_node_names(scores.drop("degree"), node_index)


def _list_count() -> Column:
    return ceil(col("degree") / _LIST_LENGTH)


def _build_adjacency_lists(
    edges: DataFrame, nodes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Collect `neighbours` by `node` and `part`, so that each iteration joins a row per list rather than per edge."""
    hubs = scratch.pin(
        nodes.select("node", _list_count().alias("parts")).filter(col("parts") > 1)
    )
    part = pmod(xxhash64("neighbour"), coalesce("parts", lit(1))).alias("part")
    directed_edges = join_node_attributes(symmetrize_edges(edges), hubs, "node", "left")
    return scratch.pin(
        directed_edges.groupBy("node", part).agg(
            collect_list("neighbour").alias("neighbours")
        )
    )
