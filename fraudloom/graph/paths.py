"""Multi-source shortest paths."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from fraudloom.graph.edges import symmetrize_edges
from fraudloom.operators.skew import Salting
from fraudloom.session import run_concurrently
from fraudloom.storage.scratch import Scratch, pin

# Stops shortcut lengths from doubling indefinitely on cycles. Exceeds any real path length but is far from overflow.
_MAX_SHORTCUT_LENGTH = 2**40


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node` with its nearest `source` and `distance` in hops. Ties go to the smallest source.

    Edges from updated nodes are relaxed until convergence. That alone takes one iteration per hop of the longest
    path, so each iteration also adds a shortcut edge across every degree-2 node. Shortcuts double in length each
    iteration and never outnumber the edges, so a chain is traversed in O(log n) iterations.
    """
    spark = edges.sparkSession
    with Scratch(spark) as scratch:
        shortcuts, length = scratch.pin(symmetrize_edges(edges)), 1
        weighted_edges = shortcuts.withColumn("length", lit(length))
        salting = Salting.fit(weighted_edges, "node", spread_by="neighbour")
        initial_state = {
            "distance": lit(0).cast("long"),
            "source": col("node"),
            "improved": lit(True),
        }
        distances = scratch.pin(sources.select("node").withColumns(initial_state))
        while not distances.filter("improved").isEmpty():
            updates = [_relax_edges(distances, weighted_edges, salting)] + (
                [_build_shortcut_edges(shortcuts)] if shortcuts else []
            )
            distances, *doubled = run_concurrently(
                spark, [partial(scratch.pin, df) for df in updates]
            )
            shortcuts = (
                doubled[0]
                if doubled
                and length < _MAX_SHORTCUT_LENGTH
                and not doubled[0].isEmpty()
                else None
            )
            if shortcuts:
                length *= 2
                weighted_edges = weighted_edges.union(
                    shortcuts.withColumn("length", lit(length))
                )
        return pin(distances.drop("improved"))


def _relax_edges(distances: DataFrame, edges: DataFrame, salting: Salting) -> DataFrame:
    """Keep each node's smallest current or candidate (distance, source). An equal candidate does not set `improved`."""
    candidates = salting.join(edges, distances.filter("improved"), "inner")
    candidates = candidates.select(
        "neighbour", col("distance") + col("length"), "source", "improved"
    )
    best = F.min(struct("distance", "source", "improved")).alias("best")
    return (
        distances.withColumn("improved", lit(False))
        .union(candidates)
        .groupBy("node")
        .agg(best)
        .select("node", "best.*")
    )


def _build_shortcut_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.groupBy(col("node").alias("middle")).agg(
        count("*").alias("degree"),
        F.min("neighbour").alias("node"),
        F.max("neighbour").alias("neighbour"),
    )
    shortcuts = endpoints.filter(
        (col("degree") == 2) & (col("node") != col("neighbour"))
    )
    return symmetrize_edges(shortcuts.select("node", "neighbour"))
