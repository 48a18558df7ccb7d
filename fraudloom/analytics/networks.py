"""Fraud analytics on the bipartite graph of cards and the terminals at which they were used."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, length, when

from fraudloom.fraud.sequences import timed
from fraudloom.functions.times import elapsed_within
from fraudloom.graph.communities import detect_communities
from fraudloom.graph.components import connected_components
from fraudloom.graph.cores import k_core
from fraudloom.graph.edges import (
    HASH_JOIN_CONF,
    join_node_attributes,
    symmetrize_edges,
    restore_node_names,
    index_nodes,
)
from fraudloom.graph.nodes import node, node_id, node_type
from fraudloom.graph.ranking import personalised_pagerank
from fraudloom.operators.similarity import find_similar_sets
from fraudloom.operators.skew import join_dimension
from fraudloom.session import overridden
from fraudloom.storage.scratch import Scratch, pin

CARD = "card"
TERMINAL = "terminal"


def get_confirmed_fraud(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the transactions that an analyst confirmed as fraud."""
    return transactions.join(verdicts.filter("is_fraud"), "trans_id", "left_semi")


def visits(transactions: DataFrame) -> DataFrame:
    """Return an edge from card to terminal for each transaction that has both."""
    valid_transactions = transactions.dropna(subset=["card_num", "terminal"])
    return valid_transactions.select(
        node(CARD, "card_num").alias("node"),
        node(TERMINAL, "terminal").alias("neighbour"),
    )


def find_compromise_points(
    transactions: DataFrame,
    verdicts: DataFrame,
    lookback: timedelta = timedelta(days=14),
    min_victims: int = 3,
) -> DataFrame:
    """Find terminals that at least `min_victims` cards used in the `lookback` before their first confirmed fraud."""
    timestamped = timed(transactions)
    victims = (
        get_confirmed_fraud(timestamped, verdicts)
        .groupBy("card_num")
        .agg(F.min("trans_date").alias("defrauded_at"))
    )
    is_exposed = (col("trans_date") < col("defrauded_at")) & elapsed_within(
        "trans_date", "defrauded_at", lookback
    )
    return (
        join_dimension(
            timestamped.filter(col("terminal").isNotNull()),
            victims,
            "card_num",
            drawn_from=transactions,
        )
        .groupBy("terminal", "card_num")
        .agg(bool_or(is_exposed).alias("exposed"))
        .groupBy("terminal")
        .agg(count_if("exposed").alias("victim_count"), count("*").alias("card_count"))
        .filter(col("victim_count") >= min_victims)
        .withColumn("victim_share", col("victim_count") / col("card_count"))
    )


def propagate_risk(
    transactions: DataFrame,
    verdicts: DataFrame,
    iterations: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Score card and terminal risk with personalised PageRank, seeded from the cards with confirmed fraud."""
    sources = get_confirmed_fraud(transactions, verdicts).select(
        node(CARD, "card_num").alias("node")
    )
    scores = personalised_pagerank(
        visits(transactions).distinct(), sources, iterations, restart_prob
    )
    return scores.select(
        node_type().alias("node_type"),
        node_id().alias("node_id"),
        col("score").alias("risk_score"),
    )


def find_fraud_rings(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Find the connected components in the 2-core of the card-terminal graph of confirmed fraud."""
    core = k_core(visits(get_confirmed_fraud(transactions, verdicts)).distinct(), 2)
    degrees = symmetrize_edges(core).groupBy("node").agg(count("*").alias("edge_count"))
    return _add_group_stats(
        connected_components(core).join(degrees, "node"),
        "component",
        "ring",
        "edge_count",
    )


def detect_card_communities(transactions: DataFrame) -> DataFrame:
    """Return each card and terminal with its community and the share of its transactions within that community.

    Edges are weighted by log visit count, so repeat visits count for more but a pooled card doesn't dominate.
    """
    spark = transactions.sparkSession
    with Scratch(spark) as scratch, overridden(spark, HASH_JOIN_CONF):
        edges, nodes = index_nodes(
            scratch.pin(visits(transactions).groupBy("node", "neighbour").count()),
            scratch,
        )
        members = detect_communities(edges.withColumn("weight", length(F.bin("count"))))
        labelled_edges = join_node_attributes(
            join_node_attributes(edges, members, "node"),
            members.toDF("neighbour", "other"),
            "neighbour",
            like=edges,
        )
        internal_count = when(col("community") == col("other"), col("count")).otherwise(
            0
        )
        symmetric_edges = symmetrize_edges(
            labelled_edges.select(
                "node", "neighbour", "count", internal_count.alias("inside")
            )
        )
        internal_shares = symmetric_edges.groupBy("node").agg(
            (F.sum("inside") / F.sum("count")).alias("inside_share")
        )
        return _add_group_stats(
            restore_node_names(internal_shares.join(members, "node"), nodes),
            "community",
            "community",
            "inside_share",
        )


def find_similar_cards(
    transactions: DataFrame,
    threshold: Fraction = Fraction(3, 5),
    min_terminals: int = 5,
) -> DataFrame:
    """Find all pairs of cards whose terminal sets have a Jaccard similarity of at least `threshold`."""
    card_terminals = (
        transactions.select("card_num", "terminal").dropna().toDF("set_id", "member")
    )
    return find_similar_sets(card_terminals, threshold, min_terminals).toDF(
        "card_a", "card_b", "shared_terminals", "similarity"
    )


def _add_group_stats(
    members: DataFrame, group_key: str, prefix: str, measure: str
) -> DataFrame:
    """Add the group's id (its smallest card number) and its card and terminal counts to each member."""
    members = pin(members)
    is_card = node_type() == CARD
    group_stats = members.groupBy(group_key).agg(
        coalesce(F.min(when(is_card, node_id())), F.min("node")).alias(f"{prefix}_id"),
        count_if(is_card).alias(f"{prefix}_cards"),
        count_if(~is_card).alias(f"{prefix}_terminals"),
    )
    node_columns = node_type().alias("node_type"), node_id().alias("node_id")
    return join_dimension(members, group_stats, group_key, spread_by="node").select(
        *node_columns, *group_stats.columns[1:], measure
    )
