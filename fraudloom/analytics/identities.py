"""Record linkage for clients that share a passport or phone number.

Clients sharing an identifier are linked through one hub node rather than pairwise, so the edge count stays linear
even if a third of all clients have the same placeholder phone number.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from fraudloom.graph.components import connected_components
from fraudloom.graph.nodes import node, node_id, node_type
from fraudloom.graph.paths import find_nearest_sources
from fraudloom.operators.skew import join_dimension


def cluster_clients(clients: DataFrame) -> DataFrame:
    """Return each client with the id (smallest `client_id`) and size of its connected component."""
    star_edges = _find_shared_identifiers(clients).filter(
        col("client_id") != col("first_holder")
    )
    members = connected_components(
        star_edges.select("client_id", "first_holder").toDF("node", "neighbour")
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    assignments = join_dimension(members, clusters, "component", spread_by="node")
    return clients.join(assignments, col("client_id") == col("node"), "left").select(
        "client_id",
        coalesce("cluster_id", "client_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def compute_blacklist_distance(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """For each client connected to a blacklisted client, return the nearest one and the distance in links."""
    client_node = node("client", "client_id").alias("node")
    edges = _find_shared_identifiers(clients).select(
        client_node, col("value").alias("neighbour")
    )
    blacklisted = join_dimension(
        clients,
        blacklist.select("passport_num"),
        "passport_num",
        "left_semi",
        spread_by="client_id",
    )
    distances = find_nearest_sources(edges, blacklisted.select(client_node))
    return distances.filter(node_type() == "client").select(
        node_id().alias("client_id"),
        (col("distance") / 2).cast("int").alias("link_count"),
        node_id("source").alias("source_client_id"),
    )


def _find_shared_identifiers(clients: DataFrame) -> DataFrame:
    """Return `client_id`, `value` and `first_holder` for passports and phone numbers shared by multiple clients."""
    identifier_nodes = (
        when(col(name) != "", node(name, name)) for name in ("passport_num", "phone")
    )
    identifiers = clients.select(
        "client_id", explode(array(*identifier_nodes)).alias("value")
    ).dropna()
    holder_stats = identifiers.groupBy("value").agg(
        F.min("client_id").alias("first_holder"), count("*").alias("holders")
    )
    return join_dimension(
        identifiers,
        holder_stats.filter(col("holders") > 1),
        "value",
        "inner",
        spread_by="client_id",
    )
