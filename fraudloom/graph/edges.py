"""Edge list helpers shared by the graph algorithms."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    monotonically_increasing_id,
    struct,
)

from fraudloom.operators.skew import join_dimension
from fraudloom.session import overridden
from fraudloom.storage.scratch import Scratch

# When every node partition is below this size, AQE uses a shuffled hash join and avoids sorting the edges.
HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each undirected edge in both directions, preserving its other columns."""
    reverse = struct(col("neighbour").alias("node"), col("node").alias("neighbour"))
    other_columns = [
        name for name in edges.columns if name not in ("node", "neighbour")
    ]
    return edges.select(
        inline(array(struct("node", "neighbour"), reverse)), *other_columns
    )


def join_node_attributes(
    edges: DataFrame,
    attributes: DataFrame,
    endpoint: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join node attributes to one `endpoint` of the edges, spreading hub edges across tasks to reduce skew.

    If `edges` is expensive to compute, pass materialised edges as `like` to detect hubs from those instead.
    """
    other_endpoint = "neighbour" if endpoint == "node" else "node"
    return join_dimension(
        edges, attributes, endpoint, how, spread_by=other_endpoint, drawn_from=like
    )


def relabel_nodes(edges: DataFrame, mapping: DataFrame, *endpoints: str) -> DataFrame:
    """Relabel the `endpoints` columns using an old-to-new `mapping`. Unmapped nodes are left unchanged."""
    result = edges
    for endpoint in endpoints:
        joined = join_node_attributes(
            result, mapping.toDF(endpoint, "_new"), endpoint, "left", like=edges
        )
        result = joined.withColumn(endpoint, coalesce("_new", endpoint)).select(
            edges.columns
        )
    return result


def index_nodes(edges: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Return the materialised `edges` with integer node ids, and a lookup table of `node`, `name` and `degree`.

    Integers are much cheaper to shuffle and compare in each iteration. They preserve name order, and so tie-breaking.
    """
    degrees = (
        symmetrize_edges(edges)
        .groupBy(col("node").alias("name"))
        .agg(count("*").alias("degree"))
    )
    nodes = scratch.pin(
        scratch.pin(degrees)
        .orderBy("name")
        .withColumn("node", monotonically_increasing_id())
    )
    result = edges
    for endpoint in ("node", "neighbour"):
        joined = join_node_attributes(
            result,
            nodes.select("name", "node").toDF(endpoint, "_number"),
            endpoint,
            like=edges,
        )
        result = joined.withColumn(endpoint, col("_number")).select(edges.columns)
    with overridden(edges.sparkSession, HASH_JOIN_CONF):
        return scratch.pin(result), nodes


def restore_node_names(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace the ids assigned by `index_nodes` with the original names in `df`, which has one row per node."""
    return (
        df.join(nodes.select("node", "name"), "node")
        .withColumn("node", col("name"))
        .select(df.columns)
    )
