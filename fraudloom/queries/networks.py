"""Graph queries over client-client and card-terminal links."""

from pyspark.sql import DataFrame, SparkSession

from fraudloom.analytics import identities, networks
from fraudloom.sources.dataset import Dataset


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of client records linked by shared passport or phone numbers."""
    return identities.cluster_clients(Dataset(spark, data_dir).master.clients)


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients linked to a blacklisted client through shared passport or phone numbers, with the hop count."""
    dataset = Dataset(spark, data_dir)
    return identities.compute_blacklist_distance(
        dataset.master.clients, dataset.blacklist
    )


def common_compromise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals that many defrauded cards used shortly before their first confirmed fraud."""
    dataset = Dataset(spark, data_dir)
    return networks.find_compromise_points(dataset.transactions, dataset.verdicts)


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each card and terminal by propagating risk from cards with confirmed fraud."""
    dataset = Dataset(spark, data_dir)
    return networks.propagate_risk(dataset.transactions, dataset.verdicts)


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of cards and terminals connected by multiple confirmed fraud links."""
    dataset = Dataset(spark, data_dir)
    return networks.find_fraud_rings(dataset.transactions, dataset.verdicts)


def card_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each card and terminal to a densely connected community."""
    return networks.detect_card_communities(Dataset(spark, data_dir).transactions)


def similar_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all card pairs whose sets of terminals have high Jaccard similarity."""
    return networks.find_similar_cards(Dataset(spark, data_dir).transactions)
