"""Queries for card and client activity patterns."""

from pyspark.sql import DataFrame, SparkSession

from fraudloom.analytics import card_activity
from fraudloom.sources.dataset import Dataset


def card_history_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's position in its card's history, with the three preceding transactions."""
    data = Dataset(spark, data_dir)
    return card_activity.add_history_context(data.transactions, data.terminals)


def city_hop_any_in_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose card was used in another city at any time in the preceding hour."""
    data = Dataset(spark, data_dir)
    return card_activity.find_recent_other_city_uses(data.transactions, data.terminals)


def client_city_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city hops across all of a client's cards."""
    data = Dataset(spark, data_dir)
    return card_activity.find_client_city_hops(
        data.transactions, data.terminals, data.owners
    )


def decline_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive declines on a card, with the transaction that ended each run, if any."""
    return card_activity.find_decline_runs(Dataset(spark, data_dir).transactions)


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card velocity features for each transaction over trailing 20-minute, 1-hour and 24-hour windows."""
    return card_activity.compute_velocity_features(
        Dataset(spark, data_dir).transactions
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful charges duplicated within a minute under a different transaction ID."""
    return card_activity.find_duplicate_charges(Dataset(spark, data_dir).transactions)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful transactions with amounts far above their card's median."""
    return card_activity.find_amount_outliers(Dataset(spark, data_dir).transactions)


def excess_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds exceeding the card's prior payments at the same terminal, a common refund fraud pattern."""
    return card_activity.find_excess_refunds(Dataset(spark, data_dir).transactions)
