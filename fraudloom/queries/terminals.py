"""Terminal history queries and point-in-time city-hop detection."""

from pyspark.sql import DataFrame, SparkSession

from fraudloom.analytics import card_activity, terminals
from fraudloom.plans import loading
from fraudloom.queries import RUN_DT
from fraudloom.sources.dataset import Dataset
from fraudloom.sources.feeds import TERMINALS, TRANSACTIONS
from fraudloom.storage.scratch import new_scratch_path, pin
from fraudloom.storage.table import publish


def terminal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates produced by the pending terminal snapshots."""
    dataset = Dataset(spark, data_dir)
    return terminals.build_change_log(
        dataset.terminals, dataset.batch(TERMINALS).staged()
    )


def terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 terminal history, with a validity date range for each version."""
    return publish(
        _get_terminal_versions(Dataset(spark, data_dir)),
        new_scratch_path(spark, "terminal_history"),
    )


def terminals_dropped_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored terminals missing from the latest snapshot, with their subsequent transaction activity."""
    dataset = Dataset(spark, data_dir)
    transactions_df = loading.merge_batch(
        dataset.batch(TRANSACTIONS), dataset.transactions, RUN_DT
    )
    return terminals.find_dropped_terminals(
        dataset.terminals,
        dataset.read("feed_terminals"),
        dataset.manifest,
        transactions_df,
    )


def city_hop_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city hops in stored and pending transactions, using each terminal's city as of the transaction date."""
    dataset = Dataset(spark, data_dir)
    new_transactions_df = pin(
        loading.get_new_facts(dataset.batch(TRANSACTIONS), dataset.transactions, RUN_DT)
    )
    return card_activity.find_city_hops_as_of(
        dataset.transactions.unionByName(new_transactions_df),
        _get_terminal_versions(dataset),
        dataset.owners,
    )


def _get_terminal_versions(dataset: Dataset) -> DataFrame:
    return terminals.build_scd2_history(
        dataset.terminals, dataset.batch(TERMINALS).staged(), dataset.manifest
    )
