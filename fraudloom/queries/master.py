"""Queries that refresh the master data from a new export and report the impact."""

from pyspark.sql import DataFrame, SparkSession

from fraudloom.analytics import rule_review
from fraudloom.plans.master_refresh import MasterRefresh
from fraudloom.queries import RUN_DT
from fraudloom.sources.dataset import Dataset
from fraudloom.storage.scratch import get_output_dir, pin

# The nightly job reads the refreshed tables when it is given this master namespace.
REFRESHED_NAMESPACE = "bank_refreshed"


def refresh_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish the new export, and return the outcome for each client, account and card."""
    dataset = Dataset(spark, data_dir)
    refresh = MasterRefresh.check(dataset.master, dataset.export)
    refresh.store(get_output_dir(spark, "master_data"), RUN_DT, REFRESHED_NAMESPACE)
    return refresh.outcomes()


def master_data_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical rule hits that the new export adds, removes or reassigns to another person."""
    dataset = Dataset(spark, data_dir)
    refreshed_master = MasterRefresh.check(dataset.master, dataset.export).refreshed()
    return rule_review.diff_hits_after_owner_change(
        dataset.evidence, pin(refreshed_master.owners())
    )
