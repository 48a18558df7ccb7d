"""Queries for passports and contracts that need review."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fraudloom.analytics import passports
from fraudloom.sources.dataset import Dataset

# The first day after the stored history ends.
AS_OF = date(2024, 2, 26)


def blacklist_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blacklisted passport numbers that differ from a client's only in non-digit characters."""
    data = Dataset(spark, data_dir)
    return passports.find_near_matches(data.master.clients, data.blacklist)


def backdated_blacklist_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount transacted between each blacklist entry's effective date and its load time."""
    data = Dataset(spark, data_dir)
    return passports.compute_backdated_exposure(
        data.transactions, data.blacklist, data.owners
    )


def expiring_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active cards whose associated passport or contract expires within 30 days."""
    data = Dataset(spark, data_dir)
    return passports.find_expiring_documents(data.transactions, data.owners, AS_OF)


def shared_passports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passport numbers shared by multiple client records."""
    data = Dataset(spark, data_dir)
    return passports.find_shared_passports(data.master, data.blacklist)
