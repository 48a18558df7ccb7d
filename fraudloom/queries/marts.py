"""Data marts published for analysts."""

from pyspark.sql import DataFrame, SparkSession

from fraudloom.analytics import marts
from fraudloom.sources.dataset import Dataset
from fraudloom.sources.master import MasterData
from fraudloom.storage.scratch import get_output_dir
from fraudloom.storage.table import publish


def card_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each card's account and the client who owns it."""
    master = MasterData.from_namespace(
        spark, Dataset(spark, data_dir).register_master_data()
    )
    return publish(master.owners(), get_output_dir(spark, "card_owners"))


def transactions_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all transactions enriched with terminal, owner and document status, partitioned by day."""
    enriched_df = marts.enrich_transactions(Dataset(spark, data_dir).evidence)
    return publish(
        enriched_df,
        get_output_dir(spark, "transactions_enriched"),
        partition_by="trans_day",
    )


def turnover_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish turnover and rejections by day, city and operation type, including all subtotals."""
    dataset = Dataset(spark, data_dir)
    return publish(
        marts.turnover_cube(dataset.transactions, dataset.terminals),
        get_output_dir(spark, "turnover_cube"),
    )
