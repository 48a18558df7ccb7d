"""Approximate aggregations based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from fraudloom.analytics import sketches
from fraudloom.sources.dataset import Dataset
from fraudloom.storage.scratch import new_scratch_path
from fraudloom.storage.table import publish


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish summaries per city and day, then use them to estimate daily, weekly and overall active card counts."""
    data = Dataset(spark, data_dir)
    summaries = sketches.daily_card_summaries(data.transactions, data.terminals)
    return sketches.active_cards(
        publish(summaries, new_scratch_path(spark, "daily_card_summaries"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts by terminal type, operation type and result."""
    data = Dataset(spark, data_dir)
    return sketches.estimate_amount_percentiles(data.transactions, data.terminals)


def approx_busiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: cards and terminals with a disproportionate share of all transactions."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).transactions)
