"""Queries for model training and inference on the stored history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fraudloom.models import anomalies, forecast, rule_discovery, scoring, segments
from fraudloom.sources.dataset import Dataset
from fraudloom.storage.scratch import get_output_dir

# Labels for transactions at or after this time are held out from training.
TRAINING_CUTOFF = datetime(2024, 2, 12)
# Forecast the last stored week from the preceding seven weeks.
FORECAST_WEEK = date(2024, 2, 19)
FORECAST_TRAINING_WEEKS = 7


def fraud_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud model on labeled transactions before the cutoff, save it and score the holdout period."""
    dataset = Dataset(spark, data_dir)
    model_dir = get_output_dir(spark, "fraud_score")
    return scoring.train_and_score(
        dataset.transactions,
        dataset.terminals,
        dataset.verdicts,
        TRAINING_CUTOFF,
        model_dir,
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction's amount, hour, city and velocity are for its card."""
    dataset = Dataset(spark, data_dir)
    return anomalies.compute_anomaly_scores(dataset.transactions, dataset.terminals)


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each active card and assign it to one of four behavioural segments."""
    dataset = Dataset(spark, data_dir)
    return segments.segment_cards(
        dataset.transactions, dataset.terminals, get_output_dir(spark, "card_segments")
    )


def city_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily transaction counts per city for the forecast week."""
    dataset = Dataset(spark, data_dir)
    return forecast.forecast_city_volume(
        dataset.transactions, dataset.terminals, FORECAST_WEEK, FORECAST_TRAINING_WEEKS
    )


def fraud_rule_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find interpretable candidate rules for confirmed fraud that the four rules miss, with coverage and precision."""
    dataset = Dataset(spark, data_dir)
    return rule_discovery.discover_rules(
        dataset.evidence, dataset.verdicts, TRAINING_CUTOFF
    )
