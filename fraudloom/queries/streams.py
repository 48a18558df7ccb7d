"""Queries that backfill each streaming job from a stored table in several micro-batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fraudloom.fraud.rules import Evidence
from fraudloom.functions.times import epoch_microseconds
from fraudloom.operators.staging import join_file_metadata
from fraudloom.sources.dataset import FEED_TABLES, Dataset
from fraudloom.storage.scratch import get_output_dir, pin
from fraudloom.streaming.backfill import backfill
from fraudloom.streaming.documents import BlacklistMatches, DocumentAlerts
from fraudloom.streaming.intake import InboxIntake
from fraudloom.streaming.job import StreamJob
from fraudloom.streaming.loading import FeedLoader, TerminalLoader
from fraudloom.streaming.sequences import AmountProbingAlerts, CityHopAlerts
from fraudloom.streaming.windows import CardSessions, TerminalDeclines


def stream_inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each incoming branch file once and return the ingestion log."""
    dataset = Dataset(spark, data_dir)
    location = get_output_dir(spark, "inbox_intake")
    job = InboxIntake(spark, location, dataset.warehouse_at(f"{location}/warehouse"))
    return backfill(
        job, dataset.read("branch_files"), arrival=epoch_microseconds("modified_at")
    )


def stream_load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transaction files in delivery order and return each inserted transaction with its source file."""
    return _backfill_by_delivery_time(Dataset(spark, data_dir), FeedLoader)


def stream_load_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert terminal snapshots in delivery order and return the dimension with a change count per terminal."""
    return _backfill_by_delivery_time(Dataset(spark, data_dir), TerminalLoader)


def stream_document_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passport and contract alerts raised as transactions arrive."""
    dataset = Dataset(spark, data_dir)
    job = DocumentAlerts(
        spark,
        get_output_dir(spark, "document_alerts"),
        Evidence.of(dataset, pin(dataset.owners)),
    )
    return _backfill_by_load_time(job, dataset.transactions)


def stream_blacklist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match transactions to blacklist entries, including late-arriving entries."""
    dataset = Dataset(spark, data_dir)
    job = BlacklistMatches(
        spark, get_output_dir(spark, "blacklist_matches"), pin(dataset.owners)
    )
    return _backfill_by_load_time(job, dataset.transactions, dataset.blacklist)


def stream_city_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final city-hop alerts after corrections for late-arriving transactions."""
    dataset = Dataset(spark, data_dir)
    job = CityHopAlerts(
        spark,
        get_output_dir(spark, "city_hop_alerts"),
        pin(dataset.owners),
        terminals=dataset.terminals,
    )
    return _backfill_by_load_time(job, dataset.transactions)


def stream_amount_probing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final amount-probing alerts after late-arriving transactions complete or invalidate sequences."""
    dataset = Dataset(spark, data_dir)
    job = AmountProbingAlerts(
        spark, get_output_dir(spark, "amount_probing_alerts"), pin(dataset.owners)
    )
    return _backfill_by_load_time(job, dataset.transactions)


def stream_terminal_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20-minute sliding windows in which a terminal rejected three or more transactions."""
    job = TerminalDeclines(spark, get_output_dir(spark, "terminal_declines"))
    return _backfill_by_load_time(job, Dataset(spark, data_dir).transactions)


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize transactions by card, merging sessions connected by late-arriving rows."""
    job = CardSessions(spark, get_output_dir(spark, "card_sessions"))
    return _backfill_by_load_time(job, Dataset(spark, data_dir).transactions)


def _backfill_by_load_time(job: StreamJob, *tables: DataFrame) -> DataFrame:
    return backfill(job, *tables, arrival=epoch_microseconds("load_dt"))


def _backfill_by_delivery_time(
    dataset: Dataset, loader_cls: type[FeedLoader]
) -> DataFrame:
    list_files = partial(dataset.read, "feed_files")
    location = get_output_dir(dataset.spark, f"{loader_cls.feed.kind}_loader")
    job = loader_cls(
        dataset.spark,
        location,
        dataset.warehouse_at(f"{location}/warehouse"),
        list_files,
    )
    feed_df = join_file_metadata(
        dataset.read(FEED_TABLES[job.feed.kind]), list_files().drop("file_name"), "left"
    )
    return backfill(job, feed_df, arrival=epoch_microseconds("delivered_at"))
