"""Streaming ingestion of raw feed files into staging tables, with a per-file status log."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, when, xxhash64

from fraudloom.plans import loading
from fraudloom.schemas import DATE, LONG, TEXT, schema
from fraudloom.session import run_concurrently
from fraudloom.sources import manifest
from fraudloom.sources.faults import FILE_ERRORS
from fraudloom.sources.feeds import FEEDS, Feed
from fraudloom.sources.inbox import FolderInbox, parse_file_contents
from fraudloom.storage.scratch import Scratch
from fraudloom.storage.warehouse import Warehouse
from fraudloom.streaming.job import StreamJob

INTAKE_LOG_SCHEMA = schema(
    file_id=LONG, file_path=TEXT, kind=TEXT, file_dt=DATE, status=TEXT, staged_rows=LONG
)
FILE_CLAIM_SCHEMA = schema(
    file_id=LONG,
    file_name=TEXT,
    kind=TEXT,
    file_dt=DATE,
    status=TEXT,
    root=TEXT,
    path=TEXT,
    size=LONG,
)


@dataclass(frozen=True)
class InboxIntake(StreamJob):
    """Parses a stream of `file_path`, `modified_at` and `file_bytes` into the staging tables and logs each file."""

    warehouse: Warehouse
    clock: Callable[[], datetime] = datetime.now

    def process(self, batch: DataFrame, label: str) -> None:
        files = batch.select(
            xxhash64("file_path", "modified_at").alias("file_id"),
            col("file_path").alias("file_name"),
            col("file_bytes").alias("content"),
        )
        self._take(manifest.classify_files(files, in_folders=True), label)

    def result(self) -> DataFrame:
        """Return each file's status ('staged', 'unreadable', 'bad_date' or 'ignored') and staged row count."""
        return self.table("intake_log", INTAKE_LOG_SCHEMA).read().drop("file_id")

    def _lines(self, feed: Feed, files: DataFrame, scratch: Scratch) -> DataFrame:
        return parse_file_contents(feed, manifest.accepted(files, feed))

    def _take(self, files: DataFrame, label: str) -> None:
        with Scratch(self.spark) as scratch:

            def stage_feed(feed: Feed) -> DataFrame:
                lines = scratch.pin(self._lines(feed, files, scratch))
                self.warehouse.table(feed.staging_table).append(
                    lines.filter(col("reason").isNull()), label
                )
                return lines.select("file_id", "reason", "record")

            lines = reduce(
                DataFrame.union,
                run_concurrently(
                    self.spark, [partial(stage_feed, feed) for feed in FEEDS]
                ),
            )
            rejects = lines.filter(col("reason").isNotNull()).union(
                loading.misdated(files)
            )
            quarantine_rejects = partial(
                loading.set_aside, self.warehouse, rejects, files, self.clock(), label
            )
            log_files = partial(
                self.table("intake_log", INTAKE_LOG_SCHEMA).append,
                _build_intake_log(files, lines),
                label,
            )
            run_concurrently(self.spark, [quarantine_rejects, log_files])


@dataclass(frozen=True, kw_only=True)
class FolderIntake(InboxIntake):
    """Polls `inbox` on every trigger, then stages and logs any new files. Takes no input stream.

    Each batch first persists the list of files it claims, so a retry processes the same files. Only file metadata
    passes through the batch, and large text files are read in parallel by multiple tasks.
    """

    inbox: FolderInbox

    def combine(self, *streams: DataFrame) -> DataFrame:
        return self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )

    def process(self, batch: DataFrame, label: str) -> None:
        claims_table = self.table("claims", FILE_CLAIM_SCHEMA)
        with Scratch(self.spark) as scratch:
            new_files = scratch.pin(
                self.inbox.listing().join(claims_table.read(), "file_id", "left_anti")
            )
            if not new_files.isEmpty():
                claims_table.append(new_files, label)
        if claims_table.has(label):
            self._take(claims_table.read_write(label), label)

    def _lines(self, feed: Feed, files: DataFrame, scratch: Scratch) -> DataFrame:
        return self.inbox.lines(feed, files, scratch)


def _build_intake_log(files: DataFrame, lines: DataFrame) -> DataFrame:
    file_stats = lines.groupBy("file_id").agg(
        count_if(col("reason").isNull()).alias("staged_rows"),
        bool_or(col("reason").isin(*FILE_ERRORS)).alias("refused"),
    )
    parse_status = when(col("refused"), "unreadable").otherwise("staged")
    return (
        files.join(file_stats, "file_id", "left")
        .withColumn(
            "status",
            when(col("status") == manifest.ACCEPTED, parse_status).otherwise(
                col("status")
            ),
        )
        .withColumnRenamed("file_name", "file_path")
        .fillna({"staged_rows": 0})
    )
