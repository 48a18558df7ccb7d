"""Streaming jobs that load feed files into the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, struct

from fraudloom.operators.merge import get_dimension_changes
from fraudloom.operators.skew import join_dimension
from fraudloom.operators.staging import FeedBatch
from fraudloom.plans import loading
from fraudloom.schemas import LONG, TERMINAL_SCHEMA, TIMESTAMP, schema
from fraudloom.session import run_concurrently
from fraudloom.sources import manifest
from fraudloom.sources.feeds import TERMINALS, TRANSACTIONS, Feed
from fraudloom.sources.inbox import TableInbox, read_batch
from fraudloom.storage.scratch import Scratch
from fraudloom.storage.table import StoredTable
from fraudloom.storage.warehouse import Warehouse
from fraudloom.streaming.job import StreamJob

TERMINAL_CHANGE_SCHEMA = schema(TERMINAL_SCHEMA, file_id=LONG, delivered_at=TIMESTAMP)


@dataclass(frozen=True)
class FeedLoader(StreamJob):
    """Merges a stream of raw feed rows into the warehouse in delivery order.

    Batches should contain whole files, since conflicting lines are only detected within a batch. `listing` is called
    before each batch to get the files delivered so far. IDs are deduplicated against the target table, so they
    never expire.
    """

    warehouse: Warehouse
    listing: Callable[[], DataFrame]
    feed: Feed = TRANSACTIONS
    clock: Callable[[], datetime] = datetime.now

    def process(self, batch: DataFrame, label: str) -> None:
        inbox = TableInbox(self.listing(), {self.feed.kind: batch})
        now = self.clock()
        files = manifest.with_load_order(inbox.files(), manifest.DELIVERY_ORDER)
        with Scratch(self.spark) as scratch:
            validated_batch = read_batch(inbox, self.feed, files, scratch)
            quarantine_rejects = partial(
                loading.set_aside,
                self.warehouse,
                validated_batch.rejects(),
                files,
                now,
                label,
            )
            run_concurrently(
                self.spark,
                [quarantine_rejects, partial(self._merge, validated_batch, now, label)],
            )

    def result(self) -> DataFrame:
        """Return the fact rows loaded from files, each with its source `file_id`."""
        facts = self.warehouse.read(self.feed.target_table)
        return facts.filter(col("file_id").isNotNull()).select(
            *self.feed.columns, "file_id"
        )

    def _merge(self, batch: FeedBatch, now: datetime, label: str) -> None:
        loading.store(self.warehouse, batch, now, label)


@dataclass(frozen=True)
class TerminalLoader(FeedLoader):
    """Upserts each batch into the terminal dimension and logs every insert and update."""

    feed: Feed = TERMINALS

    def result(self) -> DataFrame:
        """Return the dimension with the number of files that changed each terminal and the ID of the latest one."""
        changes_by_terminal = self._changes().read().groupBy("terminal_id")
        change_stats = changes_by_terminal.agg(
            count("*").alias("change_count"),
            max_by("file_id", struct(*manifest.DELIVERY_ORDER)).alias(
                "last_change_file_id"
            ),
        )
        dimension = self.warehouse.read(self.feed.target_table).select(
            self.feed.columns
        )
        return dimension.join(change_stats, "terminal_id", "left").fillna(
            {"change_count": 0}
        )

    def _merge(self, batch: FeedBatch, now: datetime, label: str) -> None:
        previous_snapshot = self.warehouse.table(self.feed.target_table).read(
            without=label
        )
        changes = get_dimension_changes(
            previous_snapshot, batch.staged(), self.feed.keys, self.feed.attributes
        )
        changes = join_dimension(
            changes,
            self.listing(),
            "file_id",
            "inner",
            spread_by="terminal_id",
            drawn_from=batch.groups,
        )
        log_changes = partial(self._changes().append, changes, label)
        run_concurrently(
            self.spark, [log_changes, partial(super()._merge, batch, now, label)]
        )

    def _changes(self) -> StoredTable:
        return self.table("terminal_changes", TERMINAL_CHANGE_SCHEMA)
