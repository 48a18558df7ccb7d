"""The nightly job: load all pending feed files, then report fraud over the full history.

All job state is stored in the warehouse. Files stay pending until they are recorded in the ledger, and loading them
is idempotent. Each report is labelled with the preceding ledger write, so a restart can detect a missing report.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fraudloom.fraud.settings import DEFAULT_SETTINGS, RuleSettings
from fraudloom.operators.staging import FeedBatch
from fraudloom.plans import ledger, loading
from fraudloom.plans.reporting import append_report
from fraudloom.plans.strict import StrictRunResult, validate_files
from fraudloom.session import run_concurrently
from fraudloom.sources import manifest
from fraudloom.sources.feeds import FEEDS, Feed
from fraudloom.sources.inbox import Inbox, read_batch
from fraudloom.sources.master import DEFAULT_NAMESPACE
from fraudloom.storage.scratch import Scratch
from fraudloom.storage.table import CREATED
from fraudloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

FILES_RECORDED = "files_recorded"
REPORT_WRITTEN = "report_written"


def get_load_step_name(feed: Feed) -> str:
    """Return the name of the step that writes the feed's target table."""
    return f"{feed.kind}_stored"


class JobStopped(Exception):
    """Raised when the run completes the step named by `stop_after`."""


@dataclass(frozen=True)
class NightlyJob:
    """A single run that loads files from an `inbox` into a `warehouse`.

    By default, invalid lines and files are quarantined and the rest is loaded. A `strict` run loads only the files
    before the first invalid one. `stop_after` aborts the run after the named step, for testing restarts.
    """

    inbox: Inbox
    warehouse: Warehouse
    master_namespace: str = DEFAULT_NAMESPACE
    run_dt: datetime = field(default_factory=datetime.now)
    feeds: Sequence[Feed] = FEEDS
    settings: RuleSettings = DEFAULT_SETTINGS
    strict: bool = False
    stop_after: str | None = None

    def run(self) -> StrictRunResult | None:
        """Load pending files and write any outstanding report. Return a result only for a strict run that had files."""
        if self.warehouse.namespace:
            self.warehouse.publish()
        else:
            self.warehouse.create_missing_tables()
        result = self.load()
        if result and result.failure:
            log.error(
                "stopped at %s: %s",
                result.failure.file_name,
                "; ".join(result.failure.reasons),
            )
        else:
            self.report()
        return result

    def load(self) -> StrictRunResult | None:
        """Validate, merge and record all pending files. If there are none, only quarantine new files with invalid dates."""
        spark = self.warehouse.spark
        kinds = [feed.kind for feed in self.feeds]
        with Scratch(spark) as scratch:
            pending = ledger.find_unrecorded_files(
                self.inbox.files().filter(col("kind").isin(kinds)), self.warehouse
            )
            files = scratch.pin(manifest.with_load_order(pending))
            last_file_ids = _get_last_file_ids(files)
            if not last_file_ids:
                log.info("no file is pending")
                if not self.strict:
                    loading.quarantine(self.warehouse, files, [], self.run_dt)
                return None

            def read_feed(feed: Feed) -> FeedBatch:
                return read_batch(self.inbox, feed, files, scratch)

            batches = run_concurrently(
                spark,
                [
                    partial(read_feed, feed)
                    for feed in self.feeds
                    if feed.kind in last_file_ids
                ],
            )
            result = (
                validate_files(self.warehouse, files, batches, self.run_dt)
                if self.strict
                else None
            )
            if result and result.failure:
                files = files.filter(col("load_order") < result.failure.load_order)
                batches, last_file_ids = [
                    batch.only(files) for batch in batches
                ], _get_last_file_ids(files)
            if last_file_ids:
                self._write(
                    files,
                    [batch for batch in batches if batch.feed.kind in last_file_ids],
                    last_file_ids,
                )
            return result

    def report(self) -> None:
        """Append the fraud report, unless it was already written after the latest load."""
        loads = [
            batch
            for batch in self.warehouse.table("meta_files").batches()
            if batch.label != CREATED
        ]
        label = f"after-load-{loads[-1].number}" if loads else None
        if label and not self.warehouse.table("rep_fraud").has(label):
            append_report(
                self.warehouse,
                self.run_dt,
                self.master_namespace,
                self.settings,
                label=label,
            )
            self._finished(REPORT_WRITTEN)

    def _write(
        self, files: DataFrame, batches: list[FeedBatch], last_file_ids: dict[str, int]
    ) -> None:
        for batch in batches:
            if get_load_step_name(batch.feed) == self.stop_after:
                # Simulate the worst-case failure: this feed is written and nothing else is.
                self._store(batch)
        writes = [partial(self._store, batch) for batch in batches]
        writes += [
            partial(self._stage, batch, last_file_ids[batch.feed.kind])
            for batch in batches
        ]
        if not self.strict:
            rejects = [batch.rejects() for batch in batches]
            writes.append(
                partial(loading.quarantine, self.warehouse, files, rejects, self.run_dt)
            )
        run_concurrently(self.warehouse.spark, writes)
        ledger.record_run(self.warehouse, files, self.run_dt)
        self._finished(FILES_RECORDED)

    def _stage(self, batch: FeedBatch, file_id: int) -> None:
        """Overwrite the feed's staging table. Each file replaces the previous one, so only the last is written."""
        self.warehouse.table(batch.feed.staging_table).replace(
            batch.valid_lines().filter(col("file_id") == file_id)
        )

    def _store(self, batch: FeedBatch) -> None:
        loading.store(self.warehouse, batch, self.run_dt)
        self._finished(get_load_step_name(batch.feed))

    def _finished(self, step: str) -> None:
        log.info("finished %s", step)
        if step == self.stop_after:
            raise JobStopped(step)


def _get_last_file_ids(files: DataFrame) -> dict[str, int]:
    """Return the ID of each feed's last file. Collects one row per feed to the driver."""
    return {
        row.kind: row.file_id
        for row in manifest.get_latest_file_per_feed(files).collect()
    }
