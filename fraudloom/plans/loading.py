"""Steps for loading a batch of feed files into warehouse tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fraudloom.functions.times import timestamp_literal
from fraudloom.operators.merge import upsert_scd1_dimension, get_rows_to_insert
from fraudloom.operators.staging import FeedBatch, join_file_metadata
from fraudloom.session import run_concurrently
from fraudloom.sources import manifest
from fraudloom.sources.feeds import Feed
from fraudloom.sources.inbox import Inbox, read_batch
from fraudloom.storage.scratch import Scratch
from fraudloom.storage.warehouse import Warehouse


def get_new_facts(
    batch: FeedBatch, target_df: DataFrame, run_dt: datetime
) -> DataFrame:
    """Return the batch's new rows for an insert-only table, with `load_dt` set to the run time."""
    inserts_df = get_rows_to_insert(batch.staged(), target_df, batch.feed.keys)
    return inserts_df.withColumn("load_dt", timestamp_literal(run_dt)).select(
        target_df.columns
    )


def merge_batch(batch: FeedBatch, target_df: DataFrame, run_dt: datetime) -> DataFrame:
    """Return the feed's full target table with the batch merged in, without writing it."""
    feed = batch.feed
    if feed.insert_only:
        return target_df.unionByName(get_new_facts(batch, target_df, run_dt))
    return upsert_scd1_dimension(
        target_df, batch.staged(), feed.keys, feed.attributes, run_dt
    )


def store(
    warehouse: Warehouse, batch: FeedBatch, run_dt: datetime, label: str | None = None
) -> None:
    """Append a batch's new facts, or overwrite its dimension table with the merged result."""
    target = warehouse.table(batch.feed.target_table)
    if batch.feed.insert_only:
        target.append(get_new_facts(batch, target.read(), run_dt), label)
    else:
        target.replace(merge_batch(batch, target.read(), run_dt), label)


def misdated(files: DataFrame) -> DataFrame:
    """Return a reject row for each file whose name contains an invalid date."""
    reason = col("status").alias("reason")
    record = lit(None).cast("string").alias("record")
    return files.filter(col("status") == manifest.BAD_DATE).select(
        "file_id", reason, record
    )


def quarantine(
    warehouse: Warehouse,
    files: DataFrame,
    rejects: Sequence[DataFrame],
    run_dt: datetime,
) -> None:
    """Quarantine rejected lines and files with invalid dates, each with its rejection reason.

    Files that already have quarantined rows are skipped, so a restart doesn't create duplicates.
    """
    new_files = files.join(
        warehouse.read("quarantine").select("file_id").distinct(),
        "file_id",
        "left_anti",
    )
    if rejects or not misdated(new_files).isEmpty():
        set_aside(
            warehouse,
            reduce(DataFrame.unionByName, rejects, misdated(files)),
            new_files,
            run_dt,
        )


def set_aside(
    warehouse: Warehouse,
    rejects: DataFrame,
    files: DataFrame,
    run_dt: datetime,
    label: str | None = None,
) -> None:
    """Append the `rejects` that belong to `files` to the quarantine table, with their file name and feed."""
    enriched_df = join_file_metadata(
        rejects, files.select("file_id", "file_name", "kind")
    )
    warehouse.table("quarantine").append(
        enriched_df.withColumn("run_dt", timestamp_literal(run_dt)), label
    )


def stage_feed(
    warehouse: Warehouse, inbox: Inbox, feed: Feed, run_dt: datetime
) -> DataFrame:
    """Overwrite a feed's staging table with one typed row per file and key, and quarantine rejected lines."""
    files = manifest.with_load_order(inbox.files().filter(col("kind") == feed.kind))
    staging = warehouse.table(feed.staging_table)
    with Scratch(warehouse.spark) as scratch:
        batch = read_batch(inbox, feed, files, scratch)
        run_concurrently(
            warehouse.spark,
            [
                lambda: staging.replace(batch.staged()),
                lambda: quarantine(warehouse, files, [batch.rejects()], run_dt),
            ],
        )
    return staging.read()


def scan_feed(
    warehouse: Warehouse, inbox: Inbox, feed: Feed, run_dt: datetime
) -> DataFrame:
    """Return all valid lines of a feed's files with `file_path` and `file_dt`, and quarantine the invalid ones."""
    files = inbox.files().filter(col("kind") == feed.kind)
    scratch = Scratch(warehouse.spark)
    lines = scratch.pin(inbox.lines(feed, files, scratch))
    is_invalid = col("reason").isNotNull()
    quarantine(
        warehouse,
        files,
        [lines.filter(is_invalid).select("file_id", "reason", "record")],
        run_dt,
    )
    valid_df = join_file_metadata(
        lines.filter(~is_invalid), files.select("file_id", "file_name", "file_dt")
    )
    return valid_df.select(
        col("file_name").alias("file_path"), "file_dt", *feed.columns
    )
