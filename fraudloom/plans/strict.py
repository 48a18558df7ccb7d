"""Strict (fail-fast) loading: the first file with a type or key violation stops the run.

All files before the first invalid one are valid, so every file can be validated at once against the stored keys and
the preceding files, without waiting for those files to be written.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, sort_array, when

from fraudloom.functions.times import timestamp_literal
from fraudloom.operators.merge import get_rows_to_insert
from fraudloom.operators.staging import CONFLICT_REASON, FeedBatch
from fraudloom.sources import manifest
from fraudloom.storage.scratch import pin
from fraudloom.storage.warehouse import Warehouse

DUPLICATE_NEW_KEY = "repeated_new_key"


@dataclass(frozen=True)
class FileFailure:
    """The file that stopped a strict run and the reasons it failed validation."""

    load_order: int
    file_name: str
    reasons: tuple[str, ...]


@dataclass(frozen=True)
class StrictRunResult:
    """The result of a strict run: the `failure`, if any, and each file's `status` and `rows_inserted`."""

    failure: FileFailure | None
    files: DataFrame


def validate_files(
    warehouse: Warehouse,
    files: DataFrame,
    batches: Sequence[FeedBatch],
    run_dt: datetime,
) -> StrictRunResult:
    """Find the first invalid file and record its validation errors in the `meta_failures` table."""
    files = manifest.accepted(files).select("file_id", "file_name", "load_order")
    summaries = (
        _summarize_batch_validation(batch, warehouse.read(batch.feed.target_table))
        for batch in batches
    )
    totals = (
        reduce(DataFrame.union, summaries)
        .groupBy("file_id", "reason")
        .agg(F.sum("row_count").alias("row_count"))
    )
    results = pin(files.join(totals, "file_id", "left"))

    errors = results.filter(col("reason").isNotNull())
    reasons = errors.groupBy("load_order", "file_name").agg(
        sort_array(collect_set("reason")).alias("reasons")
    )
    first_failed = reasons.orderBy("load_order").first()
    failure, status = None, lit("loaded")
    if first_failed:
        failure = FileFailure(
            first_failed.load_order, first_failed.file_name, tuple(first_failed.reasons)
        )
        load_order = col("load_order")
        status = (
            when(load_order < first_failed.load_order, status)
            .when(load_order > first_failed.load_order, "pending")
            .otherwise("failed")
        )
        failure_rows = errors.filter(load_order == first_failed.load_order).withColumn(
            "run_dt", timestamp_literal(run_dt)
        )
        warehouse.table("meta_failures").append(failure_rows)

    rows_inserted = coalesce(
        F.sum(when(col("status") == "loaded", col("row_count"))), lit(0)
    )
    by_file = results.withColumn("status", status).groupBy(
        "file_id", "file_name", "status"
    )
    return StrictRunResult(failure, by_file.agg(rows_inserted.alias("rows_inserted")))


def _summarize_batch_validation(batch: FeedBatch, stored: DataFrame) -> DataFrame:
    """Return `file_id`, `reason` and `row_count` for invalid rows and for the new keys each file inserts (null reason)."""
    invalid = batch.lines.filter(col("reason").isNotNull()).select(
        "file_id", "reason", lit(1).alias("row_count")
    )
    keys = batch.groups.select(*batch.feed.keys, "file_id", "load_order", "copies")
    duplicate_reason = when(col("copies") > 1, DUPLICATE_NEW_KEY)
    results = invalid.union(
        get_rows_to_insert(keys, stored, batch.feed.keys).select(
            "file_id", duplicate_reason, "copies"
        )
    )
    if batch.feed.insert_only:
        return results
    return results.union(
        batch.groups.filter("conflicting").select(
            "file_id", lit(CONFLICT_REASON), "copies"
        )
    )
