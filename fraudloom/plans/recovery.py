"""Failure recovery simulations: restarting an interrupted run and rebuilding a lost warehouse."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from fraudloom.operators.merge import is_distinct_from
from fraudloom.plans import ledger
from fraudloom.plans.nightly import (
    FILES_RECORDED,
    NightlyJob,
    JobStopped,
    get_load_step_name,
)
from fraudloom.sources import manifest
from fraudloom.sources.feeds import FEEDS, Feed
from fraudloom.sources.inbox import FilteredInbox
from fraudloom.storage.warehouse import Warehouse


def simulate_restart(job: NightlyJob, feed: Feed) -> None:
    """Interrupt the job after writing only `feed` and again before its report, then complete it and rerun it.

    An interruption is skipped if no pending file reaches its step. Any other failure to stop raises `RuntimeError`.
    """
    pending = manifest.accepted(
        ledger.find_unrecorded_files(job.inbox.files(), job.warehouse)
    )
    for step, required_files in (
        (get_load_step_name(feed), manifest.accepted(pending, feed)),
        (FILES_RECORDED, pending),
    ):
        if required_files.isEmpty():
            continue
        try:
            replace(job, stop_after=step).run()
        except JobStopped:
            continue
        raise RuntimeError(f"the run did not stop after {step}")
    job.run()
    job.run()


def rebuild(live_job: NightlyJob, target: Warehouse) -> None:
    """Rebuild `target` from the live job's archive, which retains only the latest delivery of each file name."""
    archived = ledger.build_archive_listing(
        live_job.warehouse.read("meta_files")
    ).filter("in_archive")
    target.create_missing_tables()
    replace(
        live_job, inbox=FilteredInbox(live_job.inbox, archived), warehouse=target
    ).load()


def diff_warehouses(live: Warehouse, rebuilt: Warehouse) -> DataFrame:
    """Return the facts and terminals in `live` that are 'missing' or 'changed' in `rebuilt`, ignoring load timestamps."""

    def diff_feed(feed: Feed) -> DataFrame:
        values = struct(*feed.columns)
        live_rows = live.read(feed.target_table).select(
            *feed.keys, values.alias("kept")
        )
        rebuilt_rows = rebuilt.read(feed.target_table).select(
            *feed.keys, values.alias("back")
        )
        column_diffs = (
            when(is_distinct_from(col("kept")[name], col("back")[name]), name)
            for name in feed.columns
        )
        key_text, key_date, *_ = *feed.keys, lit(None).cast("date")
        is_matched = col("back").isNotNull()
        mismatches = live_rows.join(rebuilt_rows, list(feed.keys), "left").filter(
            is_distinct_from(col("kept"), col("back"))
        )
        difference = when(is_matched, "changed").otherwise("missing")
        changed_columns = when(is_matched, concat_ws(",", *column_diffs))
        return mismatches.select(
            lit(feed.target_table), key_text, key_date, difference, changed_columns
        )

    diffs = reduce(DataFrame.union, map(diff_feed, FEEDS))
    return diffs.toDF(
        "table_name", "key_text", "key_date", "difference", "changed_columns"
    )
