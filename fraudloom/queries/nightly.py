"""Queries that run the nightly job and its transaction, terminal and blacklist loads."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from fraudloom.analytics import feed_quality
from fraudloom.functions.times import timestamp_literal
from fraudloom.plans import ledger, recovery
from fraudloom.plans.nightly import NightlyJob
from fraudloom.queries import RUN_DT
from fraudloom.schemas import TIMESTAMP
from fraudloom.sources.dataset import Dataset
from fraudloom.sources.feeds import (
    BLACKLIST,
    FEEDS,
    TERMINALS,
    TRANSACTIONS,
    Feed,
    build_feeds_with_formats,
)
from fraudloom.storage.scratch import new_scratch_path, get_output_dir
from fraudloom.storage.warehouse import PUBLIC_NAMES, PUBLIC_NAMESPACE, Warehouse

EARLIER_RUN_DTS = (datetime(2024, 3, 5), datetime(2024, 3, 6))

# Audit column in each table that holds the timestamp of the run that wrote the row.
RUN_TIMESTAMP_COLUMNS = {
    "fact_transactions": "load_dt",
    "dim_terminals": "update_dt",
    "fact_blacklist": "load_dt",
    "rep_fraud": "report_dt",
    "meta_load": None,
}


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the central inbox into the warehouse and return the fraud report for the full history."""
    job = _create_central_job(Dataset(spark, data_dir))
    job.run()
    return job.warehouse.read("rep_fraud")


def daily_run_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load text files and workbooks from the branch inboxes and return the fraud report for the full history."""
    dataset = Dataset(spark, data_dir)
    job = NightlyJob(
        dataset.unpack_branch_inboxes(),
        dataset.new_warehouse(),
        dataset.register_master_data(),
        RUN_DT,
    )
    job.run()
    return job.warehouse.read("rep_fraud")


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: interrupt the job twice, restart it, rerun it and return table row counts."""
    job = _create_central_job(Dataset(spark, data_dir))
    recovery.simulate_restart(job, TRANSACTIONS)
    return _count_table_rows(job.warehouse, list(RUN_TIMESTAMP_COLUMNS))


def daily_runs_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three nightly jobs, each on the files delivered so far, and return the cumulative report."""
    job = _create_central_job(Dataset(spark, data_dir))
    for nightly_job in _iter_nightly_jobs(job):
        nightly_job.run()
    return job.warehouse.read("rep_fraud")


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three nightly loads and compute every feed's lag from the stored load markers after each one."""
    freshness_dfs = []
    for nightly_job in _iter_nightly_jobs(
        _create_central_job(Dataset(spark, data_dir))
    ):
        nightly_job.load()
        freshness_df = ledger.compute_feed_freshness(
            nightly_job.warehouse, nightly_job.run_dt
        )
        freshness_dfs.append(
            freshness_df.select(
                timestamp_literal(nightly_job.run_dt).alias("run_dt"), "*"
            )
        )
    return reduce(DataFrame.union, freshness_dfs)


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job on a warehouse registered in the catalog and profile its tables from a new session."""
    job = _create_central_job(Dataset(spark, data_dir))
    warehouse = replace(
        job.warehouse,
        location=get_output_dir(spark, "warehouse"),
        namespace=PUBLIC_NAMESPACE,
    )
    replace(job, warehouse=warehouse).run()
    reader_session = spark.newSession()
    tables = {
        name: reader_session.table(f"{PUBLIC_NAMESPACE}.{name}")
        for name in PUBLIC_NAMES.values()
    }
    return spark.createDataFrame(feed_quality.profile_columns(tables).toArrow())


def rebuild_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from archived files only and return the rows that differ from the live warehouse."""
    dataset = Dataset(spark, data_dir)
    live_job = _create_central_job(dataset)
    rebuilt_warehouse = dataset.new_warehouse()
    live_job.load()
    recovery.rebuild(live_job, rebuilt_warehouse)
    return recovery.diff_warehouses(live_job.warehouse, rebuilt_warehouse)


def first_run_empty_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the central inbox into an empty warehouse and return table row counts."""
    job = replace(
        _create_central_job(Dataset(spark, data_dir)),
        warehouse=Warehouse(spark, new_scratch_path(spark, "warehouse")),
    )
    job.run()
    return _count_table_rows(
        job.warehouse, [*RUN_TIMESTAMP_COLUMNS, *(feed.staging_table for feed in FEEDS)]
    ).drop("run_rows")


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending transaction files, keeping the first version of each ID, and return the fact table."""
    return _load_feed(Dataset(spark, data_dir), TRANSACTIONS)


def load_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending terminal files, overwriting existing values, and return the terminal dimension."""
    return _load_feed(Dataset(spark, data_dir), TERMINALS)


def load_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new entries, deduplicated by passport number and entry date, and return the blacklist."""
    return _load_feed(Dataset(spark, data_dir), BLACKLIST)


def load_mixed_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both fact tables from files with ISO or day-first dates and return the keys of the inserted rows."""
    dataset = Dataset(spark, data_dir)
    feeds = [
        feed
        for feed in build_feeds_with_formats(["dd.MM.yyyy HH:mm:ss"], ["dd.MM.yyyy"])
        if feed.insert_only
    ]
    job = NightlyJob(
        dataset.central_inbox, dataset.new_warehouse(), run_dt=RUN_DT, feeds=feeds
    )
    job.load()

    def get_inserted_keys(feed: Feed, time_column: str) -> DataFrame:
        inserted_df = job.warehouse.read(feed.target_table).filter(
            col("file_id").isNotNull()
        )
        return inserted_df.select(
            lit(feed.kind), feed.keys[0], col(time_column).cast(TIMESTAMP), "file_id"
        )

    keys_df = get_inserted_keys(TRANSACTIONS, "trans_date").union(
        get_inserted_keys(BLACKLIST, "entry_dt")
    )
    return keys_df.toDF("kind", "key_text", "event_dt", "file_id")


def load_until_bad_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job in strict mode and return each file's status: loaded, failed or pending."""
    result = replace(_create_central_job(Dataset(spark, data_dir)), strict=True).run()
    if result is None:
        return spark.createDataFrame(
            [], "file_id bigint, file_name string, status string, rows_inserted bigint"
        )
    return result.files


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the central inbox and count quarantined records by file and reason, for reporting to feed providers."""
    job = _create_central_job(Dataset(spark, data_dir))
    job.load()
    return feed_quality.summarize_quarantine(job.warehouse.read("quarantine"))


def _create_central_job(dataset: Dataset) -> NightlyJob:
    return NightlyJob(
        dataset.central_inbox,
        dataset.new_warehouse(),
        dataset.register_master_data(),
        RUN_DT,
    )


def _iter_nightly_jobs(job: NightlyJob) -> Iterator[NightlyJob]:
    """Yield a copy of `job` for each earlier run time, limited to files delivered before it, then `job` itself."""
    for run_dt in EARLIER_RUN_DTS:
        delivered_df = job.inbox.listing.filter(
            col("delivered_at") < timestamp_literal(run_dt)
        )
        yield replace(
            job, inbox=replace(job.inbox, listing=delivered_df), run_dt=run_dt
        )
    yield job


def _load_feed(dataset: Dataset, feed: Feed) -> DataFrame:
    job = NightlyJob(
        dataset.central_inbox, dataset.new_warehouse(), run_dt=RUN_DT, feeds=[feed]
    )
    job.load()
    return job.warehouse.read(feed.target_table).drop("file_id")


def _count_table_rows(warehouse: Warehouse, table_names: list[str]) -> DataFrame:
    def is_current_run(name: str) -> Column:
        return (
            col(RUN_TIMESTAMP_COLUMNS[name]) == timestamp_literal(RUN_DT)
            if RUN_TIMESTAMP_COLUMNS.get(name)
            else lit(True)
        )

    def count_rows(name: str) -> DataFrame:
        count_exprs = count("*").alias("row_count"), count_if(
            is_current_run(name)
        ).alias("run_rows")
        return warehouse.read(name).agg(lit(name).alias("table_name"), *count_exprs)

    return reduce(DataFrame.union, map(count_rows, table_names))
