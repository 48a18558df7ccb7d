"""Queries for feed file discovery, parsing, validation and reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from fraudloom.analytics import feed_quality
from fraudloom.plans import ledger, loading
from fraudloom.queries import RUN_DT
from fraudloom.schemas import PRIMARY_KEYS
from fraudloom.sources.dataset import Dataset
from fraudloom.sources.feeds import BLACKLIST, TERMINALS, TRANSACTIONS, Feed


def feed_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed, business date, status and load order of each delivered file."""
    manifest_df = Dataset(spark, data_dir).manifest
    return manifest_df.select(
        "file_id", "file_name", "kind", "file_dt", "status", "load_order"
    )


def scan_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the branches' semicolon-delimited transaction files and return the valid rows with typed columns."""
    return _scan(Dataset(spark, data_dir), TRANSACTIONS)


def scan_terminal_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows from the first sheet of each branch terminal workbook."""
    return _scan(Dataset(spark, data_dir), TERMINALS)


def scan_blacklist_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read passport numbers and entry dates from the first sheet of each branch blacklist workbook."""
    return _scan(Dataset(spark, data_dir), BLACKLIST)


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, validate and deduplicate pending transactions, returning one row per file and transaction ID."""
    dataset = Dataset(spark, data_dir)
    staged_df = loading.stage_feed(
        dataset.new_warehouse(), dataset.central_inbox, TRANSACTIONS, RUN_DT
    )
    return staged_df.select("file_id", *TRANSACTIONS.columns)


def load_files_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file ledger after one run per delivery day, flagging the archived delivery of each file name."""
    return ledger.build_archive_listing(_build_daily_ledger(Dataset(spark, data_dir)))


def load_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's load marker after each delivery day's run."""
    return ledger.build_marker_history(_build_daily_ledger(Dataset(spark, data_dir)))


def check_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in each pending file."""
    return feed_quality.find_invalid_feed_keys(Dataset(spark, data_dir).central_inbox)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with null or duplicate keys in each warehouse and master table, as they would distort rule results."""
    dataset = Dataset(spark, data_dir)
    return feed_quality.audit_primary_keys(
        {name: dataset.read(name) for name in PRIMARY_KEYS}
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts and cards whose parent record is missing from the master data."""
    return feed_quality.find_orphan_records(Dataset(spark, data_dir).master)


def check_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed values that exceed length limits, fail to parse or overflow the warehouse column types."""
    return feed_quality.find_invalid_feed_values(Dataset(spark, data_dir).central_inbox)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each transaction file by counting its rows by load outcome."""
    dataset = Dataset(spark, data_dir)
    return feed_quality.reconcile(
        dataset.batch(TRANSACTIONS), dataset.manifest, dataset.transactions
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that were resent with changed values, which the insert-only load drops."""
    dataset = Dataset(spark, data_dir)
    return feed_quality.find_ignored_corrections(
        dataset.batch(TRANSACTIONS), dataset.transactions
    )


def feed_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery status (on time, late or missing) for each feed and business date."""
    return feed_quality.build_delivery_calendar(Dataset(spark, data_dir).central_inbox)


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between each pending transaction file and the stored history."""
    dataset = Dataset(spark, data_dir)
    return feed_quality.compute_drift(
        dataset.batch(TRANSACTIONS).staged(), dataset.transactions
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of load lag, in days, for each transaction date."""
    return feed_quality.compute_arrival_lags(Dataset(spark, data_dir).transactions)


def _scan(dataset: Dataset, feed: Feed) -> DataFrame:
    return loading.scan_feed(
        dataset.new_warehouse(), dataset.unpack_branch_inboxes([feed]), feed, RUN_DT
    )


def _build_daily_ledger(dataset: Dataset) -> DataFrame:
    warehouse = dataset.new_warehouse()
    ledger.record_daily_runs(warehouse, dataset.central_inbox.files())
    return warehouse.read("meta_files")
