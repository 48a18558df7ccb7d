"""The bank's input dataset: a directory with one Parquet table per entry in `schemas.INPUT_TABLES`."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fraudloom.fraud.rules import Evidence
from fraudloom.operators.staging import FeedBatch
from fraudloom.schemas import INPUT_TABLES
from fraudloom.sources import archive
from fraudloom.sources.feeds import BLACKLIST, FEEDS, TERMINALS, TRANSACTIONS, Feed
from fraudloom.sources.inbox import FolderInbox, TableInbox, read_batch
from fraudloom.sources.manifest import with_load_order
from fraudloom.sources.master import MASTER_TABLES, MasterData
from fraudloom.storage import folders
from fraudloom.storage.scratch import Scratch, new_scratch_path
from fraudloom.storage.warehouse import Warehouse

FEED_TABLES = {
    TRANSACTIONS.kind: "feed_transactions",
    TERMINALS.kind: "feed_terminals",
    BLACKLIST.kind: "feed_blacklist",
}


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables at `<folder>/<name>.parquet`, using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            folders.literally(self.path(name))
        )

    @property
    def transactions(self) -> DataFrame:
        return self.read("fact_transactions")

    @property
    def terminals(self) -> DataFrame:
        return self.read("dim_terminals")

    @property
    def blacklist(self) -> DataFrame:
        return self.read("fact_blacklist")

    @property
    def verdicts(self) -> DataFrame:
        return self.read("review_labels")

    @property
    def master(self) -> MasterData:
        return MasterData(*(self.read(f"bank_{name}") for name in MASTER_TABLES))

    @property
    def export(self) -> MasterData:
        """A newer, unvalidated export of the master data."""
        return MasterData(*(self.read(f"export_{name}") for name in MASTER_TABLES))

    @property
    def owners(self) -> DataFrame:
        return self.master.owners()

    @property
    def central_inbox(self) -> TableInbox:
        return TableInbox(
            self.read("feed_files"),
            {kind: self.read(name) for kind, name in FEED_TABLES.items()},
        )

    @property
    def evidence(self) -> Evidence:
        return Evidence.of(self, self.owners)

    @property
    def history(self) -> dict[str, str]:
        """The paths of the fact tables and the terminal dimension, used to seed a `Warehouse`."""
        return {feed.target_table: self.path(feed.target_table) for feed in FEEDS}

    @cached_property
    def manifest(self) -> DataFrame:
        """The central inbox's files with their load order."""
        return with_load_order(self.central_inbox.files())

    def batch(self, feed: Feed) -> FeedBatch:
        """Read all of a feed's accepted files from the central inbox as one batch."""
        return read_batch(self.central_inbox, feed, self.manifest, Scratch(self.spark))

    def unpack_branch_inboxes(self, feeds: Sequence[Feed] = FEEDS) -> FolderInbox:
        """Extract the feed files in `branch_files` to a new shared directory, preserving branch subdirectories."""
        return archive.extract_archive(
            self.read("branch_files"), new_scratch_path(self.spark, "inbox"), feeds
        )

    def warehouse_at(self, location: str) -> Warehouse:
        """Return the warehouse at `location`, seeded with this dataset's `history`."""
        return Warehouse(self.spark, location, self.history)

    def new_warehouse(self) -> Warehouse:
        """Create a warehouse in a new shared directory, seeded with this dataset's `history`."""
        return self.warehouse_at(new_scratch_path(self.spark, "warehouse"))

    def register_master_data(self) -> str:
        """Register the master data as external tables in a dataset-specific namespace and return its name."""
        qualified_path = folders.qualify_path(self.spark, self.folder)
        namespace = f"bank_{hashlib.sha256(qualified_path.encode()).hexdigest()[:12]}"
        database_args = {"path": new_scratch_path(self.spark, namespace)}
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION :path", database_args
        )
        for name in MASTER_TABLES:
            table = f"{namespace}.{name}"
            schema_ddl = INPUT_TABLES[f"bank_{name}"].toDDL()
            table_args = {
                "path": folders.qualify_path(self.spark, self.path(f"bank_{name}"))
            }
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet LOCATION :path",
                table_args,
            )
            self.spark.catalog.refreshTable(table)
        return namespace
