"""The card warehouse: staging and fact tables, the terminal dimension, the fraud report and load metadata."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fraudloom.schemas import WAREHOUSE_TABLES
from fraudloom.session import run_concurrently
from fraudloom.storage.table import StoredTable
from fraudloom.storage.views import publish_view

# Public table names and column aliases used by the bank's analysts and reports.
PUBLIC_NAMES = {
    "stg_transactions": "stg_transactions",
    "stg_terminals": "stg_terminals",
    "stg_passport_blacklist": "stg_passport_blacklist",
    "fact_transactions": "dwh_fact_transactions",
    "fact_blacklist": "dwh_fact_passport_blacklist",
    "dim_terminals": "dwh_dim_terminals",
    "rep_fraud": "rep_fraud",
    "meta_load": "meta_load",
}
PUBLIC_COLUMNS = {
    "stg_transactions": {
        "trans_id": "transaction_id",
        "trans_date": "transaction_date",
        "amt": "amount",
    }
}
PUBLIC_NAMESPACE = "dwh"


@dataclass(frozen=True)
class Warehouse:
    """The tables in `schemas.WAREHOUSE_TABLES`, each stored at `<location>/<table name>`.

    `history` maps table names to Parquet data loaded by a legacy system, which seeds those tables.
    If `namespace` is set, every write to a table in `PUBLIC_NAMES` also refreshes its catalog view.
    """

    spark: SparkSession
    location: str
    history: Mapping[str, str] = field(default_factory=dict)
    namespace: str | None = None

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        location = f"{self.location}/{name}"
        seed_path = self.history.get(name)
        refresh_view = (
            partial(self._expose, name)
            if self.namespace and name in PUBLIC_NAMES
            else None
        )
        return StoredTable(
            self.spark,
            location,
            WAREHOUSE_TABLES[name],
            opening=seed_path,
            after_write=refresh_view,
        )

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of the named table."""
        return self.table(name).read()

    def create_missing_tables(self) -> None:
        """Create any missing tables, leaving existing ones untouched."""
        run_concurrently(
            self.spark,
            [self.table(name).create_if_missing for name in WAREHOUSE_TABLES],
        )

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for name in WAREHOUSE_TABLES:
            self.read(name).createOrReplaceTempView(name)

    def publish(self) -> None:
        """Publish the public tables as persistent views in `namespace`. This is idempotent."""
        if not self.namespace:
            raise ValueError("a warehouse needs a namespace to be published in")
        replace(self, namespace=None).create_missing_tables()
        for name in PUBLIC_NAMES:
            self._expose(name)

    def _expose(self, name: str) -> None:
        renames = PUBLIC_COLUMNS.get(name, {})
        column_aliases = {
            column: renames.get(column, column)
            for column in WAREHOUSE_TABLES[name].names
            if column != "file_id"
        }
        publish_view(
            self.table(name), self.namespace, PUBLIC_NAMES[name], column_aliases
        )
