"""Register stored tables as views in Spark's catalog, so any session can query them."""

from collections.abc import Mapping
from threading import Lock

from fraudloom.storage import folders
from fraudloom.storage.table import StoredTable

# Tables are written in parallel, but a metastore may reject concurrent attempts to create the same namespace.
_CATALOG_LOCK = Lock()


def publish_view(
    table: StoredTable,
    namespace: str,
    name: str,
    column_aliases: Mapping[str, str] | None = None,
) -> None:
    """Atomically point the persistent view `namespace.name` at the current snapshot of an unpartitioned table.

    `column_aliases` maps the selected columns to their names in the view. The default is all columns, unrenamed.
    """
    spark, column_aliases = table.spark, column_aliases or dict(
        zip(table.schema.names, table.schema.names)
    )
    select_list = ", ".join(
        f"{_quote_identifier(column)} AS {_quote_identifier(alias)}"
        for column, alias in column_aliases.items()
    )
    sources = (
        _quote_identifier(folders.literally(folders.qualify_path(spark, path)))
        for path in table.paths()
    )
    query = " UNION ALL ".join(
        f"SELECT {select_list} FROM parquet.{source}" for source in sources
    )
    namespace = ".".join(map(_quote_identifier, namespace.split(".")))
    view_name = f"{namespace}.{_quote_identifier(name)}"
    database_location = folders.qualify_path(spark, f"{table.location}/../_catalog")
    with _CATALOG_LOCK:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION :home",
            {"home": database_location},
        )
        # Use ALTER for an existing view, because CREATE OR REPLACE would briefly drop it.
        spark.sql(
            f"{'ALTER' if spark.catalog.tableExists(view_name) else 'CREATE'} VIEW {view_name} AS {query}"
        )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
