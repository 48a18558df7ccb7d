"""Full refresh of the master data from a new export, enforcing primary key, length and foreign key constraints."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    struct,
    to_json,
    when,
)

from fraudloom.functions.times import timestamp_literal
from fraudloom.operators.merge import is_distinct_from
from fraudloom.operators.skew import join_dimension
from fraudloom.schemas import INPUT_TABLES, LONG, PRIMARY_KEYS, TEXT, TIMESTAMP, schema
from fraudloom.session import run_concurrently
from fraudloom.sources.master import DEFAULT_NAMESPACE, MasterData
from fraudloom.storage.scratch import pin
from fraudloom.storage.table import StoredTable
from fraudloom.storage.views import publish_view

# Maximum lengths of the master tables' string columns, in characters.
LENGTH_LIMITS = {
    "client_id": 20,
    "client": 20,
    "passport_num": 20,
    "account_num": 30,
    "card_num": 30,
}
# Ordered parent first. Maps each table to its foreign key column, which references the preceding table.
FOREIGN_KEYS = {"clients": None, "accounts": "client", "cards": "account_num"}
ACCEPTED_OUTCOMES = ("inserted", "updated", "unchanged")
MASTER_QUARANTINE_SCHEMA = schema(
    table_name=TEXT, row_id=LONG, reason=TEXT, record=TEXT, run_dt=TIMESTAMP
)


@dataclass(frozen=True)
class MasterRefresh:
    """A validated master data `export`, whose tables have a `row_id` column.

    `judged` maps each table name to a DataFrame with one row per `key` in the stored or exported data: its
    `outcome`, the exported `row`, and the `export_rows` count.
    """

    export: MasterData
    judged: dict[str, DataFrame]

    @classmethod
    def check(cls, stored: MasterData, export: MasterData) -> "MasterRefresh":
        """Validate and classify every key without publishing. Rejections cascade from parent to child rows."""
        classified, parents = {}, None
        for name, foreign_key in FOREIGN_KEYS.items():
            classified[name] = pin(
                _classify_rows(
                    name,
                    getattr(stored, name),
                    getattr(export, name),
                    foreign_key,
                    parents,
                )
            )
            parents = classified[name].filter(col("outcome").isin(*ACCEPTED_OUTCOMES))
        return cls(export, classified)

    def outcomes(self) -> DataFrame:
        """Return `table_name`, `key_text`, `outcome` and `export_rows` per key. A table's null keys share one row."""
        parts = (
            self.judged[name].select(
                lit(f"bank_{name}"), "key", "outcome", "export_rows"
            )
            for name in FOREIGN_KEYS
        )
        return reduce(DataFrame.union, parts).toDF(
            "table_name", "key_text", "outcome", "export_rows"
        )

    def refreshed(self) -> MasterData:
        """Return the accepted rows, which satisfy key uniqueness and referential integrity."""
        is_accepted = col("outcome").isin(*ACCEPTED_OUTCOMES)
        return MasterData(
            **{
                name: df.filter(is_accepted).select("row.*")
                for name, df in self.judged.items()
            }
        )

    def store(
        self, location: str, run_dt: datetime, namespace: str = DEFAULT_NAMESPACE
    ) -> None:
        """Write the tables and quarantine under `location`. Repoint the views in `namespace` only after all writes."""
        spark = self.export.cards.sparkSession
        refreshed = self.refreshed()
        tables = {
            name: StoredTable(spark, f"{location}/{name}", INPUT_TABLES[f"bank_{name}"])
            for name in FOREIGN_KEYS
        }
        rejects = reduce(DataFrame.union, map(self._rejects, FOREIGN_KEYS)).withColumn(
            "run_dt", timestamp_literal(run_dt)
        )
        write_rejects = partial(
            StoredTable(
                spark, f"{location}/quarantine", MASTER_QUARANTINE_SCHEMA
            ).append,
            rejects,
        )
        run_concurrently(
            spark,
            [
                write_rejects,
                *(
                    partial(tables[name].replace, getattr(refreshed, name))
                    for name in FOREIGN_KEYS
                ),
            ],
        )
        for name, table in tables.items():
            publish_view(table, namespace, name)

    def _rejects(self, name: str) -> DataFrame:
        (key,), record = PRIMARY_KEYS[f"bank_{name}"], to_json(
            struct(*INPUT_TABLES[f"bank_{name}"].names)
        )
        rows = getattr(self.export, name).select(
            "row_id", col(key).alias("key"), record.alias("record")
        )
        rejected_keys = (
            self.judged[name]
            .filter(~col("outcome").isin(*ACCEPTED_OUTCOMES, "deleted"))
            .select("key", "outcome")
        )
        reason = (
            when(col("key").isNull(), "null_key")
            .otherwise(col("outcome"))
            .alias("reason")
        )
        rejected_rows = join_dimension(
            rows, rejected_keys, "key", spread_by="row_id"
        ).filter(reason.isNotNull())
        return rejected_rows.select(
            lit(f"bank_{name}").alias("table_name"), "row_id", reason, "record"
        )


def _classify_rows(
    name: str,
    stored: DataFrame,
    export: DataFrame,
    foreign_key: str | None,
    parents: DataFrame | None,
) -> DataFrame:
    columns = INPUT_TABLES[f"bank_{name}"].names
    key = col(*PRIMARY_KEYS[f"bank_{name}"]).alias("key")
    values = struct(*columns)
    min_max_aggs = F.min(values).alias("row"), F.max(values).alias("rival")
    incoming = export.groupBy(key).agg(*min_max_aggs, count("*").alias("export_rows"))
    is_orphan = lit(False)
    if foreign_key:
        parent_keys = parents.select(
            col("key").alias(foreign_key), lit(True).alias("has_parent")
        )
        incoming = join_dimension(
            incoming.withColumn(foreign_key, col("row")[foreign_key]),
            parent_keys,
            foreign_key,
            spread_by="key",
            drawn_from=export,
        )
        is_orphan = col(foreign_key).isNotNull() & col("has_parent").isNull()
    length_violations = (
        length(col("row")[column]) > limit
        for column, limit in LENGTH_LIMITS.items()
        if column in columns
    )
    outcome = (
        when(col("row").isNull(), "deleted")
        .when(col("key").isNull(), "null_key")
        .when(is_distinct_from(col("row"), col("rival")), "conflict")
        .when(reduce(or_, length_violations), "too_long")
        .when(is_orphan, "no_parent")
        .when(col("old").isNull(), "inserted")
        .when(is_distinct_from(col("old"), col("row")), "updated")
        .otherwise("unchanged")
    )
    joined = incoming.join(
        stored.groupBy(key).agg(F.min(values).alias("old")).dropna(subset="key"),
        "key",
        "full",
    )
    return joined.select(
        "key",
        "row",
        outcome.alias("outcome"),
        coalesce("export_rows", lit(0)).alias("export_rows"),
    )
