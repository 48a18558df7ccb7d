"""Streaming alerts for the passport and contract rules."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from fraudloom.fraud.report import build_events
from fraudloom.fraud.rules import Evidence
from fraudloom.fraud.sequences import timed
from fraudloom.fraud.settings import DEFAULT_SETTINGS, DOCUMENT_RULES, RuleSettings
from fraudloom.functions.times import day_of
from fraudloom.operators.skew import join_dimension
from fraudloom.schemas import (
    BLACKLIST_ENTRY_SCHEMA,
    DATE,
    BOOLEAN,
    FRAUD_EVENT_SCHEMA,
    TEXT,
    TIMESTAMP,
    schema,
)
from fraudloom.session import run_concurrently
from fraudloom.storage.scratch import Scratch
from fraudloom.streaming.job import StreamJob
from fraudloom.streaming.state import build_key_pushdown_filter

ALERT_SCHEMA = schema(schema(trans_id=TEXT), FRAUD_EVENT_SCHEMA)
PASSPORT_USE_SCHEMA = schema(
    trans_id=TEXT, passport_num=TEXT, client_id=TEXT, load_dt=TIMESTAMP, trans_day=DATE
)
BLACKLIST_STATE_SCHEMA = schema(BLACKLIST_ENTRY_SCHEMA, listed_at=TIMESTAMP)
MATCH_SCHEMA = schema(
    trans_id=TEXT,
    entry_dt=DATE,
    passport_num=TEXT,
    client_id=TEXT,
    known_at=TIMESTAMP,
    retroactive=BOOLEAN,
)


@dataclass(frozen=True)
class DocumentAlerts(StreamJob):
    """Evaluates both document rules once per incoming transaction, using the owners and blacklist in `evidence`."""

    evidence: Evidence
    settings: RuleSettings = DEFAULT_SETTINGS

    needed = ("trans_id", "card_num", "trans_date")

    def process(self, batch: DataFrame, label: str) -> None:
        alerts = build_events(
            replace(self.evidence, transactions=batch), DOCUMENT_RULES, self.settings
        )
        self.table("alerts", ALERT_SCHEMA).append(alerts, label)

    def result(self) -> DataFrame:
        return self.table("alerts", ALERT_SCHEMA).read()


@dataclass(frozen=True)
class BlacklistMatches(StreamJob):
    """Joins a transaction stream with a blacklist stream, allowing either side to arrive arbitrarily late.

    Neither side's state can be evicted, so both are stored in Parquet rather than in a state store. A state store
    would also put every transaction of a high-volume passport under a single hot key.
    """

    owners: DataFrame

    needed = ("trans_id", "card_num", "trans_date", "load_dt")

    def combine(self, *streams: DataFrame) -> DataFrame:
        transactions, entries = streams
        entries = entries.select(
            "passport_num", "entry_dt", col("load_dt").alias("listed_at")
        )
        return (
            super().combine(transactions).unionByName(entries, allowMissingColumns=True)
        )

    def process(self, batch: DataFrame, label: str) -> None:
        uses_table = self.table(
            "passport_uses", PASSPORT_USE_SCHEMA, "trans_day", "passport_num"
        )
        entries_table = self.table(
            "entries", BLACKLIST_STATE_SCHEMA, sort_by="passport_num"
        )
        new_entries = batch.filter(col("entry_dt").isNotNull()).select(
            BLACKLIST_STATE_SCHEMA.names
        )
        transactions = timed(batch).select(
            "trans_id", "card_num", "load_dt", day_of().alias("trans_day")
        )
        holders = self.owners.filter(col("passport_num").isNotNull())
        new_uses = join_dimension(transactions, holders, "card_num", "inner").select(
            PASSPORT_USE_SCHEMA.names
        )
        with Scratch(self.spark) as scratch:
            # Most blacklisted passports match no client. Use only those that do to prune partitions and Parquet pages.
            client_entries = scratch.pin(
                new_entries.join(
                    holders.select("passport_num").distinct(), "passport_num"
                )
            )
            date_filter = col("trans_day") >= lit(
                client_entries.agg(F.min("entry_dt")).first()[0]
            )
            stored_uses = uses_table.read(without=label).filter(
                date_filter & build_key_pushdown_filter(client_entries, "passport_num")
            )
            all_entries = entries_table.read(without=label).union(new_entries)
            matches = _join_blacklist_entries(new_uses, all_entries).union(
                _join_blacklist_entries(stored_uses, client_entries)
            )
            writes = [
                (self.table("matches", MATCH_SCHEMA), matches),
                (uses_table, new_uses),
                (entries_table, new_entries),
            ]
            run_concurrently(
                self.spark, [partial(table.append, df, label) for table, df in writes]
            )

    def result(self) -> DataFrame:
        return self.table("matches", MATCH_SCHEMA).read()


def _join_blacklist_entries(passport_uses: DataFrame, entries: DataFrame) -> DataFrame:
    return (
        join_dimension(passport_uses, entries, "passport_num", "inner")
        .filter(col("entry_dt") <= col("trans_day"))
        .withColumn("known_at", greatest("load_dt", "listed_at"))
        .withColumn("retroactive", col("listed_at") > col("load_dt"))
        .select(MATCH_SCHEMA.names)
    )
