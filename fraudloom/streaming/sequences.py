"""Streaming versions of the two sequence rules, where late data can raise or retract alerts.

An alert depends only on its card's transactions within the lookback window, so in-order rows are evaluated within
their own batch. For the remaining rows, the job reads the card's transactions within the time limit on either side
from a history table partitioned by day, re-evaluates that range, and writes the resulting alert changes.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, unix_date
from pyspark.sql.types import StructType

from fraudloom.fraud import sequences
from fraudloom.fraud.settings import DEFAULT_SETTINGS
from fraudloom.functions.times import day_of, interval_literal
from fraudloom.operators.ordering import SlicedOrder
from fraudloom.operators.skew import join_dimension
from fraudloom.schemas import DATE, MONEY, TEXT, TIMESTAMP, schema
from fraudloom.session import run_concurrently
from fraudloom.storage.scratch import Scratch
from fraudloom.storage.table import StoredTable
from fraudloom.streaming import changelog
from fraudloom.streaming.job import StreamJob
from fraudloom.streaming.state import (
    DailyState,
    AffectedState,
    build_key_pushdown_filter,
)

_CARD_EVENT_SCHEMA = schema(trans_id=TEXT, card_num=TEXT, trans_date=TIMESTAMP)
_ALERT_SCHEMA = schema(trans_id=TEXT, card_num=TEXT, client_id=TEXT, event_dt=TIMESTAMP)


@dataclass(frozen=True)
class SequenceAlerts(StreamJob):
    """Maintains alerts for a rule with a lookback window of at most `limit` over a card's transactions."""

    owners: DataFrame
    limit: timedelta

    remembered: ClassVar[StructType]
    alert: ClassVar[StructType]

    @property
    def depth(self) -> int:
        """The number of preceding rows the rule needs."""
        return 1

    def detect(self, transactions: DataFrame, order: SlicedOrder) -> DataFrame:
        """Return the transactions that trigger the rule, with the rule-specific alert columns."""
        raise NotImplementedError

    def combine(self, *streams: DataFrame) -> DataFrame:
        return sequences.timed(super().combine(*streams)).select(self.remembered.names)

    def process(self, batch: DataFrame, label: str) -> None:
        history = DailyState(
            self, "history", self.remembered, "card_num", "trans_date", "trans_date"
        )
        affected_state = history.reach(batch, self.limit, without=label)
        run_concurrently(
            self.spark,
            [
                partial(self._revise, batch, affected_state, label),
                partial(history.append, batch, label),
            ],
        )

    def result(self) -> DataFrame:
        return changelog.get_current_rows(self._alerts().read().drop("event_day"))

    def _revise(
        self, batch: DataFrame, affected_state: AffectedState, label: str
    ) -> None:
        with Scratch(self.spark) as scratch:
            time_ranges = scratch.pin(self._spans(affected_state.disturbing))
            card_filter = build_key_pushdown_filter(time_ranges, "card_num")
            history = scratch.pin(
                self._near(
                    affected_state.stored.filter(card_filter), time_ranges, "trans_date"
                )
            )
            transactions = batch.withColumn("revised", lit(True)).unionByName(history)
            order = sequences.card_order(transactions, self.depth)
            new_alerts = order.join(
                self.detect(transactions, order).filter("revised"), self.owners
            )
            alert_log = (
                self._alerts()
                .read(partitions=affected_state.days)
                .filter(card_filter)
                .drop("event_day")
            )
            affected_alerts = (
                self._near(alert_log, time_ranges, "event_dt")
                .filter("revised")
                .drop("revised")
            )
            changes = changelog.compute_corrections(
                affected_alerts, new_alerts.withColumnRenamed("trans_date", "event_dt")
            )
            self._alerts().append(
                changes.withColumn("event_day", day_of("event_dt")), label
            )

    def _spans(self, df: DataFrame) -> DataFrame:
        """Return, per card and day, the `first` and `last` timestamps of new activity within `limit` of that day."""
        return (
            df.groupBy("card_num", day_of())
            .agg(F.min("trans_date").alias("first"), F.max("trans_date").alias("last"))
            .select("*", self._each_day())
            .groupBy("card_num", "day")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )

    def _each_day(self) -> Column:
        bounds = col("first") - interval_literal(self.limit), col(
            "last"
        ) + interval_literal(self.limit)
        return explode(
            sequence(*(unix_date(bound.cast("date")) for bound in bounds))
        ).alias("day")

    def _near(self, df: DataFrame, time_ranges: DataFrame, time_col: str) -> DataFrame:
        """Return rows within `limit` of a time range. Rows before it are context only; the rest are marked `revised`."""
        in_range = col(time_col).between(
            col("first") - interval_literal(self.limit),
            col("last") + interval_literal(self.limit),
        )
        matched = join_dimension(
            df,
            time_ranges,
            "card_num",
            "inner",
            where=(unix_date(day_of(time_col)) == col("day")) & in_range,
        )
        return matched.select(
            *df.columns, (col(time_col) >= col("first")).alias("revised")
        )

    def _alerts(self) -> StoredTable:
        return self.table(
            "alerts",
            schema(changelog.build_changelog_schema(self.alert), event_day=DATE),
            "event_day",
            "card_num",
        )


@dataclass(frozen=True, kw_only=True)
class CityHopAlerts(SequenceAlerts):
    """Alerts when a card is used in a different city within `limit` of its previous transaction."""

    terminals: DataFrame
    limit: timedelta = DEFAULT_SETTINGS.hop_limit

    remembered = schema(_CARD_EVENT_SCHEMA, terminal=TEXT)
    alert = schema(_ALERT_SCHEMA, city=TEXT, prev_trans_id=TEXT, prev_city=TEXT)

    def detect(self, transactions: DataFrame, order: SlicedOrder) -> DataFrame:
        return sequences.find_city_hops(
            sequences.with_city(transactions, self.terminals), order, self.limit
        )


@dataclass(frozen=True, kw_only=True)
class AmountProbingAlerts(SequenceAlerts):
    """Alerts when a successful transaction follows consecutive rejections with decreasing amounts within `limit`."""

    rejections: int = DEFAULT_SETTINGS.probing_rejections
    limit: timedelta = DEFAULT_SETTINGS.probing_limit

    remembered = schema(_CARD_EVENT_SCHEMA, amt=MONEY, oper_result=TEXT)
    alert = schema(_ALERT_SCHEMA, amt=MONEY, first_trans_id=TEXT, first_amt=MONEY)

    @property
    def depth(self) -> int:
        return self.rejections

    def detect(self, transactions: DataFrame, order: SlicedOrder) -> DataFrame:
        return sequences.find_amount_probes(
            transactions, order, self.rejections, self.limit
        )
