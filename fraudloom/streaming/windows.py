"""Sliding-window aggregation and sessionization over a transaction stream."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, when

from fraudloom.fraud.sequences import timed
from fraudloom.functions.banking import rejected, succeeded, total_amount
from fraudloom.functions.times import interval_literal, microseconds
from fraudloom.operators.narrowing import narrowed
from fraudloom.operators.sessions import merge_sessions, build_partial_sessions
from fraudloom.schemas import BOOLEAN, LONG, MONEY, MONEY_TOTAL, TEXT, TIMESTAMP, schema
from fraudloom.storage.scratch import Scratch
from fraudloom.streaming import changelog
from fraudloom.streaming.job import StreamJob
from fraudloom.streaming.state import (
    DailyState,
    AffectedState,
    build_key_pushdown_filter,
)

DECLINE_WINDOW_SCHEMA = schema(
    terminal=TEXT,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    trans_count=LONG,
    reject_count=LONG,
    rejected_amt=MONEY_TOTAL,
)
SESSION_SCHEMA = schema(
    card_num=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    trans_count=LONG,
    reject_count=LONG,
    success_amt=MONEY_TOTAL,
)
_TERMINAL_EVENT_SCHEMA = schema(
    terminal=TEXT, trans_date=TIMESTAMP, declined=BOOLEAN, amt=MONEY
)


@dataclass(frozen=True)
class TerminalDeclines(StreamJob):
    """Finds sliding windows in which a terminal's rejection count reaches the threshold `least`.

    Rows can arrive arbitrarily late, so windows never close, and nearly every transaction opens new ones. The state
    therefore holds the transactions, partitioned by day, and only windows that reach the threshold are aggregated.
    """

    length: timedelta = timedelta(minutes=20)
    slide: timedelta = timedelta(minutes=10)
    least: int = 3

    needed = ("terminal", "trans_date", "amt", "oper_result")

    def process(self, batch: DataFrame, label: str) -> None:
        new_events = batch.dropna(subset=["terminal", "trans_date"]).select(
            "terminal",
            "trans_date",
            rejected().alias("declined"),
            when(rejected(), col("amt")).alias("amt"),
        )
        affected_state = self._uses().reach(new_events, self.length, without=label)
        stored_events = affected_state.stored.filter(
            build_key_pushdown_filter(affected_state.disturbing, "terminal")
        )
        events = new_events.withColumn("is_new", lit(True)).unionByName(
            stored_events.withColumn("is_new", lit(False))
        )
        with Scratch(self.spark) as scratch:
            self.table("bursts", DECLINE_WINDOW_SCHEMA).append(
                self._grown_bursts(events, scratch), label
            )
        self._uses().append(new_events, label)

    def result(self) -> DataFrame:
        """Return the latest totals per window. Each update appends a version with a higher count, so take the max."""
        totals = struct("trans_count", "reject_count", "rejected_amt")
        versions = (
            self.table("bursts", DECLINE_WINDOW_SCHEMA)
            .read()
            .groupBy("terminal", "window_start", "window_end")
        )
        return versions.agg(F.max(totals).alias("totals")).select(
            "terminal", "window_start", "window_end", "totals.*"
        )

    def _grown_bursts(self, events: DataFrame, scratch: Scratch) -> DataFrame:
        """Aggregate the windows that reach the rejection threshold and contain at least one new row."""
        window = F.window(
            "trans_date",
            *(
                f"{microseconds(duration)} microseconds"
                for duration in (self.length, self.slide)
            ),
        )
        bounds = {f"window_{bound}": col("window")[bound] for bound in ("start", "end")}
        windowed = events.withColumn("window", window).withColumns(bounds)
        key_cols = ["terminal", "window_start"]
        if self.least > 0:
            decline_counts = windowed.filter("declined").groupBy(key_cols).count()
            burst_keys = scratch.pin(
                decline_counts.filter(col("count") >= self.least).select(key_cols)
            )
            windowed = narrowed(windowed, burst_keys, *key_cols)
        return (
            windowed.groupBy(*key_cols, "window_end")
            .agg(
                count("*").alias("trans_count"),
                count_if("declined").alias("reject_count"),
                total_amount().alias("rejected_amt"),
                bool_or("is_new").alias("grown"),
            )
            .filter(col("grown") & (col("reject_count") >= self.least))
        )

    def _uses(self) -> DailyState:
        return DailyState(
            self, "uses", _TERMINAL_EVENT_SCHEMA, "terminal", "trans_date", "trans_date"
        )


@dataclass(frozen=True)
class CardSessions(StreamJob):
    """Sessionizes each card's transactions, starting a new session after more than `gap` of inactivity."""

    gap: timedelta = timedelta(minutes=20)

    needed = ("card_num", "trans_date", "amt", "oper_result")

    def process(self, batch: DataFrame, label: str) -> None:
        aggregations = {
            "trans_count": count("*"),
            "reject_count": count_if(rejected()),
            "success_amt": total_amount(succeeded()),
        }
        with Scratch(self.spark) as scratch:
            partial_sessions = scratch.pin(
                build_partial_sessions(timed(batch), "card_num", self.gap, aggregations)
            )
            affected_sessions = scratch.pin(
                self._touched(
                    self._sessions().reach(partial_sessions, self.gap, without=label),
                    scratch,
                )
            )
            changes = changelog.build_replacement_changes(
                affected_sessions,
                merge_sessions(
                    affected_sessions.union(partial_sessions), "card_num", self.gap
                ),
            )
            self._sessions().append(changes, label)

    def result(self) -> DataFrame:
        return changelog.get_current_rows(self._sessions().read())

    def _touched(self, affected_state: AffectedState, scratch: Scratch) -> DataFrame:
        """Return the stored sessions within `gap` of the time range covered by their card's new partial sessions."""
        since = F.min("started_at") - interval_literal(self.gap)
        until = F.max("ended_at") + interval_literal(self.gap)
        time_ranges = scratch.pin(
            affected_state.disturbing.groupBy("card_num").agg(
                since.alias("since"), until.alias("until")
            )
        )
        session_log = affected_state.stored.filter(
            build_key_pushdown_filter(time_ranges, "card_num")
        )
        overlaps = (col("ended_at") >= col("since")) & (
            col("started_at") <= col("until")
        )
        return changelog.get_current_rows(
            session_log.join(time_ranges, "card_num")
            .filter(overlaps)
            .select(session_log.columns)
        )

    def _sessions(self) -> DailyState:
        return DailyState(
            self,
            "sessions",
            changelog.build_changelog_schema(SESSION_SCHEMA),
            "card_num",
            "started_at",
            "ended_at",
        )
