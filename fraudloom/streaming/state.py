"""Streaming state that never expires, partitioned so that each batch reads only the data it affects."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from fraudloom.functions.times import day_of, epoch_microseconds, microseconds
from fraudloom.schemas import DATE, LONG, schema
from fraudloom.storage.table import StoredTable
from fraudloom.streaming.job import StreamJob

_PARTITION_BOUNDS_SCHEMA = schema(stored_day=DATE, first=LONG, last=LONG)
_MAX_PUSHDOWN_KEYS = 100


class AffectedState(NamedTuple):
    """The affected partitions (`days`), their rows (`stored`), and the new rows that may affect them (`disturbing`)."""

    days: list[date]
    stored: DataFrame
    disturbing: DataFrame


@dataclass(frozen=True)
class DailyState:
    """A state table in which each row covers the time range between the columns named by `first` and `last`.

    Rows are partitioned by end date and sorted by `key`. A second table stores each partition's min and max
    timestamps, so partitions can be pruned without scanning them. Its size is bounded by the number of days.
    """

    job: StreamJob
    name: str
    columns: StructType
    key: str
    first: str
    last: str

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows, using `label` as the idempotency key."""
        self._rows().append(df.withColumn("stored_day", day_of(self.last)), label)
        self._days().append(self._extents(self._rows().read_write(label)), label)

    def read(self) -> DataFrame:
        """Return all state rows."""
        return self._rows().read().drop("stored_day")

    def reach(self, df: DataFrame, margin: timedelta, without: str) -> AffectedState:
        """Return the state within `margin` of the new rows in `df`, excluding the write labelled `without`."""
        margin_us = microseconds(margin)
        new_bounds = self._extents(df).collect()
        stored_bounds = (
            self._days()
            .read(without)
            .groupBy("stored_day")
            .agg(F.min("first"), F.max("last"))
            .collect()
        )
        end_by_day = {
            day: last
            for day, first, last in stored_bounds
            if any(
                bounds.first - margin_us <= last and first <= bounds.last + margin_us
                for bounds in new_bounds
            )
        }
        may_overlap = (
            epoch_microseconds(self.first) <= max(end_by_day.values()) + margin_us
            if end_by_day
            else lit(False)
        )
        return AffectedState(
            list(end_by_day),
            self._rows().read(without, end_by_day).drop("stored_day"),
            df.filter(may_overlap),
        )

    def _extents(self, df: DataFrame) -> DataFrame:
        daily_bounds = (
            df.groupBy(day_of(self.last))
            .agg(F.min(self.first), F.max(self.last))
            .toDF(*_PARTITION_BOUNDS_SCHEMA.names)
        )
        return daily_bounds.withColumns(
            {bound: epoch_microseconds(bound) for bound in ("first", "last")}
        )

    def _rows(self) -> StoredTable:
        return self.job.table(
            self.name, schema(self.columns, stored_day=DATE), "stored_day", self.key
        )

    def _days(self) -> StoredTable:
        return self.job.table(f"{self.name}_days", _PARTITION_BOUNDS_SCHEMA)


def build_key_pushdown_filter(df: DataFrame, key: str) -> Column:
    """Build a filter that accepts every key in `df`. Small inputs use an IN list, so sorted files can skip most pages.

    This only reduces I/O; the subsequent join determines which rows match.
    """
    keys = [row[0] for row in df.select(key).take(_MAX_PUSHDOWN_KEYS + 1)]
    return col(key).isin(keys) if len(keys) <= _MAX_PUSHDOWN_KEYS else lit(True)
