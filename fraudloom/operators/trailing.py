"""Rolling sums over a trailing time window.

Spark recomputes a sliding frame for every row, which is quadratic on a hot key. Both algorithms here use only
cumulative sums, so they stay linear regardless of how many rows a window contains.
"""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from fraudloom.functions.times import epoch_microseconds, interval_literal, microseconds
from fraudloom.operators.ordering import SlicedOrder

# Event order at equal timestamps: add new rows, read the sums, then remove expired rows.
_ENTER, _READ, _LEAVE = 0, 1, 2


class RollingSum(NamedTuple):
    """A sum of `value` over the inclusive range [t - `length`, t], where t is the row's timestamp. Nulls count as 0."""

    value: Column
    length: timedelta


def compute_rolling_sums(
    df: DataFrame, order: SlicedOrder, sums: Mapping[str, RollingSum]
) -> DataFrame:
    """Return each row's key and order columns with the named sums. `order` must start with a non-null timestamp."""
    values = (coalesce(spec.value, lit(0)).alias(name) for name, spec in sums.items())
    df = df.select(*order.keys, *order.order, *values)
    lengths = {name: spec.length for name, spec in sums.items()}
    return order.by_size(
        df,
        whole=lambda subset: _sum_by_prefix_difference(subset, order, lengths),
        cut=lambda subset: _sum_by_sweep_line(subset, order, lengths),
    )


def _sum_by_prefix_difference(
    df: DataFrame, order: SlicedOrder, lengths: Mapping[str, timedelta]
) -> DataFrame:
    """Subtract the cumulative sum before the window start from the cumulative sum at the row's timestamp."""
    window = Window.partitionBy(*order.keys).orderBy("_microseconds")

    def sum_up_to(name: str, offset: int) -> Column:
        return coalesce(
            F.sum(name).over(window.rangeBetween(Window.unboundedPreceding, offset)),
            lit(0),
        )

    sums = {
        name: sum_up_to(name, 0) - sum_up_to(name, -microseconds(length) - 1)
        for name, length in lengths.items()
    }
    return (
        df.withColumn("_microseconds", epoch_microseconds(order.order[0]))
        .withColumns(sums)
        .drop("_microseconds")
    )


def _sum_by_sweep_line(
    df: DataFrame, order: SlicedOrder, lengths: Mapping[str, timedelta]
) -> DataFrame:
    """Compute rolling sums as a running sum over window entry and exit events, which can be sliced at any point."""
    time = col(order.order[0])
    phase = col("_phase")
    exit_phases = {
        length: _LEAVE + i for i, length in enumerate(sorted(set(lengths.values())))
    }
    event_time = coalesce(
        *(
            when(phase == phase_id, time + interval_literal(length))
            for length, phase_id in exit_phases.items()
        ),
        time
    )
    deltas = {
        name: when(phase == _ENTER, col(name)).when(
            phase == exit_phases[length], -col(name)
        )
        for name, length in lengths.items()
    }

    def explode_events(source_df: DataFrame) -> DataFrame:
        events = source_df.withColumn(
            "_phase", explode(lit([_ENTER, _READ, *exit_phases.values()]))
        )
        is_read_or_nonzero = reduce(
            or_, (delta != 0 for delta in deltas.values()), phase == _READ
        )
        return events.filter(is_read_or_nonzero).withColumn("_at", event_time)

    event_order = SlicedOrder.fit(
        df, order.keys, ["_at", "_phase", *order.order[1:]], prepare=explode_events
    )
    read_events = event_order.with_running(explode_events(df), sums=deltas).filter(
        phase == _READ
    )
    return read_events.withColumns({name: coalesce(name, lit(0)) for name in lengths})
