"""Gap-based sessionization: a key's session ends when it is inactive for longer than the gap.

Rows in the same gap-sized time bucket always share a session, so they are pre-aggregated before the shuffle. That
leaves at most one row per bucket even for a hot key, which is few enough to merge with a standard window.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fraudloom.functions.banking import null_to_false
from fraudloom.functions.times import elapsed_within, period_number


def build_partial_sessions(
    df: DataFrame, key: str, gap: timedelta, totals: Mapping[str, Column]
) -> DataFrame:
    """Aggregate transactions by `key` and time bucket into `started_at`, `ended_at` and the additive `totals`."""
    if gap <= timedelta(0) or gap.microseconds:
        raise ValueError(f"the gap must be a positive whole number of seconds: {gap}")
    aggregates = {
        "started_at": F.min("trans_date"),
        "ended_at": F.max("trans_date"),
        **totals,
    }
    buckets = df.groupBy(key, period_number("trans_date", gap))
    return buckets.agg(
        *(value.alias(name) for name, value in aggregates.items())
    ).select(key, *aggregates)


def merge_sessions(sessions: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge partial or complete sessions that overlap or are at most `gap` apart, summing their totals."""
    total_cols = [
        name for name in sessions.columns if name not in (key, "started_at", "ended_at")
    ]
    window = Window.partitionBy(key).orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = ~null_to_false(elapsed_within("reached", "started_at", gap))
    return (
        sessions.withColumn("reached", max_prior_end)
        .withColumn(
            "started_at", F.max(when(is_new_session, col("started_at"))).over(window)
        )
        .groupBy(key, "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in total_cols),
        )
    )
