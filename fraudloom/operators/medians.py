"""Exact per-key medians that scale to heavily skewed keys."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, row_number, when

from fraudloom.operators.ordering import SlicedOrder
from fraudloom.storage.scratch import pin


def add_median_and_mad(rows: DataFrame, order: SlicedOrder) -> DataFrame:
    """Add each key's `group_size`, `median` and median absolute deviation (`deviation`).

    `order` must sort by a non-null value column and then by an id. The median of n values is the one at position
    ceil(n / 2); it is never interpolated.
    """
    value_col, *id_cols = order.order

    def add_stats(df: DataFrame, add_median: Callable[..., DataFrame]) -> DataFrame:
        df = add_median(df, order.keys, [value_col, *id_cols], "median")
        df = df.withColumn("_distance", F.abs(col(value_col) - col("median"))).drop(
            "group_size"
        )
        return add_median(df, order.keys, ["_distance", *id_cols], "deviation").drop(
            "_distance"
        )

    return order.by_size(
        rows,
        whole=partial(add_stats, add_median=_add_median_by_window),
        cut=partial(add_stats, add_median=_add_median_across_slices),
    )


def _add_median_by_window(
    rows: DataFrame, keys: list[str], order: list[str], name: str
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(order[0])
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = rows.withColumns(
        {
            "_place": row_number().over(ordered_window),
            "group_size": count("*").over(full_window),
        }
    )
    return ranked_df.withColumn(
        name, F.max(when(_is_median_row(), col(order[0]))).over(full_window)
    ).drop("_place")


def _add_median_across_slices(
    rows: DataFrame, keys: list[str], order: list[str], name: str
) -> DataFrame:
    # Only skewed keys that were split into slices get here, so both broadcasts have at most `skew.MAX_SLICES` rows.
    group_sizes_df = rows.groupBy(*keys).agg(count("*").alias("group_size"))
    ranked_df = (
        SlicedOrder.fit(rows, keys, order)
        .with_position(rows, "_place")
        .join(broadcast(group_sizes_df), keys)
    )
    medians_df = pin(
        ranked_df.filter(_is_median_row()).select(
            *keys, "group_size", col(order[0]).alias(name)
        )
    )
    return rows.join(broadcast(medians_df), keys)


def _is_median_row() -> Column:
    return col("_place") == ceil(col("group_size") / 2)
