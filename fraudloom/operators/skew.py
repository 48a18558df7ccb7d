"""Data skew handling: a per-task row limit for each key, and joins that keep hot keys within it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

MIN_SLICE_ROWS_SETTING = "spark.fraudloom.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000

# Approximate maximum number of slices per table. This bounds the hot key and slice boundary tables, which are
# the only data that the operators collect or broadcast without checking Spark's size estimate.
MAX_SLICES = 32_768
# With `MAX_SLICES`, this caps the sample for hot key detection at about two million rows, regardless of table size.
SAMPLES_PER_SLICE = 64

_SLICES_PER_TASK = 4
# Tables that fit in one minimum-size slice at this row width skip skew detection, which would cost more than it saves.
_SMALL_TABLE_BYTES_PER_ROW = 64


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def compute_slice_size(table: DataFrame) -> int | None:
    """Return the row count above which a key is split, or None if `table` is too small to need splitting.

    A slice is a fraction of an average task's input. This counts `table`, so it should be materialized or cheap
    to compute.
    """
    spark = table.sparkSession
    min_rows = max(
        int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))), 1
    )
    if estimate_size_bytes(table) <= min_rows * _SMALL_TABLE_BYTES_PER_ROW:
        return None
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    row_count = table.count()
    return (
        max(min_rows, row_count // min(num_tasks * _SLICES_PER_TASK, MAX_SLICES))
        if row_count > min_rows
        else None
    )


def stable_row_position() -> Column:
    """Return a positional row ID for a materialized table, which can salt even exact duplicate rows.

    Do not use this after a shuffle, where row order may change when a task is retried.
    """
    return monotonically_increasing_id()


@dataclass(frozen=True)
class Salting:
    """A salted join on `key` that limits each task to one slice of any key.

    Rows with a `hot` or null key are salted by a hash of `spread_by`. Only the dimension rows for hot keys are
    replicated. Adaptive query execution would instead replicate a whole partition for every split, and it cannot
    split a join with an aggregate on the same key at all.
    """

    key: str
    spread_by: str | Column
    hot: DataFrame | None = None

    @classmethod
    def fit(cls, table: DataFrame, key: str, spread_by: str | Column) -> "Salting":
        """Detect hot keys by sampling a materialized table. Keys that the sample misses are left unsalted."""
        slice_size = compute_slice_size(table)
        if slice_size is None:
            return cls(key, spread_by)
        stride = min(SAMPLES_PER_SLICE, slice_size)
        key_counts = (
            table.select(key)
            .sample(stride / slice_size, seed=0)
            .dropna()
            .groupBy(key)
            .count()
        )
        hot_keys = key_counts.filter(col("count") > stride).select(
            key, ceil(col("count") / stride).alias("_ways")
        )
        return cls(
            key,
            spread_by,
            table.sparkSession.createDataFrame(
                hot_keys.toArrow(), hot_keys.schema.toNullable()
            ),
        )

    def join(
        self, df: DataFrame, dim_df: DataFrame, how: str, where: Column | None = None
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join on the key and the optional extra condition `where`."""
        if self.hot is None:
            return _join(df, dim_df, [self.key], how, where)
        hot_keys = broadcast(self.hot)
        num_salts = coalesce("_ways", lit(1))
        salt = pmod(
            xxhash64(self.spread_by),
            when(col(self.key).isNull(), MAX_SLICES).otherwise(num_salts),
        )
        salted = df.join(hot_keys, self.key, "left").withColumn("_salt", salt)
        replicated = dim_df.join(hot_keys, self.key, "left").withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return _join(
            salted.drop("_ways"),
            replicated.drop("_ways"),
            [self.key, "_salt"],
            how,
            where,
        ).drop("_salt")


def join_dimension(
    df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: str | Column = "trans_id",
    drawn_from: DataFrame | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Join a dimension with few rows per key, using auto-broadcast if it is small and `Salting` otherwise.

    If `df` is expensive to compute, pass its materialized source as `drawn_from` to detect hot keys there instead.
    """
    if fits_broadcast(dim_df):
        return _join(df, dim_df, [key], how, where)
    return Salting.fit(df if drawn_from is None else drawn_from, key, spread_by).join(
        df, dim_df, how, where
    )


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, where: Column | None
) -> DataFrame:
    if where is None:
        return left.join(right, keys, how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in right_aliases.items()]
    return left.join(
        right.withColumnsRenamed(right_aliases), [*key_conditions, where], how
    ).drop(*right_aliases.values())
