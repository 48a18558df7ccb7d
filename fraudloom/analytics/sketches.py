"""Approximate aggregations using mergeable sketches, which avoid shuffling every card or amount."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    struct,
    trunc,
    xxhash64,
)

from fraudloom.fraud.sequences import timed, with_city
from fraudloom.functions.times import day_of
from fraudloom.schemas import MONEY

# 2^14 registers: a standard error of 0.8% in at most 16 kB.
_HLL_REGISTER_BITS = 14
# A rank error of about 0.02% at 99% confidence.
_KLL_SIZE = 16_384
# The count error is at most 3.5 / 8192 of the total row count, or about 0.04%.
_TRACKED_KEYS = 6_000
# Merge sketches in two stages so that no single task receives a sketch from every scan task.
_MERGE_BUCKETS = 256


def daily_card_summaries(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Compute the transaction count and a HyperLogLog sketch of card numbers per city and day."""
    card_sketch = hll_sketch_agg(xxhash64("card_num"), _HLL_REGISTER_BITS)
    by_city_day = with_city(timed(transactions), terminals).groupBy(
        "city", day_of().alias("trans_day")
    )
    return by_city_day.agg(count("*").alias("trans_count"), card_sketch.alias("cards"))


def active_cards(summaries: DataFrame) -> DataFrame:
    """Estimate distinct cards per city by day, by week (starting Monday) and overall by merging daily sketches."""
    starts = {
        "day": col("trans_day"),
        "week": trunc("trans_day", "week"),
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(name).alias("period_type"), day.alias("period_start"))
        for name, day in starts.items()
    )
    return (
        summaries.select("*", inline(array(*periods)))
        .groupBy("city", "period_type", "period_start")
        .agg(
            F.sum("trans_count").alias("trans_count"),
            hll_sketch_estimate(hll_union_agg("cards")).alias("active_cards"),
        )
    )


def estimate_amount_percentiles(
    transactions: DataFrame,
    terminals: DataFrame,
    percents: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate amount percentiles by terminal type, operation type and result.

    The sketch stores integer kopecks rather than floats, so each estimate is an amount present in the data.
    """
    keys = ["terminal_type", "oper_type", "oper_result"]
    amount_sketch = kll_sketch_agg_bigint((col("amt") * 100).cast("long"), _KLL_SIZE)

    def estimate_percentile(percent: int) -> Column:
        estimate = kll_sketch_get_quantile_bigint("kopecks", lit(percent / 100))
        return (
            (estimate.cast("decimal(20,0)") / 100).cast(MONEY).alias(f"p{percent}_amt")
        )

    return (
        with_city(
            transactions.filter(col("amt").isNotNull()), terminals, "terminal_type"
        )
        .groupBy(*keys, _merge_bucket())
        .agg(count("*").alias("trans_count"), amount_sketch.alias("kopecks"))
        .groupBy(*keys)
        .agg(
            F.sum("trans_count").alias("trans_count"),
            kll_merge_agg_bigint("kopecks", _KLL_SIZE).alias("kopecks"),
        )
        .select(*keys, "trans_count", *map(estimate_percentile, percents))
    )


def find_heavy_hitters(transactions: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the cards and terminals estimated to account for at least `min_share` of transactions."""

    def estimate_top_keys(key_type: str, column: str) -> DataFrame:
        max_keys = lit(_TRACKED_KEYS)
        sketch = call_function("approx_top_k_accumulate", col(column), max_keys)
        merged = call_function("approx_top_k_combine", col("summary"), max_keys)
        return (
            transactions.filter(col(column).isNotNull())
            .groupBy(_merge_bucket())
            .agg(count("*").alias("total"), sketch.alias("summary"))
            .groupBy(lit(key_type).alias("key_type"))
            .agg(F.sum("total").alias("total"), merged.alias("summary"))
            .select(
                "key_type",
                inline(
                    call_function("approx_top_k_estimate", col("summary"), max_keys)
                ),
                "total",
            )
            .toDF("key_type", "key_value", "estimated_count", "total_count")
        )

    counts = reduce(
        DataFrame.union,
        [
            estimate_top_keys("card", "card_num"),
            estimate_top_keys("terminal", "terminal"),
        ],
    )
    return counts.filter(col("estimated_count") >= min_share * col("total_count"))


def _merge_bucket() -> Column:
    return pmod(spark_partition_id(), lit(_MERGE_BUCKETS)).alias("lane")
