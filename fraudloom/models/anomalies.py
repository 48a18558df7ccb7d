"""Unsupervised anomaly scoring of transactions against per-card baselines."""

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
)

from fraudloom.fraud.sequences import card_order, timed, with_city
from fraudloom.functions.times import seconds_between
from fraudloom.models.features import LOG_SCALE, scaled_log_amount
from fraudloom.operators.ordering import previous

# Card baselines are smoothed with a prior worth this many typical transactions, which stabilises short histories.
_PRIOR_TRANSACTION_COUNT = 10
_PRIOR_VARIANCE = 1.0
_PRIOR_IDLE_SECONDS = 24 * 3600
# Gaps between transactions shorter than this are about equally suspicious.
_SHORT_GAP_SECONDS = 3600
_HOURS_PER_BUCKET = 3
_HOUR_BUCKETS = range(24 // _HOURS_PER_BUCKET)


def compute_anomaly_scores(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Compute an `anomaly_score` for each transaction that has a card and a timestamp.

    The score sums the surprisal (negative log probability) of four signals: an unusually high amount for the card,
    a rare hour, an unusual city, and a short gap since the previous transaction.
    """
    with_city_df = with_city(timed(transactions), terminals)
    order = card_order(transactions, reach=1)
    features_df = order.join(
        order.with_previous(with_city_df, ["trans_date"]),
        _build_card_baselines(with_city_df),
    )
    surprisals = [
        _amount_surprisal(),
        _hour_surprisal(_compute_hourly_shares(transactions)),
        _city_surprisal(),
        _velocity_surprisal(),
    ]
    total = sum(coalesce(surprisal, lit(0.0)) for surprisal in surprisals)
    return features_df.select("trans_id", "card_num", total.alias("anomaly_score"))


def _build_card_baselines(df: DataFrame) -> DataFrame:
    """Aggregate transactions into one fixed-size row of baseline statistics per card."""
    log_amount = scaled_log_amount()
    has_city = col("city").isNotNull()
    aggregations = {
        "uses": count("*"),
        "priced": count("amt"),
        "logs": F.sum(log_amount),
        "squares": F.sum((log_amount * log_amount / LOG_SCALE).cast("long")),
        **{
            f"band_{bucket}": count_if(_hour_bucket() == bucket)
            for bucket in _HOUR_BUCKETS
        },
    }
    city_stats_df = df.groupBy("card_num", "city").agg(
        *(expr.alias(name) for name, expr in aggregations.items()),
        F.min("trans_date").alias("first_use"),
        F.max("trans_date").alias("last_use"),
    )
    return city_stats_df.groupBy("card_num").agg(
        *(F.sum(name).alias(name) for name in aggregations),
        F.min("first_use").alias("first_use"),
        F.max("last_use").alias("last_use"),
        F.max(when(has_city, struct("uses", "city"))).alias("home"),
        F.sum(when(has_city, col("uses"))).alias("located"),
        count("city").alias("cities"),
    )


def _compute_hourly_shares(transactions: DataFrame) -> list[float]:
    """Return the share of transactions in each hour of the day, with Laplace smoothing."""
    hourly_counts = dict(
        timed(transactions).groupBy(F.hour("trans_date")).count().collect()
    )
    return [
        (hourly_counts.get(hour, 0) + 1) / (sum(hourly_counts.values()) + 24)
        for hour in range(24)
    ]


def _hour_bucket() -> Column:
    return (F.hour("trans_date") / _HOURS_PER_BUCKET).cast("int")


def _amount_surprisal() -> Column:
    """Score high amounts with Student's t (four degrees of freedom), so one outlier can't dominate other signals."""
    log_sum = col("logs") / LOG_SCALE
    sum_of_squares = col("squares") / LOG_SCALE
    mean = try_divide(log_sum, col("priced"))
    variance = (
        sum_of_squares - log_sum * mean + _PRIOR_TRANSACTION_COUNT * _PRIOR_VARIANCE
    ) / (col("priced") + _PRIOR_TRANSACTION_COUNT)
    excess = greatest(scaled_log_amount() / LOG_SCALE - mean, lit(0.0))
    return 2.5 * log1p(excess**2 / variance / 4)


def _hour_surprisal(hourly_shares: list[float]) -> Column:
    """Score the hour on an equal blend of card and global frequencies, so one night of fraud can't look normal."""
    global_share = get(
        lit([sum(shares) for shares in batched(hourly_shares, _HOURS_PER_BUCKET)]),
        _hour_bucket(),
    )
    others_in_bucket = (
        get(array(*(f"band_{bucket}" for bucket in _HOUR_BUCKETS)), _hour_bucket()) - 1
    )
    card_share = (others_in_bucket + _PRIOR_TRANSACTION_COUNT * global_share) / (
        col("uses") - 1 + _PRIOR_TRANSACTION_COUNT
    )
    return -log(
        get(lit(hourly_shares), F.hour("trans_date")) * sqrt(card_share / global_share)
    )


def _city_surprisal() -> Column:
    """Score the city, using the observed share for the card's top city and an even split of the rest for the others."""
    avg_other_city_count = try_divide(
        col("located") - col("home.uses"), col("cities") - 1
    )
    is_home_city = col("city") == col("home.city")
    return -log(
        when(is_home_city, col("home.uses")).when(~is_home_city, avg_other_city_count)
        / col("located")
    )


def _velocity_surprisal() -> Column:
    mean_gap = (seconds_between("first_use", "last_use") + _PRIOR_IDLE_SECONDS) / col(
        "uses"
    )
    return (
        log1p(
            mean_gap
            / (
                seconds_between(previous("trans_date"), "trans_date")
                + _SHORT_GAP_SECONDS
            )
        )
        / 2
    )
