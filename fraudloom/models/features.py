"""Point-in-time transaction features."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, log1p, try_divide, when

from fraudloom.fraud.sequences import TIME_ORDER, card_order, timed, with_city
from fraudloom.functions.banking import null_to_false, rejected
from fraudloom.functions.times import elapsed_within, seconds_between
from fraudloom.operators.ordering import SlicedOrder, previous

# Logarithms are summed as fixed-point integers (millionths), so the result doesn't depend on summation order.
LOG_SCALE = 1_000_000

_LOOKBACK_ROWS = 3
_RECENT_INTERVAL = timedelta(hours=1)


def scaled_log_amount() -> Column:
    """Return `log1p(abs(amt))` scaled by `LOG_SCALE` as a long, or null if the amount is null."""
    return (log1p(F.abs("amt")) * LOG_SCALE).cast("long")


def add_behavioural_features(
    transactions: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Return every timestamped transaction with features based on its card's prior history, without lookahead.

    Adds `terminal_type`, `city` and:

    - `earlier_uses`: the number of the card's earlier transactions
    - `city_share`: the share of those that were in this city
    - `amount_excess`: the log ratio of the amount to the card's typical amount
    - `idle_seconds`: the time since the card's previous transaction
    - `recent_uses`, `recent_rejections`: how many of the previous three were in the past hour, and were rejected
    - `city_changed`, `amount_fell`: compared with the previous transaction

    A feature is null if the card, history, city or amount it depends on is missing.
    """
    with_city_df = with_city(timed(transactions), terminals, "terminal_type")
    # Unlike `city`, this key is never null, so counts of transactions without a city also carry across slices.
    city_key = concat_ws(":", lit("city"), "city")
    order = card_order(transactions)
    log_amount = scaled_log_amount()

    lags = range(1, _LOOKBACK_ROWS + 1)
    is_recent = {
        lag: null_to_false(
            elapsed_within(previous("trans_date", lag), "trans_date", _RECENT_INTERVAL)
        )
        for lag in lags
    }
    is_recent_rejection = {
        lag: is_recent[lag] & rejected(previous("oper_result", lag)) for lag in lags
    }
    lag_features = {
        "idle_seconds": seconds_between(previous("trans_date"), "trans_date"),
        "recent_uses": sum(is_recent[lag].cast("int") for lag in lags),
        "recent_rejections": sum(is_recent_rejection[lag].cast("int") for lag in lags),
        "city_changed": col("city") != col(previous("city")),
        "amount_fell": col("amt") < col(previous("amt")),
    }
    running_sum_inputs = {
        "uses": lit(1),
        "priced": log_amount.isNotNull().cast("int"),
        "units": log_amount,
    }

    # All three steps reuse the slices from a single shuffle by card.
    df = order.with_previous(
        with_city_df, ["trans_date", "amt", "oper_result", "city"], _LOOKBACK_ROWS
    ).withColumns(lag_features)
    df = order.with_running(
        df, running_sum_inputs, drawn_from=timed(transactions)
    ).withColumn("place", city_key)
    df = order.with_position(
        df,
        "uses_in_city",
        within=["place"],
        drawn_from=with_city_df.withColumn("place", city_key),
    )

    prior_count = col("uses") - 1
    prior_mean_log_amount = try_divide(col("units") - log_amount, col("priced") - 1)
    features_df = order.release(df).select(
        *transactions.columns,
        "terminal_type",
        "city",
        prior_count.alias("earlier_uses"),
        when(
            col("city").isNotNull(), try_divide(col("uses_in_city") - 1, prior_count)
        ).alias("city_share"),
        ((log_amount - prior_mean_log_amount) / LOG_SCALE).alias("amount_excess"),
        *lag_features,
    )
    null_card_df = transactions.filter(
        col("card_num").isNull() & col("trans_date").isNotNull()
    )
    return features_df.unionByName(
        with_city(null_card_df, terminals, "terminal_type"), allowMissingColumns=True
    )
