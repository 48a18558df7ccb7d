"""Sequence rules over a card's consecutive transactions: city hops and amount probing."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fraudloom.functions.banking import null_to_false, rejected, succeeded
from fraudloom.functions.times import elapsed_within
from fraudloom.operators.ordering import DEFAULT_REACH, SlicedOrder, previous
from fraudloom.operators.skew import join_dimension

# Break timestamp ties by transaction ID so that the ordering is deterministic.
TIME_ORDER = ("trans_date", "trans_id")


def timed(transactions: DataFrame) -> DataFrame:
    """Filter to transactions with a non-null card number and timestamp."""
    return transactions.filter(
        col("card_num").isNotNull() & col("trans_date").isNotNull()
    )


def card_order(transactions: DataFrame, reach: int = DEFAULT_REACH) -> SlicedOrder:
    """Build the chronological ordering of each card's `timed` transactions."""
    return SlicedOrder.fit(transactions, ["card_num"], TIME_ORDER, timed, reach)


def with_city(
    transactions: DataFrame, terminals: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add the terminal's current `city` and any `extra_cols`; null if the terminal is unknown."""
    lookup = terminals.select(
        col("terminal_id").alias("terminal"),
        col("terminal_city").alias("city"),
        *extra_cols,
    )
    return join_dimension(transactions, lookup, "terminal")


def is_city_hop(limit: timedelta) -> Column:
    """Check whether the previous transaction was in a different known city, at most `limit` earlier."""
    city_changed = col("city") != col(previous("city"))
    return null_to_false(
        city_changed & elapsed_within(previous("trans_date"), "trans_date", limit)
    )


def is_amount_probing(rejections: int, limit: timedelta) -> Column:
    """Check for a success directly after `rejections` declines, with strictly decreasing amounts, within `limit`."""
    pattern = succeeded() & elapsed_within(
        previous("trans_date", rejections), "trans_date", limit
    )
    for lag in range(1, rejections + 1):
        amount_decreased = col(previous("amt", lag)) > col(previous("amt", lag - 1))
        pattern &= rejected(previous("oper_result", lag)) & amount_decreased
    return null_to_false(pattern)


def find_city_hops(
    transactions: DataFrame, order: SlicedOrder, limit: timedelta, *extra_cols: str
) -> DataFrame:
    """Return rows that end a city hop in `order`, with `prev_trans_id`, `prev_city` and `prev_*` for `extra_cols`."""
    lag_cols = ["trans_id", "city", *extra_cols]
    hops = order.with_previous(transactions, ["trans_date", *lag_cols]).filter(
        is_city_hop(limit)
    )
    return hops.withColumnsRenamed(
        {previous(name): f"prev_{name}" for name in lag_cols}
    )


def find_amount_probes(
    transactions: DataFrame, order: SlicedOrder, rejections: int, limit: timedelta
) -> DataFrame:
    """Return the successful transaction ending each probing sequence, with its `first_trans_id` and `first_amt`."""
    lagged = order.with_previous(
        transactions, ["trans_id", "trans_date", "amt", "oper_result"], rejections
    )
    probes = lagged.filter(is_amount_probing(rejections, limit))
    return probes.withColumnsRenamed(
        {previous(name, rejections): f"first_{name}" for name in ("trans_id", "amt")}
    )
