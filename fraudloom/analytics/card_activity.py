"""Patterns in card and client transaction histories that the four fraud rules don't cover."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit, struct, when

from fraudloom.analytics.terminals import with_city_as_of
from fraudloom.fraud.sequences import (
    TIME_ORDER,
    card_order,
    find_city_hops,
    timed,
    with_city,
)
from fraudloom.fraud.settings import DEFAULT_SETTINGS
from fraudloom.functions.banking import null_to_false, rejected, succeeded
from fraudloom.functions.times import elapsed_within
from fraudloom.operators.medians import add_median_and_mad
from fraudloom.operators.ordering import SlicedOrder, previous
from fraudloom.operators.skew import join_dimension
from fraudloom.operators.trailing import RollingSum, compute_rolling_sums
from fraudloom.schemas import MONEY, MONEY_TOTAL

HOP_LIMIT = DEFAULT_SETTINGS.hop_limit


def add_history_context(
    transactions: DataFrame, terminals: DataFrame, num_lags: int = 3
) -> DataFrame:
    """Return each transaction's position in its card's history, previous city and previous `num_lags` transactions."""

    def prepare_transactions(df: DataFrame) -> DataFrame:
        return df.filter(col("card_num").isNotNull()).withColumn(
            "untimed", col("trans_date").isNull()
        )

    order = SlicedOrder.fit(
        transactions,
        ["card_num"],
        ["untimed", *TIME_ORDER],
        prepare=prepare_transactions,
    )
    lag_suffixes = {"trans_date": "dt", "amt": "amt", "oper_result": "result"}
    lagged = order.with_previous(
        with_city(prepare_transactions(transactions), terminals),
        ["city", *lag_suffixes],
        num_lags,
    )
    return order.with_position(lagged, "card_position").select(
        "trans_id",
        "card_num",
        "card_position",
        "city",
        col(previous("city")).alias("prev_city"),
        *(
            col(previous(name, lag)).alias(f"prev{lag}_{suffix}")
            for lag in range(1, num_lags + 1)
            for name, suffix in lag_suffixes.items()
        ),
    )


def find_city_hops_as_of(
    transactions: DataFrame,
    terminal_history: DataFrame,
    owners: DataFrame,
    max_gap: timedelta = HOP_LIMIT,
) -> DataFrame:
    """Find city hops using terminal locations as of the transaction date, so later moves don't change past results."""
    order = card_order(transactions)
    hops = order.join(
        find_city_hops(
            with_city_as_of(timed(transactions), terminal_history), order, max_gap
        ),
        owners,
    )
    return hops.select(
        "trans_id", "client_id", "trans_date", "city", "prev_trans_id", "prev_city"
    )


def find_client_city_hops(
    transactions: DataFrame,
    terminals: DataFrame,
    owners: DataFrame,
    max_gap: timedelta = HOP_LIMIT,
) -> DataFrame:
    """Find city hops in the combined history of all of a client's cards."""

    def join_owners(df: DataFrame) -> DataFrame:
        return timed(df).join(owners, "card_num")

    owners = owners.select("card_num", "client_id")
    order = SlicedOrder.fit(
        transactions, ["client_id"], TIME_ORDER, prepare=join_owners, reach=1
    )
    enriched = join_dimension(
        with_city(timed(transactions), terminals),
        owners,
        "card_num",
        "inner",
        drawn_from=transactions,
    )
    hops = find_city_hops(enriched, order, max_gap, "card_num")
    same_card = (col("card_num") == col("prev_card_num")).alias("same_card")
    return hops.select(
        "trans_id",
        "client_id",
        "trans_date",
        "city",
        "prev_trans_id",
        "prev_city",
        same_card,
    )


def find_recent_other_city_uses(
    transactions: DataFrame, terminals: DataFrame, max_gap: timedelta = HOP_LIMIT
) -> DataFrame:
    """Find transactions whose card was used in another city at most `max_gap` earlier, with the latest such use.

    That use is the row just before the card's latest change of city, so no pairwise comparison is needed.
    """

    def with_known_city(df: DataFrame) -> DataFrame:
        return with_city(timed(df), terminals).filter(col("city").isNotNull())

    order = SlicedOrder.fit(
        transactions, ["card_num"], TIME_ORDER, prepare=with_known_city, reach=1
    )
    lag_columns = [*TIME_ORDER, "city"]
    previous_city_use = when(
        col("city") != col(previous("city")),
        struct(*(col(previous(name)).alias(f"other_{name}") for name in lag_columns)),
    )
    return (
        order.with_running(
            order.with_previous(with_known_city(transactions), lag_columns),
            maxima={"other": previous_city_use},
        )
        .select("*", "other.*")
        .filter(elapsed_within("other_trans_date", "trans_date", max_gap))
        .select(
            "trans_id",
            "card_num",
            "trans_date",
            "city",
            "other_trans_id",
            "other_trans_date",
            "other_city",
        )
    )


def find_decline_runs(transactions: DataFrame, min_rejections: int = 3) -> DataFrame:
    """Find each run of at least `min_rejections` consecutive rejections on a card, and the transaction that ended it."""
    order = card_order(transactions)
    follows_rejection = rejected(previous("oper_result"))
    is_decreasing = when(
        follows_rejection, col("amt") < col(previous("amt"))
    ).otherwise(col("amt").isNotNull())
    # The row that ends a run keeps the run's number, because only a rejection starts a new one.
    run_rows = order.with_previous(timed(transactions), ["amt", "oper_result"]).filter(
        rejected() | follows_rejection
    )
    return (
        order.with_running(run_rows, sums={"run_no": (~follows_rejection).cast("long")})
        .groupBy("card_num", "run_no")
        .agg(
            F.min(struct(*TIME_ORDER)).alias("first"),
            F.max(when(rejected(), col("trans_date"))).alias("ended_at"),
            count_if(rejected()).alias("reject_count"),
            bool_and(~rejected() | null_to_false(is_decreasing)).alias("amounts_fall"),
            F.max(when(~rejected(), struct("trans_id", "oper_result", "amt"))).alias(
                "next"
            ),
        )
        .filter(col("reject_count") >= min_rejections)
        .select(
            col("first.trans_id").alias("first_trans_id"),
            "card_num",
            col("first.trans_date").alias("started_at"),
            "ended_at",
            "reject_count",
            "amounts_fall",
            col("next.trans_id").alias("next_trans_id"),
            col("next.oper_result").alias("next_result"),
            col("next.amt").alias("next_amt"),
        )
    )


def compute_velocity_features(transactions: DataFrame) -> DataFrame:
    """For each transaction, compute its card's rolling 1-hour and 24-hour counts and amounts, and recent rejections."""
    hour = timedelta(hours=1)
    day = timedelta(hours=24)
    rolling_sums = {
        "count_1h": RollingSum(lit(1), hour),
        "amt_1h": RollingSum(col("amt"), hour),
        "count_24h": RollingSum(lit(1), day),
        "amt_24h": RollingSum(col("amt"), day),
        "rejects_20m": RollingSum(rejected().cast("int"), timedelta(minutes=20)),
    }
    return (
        compute_rolling_sums(
            timed(transactions), card_order(transactions), rolling_sums
        )
        .select("trans_id", "card_num", *rolling_sums)
        .withColumns(
            {name: col(name).cast(MONEY_TOTAL) for name in ("amt_1h", "amt_24h")}
        )
    )


def find_duplicate_charges(
    transactions: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find successful charges repeated within `max_gap` with the same card, terminal, type and amount."""
    charge_keys = ["card_num", "terminal", "oper_type", "amt"]
    filter_charges = partial(
        _filter_successful_charges, needed=[*charge_keys, "trans_date"]
    )
    order = SlicedOrder.fit(
        transactions, charge_keys, TIME_ORDER, prepare=filter_charges
    )
    return (
        order.with_previous(filter_charges(transactions), TIME_ORDER)
        .withColumnsRenamed({previous(name): f"prev_{name}" for name in TIME_ORDER})
        .filter(elapsed_within("prev_trans_date", "trans_date", max_gap))
        .select(
            "trans_id",
            "card_num",
            "terminal",
            "amt",
            "trans_date",
            "prev_trans_id",
            "prev_trans_date",
        )
    )


def find_amount_outliers(
    transactions: DataFrame, mad_threshold: int = 10, min_charges: int = 20
) -> DataFrame:
    """Find charges more than `mad_threshold` median absolute deviations (MAD) above their card's median.

    Cards with fewer than `min_charges` successful charges are skipped.
    """
    filter_charges = partial(_filter_successful_charges, needed=["card_num"])
    order = SlicedOrder.fit(
        transactions, ["card_num"], ["amt", "trans_id"], prepare=filter_charges
    )
    return (
        add_median_and_mad(
            filter_charges(transactions).select("trans_id", "card_num", "amt"), order
        )
        .filter(col("group_size") >= min_charges)
        .filter(col("amt") > col("median") + mad_threshold * col("deviation"))
        .select(
            "trans_id",
            "card_num",
            "amt",
            col("median").alias("median_amt"),
            col("deviation").cast(MONEY).alias("deviation_amt"),
        )
    )


def find_excess_refunds(transactions: DataFrame) -> DataFrame:
    """Find refunds where cumulative refunds exceed cumulative payments for the same card and terminal.

    Only successful transactions count, and refunds are summed by absolute value. `excess_amt` is cumulative refunds
    minus cumulative payments. The `reason` is 'exceeds_payments', or 'no_payment_on_record' if nothing was paid at
    the terminal in the stored history. The latter is weaker evidence: the payment may predate that history.
    """
    partition_keys = ["card_num", "terminal"]
    is_refund = col("oper_type") == "REFUND"

    def filter_payments_and_refunds(df: DataFrame) -> DataFrame:
        is_eligible = succeeded() & (is_refund | (col("oper_type") == "PAYMENT"))
        return (
            df.filter(is_eligible)
            .select("trans_id", *partition_keys, "trans_date", "amt", "oper_type")
            .dropna()
        )

    running_sums = {
        "paid_amt": when(is_refund, 0).otherwise(col("amt")).cast(MONEY_TOTAL),
        "refunded_amt": when(is_refund, F.abs("amt")).cast(MONEY_TOTAL),
    }
    return (
        SlicedOrder.fit(
            transactions,
            partition_keys,
            TIME_ORDER,
            prepare=filter_payments_and_refunds,
        )
        .with_running(filter_payments_and_refunds(transactions), running_sums)
        .filter(is_refund & (col("refunded_amt") > col("paid_amt")))
        .select("trans_id", *partition_keys, "trans_date", "amt", *running_sums)
        .withColumn("excess_amt", col("refunded_amt") - col("paid_amt"))
        .withColumn(
            "reason",
            when(col("paid_amt") > 0, "exceeds_payments").otherwise(
                "no_payment_on_record"
            ),
        )
    )


def _filter_successful_charges(transactions: DataFrame, needed: list[str]) -> DataFrame:
    return transactions.filter(succeeded() & (col("amt") > 0)).dropna(subset=needed)
