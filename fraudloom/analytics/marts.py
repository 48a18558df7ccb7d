"""Data marts published for analysts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    getbit,
    grouping_id,
    lit,
    sequence,
    shiftright,
    unix_date,
)

from fraudloom.fraud.documents import (
    count_effective_entries,
    has_expired_contract,
    with_blacklist_dates,
)
from fraudloom.fraud.rules import Evidence
from fraudloom.fraud.sequences import with_city
from fraudloom.functions.banking import rejected, succeeded, total_amount
from fraudloom.functions.times import day_of, is_expired
from fraudloom.operators.skew import join_dimension

_DIMENSIONS = ("trans_day", "city", "oper_type")


def enrich_transactions(evidence: Evidence) -> DataFrame:
    """Return exactly one row per transaction, with its terminal, its owner and the owner's document status."""
    enriched = with_city(evidence.transactions, evidence.terminals, "terminal_type")
    owners = with_blacklist_dates(evidence.owners, evidence.blacklist)
    return join_dimension(
        enriched, owners, "card_num", drawn_from=evidence.transactions
    ).select(
        "trans_id",
        day_of().alias("trans_day"),
        "card_num",
        "amt",
        "oper_result",
        "terminal_type",
        col("city").alias("terminal_city"),
        "account_num",
        "client_id",
        is_expired("passport_valid_to", day_of()).alias("passport_expired"),
        has_expired_contract(day_of()).alias("contract_expired"),
        count_effective_entries().cast("long").alias("blacklist_entries"),
    )


def turnover_cube(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Build a cube of counts, amounts and exact distinct card counts over day, city and operation type.

    `total_level` is the grouping id: it adds 4, 2 and 1 when day, city and type, respectively, are rolled up.
    """
    enriched = with_city(transactions, terminals)
    measures = ["trans_count", "reject_count", "success_amt"]
    totals = (
        enriched.groupBy(day_of().alias("trans_day"), "city", "oper_type")
        .agg(count("*"), count_if(rejected()), total_amount(succeeded()))
        .toDF(*_DIMENSIONS, *measures)
        .cube(*_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            *(F.sum(name).alias(name) for name in measures)
        )
    )
    return (
        totals.unionByName(
            _get_distinct_cards_per_cell(enriched), allowMissingColumns=True
        )
        .groupBy("total_level", *_DIMENSIONS)
        .agg(
            *(F.max(name).alias(name) for name in measures),
            count("card_num").alias("card_count")
        )
    )


def _get_distinct_cards_per_cell(df: DataFrame) -> DataFrame:
    """Return one row per distinct card in each cube cell.

    A distinct count inside a cube would shuffle every transaction eight times. Instead, each card's active days are
    encoded as 64-day bitmasks, so the transactions are shuffled once and only the masks are rolled up.
    """
    epoch_day = unix_date(day_of())
    day_bit = call_function(
        "shiftleft", lit(1).cast("long"), coalesce(epoch_day, lit(0))
    )
    masks = (
        df.filter(col("card_num").isNotNull())
        .groupBy(
            "card_num", shiftright(epoch_day, 6).alias("block"), "city", "oper_type"
        )
        .agg(bit_or(day_bit).alias("days"))
    )
    grouping_sets = [
        ["card_num", "block", *subset]
        for subset in ([], ["city"], ["oper_type"], ["city", "oper_type"])
    ]
    rolled_up = masks.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        grouping_id().cast("int").alias("total_level"), bit_or("days").alias("days")
    )
    by_day = (
        rolled_up.withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(getbit("days", "bit") == 1)
        .withColumn("trans_day", date_from_unix_date(col("block") * 64 + col("bit")))
        .select("total_level", *_DIMENSIONS, "card_num")
    )
    all_days = rolled_up.select(
        (col("total_level") + 4).alias("total_level"), "city", "oper_type", "card_num"
    )
    return by_day.unionByName(all_days.distinct(), allowMissingColumns=True)
