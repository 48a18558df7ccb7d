"""Checks that supplement the document rules: near matches, late blacklist entries, shared passports and expiring documents."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    stack,
    struct,
)

from fraudloom.functions.banking import passport_digits, succeeded, total_amount
from fraudloom.functions.times import day_of
from fraudloom.operators.skew import join_dimension
from fraudloom.sources.master import MasterData


def find_near_matches(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Match clients to blacklist entries whose passport numbers have the same digits but different formatting.

    Distinct variants are paired first, so the holders of a common passport are never joined to its exact matches.
    """
    holders = clients.select("client_id", col("passport_num").alias("client_passport"))
    entries = blacklist.select(col("passport_num").alias("listed_passport"), "entry_dt")

    def get_passport_variants(df: DataFrame, column: str) -> DataFrame:
        return (
            df.select(column)
            .distinct()
            .withColumn("digits", passport_digits(column))
            .filter(col("digits") != "")
        )

    blacklist_variants = get_passport_variants(entries, "listed_passport")
    exact_match_flags = blacklist_variants.select(
        col("listed_passport").alias("client_passport"),
        lit(True).alias("also_listed_exactly"),
    )
    pairs = (
        get_passport_variants(holders, "client_passport")
        .join(exact_match_flags, "client_passport", "left")
        .join(blacklist_variants, "digits")
        .filter(col("client_passport") != col("listed_passport"))
        .fillna(False)
    )
    matched_entries = join_dimension(
        entries, pairs, "listed_passport", "inner", spread_by="entry_dt"
    )
    return join_dimension(
        holders, matched_entries, "client_passport", "inner", spread_by="client_id"
    ).select(
        "client_id",
        "listed_passport",
        "entry_dt",
        "client_passport",
        "also_listed_exactly",
    )


def compute_backdated_exposure(
    transactions: DataFrame, blacklist: DataFrame, owners: DataFrame
) -> DataFrame:
    """For each blacklist entry, total its holders' card spending between its effective date and its load time."""
    delay_days = datediff(day_of("learned_at"), "entry_dt")
    late_entries = blacklist.select(
        "passport_num", "entry_dt", col("load_dt").alias("learned_at")
    ).filter(delay_days >= 0)
    blacklisted_cards = join_dimension(
        owners, late_entries, "passport_num", "inner", spread_by="card_num"
    )
    return (
        join_dimension(
            transactions.filter(succeeded()),
            blacklisted_cards,
            "card_num",
            "inner",
            drawn_from=transactions,
        )
        .filter((col("entry_dt") <= day_of()) & (col("trans_date") < col("learned_at")))
        .groupBy("passport_num", "entry_dt", delay_days.alias("delay_days"))
        .agg(
            count("*").alias("trans_count"),
            count_distinct("card_num").alias("card_count"),
            total_amount().alias("amt_total"),
        )
    )


def find_shared_passports(master: MasterData, blacklist: DataFrame) -> DataFrame:
    """Find passports shared by multiple client records, with name and card counts and the earliest blacklist date."""
    cards_per_client = (
        master.accounts.join(master.cards.groupBy("account_num").count(), "account_num")
        .groupBy(col("client").alias("client_id"))
        .agg(F.sum("count").alias("cards"))
    )
    holder_stats = (
        master.clients.filter(col("passport_num").isNotNull())
        .join(cards_per_client, "client_id", "left")
        .groupBy("passport_num")
        .agg(
            count("*").alias("client_count"),
            F.min("client_id").alias("first_client_id"),
            count_distinct(struct("last_name", "first_name", "patronymic")).alias(
                "name_count"
            ),
            coalesce(F.sum("cards"), lit(0)).alias("card_count"),
        )
    )
    first_entries = blacklist.groupBy("passport_num").agg(
        F.min("entry_dt").alias("blacklisted_from")
    )
    return holder_stats.filter(col("client_count") > 1).join(
        first_entries, "passport_num", "left"
    )


def find_expiring_documents(
    transactions: DataFrame,
    owners: DataFrame,
    as_of: date,
    notice_days: int = 30,
    active_days: int = 30,
) -> DataFrame:
    """Find cards used in the `active_days` before `as_of` whose passport or contract expires in the next `notice_days`."""
    documents = stack(
        lit(2),
        lit("passport"),
        "passport_valid_to",
        lit("contract"),
        "account_valid_to",
    ).alias("document_type", "valid_to")
    expiring = (
        owners.select("card_num", "client_id", "phone", documents)
        .withColumn("days_left", datediff("valid_to", lit(as_of)))
        .filter(col("days_left").between(0, notice_days))
    )
    active_cards = (
        transactions.filter(
            day_of().between(
                as_of - timedelta(days=active_days), as_of - timedelta(days=1)
            )
        )
        .groupBy("card_num")
        .agg(count("*").alias("recent_transactions"))
    )
    return expiring.join(active_cards, "card_num").select(
        "card_num",
        "document_type",
        "client_id",
        "phone",
        "valid_to",
        "days_left",
        "recent_transactions",
    )
