"""Fraud rule diagnostics: hit distribution, rule overlap, precision and recall, and coverage gaps."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from fraudloom.fraud import sequences
from fraudloom.fraud.rules import (
    Evidence,
    any_flag,
    flag,
    flag_all_transactions,
    flag_transactions,
    hit_count,
    hits,
)
from fraudloom.fraud.settings import (
    ALL_RULES,
    AMOUNT_PROBING,
    CITY_HOP,
    PASSPORT,
    SEQUENCE_RULES,
)
from fraudloom.functions.banking import null_to_false, succeeded, total_amount
from fraudloom.functions.times import day_of
from fraudloom.operators.merge import is_distinct_from
from fraudloom.operators.skew import join_dimension
from fraudloom.sources.master import MasterData
from fraudloom.storage.scratch import pin


def summarize_daily_hits(evidence: Evidence) -> DataFrame:
    """Aggregate hits, transactions, clients and amounts by day and rule. Subtotals count each transaction once."""
    # Emit one row per triggered rule plus an all-rules row per transaction, so only clients need a distinct count.
    counts = {
        **{rule: col(flag(rule)).cast("int") for rule in ALL_RULES},
        None: hit_count(),
    }
    entries = (
        struct(lit(rule).alias("rule_name"), count.alias("hits"))
        for rule, count in counts.items()
    )
    return (
        flag_transactions(evidence)
        .filter(any_flag())
        .select(
            day_of().alias("trans_day"),
            "client_id",
            "amt",
            "oper_result",
            inline(array(*entries)),
        )
        .filter(col("hits") > 0)
        .groupingSets(
            [["trans_day", "rule_name"], ["rule_name"]], "trans_day", "rule_name"
        )
        .agg(
            F.sum("hits").alias("hit_count"),
            F.count("*").alias("trans_count"),
            count_distinct("client_id").alias("client_count"),
            total_amount(succeeded()).alias("success_amt"),
        )
    )


def compute_rule_overlap(evidence: Evidence) -> DataFrame:
    """Aggregate transactions, cards and amounts by combination of triggered rules, including no rules."""
    return (
        flag_all_transactions(evidence)
        .groupBy(*map(flag, ALL_RULES))
        .agg(
            F.count("*").alias("trans_count"),
            count_distinct("card_num").alias("card_count"),
            total_amount().alias("amt_total"),
        )
    )


def find_terminal_hotspots(evidence: Evidence, per_city: int = 3) -> DataFrame:
    """Return the top terminals in each city by number of transactions flagged by the sequence rules."""
    rank_window = Window.partitionBy("terminal_city").orderBy(
        desc("flagged_count"), "trans_count", "terminal_id"
    )
    return (
        flag_all_transactions(evidence, SEQUENCE_RULES)
        .groupBy(col("terminal").alias("terminal_id"))
        .agg(
            count_if(any_flag(SEQUENCE_RULES)).alias("flagged_count"),
            F.count("*").alias("trans_count"),
        )
        .filter(col("flagged_count") > 0)
        .join(
            evidence.terminals.filter(col("terminal_city").isNotNull()), "terminal_id"
        )
        .withColumn("city_rank", row_number().over(rank_window))
        .filter(col("city_rank") <= per_city)
        .select(
            "terminal_id", "terminal_city", "city_rank", "flagged_count", "trans_count"
        )
        .withColumn("flagged_share", col("flagged_count") / col("trans_count"))
    )


def compute_precision_recall(evidence: Evidence, verdicts: DataFrame) -> DataFrame:
    """Compute precision and recall against analyst verdicts, per rule and for all rules combined ('any')."""
    is_fraud = null_to_false(col("is_fraud"))
    is_legitimate = null_to_false(~col("is_fraud"))

    def count_outcomes(rule_name: str, is_flagged: Column) -> Column:
        return struct(
            lit(rule_name).alias("rule_name"),
            count_if(is_flagged).alias("flagged_count"),
            count_if(is_flagged & is_fraud).alias("true_count"),
            count_if(is_flagged & is_legitimate).alias("false_count"),
        )

    # Only flagged transactions are scored against verdicts. False negatives are derived from the confirmed fraud total.
    fraud_count = evidence.transactions.join(
        verdicts.filter("is_fraud"), "trans_id", "left_semi"
    ).agg(F.count("*"))
    scores = [
        *(count_outcomes(rule, col(flag(rule))) for rule in ALL_RULES),
        count_outcomes("any", any_flag()),
    ]
    true_positives = col("true_count")
    return (
        flag_transactions(evidence)
        .filter(any_flag())
        .join(verdicts, "trans_id", "left")
        .agg(array(*scores).alias("scores"))
        .select(inline("scores"))
        .withColumn("missed_count", fraud_count.scalar() - true_positives)
        .withColumn(
            "precision_rate",
            try_divide(true_positives, true_positives + col("false_count")),
        )
        .withColumn(
            "recall_rate",
            try_divide(true_positives, true_positives + col("missed_count")),
        )
    )


def backtest_thresholds(
    evidence: Evidence,
    hop_minutes: Sequence[int] = (15, 30, 60, 120, 240),
    probing_rejections: Sequence[int] = (2, 3, 4),
    probing_minutes: Sequence[int] = (10, 20, 40),
) -> DataFrame:
    """Count sequence rule hits and flagged clients for each threshold setting, using a single sort."""
    trials = {
        (CITY_HOP, 0, minutes): sequences.is_city_hop(timedelta(minutes=minutes))
        for minutes in hop_minutes
    }
    for rejections, minutes in product(probing_rejections, probing_minutes):
        limit = timedelta(minutes=minutes)
        trials[AMOUNT_PROBING, rejections, minutes] = sequences.is_amount_probing(
            rejections, limit
        )

    order = sequences.card_order(evidence.transactions, reach=max(probing_rejections))
    enriched = sequences.with_city(
        sequences.timed(evidence.transactions), evidence.terminals
    )
    lagged = order.with_previous(
        enriched, ["trans_date", "city", "amt", "oper_result"], order.reach
    )
    # Safe to prefilter: each rule's loosest thresholds flag a superset of what its other settings flag.
    is_candidate = trials[CITY_HOP, 0, max(hop_minutes)]
    is_candidate |= trials[
        AMOUNT_PROBING, min(probing_rejections), max(probing_minutes)
    ]
    per_client = (
        order.join(lagged.filter(is_candidate), evidence.owners)
        .groupBy("client_id")
        .agg(
            *(
                count_if(condition).alias(f"trial_{index}")
                for index, condition in enumerate(trials.values())
            )
        )
    )
    outcomes = (
        struct(
            *(
                lit(value).alias(name)
                for name, value in zip(
                    ["rule_name", "rejections", "limit_minutes"], setting
                )
            ),
            coalesce(F.sum(f"trial_{index}"), lit(0)).alias("hit_count"),
            count_if(col(f"trial_{index}") > 0).alias("client_count"),
        )
        for index, setting in enumerate(trials)
    )
    return per_client.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))


def diff_hits_after_load(
    before: Evidence, added: DataFrame, terminals: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Return the hits on existing transactions that are 'new' or 'gone' after a load.

    `added` holds the newly loaded transactions; `terminals` and `blacklist` are the post-load tables.
    The contract rule is skipped because a load cannot affect contracts.
    """
    combined = before.transactions.withColumn("stored", lit(True)).unionByName(
        added, allowMissingColumns=True
    )
    after = replace(
        before, transactions=combined, terminals=terminals, blacklist=blacklist
    )
    rules = (PASSPORT, *SEQUENCE_RULES)
    key_cols = ["trans_id", "rule_name", "card_num", "trans_date"]
    return (
        hits(before, rules)
        .select(*key_cols, lit(-1).alias("change"))
        .union(hits(after, rules).filter("stored").select(*key_cols, lit(1)))
        .groupBy(*key_cols)
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
        .withColumn("change_type", when(col("change") > 0, "new").otherwise("gone"))
        .select("trans_id", "rule_name", "change_type", "card_num", "trans_date")
    )


def diff_hits_after_owner_change(before: Evidence, owners: DataFrame) -> DataFrame:
    """Return the hits that are 'new', 'gone' or 'reassigned' to another client or passport given updated `owners`.

    Hits are independent across cards, so only cards whose owner or documents changed are re-evaluated.
    """
    owner_attrs = struct(
        "client_id", "passport_num", "passport_valid_to", "account_valid_to"
    )
    old = before.owners.select("card_num", owner_attrs.alias("old"))
    new = owners.select("card_num", owner_attrs.alias("new"))
    changed = pin(
        old.join(new, "card_num", "full").filter(
            is_distinct_from(col("old"), col("new"))
        )
    )
    affected = replace(
        before,
        transactions=pin(
            join_dimension(before.transactions, changed, "card_num", "left_semi")
        ),
    )
    key_cols = ["trans_id", "rule_name", "card_num", "trans_date"]
    change = col("change")
    deltas = hits(affected).select(*key_cols, lit(-1).alias("change"))
    deltas = deltas.union(
        hits(replace(affected, owners=owners)).select(*key_cols, lit(1))
    )
    net_changes = deltas.groupBy(*key_cols).agg(F.sum("change").alias("change"))
    owner_cols = {
        f"{side}_{name}": col(side)[field]
        for side in ("old", "new")
        for name, field in (("client_id", "client_id"), ("passport", "passport_num"))
    }
    reassigned = is_distinct_from(
        array("old_client_id", "old_passport"), array("new_client_id", "new_passport")
    )
    return (
        join_dimension(
            net_changes, changed, "card_num", "inner", drawn_from=affected.transactions
        )
        .withColumns(owner_cols)
        .withColumn(
            "change_type",
            when(change < 0, "gone")
            .when(change > 0, "new")
            .when(reassigned, "reassigned"),
        )
        .filter(col("change_type").isNotNull())
        .select(
            "trans_id",
            "rule_name",
            "change_type",
            "card_num",
            "trans_date",
            *owner_cols,
        )
    )


def find_coverage_gaps(
    transactions: DataFrame, terminals: DataFrame, master: MasterData
) -> DataFrame:
    """Aggregate transactions by day and the first data quality issue that prevents full rule evaluation."""
    reason = (
        when(col("trans_date").isNull(), "no_time")
        .when(col("has_account").isNull(), "unknown_card")
        .when(~col("has_account"), "no_account")
        .when(~col("has_client"), "no_client")
        .when(col("terminal_id").isNull(), "unknown_terminal")
        .when(col("city").isNull(), "no_city")
        .when(col("amt").isNull(), "no_amount")
        .otherwise("covered")
    )
    enriched = sequences.with_city(transactions, terminals, "terminal_id")
    return (
        join_dimension(
            enriched, master.card_links(), "card_num", drawn_from=transactions
        )
        .groupBy(day_of().alias("trans_day"), reason.alias("reason"))
        .agg(F.count("*").alias("trans_count"), total_amount().alias("amt_total"))
    )
