"""Sequential covering to learn short, interpretable rules for confirmed fraud that the four existing rules miss.

Each transaction is encoded as a bitmask of the conditions it satisfies, and counts are aggregated by mask.
The search runs over those aggregates, whose size is bounded by the number of conditions rather than the data volume.
"""

import math
from datetime import datetime
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    col,
    concat_ws,
    desc,
    explode,
    from_json,
    getbit,
    lit,
    posexplode,
    try_divide,
    when,
)

from fraudloom.fraud.rules import Evidence, any_flag, flag_transactions
from fraudloom.functions.banking import rejected, succeeded
from fraudloom.functions.times import timestamp_literal
from fraudloom.models.features import add_behavioural_features
from fraudloom.operators.narrowing import add_prefilter_flag
from fraudloom.storage.scratch import pin

# The F-beta score used to rank candidates weights precision twice as much as recall.
_BETA = 0.5


class Condition(NamedTuple):
    """A predicate available to rules. A rule uses at most one condition per `topic`."""

    topic: str
    text: str
    test: Column


def build_candidate_conditions() -> list[Condition]:
    """Build the candidate rule conditions over the output columns of `add_behavioural_features`."""
    hour = F.hour("trans_date")
    amount_excess = col("amount_excess")
    idle_seconds = col("idle_seconds")
    return [
        *(
            Condition(
                "clock",
                f"from {start:02}:00 to {start + 5:02}:59",
                hour.between(start, start + 5),
            )
            for start in (0, 6, 12, 18)
        ),
        Condition("clock", "from 23:00 to 06:59", (hour >= 23) | (hour <= 6)),
        *(
            Condition(
                "amount", f"amount of {threshold} or more", col("amt") >= threshold
            )
            for threshold in (1000, 5000, 20000)
        ),
        *(
            Condition(
                "excess",
                f"over {n} times the card's usual amount",
                amount_excess > math.log(n),
            )
            for n in (2, 4, 8)
        ),
        Condition(
            "city",
            "in a city with under a third of the card's earlier use",
            col("city_share") < 1 / 3,
        ),
        Condition("city", "first use of the card in this city", col("city_share") == 0),
        Condition("city", "at a terminal without a known city", col("city").isNull()),
        Condition("move", "in another city than the previous use", col("city_changed")),
        *(
            Condition(
                "pace",
                f"within {n} minutes of the previous use",
                idle_seconds <= 60 * n,
            )
            for n in (10, 60)
        ),
        Condition(
            "past", "after a rejection in the past hour", col("recent_rejections") > 0
        ),
        Condition("result", "rejected", rejected()),
        Condition("result", "successful", succeeded()),
        *(
            Condition("type", f"of type {t}", col("oper_type") == t)
            for t in ("PAYMENT", "WITHDRAW", "TRANSFER")
        ),
    ]


def discover_rules(
    evidence: Evidence,
    verdicts: DataFrame,
    cutoff: datetime,
    max_conditions: int = 3,
    least_found: int = 3,
    least_precision: float = 0.5,
) -> DataFrame:
    """Learn candidate rules from labelled transactions before `cutoff` and evaluate them on the later ones.

    Each iteration greedily selects the best rule for the fraud not yet covered, until no rule matches at least
    `least_found` frauds with a precision of at least `least_precision`. Transactions flagged by the four existing rules
    are excluded. `alert_count` is the number of remaining transactions a rule would flag, labelled or not.
    """
    conditions = build_candidate_conditions()
    mask_counts_df = pin(
        _count_by_condition_mask(evidence, verdicts, cutoff, conditions)
    )
    candidates = [
        sum(1 << bit for bit in bits)
        for length in range(1, max_conditions + 1)
        for bits in combinations(range(len(conditions)), length)
        if len({conditions[bit].topic for bit in bits}) == length
    ]
    rules = []
    uncovered_df = mask_counts_df.filter(col("decided") > 0)
    while rule := _select_best_rule(
        uncovered_df, candidates, least_found, least_precision
    ):
        rules.append(rule)
        uncovered_df = uncovered_df.filter(~_matches_rule(lit(rule)))
    return _evaluate_rules(mask_counts_df, rules, conditions)


def _count_by_condition_mask(
    evidence: Evidence,
    verdicts: DataFrame,
    cutoff: datetime,
    conditions: list[Condition],
) -> DataFrame:
    mask = sum(
        when(condition.test, 1 << bit).otherwise(0)
        for bit, condition in enumerate(conditions)
    )
    is_training = col("earlier")
    is_labelled = col("is_fraud").isNotNull()
    is_fraud = col("is_fraud")
    flagged_df = pin(flag_transactions(evidence).filter(any_flag()).select("trans_id"))
    masks_df = add_behavioural_features(
        evidence.transactions, evidence.terminals
    ).select(
        "trans_id",
        (col("trans_date") < timestamp_literal(cutoff)).alias("earlier"),
        mask.cast("long").alias("mask"),
    )

    def count_if(predicate: Column) -> Column:
        return F.sum(when(predicate, col("count")).otherwise(0))

    # Most transactions are neither flagged nor reviewed. Nulling their ids lets them aggregate before the shuffle.
    return (
        add_prefilter_flag(
            masks_df, flagged_df.union(verdicts.select("trans_id")), "trans_id"
        )
        .groupBy(
            when(col("maybe_wanted"), col("trans_id")).alias("trans_id"),
            "earlier",
            "mask",
        )
        .count()
        .join(flagged_df, "trans_id", "left_anti")
        .join(verdicts, "trans_id", "left")
        .groupBy("mask")
        .agg(
            F.sum("count").alias("alerts"),
            count_if(is_training & is_labelled).alias("decided"),
            count_if(is_training & is_fraud).alias("fraud"),
            count_if(~is_training & is_labelled).alias("later_decided"),
            count_if(~is_training & is_fraud).alias("later_fraud"),
        )
    )


def _matches_rule(rule: Column) -> Column:
    return col("mask").bitwiseAND(rule) == rule


def _mask_array_literal(rules: list[int]) -> Column:
    """Build an array of rule masks that is sent to Spark as a single literal."""
    return from_json(lit(str(rules)), "array<bigint>")


def _select_best_rule(
    mask_counts_df: DataFrame,
    candidates: list[int],
    least_found: int,
    least_precision: float,
) -> int | None:
    true_positives = col("found")
    predicted_positives = col("flagged")
    f_measure = true_positives / (
        predicted_positives + _BETA**2 * mask_counts_df.agg(F.sum("fraud")).scalar()
    )
    best = (
        mask_counts_df.withColumn("rule", explode(_mask_array_literal(candidates)))
        .filter(_matches_rule(col("rule")))
        .groupBy("rule")
        .agg(F.sum("fraud").alias("found"), F.sum("decided").alias("flagged"))
        .filter(
            (true_positives >= least_found)
            & (true_positives >= least_precision * predicted_positives)
        )
        .withColumn("merit", f_measure)
        .orderBy(desc("merit"), bit_count("rule"), "rule")
        .first()
    )
    return best.rule if best else None


def _evaluate_rules(
    mask_counts_df: DataFrame, rules: list[int], conditions: list[Condition]
) -> DataFrame:
    def share_of_total(name: str) -> Column:
        return try_divide(name, mask_counts_df.agg(F.sum(name)).scalar())

    condition_texts = (
        when(getbit("rule", lit(bit)) == 1, condition.text)
        for bit, condition in enumerate(conditions)
    )
    matched_df = mask_counts_df.select(
        "*",
        posexplode(F.filter(_mask_array_literal(rules), _matches_rule)).alias(
            "place", "rule"
        ),
    )
    sums = (F.sum(name).alias(name) for name in mask_counts_df.columns[1:])
    new_fraud_count = F.sum(when(col("place") == 0, col("fraud"))).alias(
        "new_fraud_count"
    )
    return (
        matched_df.groupBy("rule")
        .agg(*sums, new_fraud_count)
        .select(
            array_position(_mask_array_literal(rules), col("rule"))
            .cast("int")
            .alias("rule_no"),
            concat_ws(" AND ", *condition_texts).alias("rule_text"),
            col("alerts").alias("alert_count"),
            col("decided").alias("decided_count"),
            col("fraud").alias("fraud_count"),
            "new_fraud_count",
            (col("fraud") / col("decided")).alias("precision_rate"),
            share_of_total("fraud").alias("coverage_rate"),
            try_divide("later_fraud", "later_decided").alias("later_precision_rate"),
            share_of_total("later_fraud").alias("later_coverage_rate"),
        )
    )
