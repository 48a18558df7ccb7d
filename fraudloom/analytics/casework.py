"""Client rankings, explanations and cases built from fraud rule hits for investigators."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    desc,
    least,
    lit,
    row_number,
    struct,
    when,
)

from fraudloom.fraud.rules import (
    Evidence,
    any_flag,
    flag,
    flag_transactions,
    hit_count,
    hits,
)
from fraudloom.fraud.settings import (
    ALL_RULES,
    AMOUNT_PROBING,
    CITY_HOP,
    CONTRACT,
    DEFAULT_SETTINGS,
    RuleSettings,
)
from fraudloom.functions.banking import succeeded, total_amount
from fraudloom.operators.ordering import previous
from fraudloom.operators.sessions import merge_sessions, build_partial_sessions
from fraudloom.schemas import TIMESTAMP


def rank_clients(evidence: Evidence, top_n: int = 100) -> DataFrame:
    """Return the `top_n` clients, ranked by distinct rules triggered and then by total hits."""
    sort_order = [desc("rule_count"), desc("hit_count"), asc("client_id")]
    return (
        flag_transactions(evidence)
        .filter(any_flag())
        .groupBy("client_id", "fio", "phone")
        .agg(
            sum(bool_or(flag(rule)).cast("long") for rule in ALL_RULES).alias(
                "rule_count"
            ),
            F.sum(hit_count()).alias("hit_count"),
            F.min("trans_date").alias("first_hit_at"),
            F.max("trans_date").alias("last_hit_at"),
        )
        .orderBy(*sort_order)
        .limit(top_n)
        .withColumn("case_rank", row_number().over(Window.orderBy(*sort_order)))
        .select(
            "client_id",
            "case_rank",
            "fio",
            "phone",
            "rule_count",
            "hit_count",
            "first_hit_at",
            "last_hit_at",
        )
    )


def explain_hits(
    evidence: Evidence, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each hit with its `cause`, when the cause began (`since`) and the related earlier transaction, if any.

    A passport that is both expired and blacklisted is explained by whichever came first.
    """

    def build_explanation(
        cause: str, since: Column, related_id: Column | None = None
    ) -> Column:
        related_id = lit(None).cast("string") if related_id is None else related_id
        return struct(
            lit(cause).alias("cause"),
            since.cast(TIMESTAMP).alias("since"),
            related_id.alias("related_trans_id"),
        )

    def explain_sequence_hit(cause: str, lag: int) -> Column:
        return build_explanation(
            cause, col(previous("trans_date", lag)), col(previous("trans_id", lag))
        )

    rule = col("rule_name")
    blacklisted_from = col("blacklisted_from")
    expired_from = date_add("passport_valid_to", 1)
    explanation = (
        when(rule == CITY_HOP, explain_sequence_hit("other_city", 1))
        .when(
            rule == AMOUNT_PROBING,
            explain_sequence_hit("falling_rejections", settings.probing_rejections),
        )
        .when(
            rule == CONTRACT,
            build_explanation("contract_ended", date_add("account_valid_to", 1)),
        )
        .when(
            blacklisted_from == least(blacklisted_from, expired_from),
            build_explanation("passport_blacklisted", blacklisted_from),
        )
        .otherwise(build_explanation("passport_expired", expired_from))
    )
    explained = hits(evidence, settings=settings).withColumn("why", explanation)
    return explained.select(
        "trans_id", "rule_name", "card_num", "client_id", "trans_date", "why.*"
    )


def build_cases(
    evidence: Evidence, max_gap: timedelta = timedelta(days=3)
) -> DataFrame:
    """Sessionize each client's flagged transactions into cases, which end after more than `max_gap` without a hit."""
    aggregations = {
        "trans_count": count("*"),
        **{f"{rule}_hits": count_if(flag(rule)) for rule in ALL_RULES},
        "success_amt": total_amount(succeeded()),
    }
    partial_sessions = build_partial_sessions(
        flag_transactions(evidence).filter(any_flag()),
        "client_id",
        max_gap,
        aggregations,
    )
    return merge_sessions(partial_sessions, "client_id", max_gap)
