"""Build fraud report rows and filter out those already reported."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    equal_null,
    explode,
    greatest,
    lit,
    when,
)

from fraudloom.fraud.documents import count_effective_entries
from fraudloom.fraud.rules import Evidence, hits
from fraudloom.fraud.settings import ALL_RULES, DEFAULT_SETTINGS, PASSPORT, RuleSettings
from fraudloom.functions.times import timestamp_literal

REPORT_KEY = ("event_dt", "passport", "event_type")


def build_events(
    evidence: Evidence,
    rules: Sequence[str] = ALL_RULES,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return rule hits with columns `trans_id`, `event_dt`, `passport`, `fio`, `phone` and `event_type`.

    Duplicates are intentional: a passport hit appears once for every blacklist entry in effect.
    """
    rule_hits = hits(evidence, rules, settings)
    if PASSPORT in rules:
        repeat_count = greatest(
            when(col("rule_name") == PASSPORT, count_effective_entries()), lit(1)
        )
        rule_hits = rule_hits.withColumn(
            "rule_name", explode(array_repeat("rule_name", repeat_count))
        )
    event_type = coalesce(
        *(when(col("rule_name") == rule, settings.event_types[rule]) for rule in rules)
    )
    return rule_hits.select(
        "trans_id",
        col("trans_date").alias("event_dt"),
        col("passport_num").alias("passport"),
        "fio",
        "phone",
        event_type.alias("event_type"),
    )


def build_report_rows(
    evidence: Evidence,
    report_dt: datetime,
    rules: Sequence[str] = ALL_RULES,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build report rows for all transactions in `evidence`, stamped with `report_dt`."""
    return (
        build_events(evidence, rules, settings)
        .drop("trans_id")
        .withColumn("report_dt", timestamp_literal(report_dt))
    )


def filter_unreported(
    df: DataFrame, report: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Anti-join `df` against the existing report on `REPORT_KEY`. New rows are not deduplicated."""
    existing_keys = report.select(
        *(col(name).alias(f"written_{name}") for name in REPORT_KEY)
    ).distinct()
    equal = (
        equal_null
        if settings.match_null_passports
        else lambda left, right: left == right
    )
    return df.join(
        existing_keys,
        [equal(col(name), col(f"written_{name}")) for name in REPORT_KEY],
        "left_anti",
    )
