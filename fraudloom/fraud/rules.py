"""Evaluate any subset of the four fraud rules over all transactions in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from fraudloom.fraud import documents, sequences
from fraudloom.fraud.settings import (
    ALL_RULES,
    AMOUNT_PROBING,
    CITY_HOP,
    CONTRACT,
    DEFAULT_SETTINGS,
    PASSPORT,
    SEQUENCE_RULES,
    RuleSettings,
)
from fraudloom.functions.times import day_of, timestamp_literal
from fraudloom.operators.skew import join_dimension
from fraudloom.storage.scratch import pin


class Tables(Protocol):
    """A source of named tables, such as a warehouse or a dataset."""

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""


@dataclass(frozen=True)
class Evidence:
    """Input tables for rule evaluation. `owners` is the output of `MasterData.owners`."""

    transactions: DataFrame
    terminals: DataFrame
    blacklist: DataFrame
    owners: DataFrame

    @classmethod
    def of(cls, tables: Tables, owners: DataFrame) -> "Evidence":
        return cls(
            *map(tables.read, ["fact_transactions", "dim_terminals", "fact_blacklist"]),
            owners,
        )

    def known_before(self, cutoff: datetime) -> "Evidence":
        """Return a copy with only the transactions and blacklist entries loaded before `cutoff`."""
        loaded = col("load_dt") < timestamp_literal(cutoff)
        return replace(
            self,
            transactions=self.transactions.filter(loaded),
            blacklist=self.blacklist.filter(loaded),
        )


def flag(rule: str) -> str:
    """Return the name of a rule's boolean flag column."""
    return f"by_{rule}"


def any_flag(rules: Sequence[str] = ALL_RULES) -> Column:
    """Check whether at least one of the rules was triggered."""
    return reduce(or_, (col(flag(rule)) for rule in rules))


def hit_count() -> Column:
    """Count the rules triggered by each row."""
    return sum(col(flag(rule)).cast("int") for rule in ALL_RULES)


def flag_transactions(
    evidence: Evidence,
    rules: Sequence[str] = ALL_RULES,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return transactions that have a card and a timestamp, with owner columns and one `flag` column per rule.

    Transactions without an owner are never flagged. Transactions are shuffled by card once: both sequence rules
    share the sort, and owners are co-partitioned with the existing transaction slices.
    """
    df = sequences.timed(evidence.transactions)
    owners = _prepare_owners(evidence, rules)
    if set(SEQUENCE_RULES).isdisjoint(rules):
        df = join_dimension(df, owners, "card_num", drawn_from=evidence.transactions)
    else:
        max_lag = settings.probing_rejections if AMOUNT_PROBING in rules else 1
        order = sequences.card_order(evidence.transactions, max_lag)
        lag_cols = ["trans_id", "trans_date", "amt", "oper_result"]
        if CITY_HOP in rules:
            df = sequences.with_city(df, evidence.terminals)
            lag_cols = [*lag_cols, "city"]
        df = order.release(
            order.join(order.with_previous(df, lag_cols, max_lag), owners, "left")
        )
    return _with_flags(df, rules, settings, day_of())


def flag_all_transactions(
    evidence: Evidence, rules: Sequence[str] = ALL_RULES
) -> DataFrame:
    """Like `flag_transactions`, but also include transactions with a null card or timestamp, with all flags false."""
    incomplete = evidence.transactions.filter(
        col("card_num").isNull() | col("trans_date").isNull()
    )
    incomplete = incomplete.withColumns({flag(rule): lit(False) for rule in rules})
    return flag_transactions(evidence, rules).unionByName(
        incomplete, allowMissingColumns=True
    )


def hits(
    evidence: Evidence,
    rules: Sequence[str] = ALL_RULES,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per transaction and triggered rule, with the `flag_transactions` columns and `rule_name`."""
    triggered_rules = array(*(when(col(flag(rule)), rule) for rule in rules))
    evaluate_rules = (
        _flag_document_violations
        if set(SEQUENCE_RULES).isdisjoint(rules)
        else flag_transactions
    )
    flagged = evaluate_rules(evidence, rules, settings).filter(any_flag(rules))
    return flagged.withColumn("rule_name", explode(triggered_rules)).filter(
        col("rule_name").isNotNull()
    )


def _flag_document_violations(
    evidence: Evidence, rules: Sequence[str], settings: RuleSettings
) -> DataFrame:
    """Evaluate document rules only for owners whose documents are invalid as of the latest transaction date.

    Invalid documents never become valid again, so no other owner can have a hit. The filtered owners are usually
    few enough to broadcast.
    """
    last_day = col("last_day")
    owners = _prepare_owners(evidence, rules).withColumn(
        "last_day", evidence.transactions.agg(F.max(day_of())).scalar()
    )
    suspects = (
        _with_flags(owners, rules, settings, last_day)
        .filter(any_flag(rules))
        .drop("last_day", *map(flag, rules))
    )
    df = sequences.timed(evidence.transactions)
    df = join_dimension(
        df, pin(suspects), "card_num", "inner", drawn_from=evidence.transactions
    )
    return _with_flags(df, rules, settings, day_of())


def _prepare_owners(evidence: Evidence, rules: Sequence[str]) -> DataFrame:
    return (
        documents.with_blacklist_dates(evidence.owners, evidence.blacklist)
        if PASSPORT in rules
        else evidence.owners
    )


def _with_flags(
    df: DataFrame, rules: Sequence[str], settings: RuleSettings, day: Column
) -> DataFrame:
    predicates = {
        PASSPORT: lambda: documents.has_invalid_passport(day),
        CONTRACT: lambda: documents.has_expired_contract(day),
        CITY_HOP: lambda: sequences.is_city_hop(settings.hop_limit),
        AMOUNT_PROBING: lambda: sequences.is_amount_probing(
            settings.probing_rejections, settings.probing_limit
        ),
    }
    return df.withColumns(
        {
            flag(rule): col("client_id").isNotNull() & predicates[rule]()
            for rule in rules
        }
    )
