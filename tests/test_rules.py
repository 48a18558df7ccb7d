"""Boundary tests for the four fraud rules, using a hand-verified scenario with synthetic clients."""

from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from fraudloom.fraud.report import build_events, build_report_rows, filter_unreported
from fraudloom.fraud.rules import Evidence
from fraudloom.fraud.settings import (
    ALL_RULES,
    AMOUNT_PROBING,
    CITY_HOP,
    CONTRACT,
    PASSPORT,
    RuleSettings,
)
from fraudloom.sources.master import MasterData
from tests.builders import frame, make_transaction
from tests.helpers import to_multiset

NOW = datetime(2024, 3, 12)
RULE_NAME_SETTINGS = RuleSettings(event_types={rule: rule for rule in ALL_RULES})

# Patronymic, passport number, passport expiry date and contract end date (both inclusive) for clients 1 to 6.
CLIENTS = [
    ("P1", "1000 000001", "2024-03-01", "2030-01-01"),
    ("P2", "1000 000002", None, "2030-01-01"),
    (None, "1000 000003", "2030-01-01", "2024-03-01"),
    ("P4", "1000 000004", "2030-01-01", None),
    ("P5", "1000 000005", "2030-01-01", "2030-01-01"),
    ("P6", None, None, "2024-03-01"),
]
BLACKLIST = [("1000 000002", "2024-03-02"), ("1000 000002", "2024-03-03")]
REJECTIONS = [
    make_transaction("t13", "2024-03-01 23:50:00", "K5", "400.00", "REJECT"),
    make_transaction("t14", "2024-03-01 23:55:00", "K5", "300.00", "REJECT"),
    make_transaction("t15", "2024-03-02 00:05:00", "K5", "200.00", "REJECT"),
]
SUCCESS = make_transaction("t16", "2024-03-02 00:10:00", "K5", "100.00")
SCENARIO = [
    make_transaction("t01", "2024-03-01 23:59:59", "K1"),
    make_transaction("t02", "2024-03-02 00:00:00", "K1", result="REJECT"),
    make_transaction("t03", "2024-03-01 12:00:00", "K2"),
    make_transaction("t04", "2024-03-02 00:00:00", "K2"),
    make_transaction("t05", "2024-03-03 12:00:00", "K2"),
    make_transaction("t06", "2024-03-01 23:59:59", "K3"),
    make_transaction("t07", "2024-03-02 00:00:00", "K3"),
    make_transaction("t08", "2024-03-01 10:00:00", "K4"),
    make_transaction("t09", "2024-03-01 11:00:00", "K4", terminal="T2"),
    make_transaction("t10", "2024-03-01 12:00:01", "K4"),
    make_transaction("t11", "2024-03-01 12:10:00", "K4", terminal="T9"),
    make_transaction("t12", "2024-03-01 12:20:00", "K4", terminal="T2"),
    *REJECTIONS,
    SUCCESS,
    make_transaction("t17", "2024-03-02 09:00:00", "K6"),
    make_transaction("t18", "2024-03-02 09:00:00", "K9"),
    make_transaction("t19", None, "K1"),
]


@pytest.fixture
def bank(spark):
    """Return an `Evidence` factory in which client n owns account n and cards `Kn` and `Sn`."""
    indexed_clients = list(enumerate(CLIENTS, start=1))
    master = MasterData(
        frame(
            spark,
            "bank_cards",
            [(f"{prefix}{n}", f"A{n}") for n, _ in indexed_clients for prefix in "KS"],
        ),
        frame(
            spark,
            "bank_accounts",
            [(f"A{n}", row[3], f"C{n}") for n, row in indexed_clients],
        ),
        frame(
            spark,
            "bank_clients",
            [
                (f"C{n}", f"L{n}", f"F{n}", *row[:3], f"+0{n}")
                for n, row in indexed_clients
            ],
        ),
    )

    def make_evidence(
        transactions=SCENARIO, blacklist=BLACKLIST, second_city="Beta"
    ) -> Evidence:
        terminals_df = frame(
            spark, "dim_terminals", [("T1", "POS", "Alpha"), ("T2", "POS", second_city)]
        )
        transactions_df = frame(spark, "fact_transactions", transactions)
        return Evidence(
            transactions_df,
            terminals_df,
            frame(spark, "fact_blacklist", blacklist),
            master.owners(),
        )

    return make_evidence


def flagged(evidence, rule, settings=RULE_NAME_SETTINGS) -> list[str]:
    return sorted(
        row.trans_id for row in build_events(evidence, [rule], settings).collect()
    )


def test_scenario_produces_expected_events(bank):
    assert to_multiset(
        build_events(bank(), settings=RULE_NAME_SETTINGS),
        "trans_id",
        "event_type",
        "passport",
        "fio",
        "phone",
    ) == {
        ("t02", PASSPORT, "1000 000001", "L1 F1 P1", "+01"): 1,
        ("t04", PASSPORT, "1000 000002", "L2 F2 P2", "+02"): 1,
        ("t05", PASSPORT, "1000 000002", "L2 F2 P2", "+02"): 2,
        ("t07", CONTRACT, "1000 000003", None, "+03"): 1,
        ("t17", CONTRACT, None, "L6 F6 P6", "+06"): 1,
        ("t09", CITY_HOP, "1000 000004", "L4 F4 P4", "+04"): 1,
        ("t16", AMOUNT_PROBING, "1000 000005", "L5 F5 P5", "+05"): 1,
    }


def test_report_rows_use_default_event_type_labels(bank):
    assert to_multiset(build_report_rows(bank(), NOW), "event_type", "report_dt") == {
        ("Совершение операции при просроченном или заблокированном паспорте", NOW): 4,
        ("Совершение операции при недействующем договоре", NOW): 2,
        ("Совершение операций в разных городах в течение одного часа", NOW): 1,
        ("Попытка подбора суммы", NOW): 1,
    }


def test_expired_blacklisted_passport_is_flagged_once_per_effective_entry(bank):
    assert flagged(
        bank(blacklist=[("1000 000001", "2024-03-02"), ("1000 000001", "2024-04-01")]),
        PASSPORT,
    ) == ["t02"]


@pytest.mark.parametrize(
    ("visits", "expected"),
    [
        ([("K4", 0, "T1"), ("K4", 10, "T2"), ("K4", 20, "T1")], ["1", "2"]),
        ([("K4", 0, "T1"), ("K4", 10, "T2"), ("K4", 20, "T2")], ["1"]),
        ([("K4", 0, "T1"), ("K4", 10, None), ("K4", 20, "T2")], []),
        ([("K4", 0, "T1"), ("S4", 10, "T2")], []),
        ([("K4", 0, "T2"), ("K4", 0, "T1")], ["1"]),
    ],
    ids=[
        "there and back",
        "staying",
        "hidden by an unknown city",
        "two cards",
        "one instant",
    ],
)
def test_city_hop_compares_only_consecutive_transactions_per_card(
    bank, visits, expected
):
    rows = [
        make_transaction(
            str(index), datetime(2024, 3, 1, 10, minute), card, terminal=terminal
        )
        for index, (card, minute, terminal) in enumerate(visits)
    ]
    assert flagged(bank(reversed(rows)), CITY_HOP) == expected


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([make_transaction("t16", "2024-03-02 00:10:00.000001", "K5", "100.00")], []),
        ([make_transaction("t16", "2024-03-02 00:10:00", "K5", "200.00")], []),
        ([make_transaction("t16", "2024-03-02 00:10:00", "K5", None)], []),
        (
            [make_transaction("t16", "2024-03-02 00:10:00", "K5", "100.00", "success")],
            [],
        ),
        ([make_transaction("t16", "2024-03-02 00:10:00", "K5 ", "100.00")], []),
        ([SUCCESS, make_transaction("t20", "2024-03-01 23:57:00", "K5", "250.00")], []),
        (
            [
                SUCCESS,
                make_transaction("t20", "2024-03-01 23:00:00", "K5", "50.00", "REJECT"),
            ],
            ["t16"],
        ),
    ],
    ids=[
        "too late",
        "not lower",
        "no amount",
        "other spelling",
        "other card",
        "interrupted",
        "longer run",
    ],
)
def test_amount_probing_requires_exact_pattern(bank, rows, expected):
    assert flagged(bank(REJECTIONS + rows), AMOUNT_PROBING) == expected


def test_rule_thresholds_are_configurable(bank):
    assert flagged(
        bank(), CITY_HOP, replace(RULE_NAME_SETTINGS, hop_limit=timedelta(minutes=61))
    ) == ["t09", "t10"]
    assert (
        flagged(
            bank(), AMOUNT_PROBING, replace(RULE_NAME_SETTINGS, probing_rejections=5)
        )
        == []
    )


def test_current_terminal_city_applies_to_historical_transactions(bank):
    assert flagged(bank(second_city="Alpha"), CITY_HOP) == []


def test_report_rerun_duplicates_only_events_with_null_passport(bank):
    report_df = build_report_rows(bank(), NOW)
    assert to_multiset(filter_unreported(report_df, report_df), "phone") == {
        ("+06",): 1
    }
    assert filter_unreported(
        report_df, report_df, RuleSettings(match_null_passports=True)
    ).isEmpty()


def test_events_are_deduplicated_across_but_not_within_reports(bank):
    same_time_rows = [
        make_transaction("a", "2024-03-05 10:00:00", "K1"),
        make_transaction("b", "2024-03-05 10:00:00", "S1"),
    ]
    report_df = build_report_rows(bank(same_time_rows), NOW)
    assert filter_unreported(report_df, build_report_rows(bank([]), NOW)).count() == 2
    assert filter_unreported(
        report_df, build_report_rows(bank(same_time_rows[:1]), NOW)
    ).isEmpty()


def test_backdated_blacklist_entry_flags_historical_transactions(bank):
    updated_report_df = build_report_rows(
        bank(blacklist=[*BLACKLIST, ("1000 000004", "2024-03-01")]), NOW
    )
    assert to_multiset(
        filter_unreported(updated_report_df, build_report_rows(bank(), NOW)), "phone"
    ) == Counter({("+04",): 5, ("+06",): 1})
