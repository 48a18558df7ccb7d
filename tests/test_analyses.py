"""Test analytics against hand-computed results. The clients and invalid records are synthetic."""

from datetime import datetime

import pytest

from fraudloom.analytics import card_activity, casework, feed_quality
from fraudloom.queries import nightly
from tests.builders import DEFAULT_LOAD_TIME, dataset, frame, line, make_transaction
from tests.helpers import to_multiset


@pytest.fixture(scope="module")
def evidence(spark, tmp_path_factory):
    """Build fraud rule inputs for four cardholders.

    K1's passport expires and is then blacklisted, K2's is blacklisted and then expires,
    K3's contract ends, and K4 has a valid passport and contract.
    """
    probes = [
        make_transaction(
            f"probe{attempt}",
            datetime(2024, 3, 20, 9, attempt),
            "K4",
            str(9 - attempt),
            result,
        )
        for attempt, result in enumerate(["REJECT", "REJECT", "REJECT", "SUCCESS"])
    ]
    return dataset(
        spark,
        tmp_path_factory.mktemp("evidence"),
        bank_clients=[
            (f"C{n}", "L", "F", "P", f"P{n}", "2024-03-05" if n < 3 else None)
            for n in range(1, 5)
        ],
        bank_accounts=[
            (f"A{n}", "2024-03-08" if n == 3 else None, f"C{n}") for n in range(1, 5)
        ],
        bank_cards=[(f"K{n}", f"A{n}") for n in range(1, 5)],
        fact_blacklist=[
            ("P1", "2024-03-07", DEFAULT_LOAD_TIME),
            ("P2", "2024-03-02", DEFAULT_LOAD_TIME),
        ],
        dim_terminals=[("T1", "POS", "Alpha"), ("T2", "POS", "Beta")],
        fact_transactions=[
            *(
                make_transaction(f"use{n}", "2024-03-10 12:00", f"K{n}")
                for n in range(1, 5)
            ),
            make_transaction("hop", "2024-03-10 12:30", "K4", terminal="T2"),
            make_transaction("soon", "2024-03-13 12:00", "K3", result="REJECT"),
            make_transaction("later", "2024-03-16 12:00:01", "K3"),
            *probes,
        ],
    ).evidence


def test_each_hit_reports_its_earliest_cause(evidence):
    assert set(
        to_multiset(
            casework.explain_hits(evidence),
            "trans_id",
            "cause",
            "since",
            "related_trans_id",
        )
    ) == {
        ("use1", "passport_expired", datetime(2024, 3, 6), None),
        ("use2", "passport_blacklisted", datetime(2024, 3, 2), None),
        *(
            (trans_id, "contract_ended", datetime(2024, 3, 9), None)
            for trans_id in ("use3", "soon", "later")
        ),
        ("hop", "other_city", datetime(2024, 3, 10, 12), "use4"),
        ("probe3", "falling_rejections", datetime(2024, 3, 20, 9), "probe0"),
    }


def test_cases_split_on_gaps_longer_than_three_days(evidence):
    columns = [
        "client_id",
        "started_at",
        "trans_count",
        "contract_hits",
        "city_hop_hits",
        "success_amt",
    ]
    assert set(
        to_multiset(
            casework.build_cases(evidence).filter("client_id >= 'C3'"), *columns
        )
    ) == {
        ("C3", datetime(2024, 3, 10, 12), 2, 2, 0, 10),
        ("C3", datetime(2024, 3, 16, 12, 0, 1), 1, 1, 0, 10),
        ("C4", datetime(2024, 3, 10, 12, 30), 1, 0, 1, 10),
        ("C4", datetime(2024, 3, 20, 9, 3), 1, 0, 0, 6),
    }


def test_distinguishes_excess_refunds_from_refunds_without_prior_payment(spark):
    transactions = [
        ("paid", "PAYMENT", "100", "SUCCESS", "T1"),
        ("declined", "PAYMENT", "500", "REJECT", "T1"),
        ("fair", "REFUND", "-100", "SUCCESS", "T1"),
        ("greedy", "REFUND", "30", "SUCCESS", "T1"),
        ("elsewhere", "REFUND", "7", "SUCCESS", "T2"),
        ("too late", "PAYMENT", "900", "SUCCESS", "T2"),
    ]
    rows = [
        (trans_id, datetime(2024, 3, day), "K1", *rest)
        for day, (trans_id, *rest) in enumerate(transactions, start=1)
    ]
    refunds_df = card_activity.find_excess_refunds(
        frame(spark, "fact_transactions", rows)
    )
    assert to_multiset(refunds_df, "trans_id", "excess_amt", "reason") == {
        ("greedy", 30, "exceeds_payments"): 1,
        ("elsewhere", 7, "no_payment_on_record"): 1,
    }


def test_drift_detects_scaled_amounts_and_shifted_timestamps(spark):
    def make_daily_df(file_id, amount_factor=1, hour_offset=0):
        baseline = [(9, 15), (10, 25), (11, 350), (12, 4500)]
        rows = [
            make_transaction(
                "id",
                datetime(2024, 3, 1, hour + hour_offset),
                "K1",
                str(amt * amount_factor),
            )
            for hour, amt in baseline
        ]
        return frame(spark, "fact_transactions", rows).selectExpr(
            "*", f"{file_id} AS file_id"
        )

    drift_df = feed_quality.compute_drift(
        make_daily_df(0)
        .union(make_daily_df(1, amount_factor=100))
        .union(make_daily_df(2, hour_offset=3)),
        make_daily_df(0),
    ).filter("distance > 0")
    assert to_multiset(drift_df, "file_id", "aspect", "distance") == {
        (1, "amount_digits", 0.75): 1,
        (2, "hour", 0.75): 1,
    }


def test_quarantine_summary_counts_every_reason_per_record(spark, tmp_path):
    lines = [
        line(1, "a", "many", "never"),
        line(1, "b", "much"),
        line(1, "c", "1"),
        line(1, "c", "2"),
        line(1, "good"),
    ]
    files = [
        (1, "transactions_01032024.txt", DEFAULT_LOAD_TIME),
        (2, "terminals_32032024.xlsx", DEFAULT_LOAD_TIME),
        (3, "stray", DEFAULT_LOAD_TIME),
    ]
    data = dataset(
        spark,
        tmp_path,
        feed_files=files,
        feed_transactions=[*lines, line(3, "x", "many")],
    )
    assert set(
        to_multiset(
            nightly.quarantine_summary(spark, data.folder),
            "file_id",
            "reason",
            "record_count",
        )
    ) == {
        (1, "amount:unreadable", 2),
        (1, "transaction_date:unreadable", 1),
        (1, "conflicting_rows", 2),
        (2, "bad_date", 1),
    }
