"""Test that windowed terminal decline aggregates are exact without per-window streaming state."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from fraudloom.functions.times import epoch_microseconds, microseconds
from fraudloom.streaming.backfill import backfill
from fraudloom.streaming.windows import TerminalDeclines
from tests.builders import frame, make_transaction
from tests.helpers import to_multiset


def test_late_rows_around_midnight_are_aggregated_without_state_store(spark, tmp_path):
    rng = random.Random(0)
    rows = []
    windows = defaultdict(list)
    for index in range(200):
        time = datetime(2024, 3, 9, 23) + timedelta(minutes=rng.randrange(120))
        amount, result, terminal = (
            rng.choice([None, "2"]),
            rng.choice(["REJECT", "SUCCESS", None]),
            rng.choice("abcd"),
        )
        rows.append(
            make_transaction(
                str(index),
                time,
                None,
                amount,
                result,
                terminal,
                datetime(2024, 4, 1 + index % 9),
            )
        )
        for offset_minutes in (0, 10):
            start = time - timedelta(minutes=time.minute % 10 + offset_minutes)
            windows[terminal, start, start + timedelta(minutes=20)].append(
                (result, int(amount or 0))
            )
    expected = Counter()
    for window, transactions in windows.items():
        declined_amounts = [
            amount for result, amount in transactions if result == "REJECT"
        ]
        if len(declined_amounts) >= 3:
            expected[
                *window, len(transactions), len(declined_amounts), sum(declined_amounts)
            ] = 1

    job = TerminalDeclines(spark, str(tmp_path))
    transactions_df = frame(spark, "fact_transactions", rows)
    assert (
        to_multiset(
            backfill(job, transactions_df, arrival=epoch_microseconds("load_dt"))
        )
        == expected
    )
    assert 0 < len(expected) < len(windows)
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_epoch_microseconds_is_exact_over_full_datetime_range(spark):
    times = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 58, 1),
        datetime(2024, 3, 10, 2, 30, 0, 7),
        datetime.max,
    ]
    result_df = frame(spark, "at timestamp_ntz", zip([*times, None])).select(
        epoch_microseconds("at")
    )
    assert to_multiset(result_df) == Counter(
        zip([*(microseconds(time - datetime(1970, 1, 1)) for time in times), None])
    )
