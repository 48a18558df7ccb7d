"""Test that streaming jobs update results per micro-batch, handle late data and recover from crashes between writes."""

from datetime import date, datetime
from functools import partial
from threading import Lock

import pytest
from pyspark.errors import StreamingQueryException

from fraudloom.schemas import INPUT_TABLES
from fraudloom.sources.inbox import FolderInbox
from fraudloom.storage.table import StoredTable
from fraudloom.storage.warehouse import Warehouse
from fraudloom.streaming.backfill import read_landing_stream
from fraudloom.streaming.documents import BlacklistMatches, DocumentAlerts
from fraudloom.streaming.intake import FolderIntake
from fraudloom.streaming.loading import FeedLoader, TerminalLoader
from fraudloom.streaming.sequences import AmountProbingAlerts, CityHopAlerts
from fraudloom.streaming.windows import CardSessions, TerminalDeclines
from tests.builders import (
    DEFAULT_LOAD_TIME,
    TRANSACTION_HEADER,
    dataset,
    frame,
    line,
    make_transaction,
    write_files,
)
from tests.helpers import to_multiset


class PowerCut(Exception):
    pass


@pytest.fixture(autouse=True)
def power_cuts(monkeypatch):
    """Fail the first attempt at every micro-batch after it completes one write."""
    original_write = StoredTable._write
    lock = Lock()
    first_run_by_label = {}

    def write_with_injected_failure(table, df, mode, label):
        run_id = table.spark.sparkContext.getLocalProperty("spark.jobGroup.id")
        with lock:
            if label not in first_run_by_label:
                first_run_by_label[label] = run_id
                original_write(table, df, mode, label)
        if first_run_by_label[label] == run_id:
            raise PowerCut
        original_write(table, df, mode, label)

    monkeypatch.setattr(StoredTable, "_write", write_with_injected_failure)


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory):
    """Build a dataset with one synthetic client whose contract ended on 1 March."""
    return dataset(
        spark,
        tmp_path_factory.mktemp("bank"),
        bank_clients=[("C1", "L", "F", "P", "1000 000001", None, "+01")],
        bank_accounts=[("A1", "2024-03-01", "C1")],
        bank_cards=[("K1", "A1")],
        dim_terminals=[
            ("T1", "POS", "Alpha", None, DEFAULT_LOAD_TIME, DEFAULT_LOAD_TIME),
            ("T2", "POS", "Beta", None, DEFAULT_LOAD_TIME, DEFAULT_LOAD_TIME),
        ],
        fact_transactions=[make_transaction("old", "2024-01-01", "K1")],
        feed_files=[
            (1, "transactions_02032024.txt", "2024-03-03"),
            (2, "transactions_01032024.txt", "2024-03-04"),
            (3, "terminals_02032024.xlsx", "2024-03-03"),
            (4, "terminals_01032024.xlsx", "2024-03-04"),
        ],
    )


@pytest.fixture
def home(spark, tmp_path) -> tuple:
    return spark, str(tmp_path / "job")


@pytest.fixture
def warehouse(spark, tmp_path, bank) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), bank.history)


def crash_and_resume(job, *streams) -> None:
    with pytest.raises(StreamingQueryException, match="PowerCut"):
        job.start(*streams).awaitTermination()
    job.start(*streams).awaitTermination()


def run_batch_with_recovery(job, **tables):
    """Append one batch per input table, run the job through a crash and restart, and return its result."""
    for name, rows in tables.items():
        frame(job.spark, name, rows).coalesce(1).write.parquet(
            f"{job.location}/{name}", mode="append"
        )
    crash_and_resume(
        job,
        *(
            read_landing_stream(job.spark, f"{job.location}/{name}", INPUT_TABLES[name])
            for name in tables
        ),
    )
    return job.result()


def test_late_rows_retract_and_create_city_hop_alerts(home, bank):
    job = CityHopAlerts(*home, bank.owners, terminals=bank.terminals)
    on_time_rows = [
        make_transaction("a", "2024-03-01 23:30", "K1"),
        make_transaction("b", "2024-03-02 00:30", "K1", terminal="T2"),
        make_transaction("c", "2024-03-05 00:00", "K1"),
    ]
    assert to_multiset(
        run_batch_with_recovery(job, fact_transactions=on_time_rows),
        "trans_id",
        "prev_trans_id",
    ) == {("b", "a"): 1}
    late_rows = [
        make_transaction("x", "2024-03-01 23:59", "K1", terminal=None),
        make_transaction("y", "2024-03-04 23:00", "K1", terminal="T2"),
    ]
    assert to_multiset(
        run_batch_with_recovery(job, fact_transactions=late_rows),
        "trans_id",
        "prev_trans_id",
    ) == {("c", "y"): 1}


def test_late_rows_retract_and_create_amount_probing_alerts(home, bank):
    def make_probing_sequence(day):
        return [
            make_transaction(
                f"{day}-{step}",
                datetime(2024, 3, day, 9, 15 + 6 * step),
                "K1",
                str(9 - step),
                result,
            )
            for step, result in enumerate(["REJECT", "REJECT", "REJECT", "SUCCESS"])
        ]

    job = AmountProbingAlerts(*home, bank.owners)
    first_sequence = make_probing_sequence(1)
    second_sequence = make_probing_sequence(9)
    assert to_multiset(
        run_batch_with_recovery(
            job, fact_transactions=first_sequence + second_sequence[1:]
        ),
        "trans_id",
        "first_amt",
    ) == {("1-3", 9): 1}
    late_rows = [second_sequence[0], make_transaction("x", "2024-03-01 09:16", "K1")]
    assert to_multiset(
        run_batch_with_recovery(job, fact_transactions=late_rows),
        "trans_id",
        "first_trans_id",
    ) == {("9-3", "9-0"): 1}


def test_late_row_merges_two_sessions(home):
    job = CardSessions(*home)
    columns = ["started_at", "trans_count", "success_amt"]
    times = [
        datetime(2024, 3, 1, 23, 50),
        datetime(2024, 3, 2, 0, 30),
        datetime(2024, 3, 2, 0, 50, 0, 1),
    ]
    initial_df = run_batch_with_recovery(
        job,
        fact_transactions=[make_transaction(str(time), time, "K1") for time in times],
    )
    assert to_multiset(initial_df, *columns) == {(time, 1, 10): 1 for time in times}
    merged_df = run_batch_with_recovery(
        job,
        fact_transactions=[
            make_transaction("x", "2024-03-02 00:10", "K1", result="REJECT")
        ],
    )
    assert to_multiset(merged_df, *columns) == {
        (times[0], 3, 20): 1,
        (times[2], 1, 10): 1,
    }


def test_decline_windows_include_arbitrarily_late_rows(home):
    def make_declines(*minutes):
        return [
            make_transaction(
                str(minute), datetime(2024, 3, 10, 2, minute), None, result="REJECT"
            )
            for minute in minutes
        ]

    job = TerminalDeclines(*home)
    columns = ["window_start", "reject_count"]
    initial_df = run_batch_with_recovery(
        job,
        fact_transactions=[
            *make_declines(0, 10, 19),
            make_transaction("later", "2025-01-01", "K1"),
        ],
    )
    assert to_multiset(initial_df, *columns) == {(datetime(2024, 3, 10, 2), 3): 1}
    updated_df = run_batch_with_recovery(job, fact_transactions=make_declines(5, 20))
    assert to_multiset(updated_df, *columns) == {
        (datetime(2024, 3, 10, 2), 4): 1,
        (datetime(2024, 3, 10, 2, 10), 3): 1,
    }


def test_document_alerts_are_emitted_exactly_once(home, bank):
    job = DocumentAlerts(*home, bank.evidence)
    run_batch_with_recovery(
        job,
        fact_transactions=[
            make_transaction("a", "2024-03-01", "K1"),
            make_transaction("b", "2024-03-02", "K1"),
        ],
    )
    assert to_multiset(
        run_batch_with_recovery(
            job, fact_transactions=[make_transaction("c", "2024-03-02", "K1")]
        ),
        "trans_id",
    ) == {("b",): 1, ("c",): 1}


def test_backdated_blacklist_entry_matches_processed_transactions(home, bank):
    def make_blacklist_entry(day, load_time):
        return "1000 000001", date(2024, 3, day), load_time

    job = BlacklistMatches(*home, bank.owners)
    run_batch_with_recovery(
        job,
        fact_transactions=[make_transaction("a", "2024-03-02", "K1")],
        fact_blacklist=[make_blacklist_entry(5, DEFAULT_LOAD_TIME)],
    )
    new_rows = [make_transaction("b", "2024-03-05", "K1", loaded="2025-01-01")]
    matches_df = run_batch_with_recovery(
        job,
        fact_transactions=new_rows,
        fact_blacklist=[make_blacklist_entry(2, "2025-01-01")],
    )
    assert to_multiset(matches_df, "trans_id", "entry_dt", "retroactive") == {
        ("a", date(2024, 3, 2), True): 1,
        ("b", date(2024, 3, 2), False): 1,
        ("b", date(2024, 3, 5), False): 1,
    }


def test_feed_loader_keeps_first_valid_version_by_arrival_order(home, bank, warehouse):
    job = FeedLoader(*home, warehouse, partial(bank.read, "feed_files"))
    run_batch_with_recovery(
        job,
        feed_transactions=[
            line(1, "a", "1"),
            line(1, "old"),
            line(1, "b", "many"),
            line(3, "wrong feed"),
        ],
    )
    inserted_df = run_batch_with_recovery(
        job, feed_transactions=[line(2, "a", "2"), line(2, "b", "2")]
    )
    assert to_multiset(inserted_df, "trans_id", "amt", "file_id") == {
        ("a", 1, 1): 1,
        ("b", 2, 2): 1,
    }
    assert to_multiset(warehouse.read("quarantine"), "file_id", "reason") == {
        (1, "amount:unreadable"): 1
    }


def test_late_terminal_snapshot_overwrites_newer_values(home, bank, warehouse):
    job = TerminalLoader(*home, warehouse, partial(bank.read, "feed_files"))
    run_batch_with_recovery(
        job, feed_terminals=[("T1", "POS", "Gamma", "", 3), ("T3", None, None, None, 3)]
    )
    result_df = run_batch_with_recovery(
        job,
        feed_terminals=[
            ("T1", "POS", "Alpha", None, 4),
            ("T2", "POS", "Beta", None, 4),
        ],
    )
    assert set(
        to_multiset(
            result_df,
            "terminal_id",
            "terminal_city",
            "change_count",
            "last_change_file_id",
        )
    ) == {
        ("T1", "Alpha", 2, 4),
        ("T2", "Beta", 0, None),
        ("T3", None, 1, 3),
    }


def test_new_files_in_watched_folders_are_staged_exactly_once(
    spark, home, warehouse, tmp_path
):
    job = FolderIntake(
        *home, warehouse, inbox=FolderInbox(spark, str(tmp_path / "inbox"))
    )
    first_batch = {
        "_north/transactions_01032024.txt": f"{TRANSACTION_HEADER}\na\nb;never"
    }
    second_batch = {
        "south/terminals_01032024.xlsx": "made-up junk",
        "south/transactions_01032024.txt": "",
        "notes.txt": "hi",
    }
    for files in (first_batch, second_batch):
        write_files(tmp_path / "inbox", files)
        crash_and_resume(job)
    job.start().awaitTermination()
    outcomes = [("staged", 1), ("unreadable", 0), ("unreadable", 0), ("ignored", 0)]
    expected = {
        (name, *outcome): 1
        for name, outcome in zip(first_batch | second_batch, outcomes)
    }
    assert to_multiset(job.result(), "file_path", "status", "staged_rows") == expected
    assert to_multiset(warehouse.read("stg_transactions"), "trans_id") == {("a",): 1}
    reasons = ["transaction_date:unreadable", "not_a_workbook", "empty_file"]
    assert to_multiset(warehouse.read("quarantine"), "reason") == dict.fromkeys(
        zip(reasons), 1
    )
