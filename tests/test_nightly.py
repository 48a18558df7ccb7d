"""Tests for warehouse state across nightly job runs. The client and the invalid records are synthetic."""

import os
from dataclasses import replace
from datetime import datetime, time
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import to_date

from fraudloom import cli
from fraudloom.plans import ledger, recovery
from fraudloom.plans.master_refresh import MasterRefresh
from fraudloom.plans.nightly import (
    FILES_RECORDED,
    REPORT_WRITTEN,
    NightlyJob,
    JobStopped,
    get_load_step_name,
)
from fraudloom.schemas import WAREHOUSE_TABLES
from fraudloom.sources.feeds import TERMINALS, TRANSACTIONS
from fraudloom.sources.master import MasterDataIntegrityError, MasterData
from fraudloom.storage.warehouse import Warehouse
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

NOW = datetime(2024, 3, 12)

BANK_TABLES = {
    "bank_clients": [("C1", "L", "F", "P", None, None, "+01")],
    "bank_accounts": [("A1", "2024-01-01", "C1")],
    "bank_cards": [("K1", "A1")],
    "fact_transactions": [make_transaction("old", "2024-01-20 10:00:00", "K1")],
    "dim_terminals": [
        ("T1", "POS", "Alpha", "Street", DEFAULT_LOAD_TIME, DEFAULT_LOAD_TIME)
    ],
    "feed_files": [
        (1, "transactions_02032024.txt", "2024-03-03"),
        (2, "transactions_01032024.txt", "2024-03-04"),
        (3, "terminals_02032024.xlsx", "2024-03-03"),
        (4, "passport_blacklist_01032024.xlsx", "2024-03-03"),
        (5, "transactions_31022024.txt", "2024-03-03"),
    ],
    "feed_transactions": [
        line(1, "a", "2"),
        line(1, "b", "1"),
        line(1, "b", "2"),
        line(1, "c", "many"),
        line(2, "a", "1"),
        line(2, "old", "5"),
        line(2, "old", "5"),
        line(5, "misdated"),
    ],
    "feed_terminals": [
        ("T1", "POS", "", "Street", 3),
        ("T2", "ATM", "Beta", "Road", 3),
    ],
    "feed_blacklist": [("1000 000001", "45353", 4)],
}


@pytest.fixture
def new_job(spark, tmp_path_factory):
    def make_job(strict=False, **table_overrides) -> NightlyJob:
        data = dataset(
            spark, tmp_path_factory.mktemp("data"), **(BANK_TABLES | table_overrides)
        )
        warehouse = Warehouse(
            spark, str(tmp_path_factory.mktemp("warehouse")), data.history
        )
        return NightlyJob(
            data.central_inbox,
            warehouse,
            data.register_master_data(),
            NOW,
            strict=strict,
        )

    return make_job


def snapshot_warehouse(warehouse: Warehouse) -> dict:
    return {name: to_multiset(warehouse.read(name)) for name in WAREHOUSE_TABLES}


def paths(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.location).rglob("*"))


def test_first_run_populates_tables_and_rerun_writes_nothing(new_job):
    job = new_job()
    job.run()
    read_table = job.warehouse.read
    assert to_multiset(
        read_table("fact_transactions"), "trans_id", "amt", "file_id"
    ) == {("old", 10, None): 1, ("a", 1, 2): 1}
    assert to_multiset(read_table("dim_terminals"), "terminal_city", "update_dt") == {
        (None, NOW): 1,
        ("Beta", NOW): 1,
    }
    assert to_multiset(read_table("stg_transactions"), "trans_id") == {
        ("a",): 1,
        ("b",): 2,
    }
    assert to_multiset(read_table("quarantine"), "file_id", "reason") == {
        (1, "conflicting_rows"): 2,
        (1, "amount:unreadable"): 1,
        (5, "bad_date"): 1,
    }
    assert set(to_multiset(read_table("meta_files"), "file_id", "run_position")) == {
        (4, 1),
        (2, 2),
        (3, 3),
        (1, 4),
    }
    assert ledger.get_last_processed_date(job.warehouse, "transactions") == datetime(
        2024, 3, 2
    )
    assert ledger.get_last_processed_date(job.warehouse, "no such feed") is None
    assert to_multiset(read_table("rep_fraud"), "passport", "report_dt") == {
        (None, NOW): 2
    }

    paths_before = paths(job.warehouse)
    replace(job, run_dt=datetime(2024, 3, 13)).run()
    assert paths(job.warehouse) == paths_before


def test_restarting_after_each_step_matches_uninterrupted_run(new_job):
    baseline_job = new_job()
    interrupted_job = new_job()
    baseline_job.run()
    for step in (
        get_load_step_name(TRANSACTIONS),
        get_load_step_name(TERMINALS),
        FILES_RECORDED,
        REPORT_WRITTEN,
    ):
        with pytest.raises(JobStopped):
            replace(interrupted_job, stop_after=step).run()
        assert interrupted_job.warehouse.read("meta_files").isEmpty() == step.endswith(
            "stored"
        )
        assert interrupted_job.warehouse.read("rep_fraud").isEmpty() == (
            step != REPORT_WRITTEN
        )
    interrupted_job.run()
    assert snapshot_warehouse(interrupted_job.warehouse) == snapshot_warehouse(
        baseline_job.warehouse
    )


def test_restart_after_transaction_load_populates_remaining_tables(new_job):
    job = new_job()
    with pytest.raises(JobStopped):
        replace(job, stop_after=get_load_step_name(TRANSACTIONS)).run()
    table_names = [
        "fact_transactions",
        "dim_terminals",
        "fact_blacklist",
        "quarantine",
        "rep_fraud",
    ]
    assert [job.warehouse.read(name).count() for name in table_names] == [2, 1, 0, 0, 0]
    job.run()
    assert [job.warehouse.read(name).count() for name in table_names] == [2, 2, 1, 4, 2]


def test_simulate_restart_raises_if_job_does_not_stop(new_job, monkeypatch):
    monkeypatch.setattr(NightlyJob, "run", lambda job: None)
    with pytest.raises(RuntimeError, match="did not stop"):
        recovery.simulate_restart(new_job(), TRANSACTIONS)


def test_single_file_with_invalid_date_is_quarantined_once_without_report(new_job):
    job = new_job(feed_files=BANK_TABLES["feed_files"][-1:])
    job.run()
    assert to_multiset(job.warehouse.read("quarantine"), "file_id", "reason") == {
        (5, "bad_date"): 1
    }
    assert job.warehouse.read("rep_fraud").isEmpty()
    paths_before = paths(job.warehouse)
    job.run()
    assert paths(job.warehouse) == paths_before


def test_duplicate_card_blocks_report_until_master_data_is_refreshed(
    spark, new_job, tmp_path
):
    job = new_job(bank_cards=BANK_TABLES["bank_cards"] * 2)
    with pytest.raises(MasterDataIntegrityError, match="cards"):
        job.run()
    assert job.warehouse.read("rep_fraud").isEmpty()

    cards = [
        (1, "K1", "A1"),
        (2, "K1", "A1"),
        (3, "K2", "gone"),
        (4, None, "A1"),
        (5, "K3", "A1"),
        (6, "K3", None),
    ]
    export_tables = {
        f"export_{name}": [(0, *BANK_TABLES[f"bank_{name}"][0])]
        for name in ("clients", "accounts")
    }
    data = dataset(
        spark, tmp_path / "export", **BANK_TABLES, **export_tables, export_cards=cards
    )
    MasterRefresh.check(data.master, data.export).store(
        str(tmp_path / "master"), NOW, "mended"
    )
    expected_rejects = {
        (3, "no_parent"): 1,
        (4, "null_key"): 1,
        (5, "conflict"): 1,
        (6, "conflict"): 1,
    }
    assert (
        to_multiset(
            spark.read.parquet(str(tmp_path / "master" / "quarantine")),
            "row_id",
            "reason",
        )
        == expected_rejects
    )
    replace(job, master_namespace="mended").run()
    assert job.warehouse.read("rep_fraud").count() == 2


def test_published_tables_expose_latest_data_to_other_sessions(spark, new_job):
    job, other_session = new_job(), spark.newSession()
    job = replace(job, warehouse=replace(job.warehouse, namespace="published"))
    job.warehouse.publish()
    assert to_multiset(
        other_session.table("published.dwh_dim_terminals"), "terminal_city"
    ) == {("Alpha",): 1}
    for _ in range(2):
        job.run()
        assert to_multiset(
            other_session.table("published.dwh_dim_terminals"), "terminal_city"
        ) == {(None,): 1, ("Beta",): 1}
        assert to_multiset(other_session.table("published.rep_fraud")) == to_multiset(
            job.warehouse.read("rep_fraud")
        )


def test_feed_freshness_uses_only_stored_watermarks(spark, new_job):
    warehouse = new_job().warehouse
    warehouse.table("meta_load").replace(
        frame(spark, WAREHOUSE_TABLES["meta_load"], [("terminals", "2024-03-14")])
    )
    paths_before = paths(warehouse)
    assert set(to_multiset(ledger.compute_feed_freshness(warehouse, NOW))) == {
        ("transactions", None, None, 1),
        ("terminals", datetime(2024, 3, 14), -2, 1),
        ("passport_blacklist", None, None, 0),
    }
    assert paths(warehouse) == paths_before


def test_late_arriving_file_rewinds_watermark_without_overwriting_facts(new_job):
    job = new_job()
    backfilled_warehouse = new_job().warehouse
    for day in (datetime(2024, 3, 3), datetime(2024, 3, 4)):
        delivered_df = job.inbox.listing.filter(to_date("delivered_at") <= day.date())
        replace(
            job,
            inbox=replace(job.inbox, listing=delivered_df),
            run_dt=datetime.combine(day, time.max),
        ).load()
    assert ledger.get_last_processed_date(job.warehouse, "transactions") == datetime(
        2024, 3, 1
    )
    assert ("a", Decimal(2)) in to_multiset(
        job.warehouse.read("fact_transactions"), "trans_id", "amt"
    )

    for _ in range(2):
        ledger.record_daily_runs(backfilled_warehouse, job.inbox.files())
    for name in ("meta_files", "meta_load"):
        assert to_multiset(backfilled_warehouse.read(name)) == to_multiset(
            job.warehouse.read(name)
        )


def test_strict_mode_loads_files_until_first_failure_and_skips_report(new_job):
    job = new_job(
        strict=True,
        feed_terminals=[("T1", "POS", "Beta", "", 3), ("T1", "POS", "Gamma", "", 3)],
    )
    result = job.run()
    assert (result.failure.file_name, result.failure.reasons) == (
        "terminals_02032024.xlsx",
        ("conflicting_rows",),
    )
    file_statuses = set(to_multiset(result.files, "file_id", "status", "rows_inserted"))
    assert file_statuses == {
        (4, "loaded", 1),
        (2, "loaded", 1),
        (3, "failed", 0),
        (1, "pending", 0),
    }
    read_table = job.warehouse.read
    assert to_multiset(read_table("fact_transactions"), "trans_id") == {
        ("old",): 1,
        ("a",): 1,
    }
    assert to_multiset(read_table("dim_terminals"), "terminal_city") == {("Alpha",): 1}
    watermarks = dict(read_table("meta_load").collect())
    assert watermarks == dict.fromkeys(
        ["transactions", "passport_blacklist"], datetime(2024, 3, 1)
    )
    assert to_multiset(
        read_table("meta_failures"), "file_id", "reason", "row_count"
    ) == {(3, "conflicting_rows", 2): 1}
    assert read_table("rep_fraud").isEmpty() and read_table("quarantine").isEmpty()
    assert set(to_multiset(job.run().files, "file_id", "status")) == {
        (3, "failed"),
        (1, "pending"),
    }


@pytest.mark.parametrize(
    ("lines", "reasons"),
    [
        ([line(1, "new"), line(1, "new")], ("repeated_new_key",)),
        ([line(1, "x" * 21)], ("transaction_id:too_long",)),
        (
            [
                line(2, "a"),
                line(1, "a", "1"),
                line(1, "a", "2"),
                line(1, "old", "1"),
                line(1, "old", "2"),
            ],
            None,
        ),
    ],
    ids=["a new key twice", "an invalid line", "repeats of loaded keys"],
)
def test_strict_mode_file_failure_reasons(new_job, lines, reasons):
    job = replace(new_job(strict=True, feed_transactions=lines), feeds=[TRANSACTIONS])
    failure = job.run().failure
    assert (failure and failure.reasons) == reasons
    assert job.warehouse.read("rep_fraud").isEmpty() == bool(reasons)


def test_master_data_defaults_to_bank_namespace(spark, tmp_path):
    data = dataset(spark, tmp_path, **BANK_TABLES)
    spark.sql("CREATE DATABASE IF NOT EXISTS bank")
    for name in ("cards", "accounts", "clients"):
        data.read(f"bank_{name}").write.saveAsTable(f"bank.{name}")
    assert to_multiset(
        MasterData.from_namespace(spark).owners(), "card_num", "fio"
    ) == {("K1", "L F P"): 1}


def test_cli_loads_file_once_per_delivery(spark, tmp_path, caplog):
    data = dataset(spark, tmp_path / "data", **BANK_TABLES)
    file_name = "transactions_01032024.txt"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    inbox = tmp_path / "inbox"
    options = [
        "--warehouse",
        warehouse.location,
        "--master-data",
        data.folder,
        "--match-null-passports",
    ]
    nightly_args = [
        "nightly",
        "--inbox",
        str(inbox),
        "--time-pattern",
        "dd.MM.yyyy HH:mm",
        *options,
    ]

    write_files(inbox, {file_name: f"{TRANSACTION_HEADER}\na;01.03.2024 10:00;1;K1"})
    assert cli.main(nightly_args) == cli.main(nightly_args) == 0
    write_files(
        inbox, {file_name: f"{TRANSACTION_HEADER}\nb;01.03.2024 11:00;1;K1\nc;never"}
    )
    os.utime(inbox / file_name, (0, 0))
    assert cli.main([*nightly_args, "--strict"]) == 1
    assert cli.main(nightly_args) == cli.main(["report", *options]) == 0

    assert caplog.text.count("records sent to quarantine: 1") == 1
    assert to_multiset(warehouse.read("meta_files"), "file_name") == {(file_name,): 2}
    assert to_multiset(warehouse.read("rep_fraud"), "event_dt") == {
        (datetime(2024, 3, 1, hour),): 1 for hour in (10, 11)
    }
    assert [path.name for path in inbox.iterdir()] == [file_name]


def test_cli_lists_and_runs_queries(spark, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "fraud_report" in capsys.readouterr().out
    data = dataset(spark, tmp_path / "data", **BANK_TABLES)
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["query", "feed_manifest", "--data", data.folder, "--output", output_path]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == len(BANK_TABLES["feed_files"])
    assert (
        cli.main(
            [
                "status",
                "--warehouse",
                str(tmp_path / "warehouse"),
                "--history",
                data.folder,
            ]
        )
        == 0
    )
    assert (
        "passport_blacklist" in capsys.readouterr().out
        and not (tmp_path / "warehouse").exists()
    )


def test_mart_rebuild_overwrites_only_affected_date_partitions(spark, tmp_path):
    batches = [
        [
            make_transaction("a", "2024-03-01", "K1"),
            make_transaction("b", "2024-03-02", "K1"),
        ],
        [make_transaction("c", "2024-03-02", "K1")],
    ]
    for i, rows in enumerate(batches):
        data = dataset(spark, tmp_path / f"data{i}", fact_transactions=rows)
        output_path = tmp_path / f"result{i}"
        options = [
            "--data",
            data.folder,
            "--location",
            str(tmp_path / "marts"),
            "--output",
            str(output_path),
        ]
        assert cli.main(["query", "transactions_enriched", *options]) == 0
    assert to_multiset(spark.read.parquet(str(output_path)), "trans_id") == {
        ("a",): 1,
        ("c",): 1,
    }
