"""Test that backfills can resume after any interruption and that late-arriving rows read only the affected state."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from threading import Lock

import pytest
from pyspark.errors import StreamingQueryException

from fraudloom.catalog import all_queries
from fraudloom.schemas import TEXT, TIMESTAMP, schema
from fraudloom.storage.scratch import OUTPUT_SETTING
from fraudloom.storage.table import StoredTable
from fraudloom.streaming.job import StreamJob
from fraudloom.streaming.state import DailyState, build_key_pushdown_filter
from tests.awkward import generate_edge_case_tables
from tests.builders import TRANSACTION_HEADER, dataset, frame
from tests.helpers import to_multiset

STREAMING_QUERIES = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}
AUDIT_TIME_COLUMNS = ("run_dt", "load_dt", "create_dt", "update_dt")


class PowerCut(Exception):
    pass


def read_stored_tables(spark, root: Path) -> dict:
    """Return the rows of every table under `root`, excluding audit timestamp columns."""
    tables = {}
    for file in root.rglob("batch=*/**/*.parquet"):
        table_dir = re.sub("/batch=.*", "", str(file))
        if table_dir not in tables:
            table_schema = (
                spark.read.parquet(str(file)).drop(*AUDIT_TIME_COLUMNS).schema
            )
            partition_col = file.parent.name.partition("=")[0]
            tables[table_dir] = to_multiset(
                StoredTable(
                    spark,
                    table_dir,
                    table_schema,
                    None if partition_col == "batch" else partition_col,
                ).read()
            )
    return {
        Path(table_dir).relative_to(root): rows for table_dir, rows in tables.items()
    }


@pytest.fixture(scope="module")
def trials(request, spark, tmp_path_factory):
    """Run each selected streaming query with and without injected failures, using a thread pool."""
    files = [
        (f"{day}/transactions_01032024.txt", datetime(2024, 3, day))
        for day in range(1, 7)
    ]
    files = [(*file, f"{TRANSACTION_HEADER}\na\nb;never".encode()) for file in files]
    data = dataset(
        spark,
        tmp_path_factory.mktemp("data"),
        **generate_edge_case_tables(seed=2),
        branch_files=files,
    )
    root = tmp_path_factory.mktemp("streams")
    original_store = StoredTable._store
    lock = Lock()
    injected_failures = set()

    def store_then_fail(table, df, batch):
        """Fail once after the second input slice is staged and once after the second batch's first write."""
        original_store(table, df, batch)
        run_match = re.search(r"\w+-broken", table.location)
        with lock:
            if (
                run_match
                and batch.label.endswith("-1")
                and (run_match[0], batch.label) not in injected_failures
            ):
                injected_failures.add((run_match[0], batch.label))
                raise PowerCut

    def run_query(name: str, scenario: str):
        session = spark.newSession()
        session.conf.set(OUTPUT_SETTING, str(root / f"{name}-{scenario}"))
        session.conf.set("spark.sql.shuffle.partitions", "2")
        return to_multiset(STREAMING_QUERIES[name](session, data.folder))

    def check_recovery(name: str) -> None:
        expected = run_query(name, "clean")
        with pytest.raises(PowerCut):
            run_query(name, "broken")
        with pytest.raises(StreamingQueryException, match="PowerCut"):
            run_query(name, "broken")
        assert (
            run_query(name, "broken") == run_query(name, "broken") == expected
            and expected
        )
        assert read_stored_tables(spark, root / f"{name}-broken") == read_stored_tables(
            spark, root / f"{name}-clean"
        )

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if "trials" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        patch.setattr(StoredTable, "_store", store_then_fail)
        yield {name: pool.submit(check_recovery, name) for name in selected_queries}


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_output_state_and_quarantine_after_restarts_match_uninterrupted_run(
    trials, name
):
    trials[name].result()


def test_late_row_reads_only_affected_date_partitions(spark, tmp_path, monkeypatch):
    def make_interval(card, day_offset, extra_days=0):
        return (
            card,
            datetime(2024, 1, 1, 12) + timedelta(day_offset),
            datetime(2024, 1, 1, 13) + timedelta(day_offset + extra_days),
        )

    monkeypatch.setattr("fraudloom.storage.table.MERGE_WIDTH", 3)
    state_schema = schema(card=TEXT, since=TIMESTAMP, until=TIMESTAMP)
    state = DailyState(
        StreamJob(spark, str(tmp_path)), "state", state_schema, "card", "since", "until"
    )
    for card in "abc":
        state.append(
            frame(spark, state_schema, [make_interval(card, day) for day in range(20)]),
            card,
        )
    state.append(frame(spark, state_schema, [make_interval("long", 3, 27)]), "long")

    late_df = frame(
        spark, state_schema, [make_interval("a", 4), make_interval("a", 60)]
    )
    affected = state.reach(late_df, timedelta(hours=1), without="next")
    assert sorted(day.day for day in affected.days) == [5, 31]
    assert len(affected.stored.inputFiles()) == 2 and affected.stored.count() == 4
    assert (
        affected.disturbing.count()
        == affected.stored.filter(
            build_key_pushdown_filter(affected.disturbing, "card")
        ).count()
        == 1
    )
    assert state.reach(late_df, timedelta(hours=1), without="long").stored.count() == 3
