"""Tests for atomic table writes and scratch storage cleanup."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from fraudloom.schemas import LONG, WAREHOUSE_TABLES, schema
from fraudloom.storage.scratch import Scratch, get_shared_dir
from fraudloom.storage.table import StoredTable, publish
from fraudloom.storage.views import publish_view
from fraudloom.storage.warehouse import Warehouse
from tests.builders import frame


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "a [table] of 100%"), schema(id=LONG))


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_missing_table_reads_as_empty(table):
    assert table.read().schema == table.schema
    assert ids(table.read()) == []


def test_table_can_be_overwritten_from_its_own_snapshot(spark, table):
    table.append(spark.range(2))
    table.append(spark.range(1))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((col("id") + 10).alias("id")))
    table.append(spark.range(1))
    assert ids(table.read()) == [0, 10, 10, 11]
    assert ids(snapshot_df) == [0, 0, 1]


def test_read_ignores_failed_and_uncommitted_writes(spark, table):
    table.append(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).filter(assert_true(col("id") < 99).isNull()), "night"
        )
    table.append(spark.range(5, 7), "night")
    Path(table.location, table.batches()[-1].folder, "_SUCCESS").unlink()
    assert ids(table.read()) == [0]
    table.append(spark.range(5, 7), "night")
    assert ids(table.read()) == [0, 5, 6]


def test_labelled_write_is_idempotent_and_can_be_excluded(spark, table):
    table.append(spark.range(1))
    for _ in range(2):
        table.replace(table.read().union(spark.range(1, 2)), "night")
    assert ids(table.read()) == [0, 1]
    assert ids(table.read(without="night")) == [0]
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_small_appends_are_compacted_to_limit_read_paths(spark, table, monkeypatch):
    monkeypatch.setattr("fraudloom.storage.table.MERGE_WIDTH", 3)
    for index in range(14):
        table.append(spark.range(index, index + 1, numPartitions=1), f"step-{index}")
        assert len(table.paths()) <= 5
    table.append(spark.range(100), "step-0")
    assert ids(table.read()) == list(range(14))
    assert ids(table.read(without="step-13")) == list(range(13))
    assert ids(table.read_write("step-1")) == [1]


def test_view_exposes_current_rows_to_another_session(spark, table):
    for write, expected_ids in (
        (table.append, [0]),
        (table.append, [0, 0]),
        (table.replace, [0]),
    ):
        write(spark.range(1))
        publish_view(table, "some_namespace", "numbers")
        assert ids(spark.newSession().table("some_namespace.numbers")) == expected_ids


def test_republishing_overwrites_matching_date_partitions(spark, table):
    def make_daily_df(*rows):
        return frame(spark, "id long, day date", rows)

    publish(
        make_daily_df((1, "2024-03-01"), (2, "2024-03-02"), (3, None)),
        table.location,
        "day",
    )
    published_df = publish(
        make_daily_df((4, "2024-03-02"), (5, None), (6, "2024-03-03")),
        table.location,
        "day",
    )
    assert ids(published_df) == [1, 4, 5, 6]
    assert ids(published_df.filter("day = '2024-03-02'")) == [4]
    assert ids(published_df.filter("day IS NULL")) == [5]


def test_history_is_read_in_place_until_table_is_overwritten(spark, tmp_path):
    history_path = str(tmp_path / "history")
    spark.range(2).write.parquet(history_path)
    table = StoredTable(
        spark, str(tmp_path / "table"), schema(id=LONG), opening=history_path
    )
    table.append(spark.range(2, 3))
    assert ids(table.read()) == [0, 1, 2]
    table.replace(spark.range(7, 8))
    assert ids(table.read()) == [7]
    assert ids(spark.read.parquet(history_path)) == [0, 1]


def test_tables_are_created_once_with_their_declared_schemas(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create_missing_tables()
    files = set(tmp_path.rglob("*"))
    warehouse.create_missing_tables()
    assert set(tmp_path.rglob("*")) == files
    assert (
        spark.read.parquet(str(tmp_path / "rep_fraud")).drop("batch").schema
        == WAREHOUSE_TABLES["rep_fraud"]
    )
    warehouse.register_views()
    assert spark.sql("SELECT * FROM fact_transactions").isEmpty()


def test_scratch_uses_shared_dir_and_deletes_only_its_own_files(spark):
    other_scratch_df = Scratch(spark).pin(spark.range(2))
    with Scratch(spark) as scratch:
        scratch_file = Path(urlparse(scratch.pin(spark.range(2)).inputFiles()[0]).path)
        assert (
            scratch_file.is_relative_to(urlparse(get_shared_dir(spark)).path)
            and scratch_file.exists()
        )
    assert not scratch_file.exists()
    assert ids(other_scratch_df) == [0, 1]


def test_checkpoint_dir_is_required_except_in_local_mode():
    def make_mock_session(master):
        context = Mock(master=master, **{"getCheckpointDir.return_value": None})
        return Mock(conf={}, sparkContext=context)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session("yarn"))
    local_session = make_mock_session("local[2]")
    get_shared_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()
