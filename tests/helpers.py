"""Test helpers for collecting Spark results and comparing them with DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from fraudloom.operators.skew import MIN_SLICE_ROWS_SETTING
from fraudloom.schemas import INPUT_TABLES

# Force the sequence slicing and salted joins that normally apply only to much larger tables.
LARGE_DATA_CONF = {
    MIN_SLICE_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def run_sql(query: str, folder: Path | str) -> pa.Table:
    """Run a DuckDB query over a dataset folder."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(result: DataFrame, query: str, folder: Path | str) -> int:
    """Assert that `result` matches the query's column names, types and rows, and return the row count."""
    actual, expected = result.toArrow(), run_sql(query, folder)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols])
        for table in (actual, expected)
    )
    if not all(actual[name].equals(expected[name]) for name in exact_cols):
        actual_rows, expected_rows = (
            Counter(zip(*table.select(exact_cols).to_pydict().values()))
            for table in (actual, expected)
        )
        unexpected = list(actual_rows - expected_rows)
        missing = list(expected_rows - actual_rows)
        pytest.fail(
            f"{len(unexpected)} surplus, such as {unexpected[:3]}; {len(missing)} missing, such as {missing[:3]}"
        )
    for name in set(actual.column_names) - set(exact_cols):
        assert actual[name].is_null().equals(expected[name].is_null())
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9
        )
    return actual.num_rows
