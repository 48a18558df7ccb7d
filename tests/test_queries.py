"""Tests that queries match their DuckDB reference SQL on standard data, skewed edge-case data and empty input."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from fraudloom.catalog import all_queries
from tests.builders import dataset
from tests.helpers import LARGE_DATA_CONF, assert_matches_sql

QUERIES = all_queries()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
CASES = [
    (name, scenario) for scenario in ("usual", "awkward") for name in QUERIES_WITH_SQL
] + [(name, "none") for name in QUERIES]


@pytest.fixture(scope="module")
def checks(request, spark, data_root, awkward, tmp_path_factory):
    """Yield a future per selected case. Cases run concurrently because one small query leaves most cores idle."""
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(key, value)
    inputs = {
        "usual": (spark, str(data_root / "sf0.01")),
        "awkward": (large_data_session, awkward),
        "none": (spark, dataset(spark, tmp_path_factory.mktemp("none")).folder),
    }

    def check_query(name: str, rows: str) -> int:
        session, data_dir = inputs[rows]
        result_df = QUERIES[name](session, data_dir)
        return (
            assert_matches_sql(result_df, get_reference_sql(name), data_dir)
            if get_reference_sql(name)
            else len(result_df.collect())
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (case["name"], case["rows"]): pool.submit(check_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "rows"), CASES)
def test_query_matches_reference_sql(checks, name, rows):
    row_count = checks[name, rows].result()
    if rows != "none":
        assert row_count > 0
    elif name not in QUERIES_WITH_SQL:
        assert row_count == 0
