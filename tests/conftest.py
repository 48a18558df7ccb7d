"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from fraudloom.session import build_session, overridden
from tests.awkward import generate_edge_case_tables
from tests.builders import dataset
from tests.helpers import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # This time zone has a DST transition on 10 March 2024, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the datasets sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return dataset(
        spark, tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    ).folder


@pytest.fixture
def as_if_large(spark):
    with overridden(spark, LARGE_DATA_CONF):
        yield
