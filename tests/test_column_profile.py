"""Test that column profiling returns exact counts with a query plan that limits per-task memory."""

import re

from fraudloom.analytics.feed_quality import profile_columns
from fraudloom.storage.scratch import pin
from tests.builders import frame, make_transaction
from tests.helpers import to_multiset


def test_counts_are_exact_for_nulls_duplicates_and_empty_tables(spark):
    row = "a", "a", "2024-03-10 02:30:00", "1.0", 0.0
    rows = [
        row,
        row,
        ("A", "a ", "2024-03-10 02:30:00.000001", "1.00", -0.0),
        ("", None, "2024-03-10 03:30:00"),
        (),
    ]
    tables = {
        "odd": frame(
            spark,
            "id string, twin string, at timestamp_ntz, amt decimal(18,2), x double, day date",
            rows,
        ),
        "same_name": frame(spark, "id string", [("a",)]),
        "empty": frame(spark, "id string, day date", []),
    }
    assert sorted(to_multiset(profile_columns(tables)).elements()) == [
        ("empty", "day", 0, 0, 0),
        ("empty", "id", 0, 0, 0),
        ("odd", "amt", 5, 2, 1),
        ("odd", "at", 5, 1, 3),
        ("odd", "day", 5, 5, 0),
        ("odd", "id", 5, 1, 3),
        ("odd", "twin", 5, 2, 2),
        ("odd", "x", 5, 2, 1),
        ("same_name", "id", 1, 0, 1),
    ]


def test_scans_each_column_once_and_uses_narrow_grouping_keys(spark, capsys):
    facts_df = pin(
        frame(spark, "fact_transactions", [make_transaction("a", "2024-03-01", "K1")])
    )
    profile_columns({"facts": facts_df}).explain("formatted")
    plan = capsys.readouterr().out
    assert max(map(int, re.findall(r"Keys \[(\d+)\]", plan))) <= 3
    scans = [
        re.findall(r"(\w+):", read_schema)
        for read_schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert len(scans) == 2 and sorted(scans[0] + scans[1]) == sorted(facts_df.columns)
