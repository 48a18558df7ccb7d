"""Tests that merging files in a single batch is equivalent to merging them sequentially."""

from collections import Counter
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from fraudloom.analytics.feed_quality import audit_primary_keys
from fraudloom.operators import merge, quality
from tests.builders import frame
from tests.helpers import to_multiset

CREATED = datetime(2024, 1, 1)
UPDATED = datetime(2024, 2, 1)
NOW = datetime(2024, 3, 1)

table_strategy = st.dictionaries(
    st.sampled_from("abcdef"),
    st.tuples(*[st.sampled_from(["x", "y", None])] * 2),
    min_size=2,
)
hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def make_batch_df(spark, files):
    rows = [
        (key, *values, load_order)
        for load_order, file in enumerate(files, start=1)
        for key, values in file.items()
    ]
    return frame(
        spark, "key string, one string, two string, load_order long", reversed(rows)
    )


def make_dimension_df(spark, records):
    schema = "key string, one string, two string, create_dt timestamp_ntz, update_dt timestamp_ntz"
    return frame(
        spark,
        schema,
        [(key, *values, CREATED, UPDATED) for key, values in records.items()],
    )


@hypothesis_settings
@given(existing=table_strategy, files=st.lists(table_strategy, max_size=4))
def test_inserts_first_version_of_each_new_key(spark, existing, files):
    expected = {}
    for file in files:
        expected = {
            key: values for key, values in file.items() if key not in existing
        } | expected
    inserted_df = merge.get_rows_to_insert(
        make_batch_df(spark, files), make_dimension_df(spark, existing), ["key"]
    )
    assert to_multiset(inserted_df, "key", "one", "two") == Counter(
        (key, *values) for key, values in expected.items()
    )


@hypothesis_settings
@given(existing=table_strategy, files=st.lists(table_strategy, max_size=4))
def test_scd1_upsert_and_change_log_match_sequential_merge(spark, existing, files):
    current, expected_changes = dict(existing), Counter()
    for load_order, file in enumerate(files, start=1):
        expected_changes.update(
            (key, load_order, current.get(key))
            for key, values in file.items()
            if current.get(key) != values
        )
        current |= file
    changed_keys = {key for key, _, _ in expected_changes}
    expected_rows = Counter(
        (
            key,
            *values,
            CREATED if key in existing else NOW,
            NOW if key in changed_keys else UPDATED,
        )
        for key, values in current.items()
    )
    merge_args = (
        make_dimension_df(spark, existing),
        make_batch_df(spark, files),
        ["key"],
        ["one", "two"],
    )
    assert to_multiset(merge.upsert_scd1_dimension(*merge_args, NOW)) == expected_rows
    assert (
        to_multiset(
            merge.get_dimension_changes(*merge_args), "key", "load_order", "old"
        )
        == expected_changes
    )


def test_reverted_change_still_advances_update_dt(spark):
    batch_df = make_batch_df(spark, [{"a": ("y", None)}, {"a": ("x", None)}])
    result_df = merge.upsert_scd1_dimension(
        make_dimension_df(spark, {"a": ("x", None)}),
        batch_df,
        ["key"],
        ["one", "two"],
        NOW,
    )
    assert to_multiset(result_df) == {("a", "x", None, CREATED, NOW): 1}


def test_key_checks_detect_nulls_duplicates_and_orphans(spark):
    df = frame(
        spark,
        "id string, parent string",
        [("a", "p"), ("a", "p"), ("b", None), ("c", ""), (None, "P")],
    )
    assert to_multiset(quality.find_primary_key_violations(df, ["id"])) == {
        ("a", "duplicate", 2): 1,
        (None, "null_key", 1): 1,
    }
    assert to_multiset(
        audit_primary_keys({"bank_cards": df.toDF("card_num", "account_num")})
    ) == {("bank_cards", 5, 1, 2): 1}
    orphans_df = quality.find_foreign_key_violations(
        df, "parent", frame(spark, "name string", [("p",)]), "name"
    )
    assert to_multiset(orphans_df, "parent") == {("",): 1, ("P",): 1}
