"""Tests that models limit materialisation and shuffling on a skewed card key, and that time slicing preserves features."""

import random
from datetime import datetime, timedelta

import pytest

from fraudloom.models import rule_discovery
from fraudloom.models.features import add_behavioural_features
from fraudloom.session import overridden
from fraudloom.storage.scratch import Scratch
from tests.builders import dataset, make_transaction
from tests.helpers import LARGE_DATA_CONF, to_multiset


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    rng = random.Random(0)
    choices = (
        ["pool", "pool", "K1", None],
        [None, "5", "70"],
        ["REJECT", "SUCCESS"],
        ["T1", "T2", "unknown", None],
    )
    timestamps = (
        datetime(2024, 2, 1, 7) + timedelta(seconds=rng.randrange(2000))
        for _ in range(3000)
    )
    return dataset(
        spark,
        tmp_path_factory.mktemp("pooled"),
        fact_transactions=[
            make_transaction(str(n), ts, *map(rng.choice, choices))
            for n, ts in enumerate(timestamps)
        ],
        dim_terminals=[("T1", "POS", "Alpha"), ("T2", "ATM", "Beta")],
        review_labels=[("1", True), ("2", False), ("3", None)],
    )


def test_time_slicing_preserves_features_without_materialising_transactions(
    spark, data, monkeypatch
):
    expected = to_multiset(add_behavioural_features(data.transactions, data.terminals))
    materialised_columns = []
    original_pin = Scratch.pin
    monkeypatch.setattr(
        Scratch,
        "pin",
        lambda scratch, df: materialised_columns.extend(df.columns)
        or original_pin(scratch, df),
    )
    with overridden(spark, LARGE_DATA_CONF):
        assert (
            to_multiset(add_behavioural_features(data.transactions, data.terminals))
            == expected
        )
    assert "_slice" in materialised_columns and "trans_id" not in materialised_columns


def test_unreviewed_transactions_are_aggregated_before_label_join(data, monkeypatch):
    labels_df, join_inputs = data.verdicts, []
    original_join = type(labels_df).join

    def join_spy(left_df, right_df, *args):
        if right_df is labels_df:
            join_inputs.append(left_df)
        return original_join(left_df, right_df, *args)

    monkeypatch.setattr(type(labels_df), "join", join_spy)
    counts_df = rule_discovery._count_by_condition_mask(
        data.evidence,
        labels_df,
        datetime(2024, 2, 12),
        rule_discovery.build_candidate_conditions(),
    )
    assert tuple(
        counts_df.groupBy().sum("alerts", "decided", "fraud", "later_decided").first()
    ) == (3000, 2, 1, 0)
    assert join_inputs[0].count() < 1000
