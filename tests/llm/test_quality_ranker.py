"""Test the quality ranker on held-out documents. All spam samples are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fraudloom.llm import quality_ranker as ranker
from fraudloom.llm.text_features import FEATURES
from tests.builders import frame
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    are_colliding_columns_preserved,
    junk,
    get_physical_plan,
    prose,
    with_colliding_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def is_good(doc_id: int) -> bool:
    return doc_id % 5 > 0


TEXTS = [
    (doc_id, (prose if is_good(doc_id) else junk)(40 + 37 * doc_id % 300, doc_id))
    for doc_id in range(400)
]


@pytest.fixture(scope="module")
def featured(spark):
    return ranker.featurize(documents(spark, TEXTS))


@pytest.fixture(scope="module")
def labels(spark):
    """Return labels for the first half of the documents, with a few flipped to add label noise."""
    return frame(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(is_good(doc_id) != (doc_id % 41 == 0))) for doc_id in range(200)],
    )


def verdicts(features_df, model, drop_fraction=None) -> list:
    scored_df = ranker.score_documents(
        features_df,
        model,
        ranker.compute_grade_threshold(features_df, model, drop_fraction),
        col("features"),
    )
    return sorted(scored_df.collect())


def test_classifies_held_out_documents_despite_label_noise(featured, labels):
    held_out = verdicts(featured, ranker.fit_labels(featured, labels))[200:]
    assert np.mean([row.kept == is_good(row.doc_id) for row in held_out]) >= 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(0.8, abs=0.05)


def test_capped_training_sample_preserves_class_priors(featured, labels):
    held_out = verdicts(featured, ranker.fit_labels(featured, labels, max_pairs=160))[
        200:
    ]
    assert np.mean([row.score for row in held_out]) == pytest.approx(0.8, abs=0.07)


def test_learns_ranking_from_pairwise_preferences(spark):
    def make_noisy_text(doc_id):
        return prose(200, doc_id).replace(" ", "$$ ", 30 * (doc_id % 6))

    features_df = ranker.featurize(
        documents(spark, [(doc_id, make_noisy_text(doc_id)) for doc_id in range(120)])
    )
    pairs = [(doc_id, doc_id + 1) for doc_id in range(90) if doc_id % 6 < 5] + [
        (None, 1),
        (1, 999),
    ]
    model = ranker.fit_preferences(
        features_df, frame(spark, "winner long, loser long", pairs)
    )
    raw_scores = (
        np.array([row.features for row in sorted(features_df.collect())[90:]])
        @ model.weights
    )
    assert (np.diff(raw_scores.reshape(-1, 6)) < 0).all()


@pytest.mark.parametrize("share", [0, 0.1, 0.5])
def test_threshold_is_a_quantile_of_all_scores(featured, labels, share):
    rows = sorted(
        verdicts(featured, ranker.fit_labels(featured, labels), share),
        key=lambda row: row.score,
    )
    kept_flags = [row.kept for row in rows]
    assert (
        kept_flags == sorted(kept_flags)
        and 400 * share - 3 <= kept_flags.count(False) <= 400 * share
    )


def test_computes_text_features(spark):
    (row,) = ranker.featurize(
        documents(spark, [(1, "Go go go go go!\n12 $")])
    ).collect()
    features = dict(zip(FEATURES, row.features))
    expected = {
        "capitals": 1 / 20,
        "digits": 2 / 20,
        "stuttered_words": 2 / 7,
        "repeated_words": 2 / 7,
        "short_words": 1,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_handles_edge_case_rows(spark, labels):
    good_text = prose(100, "good")
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS[:3], start=1000),
        (None, good_text),
        (2000, good_text),
        (2000, good_text),
        (2001, prose(20_000, 1)),
    ]
    docs = with_colliding_columns(documents(spark, TEXTS + edge_case_rows)).withColumn(
        "score", lit("mine")
    )
    noisy_labels_df = frame(
        spark,
        LABEL_SCHEMA,
        [(2000, 1), (2000, 0), (1000, 1), (None, 0), (2001, None), (2001, 7)],
    )
    filtered = ranker.filter_by_quality(docs, labels.union(noisy_labels_df))
    assert filtered.columns == docs.columns
    filtered = filtered.filter("doc_id IS NULL OR doc_id >= 1000").collect()
    assert sorted(row.doc_id or 0 for row in filtered) == [0, 2000, 2000, 2001]
    assert are_colliding_columns_preserved(filtered) and {
        row.score for row in filtered
    } == {"mine"}


def test_keeps_all_texts_with_words_when_labels_have_one_class(spark):
    docs = documents(spark, [(1, "some words"), (2, "more"), (3, None)])
    assert {
        row.doc_id
        for row in ranker.filter_by_quality(
            docs, frame(spark, LABEL_SCHEMA, [(1, 1)])
        ).collect()
    } == {1, 2}


def test_rows_with_duplicate_or_null_ids_are_scored_independently(spark, labels):
    good_text = prose(100, "good")
    mixed_quality_rows = [
        (doc_id, text)
        for doc_id in (None, 1000)
        for text in (good_text, good_text, junk(100, 1), None)
    ]
    filtered_df = ranker.filter_by_quality(
        documents(spark, TEXTS + mixed_quality_rows), labels
    )
    assert "EvalPython" not in get_physical_plan(filtered_df)
    rows = filtered_df.filter("doc_id IS NULL OR doc_id = 1000").collect()
    assert (
        sorted((row.doc_id or 0, row.text) for row in rows)
        == [(0, good_text)] * 2 + [(1000, good_text)] * 2
    )
