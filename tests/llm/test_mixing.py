"""Test that raking matches all target marginals and that sampling follows the computed probabilities."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from fraudloom.llm import mixing
from fraudloom.llm.mixing import TemperatureTarget, sample_mixture, rake
from fraudloom.llm.topics import classify_topic
from tests.builders import frame
from tests.llm.texts import (
    are_colliding_columns_preserved,
    get_physical_plan,
    with_colliding_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string, lang string, topic string"
TARGETS = {
    "source": {"web": 2, "books": 1, "news": 1},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": TemperatureTarget(0),
}


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(0)

    def make_row(doc_id):
        source = rng.choice(["web"] * 6 + ["books", "news", "news"])
        lang = rng.choice(["en", "en", "en" if source == "web" else "de", "de"])
        return (
            doc_id,
            "word " * rng.randint(1, 30),
            source,
            lang,
            rng.choice(["art", "law", "law"]),
        )

    return frame(spark, DOCUMENT_SCHEMA, map(make_row, range(20_000)))


def compute_proportions(rows, dimension, weight_col) -> dict:
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row.n_tokens * row[weight_col]
    return {label: total / totals.total() for label, total in totals.items()}


def test_matches_all_marginals_when_a_cell_is_exhausted(skewed):
    mixture_df = sample_mixture(skewed, TARGETS, 0.4)
    rows = mixture_df.collect()
    expected = {
        "source": {"web": 0.5, "books": 0.25, "news": 0.25},
        "lang": TARGETS["lang"],
    }
    for dimension, target_proportions in {
        **expected,
        "topic": {"art": 0.5, "law": 0.5},
    }.items():
        assert compute_proportions(rows, dimension, "probability") == pytest.approx(
            target_proportions, abs=5e-4
        )
        assert compute_proportions(rows, dimension, "sampled") == pytest.approx(
            target_proportions, abs=0.02
        )
    assert sum(r.n_tokens * r.probability for r in rows) == pytest.approx(
        0.4 * sum(r.n_tokens for r in rows), rel=1e-3
    )
    assert max(row.probability for row in rows) == 1
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", get_physical_plan(mixture_df)
    )


def test_sample_depends_on_seed_but_not_on_partitioning(skewed):
    def sample_doc_ids(df, seed):
        return set(
            sample_mixture(df, {"lang": TemperatureTarget(1)}, 0.1, seed=seed)
            .where("sampled")
            .select("doc_id")
            .collect()
        )

    assert (
        sample_doc_ids(skewed, 1)
        == sample_doc_ids(skewed.repartition(5), 1)
        != sample_doc_ids(skewed, 2)
    )


@pytest.mark.parametrize("few_cells", [100, 0], ids=["in one task", "by joins"])
def test_raking_preserves_cell_odds_ratio(spark, monkeypatch, few_cells):
    monkeypatch.setattr(mixing, "FEW_CELLS", few_cells)
    token_counts = [
        (["a", "x"], 400),
        (["a", "y"], 400),
        (["b", "x"], 100),
        (["b", "y"], 400),
    ]
    cells_df = rake(
        frame(spark, "labels array<string>, tokens long", token_counts),
        [TemperatureTarget(0), TemperatureTarget(0)],
        180 / 1300,
    )
    allocated_tokens = [
        row.tokens * row.probability for row in sorted(cells_df.collect())
    ]
    np.testing.assert_allclose(allocated_tokens, [60, 30, 30, 60], rtol=1e-3)


def test_undersized_label_is_fully_sampled_and_infeasible_targets_are_logged(
    spark, caplog
):
    cells_df = frame(
        spark,
        "labels array<string>, tokens long",
        [(["a", "x"], 10), (["b", "y"], 990)],
    )
    assert [
        row.probability
        for row in sorted(rake(cells_df, [TemperatureTarget(0)], 0.198).collect())
    ] == pytest.approx([1, 0.1])
    assert not caplog.text
    rake(cells_df, [TemperatureTarget(0), TemperatureTarget(1)], 0.01)
    assert "cannot all be met" in caplog.text


def test_handles_edge_case_rows(spark, as_if_large):
    rows = [
        (None, "a b", None),
        (1, "a b", "null"),
        (1, "a b", "null"),
        (2, None, "mute"),
        (3, "a " * 50_000, "other"),
    ]
    targets = {"source": {None: 1, "null": 1, "mute": 1, "absent": 5}}
    result = sample_mixture(
        with_colliding_columns(frame(spark, DOCUMENT_SCHEMA, rows)), targets, 2 / 50_006
    ).collect()
    probabilities = {row.source: row.probability for row in result}
    assert probabilities == pytest.approx(
        {None: 0.5, "null": 0.25, "mute": 0, "other": 0}
    )
    assert len(result) == 5 and are_colliding_columns_preserved(result)


def test_classifies_topics(spark):
    texts = [
        "Plain words",
        "MIT License, Copyright",
        "phone or e-mail about the license",
        "software license",
        None,
    ]
    topics = (
        frame(spark, "text string", zip(texts))
        .select(classify_topic(col("text")))
        .collect()
    )
    assert [row[0] for row in topics] == [
        "general",
        "legal",
        "contact",
        "legal",
        "general",
    ]
