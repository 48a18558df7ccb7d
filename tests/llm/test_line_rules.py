"""Test line filtering rules and document metrics against hand-computed results. All spam samples are synthetic."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fraudloom.llm.line_rules import LINE_FAILURE_REASONS, LineRules, clean_lines
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    are_colliding_columns_preserved,
    junk,
    get_physical_plan,
    prose,
    with_colliding_columns,
)

LINES = {
    "A plain sentence.": None,
    'She said, "Come in!"': None,
    "It ended. Write to us at": None,
    "Prices rose 5% & wages fell.\r": None,
    "これは文です。": None,
    "   ": None,
    prose(40, 1).replace("\n", " ") + " It explains the privacy policy.": None,
    "Tea and/or cake.": None,
    "Home | News | About.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "[Read more...]": "navigation",
    "All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "a heading without an end": "punctuation",
    "version 2.0 released": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today.": "punctuation",
}


def cleaned(spark, texts, **rule_overrides):
    return sorted(
        clean_lines(
            documents(spark, enumerate(texts)), LineRules(**rule_overrides)
        ).collect()
    )


def test_each_line_is_counted_under_its_first_failed_rule(spark):
    for (line, failure_reason), row in zip(LINES.items(), cleaned(spark, LINES)):
        assert [name for name in LINE_FAILURE_REASONS if row[f"n_{name}_lines"]] == (
            [failure_reason] if failure_reason else []
        ), line
        assert row.text == ("" if failure_reason else line)


def test_rejects_document_when_too_much_text_is_removed(spark):
    body = prose(60, 1)
    n_chars = len(re.sub(r"\s", "", body))
    text_at_threshold = f"{body}\n{'x' * n_chars}"
    rows = cleaned(
        spark,
        [
            f"Menu\n{body}\n\nAll rights reserved.",
            text_at_threshold,
            f"{text_at_threshold}x",
        ],
    )
    assert [row.kept for row in rows] == [True, True, False]
    assert (rows[0].text, rows[0].lost_chars) == (f"{body}\n", 22)
    assert not any(row.base_failed for row in rows)


def test_rejects_spam_and_keeps_prose_that_meets_min_length(spark):
    rows = cleaned(
        spark,
        [
            *(junk(200, variant) for variant in range(4)),
            prose(49, 1),
            prose(50, 1),
            prose(100_000, 1),
        ],
    )
    assert [row.kept for row in rows] == [False] * 5 + [True] * 2


def test_computes_document_metrics(spark):
    expected = {
        "a b c x a b c": (7, 7, 0, 0, 6),
        "a a a a": (4, 4, 0, 0, 4),
        "a a a": (3, 3, 0, 0, 0),
        "a b c a b cd a b c\x01": (9, 11, 0, 0, 0),
        "a b\nc d\n\n \n \na b\nc\na b ": (9, 9, 0, 1, 6),
        "<🙂>\u00a0#1 *\x0b$%&|": (3, 11, 8, 0, 0),
    }
    for (text, metrics), row in zip(expected.items(), cleaned(spark, expected)):
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == metrics, text


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    n_words = 300_000
    trigram_hashes_df = spark.range(n_words - 2).select(
        F.hash(*((col("id") + offset).cast("string") for offset in range(3)))
    )
    assert trigram_hashes_df.distinct().count() < n_words - 2
    assert cleaned(spark, [" ".join(map(str, range(n_words)))])[0].n_repeat_words == 0


def test_boilerplate_rule_only_applies_to_lines_of_up_to_thirty_words(spark):
    rows = cleaned(
        spark, [" word\t" * count + "PRIVACY POLICY. \r" for count in (28, 29)]
    )
    assert [row.n_boilerplate_lines for row in rows] == [1, 0]


def test_handles_edge_case_rows(spark):
    rows = clean_lines(
        with_colliding_columns(
            documents(spark, [(None, text) for text in EDGE_CASE_TEXTS] * 2)
        )
    ).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and are_colliding_columns_preserved(
        rows
    )
    assert all(row.base_failed is True and row.kept is False for row in rows)
    assert [row.n_words for row in rows if row.text is None] == [0, 0]


@pytest.mark.parametrize(
    ("phrases", "text"),
    [((), "Terms of use.\nSee (c) x."), (["(c) x"], "Terms of use.")],
)
def test_boilerplate_phrases_are_configurable(spark, phrases, text):
    assert (
        cleaned(spark, ["Terms of use.\nSee (c) x."], boilerplate_phrases=phrases)[
            0
        ].text
        == text
    )


def test_plan_has_no_python_udfs_or_shuffles(spark, data_root):
    filtered_df = clean_lines(
        spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    ).where("kept")
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(filtered_df))
