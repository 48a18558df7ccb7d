"""Test substring deduplication against a brute-force reference."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest

from fraudloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    are_colliding_columns_preserved,
    prose,
    with_colliding_columns,
)


def split(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def brute_force_dedup(rows: list[tuple], width: int) -> Counter:
    def get_ngrams(doc_id, text):
        words = split(text)
        return (
            []
            if doc_id is None
            else [words[i : i + width] for i in range(len(words) - width + 1)]
        )

    min_doc_ids, results = {}, Counter()
    for doc_id, text in rows:
        for ngram in get_ngrams(doc_id, text):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(doc_id, text))
            if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        removed_runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(split(text))), removed_positions.__contains__
            )
            if is_removed
        ]
        remaining_words = tuple(
            word for i, word in enumerate(split(text)) if i not in removed_positions
        )
        results[
            doc_id,
            remaining_words,
            len(split(text)),
            len(removed_positions),
            tuple((run[0], run[-1] + 1) for run in removed_runs),
        ] += 1
    return results


def outcome(rows) -> Counter:
    return Counter(
        (row.doc_id, split(row.text), row.n_words, row.n_removed, tuple(row.removed))
        for row in rows
    )


@pytest.mark.parametrize("width", [1, 4, 7])
def test_matches_brute_force_on_small_vocabulary_with_duplicate_and_null_ids(
    spark, width
):
    rng = random.Random(width)

    def make_random_text():
        words = rng.choices(["a", "b", "ä" * 20], k=rng.randrange(40))
        return "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)

    rows = [
        (
            rng.choice([None, *range(-20, 100)]),
            make_random_text().rstrip(rng.choice([None, ""])),
        )
        for _ in range(150)
    ]
    assert outcome(
        remove_repeated_passages(documents(spark, rows), width).collect()
    ) == brute_force_dedup(rows, width)


def test_matches_brute_force_on_shared_passage_long_duplicates_and_edge_cases(spark):
    passage = prose(60, "passage")
    texts = (
        [f"{prose(20, n)} {passage} {prose(n, -n)}" for n in range(60)]
        + [prose(30_000, 0)] * 2
        + EDGE_CASE_TEXTS * 2
    )
    rows = list(enumerate(texts))
    result = remove_repeated_passages(
        with_colliding_columns(documents(spark, rows))
    ).collect()
    assert outcome(result) == brute_force_dedup(
        rows, 13
    ) and are_colliding_columns_preserved(result)
    assert [
        row.text for row in sorted(result)[-len(EDGE_CASE_TEXTS) :]
    ] == EDGE_CASE_TEXTS


def test_preserves_whitespace_between_remaining_words(spark):
    rows = [(1, "a b c"), (2, " x\ty\n\na  b\nc z\n"), (3, "y a b")]
    texts = [
        row.text
        for row in sorted(remove_repeated_passages(documents(spark, rows), 3).collect())
    ]
    assert texts == ["a b c", " x\ty\n\nz\n", ""]
