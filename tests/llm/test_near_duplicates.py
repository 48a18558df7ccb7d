"""Test the Jaccard similarity join against a brute-force reference, and check the candidate pruning statistics."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fraudloom.llm import minhash, near_duplicates
from fraudloom.llm.minhash import SimilarityConfig
from fraudloom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    are_colliding_columns_preserved,
    with_colliding_columns,
    words,
)


def brute_force_clusters(
    texts: dict[int, str | None], threshold: float = 0.8
) -> set[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        shingle_sets[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    cluster_ids, degrees = {doc_id: doc_id for doc_id in texts}, dict.fromkeys(texts, 0)
    for a, b in combinations(texts, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            >= threshold
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return {(doc_id, cluster_ids[doc_id], degrees[doc_id]) for doc_id in texts}


def make_near_duplicate_corpus() -> dict[int, str | None]:
    """Build exact and near duplicates, a similarity chain, a shared passage, borderline pairs and edge cases."""
    base = words(120, "base")
    chain = words(400, "chain")
    passage = words(60, "passage")
    borderline = words(104, "edge")
    variants = [
        [f"edit{n}" if i in (n, 7 * n % 120) else word for i, word in enumerate(base)]
        for n in range(60)
    ]
    variants += [[*base, *words(n, n)] for n in range(30)]
    word_lists = [
        *variants,
        *[variants[3]] * 25,
        *(chain[i : i + 100] for i in range(0, 300, 8)),
        borderline,
        borderline[:84],
        borderline[:83],
    ]
    word_lists += [[*passage, *words(5 + n, -n)] for n in range(30)] + [
        words(20_000, "long"),
        words(19_000, "long"),
    ]
    texts = [
        *map(" ".join, word_lists),
        "\n".join(base),
        "ha " * 50,
        "ha " * 9,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return dict(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))


def test_clusters_and_edge_counts_match_brute_force(spark):
    texts = make_near_duplicate_corpus()
    assert set(
        cluster_near_duplicates(
            with_colliding_columns(documents(spark, texts.items()))
        ).collect()
    ) == brute_force_clusters(texts)


def test_splitting_groups_into_blocks_does_not_drop_or_duplicate_edges(
    spark, monkeypatch, as_if_large
):
    for name, size in {
        "BLOCK_SIGNATURES": 16,
        "BLOCK_TEXTS": 12,
        "BLOCK_SHINGLES": 5000,
    }.items():
        monkeypatch.setattr(near_duplicates, name, size)
    texts = make_near_duplicate_corpus()
    clusters_df = cluster_near_duplicates(
        documents(spark, texts.items()), SimilarityConfig(threshold=0.7)
    )
    assert set(clusters_df.collect()) == brute_force_clusters(texts, 0.7)


def test_keeps_one_row_per_cluster(spark):
    text = " ".join(words(100, 1))
    other_text = " ".join(words(100, 2))
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (5, other_text),
        (6, None),
        (7, None),
    ]
    deduplicated = drop_near_duplicates(
        with_colliding_columns(documents(spark, rows))
    ).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated) == [0, 2, 5, 6, 7]
    assert are_colliding_columns_preserved(deduplicated)


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    for matches in (0, 20, 26, 32):
        density = grid**matches * (1 - grid) ** (32 - matches)
        tail_probability = density[grid >= 0.8].sum() / density.sum()
        assert SimilarityConfig().posterior(32)[matches] == pytest.approx(
            tail_probability, abs=1e-4
        )


@pytest.mark.parametrize(("shared", "surviving"), [(80, 500), (30, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, surviving):
    pairs = [(tokens := words(104, seed), tokens[: shared + 4]) for seed in range(500)]
    hashes, offsets = minhash.shingles(
        pa.array([" ".join(doc_tokens) for pair in pairs for doc_tokens in pair]), 5
    )
    signatures = minhash.compute_signatures(
        hashes, offsets[:-1], SimilarityConfig().bands
    )
    minhash_values = signatures.view(np.uint16)
    assert (minhash_values[::2] == minhash_values[1::2]).mean() == pytest.approx(
        shared / 100, abs=0.01
    )
    left_indices, _ = minhash.prune_candidate_pairs(
        signatures,
        np.arange(0, 1000, 2),
        np.arange(1, 1000, 2),
        SimilarityConfig().least_matches(),
    )
    assert len(left_indices) == surviving


def test_similarity_config_validates_threshold():
    assert (
        SimilarityConfig(threshold=1).bands == 1
        and SimilarityConfig(threshold=1).least_matches()[0] == 16
    )
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
