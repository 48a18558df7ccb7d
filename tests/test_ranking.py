"""Tests that personalised PageRank matches a brute-force reference implementation."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from fraudloom.graph import ranking
from fraudloom.storage.scratch import Scratch
from tests.builders import frame
from tests.test_graphs import EDGE_SCHEMA, build_adjacency


def test_pagerank_propagates_hub_score_through_bounded_adjacency_lists(
    spark, as_if_large, monkeypatch
):
    edges = [
        (f"card{n}", terminal)
        for n in range(200)
        for terminal in ("hub", f"shop{n % 40}")
    ] + [("far", "away")]
    neighbours = build_adjacency(edges)
    expected = personalisation = {
        node: 0.5 * (node in ("card1", "card2")) for node in neighbours
    }
    for _ in range(3):
        contributions = {
            node: score / len(neighbours[node]) for node, score in expected.items()
        }
        expected = {
            node: 0.15 * personalisation[node]
            + 0.85 * sum(map(contributions.get, neighbours[node]))
            for node in personalisation
        }

    materialised_dfs, original_pin = [], Scratch.pin
    monkeypatch.setattr(
        Scratch,
        "pin",
        lambda scratch, df: materialised_dfs.append(original_pin(scratch, df))
        or materialised_dfs[-1],
    )
    monkeypatch.setattr(ranking, "_LIST_LENGTH", 10)
    sources_df = frame(
        spark, "node string", zip(["card1", "card2", "card2", "absent", None])
    )
    scores_df = ranking.personalised_pagerank(
        frame(spark, EDGE_SCHEMA, edges), sources_df, 3, 0.15
    )
    assert dict(scores_df.collect()) == pytest.approx(expected, rel=1e-12)
    (adjacency_df,) = (
        table for table in materialised_dfs if "neighbours" in table.columns
    )
    assert adjacency_df.agg(F.max(size("neighbours"))).first()[0] <= 30
