"""Test graph algorithms and the similarity join against brute-force references."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from fraudloom.analytics.networks import detect_card_communities, get_confirmed_fraud
from fraudloom.graph.components import connected_components
from fraudloom.graph.cores import k_core
from fraudloom.graph.edges import index_nodes
from fraudloom.graph.paths import find_nearest_sources
from fraudloom.operators import similarity
from fraudloom.queries import networks
from fraudloom.sources.dataset import Dataset
from fraudloom.storage.scratch import Scratch
from tests.builders import dataset, frame, make_transaction
from tests.helpers import to_multiset

EDGE_SCHEMA = "node string, neighbour string"


def build_adjacency(edges) -> dict:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def compute_distances(adjacency, source) -> dict:
    distances, queue = {source: 0}, [source]
    for node in queue:
        unvisited = adjacency[node] - distances.keys()
        distances |= dict.fromkeys(unvisited, distances[node] + 1)
        queue += unvisited
    return distances


@pytest.fixture(scope="module")
def tangle() -> list[tuple[str, str]]:
    """Return edges for a 600-node chain in worst-case order, a star, an odd cycle, a self-loop and a random graph."""
    rng = random.Random(0)
    return [
        *pairwise(f"chain{i:03}" for i in range(600)),
        *(("star", f"leaf{i}") for i in range(300)),
        *((f"cycle{i}", f"cycle{(i + 1) % 9}") for i in range(9)),
        ("loop", "loop"),
        *((f"any{rng.randrange(80)}", f"any{rng.randrange(80)}") for _ in range(70)),
    ]


@pytest.fixture
def pins(monkeypatch) -> list:
    """Record every intermediate DataFrame materialized by `Scratch.pin`."""
    materialized_dfs, original_pin = [], Scratch.pin
    monkeypatch.setattr(
        Scratch,
        "pin",
        lambda scratch, df: materialized_dfs.append(df) or original_pin(scratch, df),
    )
    return materialized_dfs


def test_connected_components_converge_quickly_on_long_chain(spark, tangle, pins):
    components = defaultdict(set)
    for node, component in connected_components(
        frame(spark, EDGE_SCHEMA, tangle)
    ).collect():
        components[component].add(node)
    adjacency = build_adjacency(tangle)
    assert set(map(frozenset, components.values())) == {
        frozenset(compute_distances(adjacency, node)) for node in list(adjacency)
    }
    assert len(pins) < 40


def test_shortest_paths_converge_quickly_and_break_ties_by_smallest_source(
    spark, tangle, pins
):
    sources = ["chain000", "chain100", "leaf7", "cycle3", "any1", "any2", "alone"]
    adjacency, expected = build_adjacency(tangle), {}
    for source in sources:
        for node, distance in compute_distances(adjacency, source).items():
            expected[node] = min(
                expected.get(node, (distance, source)), (distance, source)
            )
    nearest_df = find_nearest_sources(
        frame(spark, EDGE_SCHEMA, tangle), frame(spark, "node string", zip(sources))
    )
    assert to_multiset(nearest_df) == Counter(
        (node, *nearest) for node, nearest in expected.items()
    )
    assert len(pins) < 40


def test_k_core_converges_quickly_with_long_dangling_path(spark, pins):
    cycles = [
        (f"{prefix}{i}", f"{prefix}{(i + 1) % 4}") for prefix in "ab" for i in range(4)
    ]
    core_edges = [*cycles, *pairwise(["a0", *(f"bridge{i}" for i in range(30)), "b0"])]
    dangling_edges = pairwise(["bridge7", *(f"tail{i}" for i in range(400))])
    assert to_multiset(
        k_core(frame(spark, EDGE_SCHEMA, [*core_edges, *dangling_edges]), 2)
    ) == Counter(core_edges)
    assert len(pins) < 50


def brute_force_rings(data: Dataset) -> Counter:
    fraud_pairs = (
        get_confirmed_fraud(data.transactions, data.verdicts)
        .select("card_num", "terminal")
        .dropna()
        .collect()
    )
    edges = {(("card", card), ("terminal", terminal)) for card, terminal in fraud_pairs}
    while low_degree_nodes := {
        node
        for node, neighbours in build_adjacency(edges).items()
        if len(neighbours) < 2
    }:
        edges = {edge for edge in edges if low_degree_nodes.isdisjoint(edge)}
    adjacency = build_adjacency(edges)
    rows = Counter()
    for node in adjacency:
        ring = compute_distances(adjacency, node)
        cards = [name for node_type, name in ring if node_type == "card"]
        rows[
            *node, min(cards), len(cards), len(ring) - len(cards), len(adjacency[node])
        ] = 1
    return rows


def test_fraud_rings_match_brute_force_on_test_data(spark, data_root):
    data = Dataset(spark, str(data_root / "sf0.01"))
    assert (
        to_multiset(networks.fraud_rings(spark, data.folder))
        == brute_force_rings(data)
        != Counter()
    )


def test_fraud_rings_prune_dangling_paths_and_keep_bridges(
    spark, tmp_path, as_if_large
):
    cycle_edges = [
        (card, terminal)
        for pair in (["", "b"], ["c", "d:"])
        for card in pair
        for terminal in pair
    ]
    dangling_edges = [("x", "c"), ("x", "y"), ("z", "y"), ("z", "y"), ("z", None)]
    extra_edges = [("bridge", "b"), ("bridge", "c"), (None, "c"), *dangling_edges]
    rows = [
        make_transaction(str(i), None, card, terminal=terminal)
        for i, (card, terminal) in enumerate(cycle_edges + extra_edges)
    ]
    data = dataset(
        spark,
        tmp_path,
        fact_transactions=rows,
        review_labels=[(row[0], True) for row in rows],
    )
    rings = to_multiset(networks.fraud_rings(spark, data.folder))
    assert rings == brute_force_rings(data)
    assert {row[2:5] for row in rings} == {("", 5, 4)}


def test_detects_planted_communities_despite_hub_terminal(spark):
    rng, towns = random.Random(0), "abcde"
    edges = [(None, "a-0"), ("lost", None)]
    for card in (f"{town}-{i}" for town in towns for i in range(40)):
        edges += [(card, f"{card[0]}-{rng.randrange(12)}") for _ in range(10)]
        edges += [(card, "online"), (card, f"{rng.choice(towns)}-{rng.randrange(12)}")]
    rows = [
        make_transaction(str(i), None, card, terminal=terminal)
        for i, (card, terminal) in enumerate(edges)
    ]
    members = detect_card_communities(frame(spark, "fact_transactions", rows)).collect()
    assert len(members) == len(towns) * (40 + 12) + 1
    non_hub_members = [row for row in members if row.node_id != "online"]
    communities = {
        (row.node_id[0], row.community_id, row.community_cards)
        for row in non_hub_members
    }
    assert communities == {(town, f"{town}-0", 40) for town in towns}
    assert all(0.6 < row.inside_share <= 1 for row in non_hub_members)


def test_node_indexing_preserves_edges_and_name_order(spark, tangle):
    edges_df, nodes_df = index_nodes(frame(spark, EDGE_SCHEMA, tangle), Scratch(spark))
    names_by_id = dict(nodes_df.select("node", "name").collect())
    assert [names_by_id[node_id] for node_id in sorted(names_by_id)] == sorted(
        build_adjacency(tangle)
    )
    assert Counter(
        (names_by_id[src], names_by_id[dst]) for src, dst in edges_df.collect()
    ) == Counter(tangle)


def test_community_detection_uses_numeric_ids_and_returns_names(spark, pins):
    rows = [make_transaction(name, None, name, terminal=name) for name in "ab"]
    members_df = detect_card_communities(frame(spark, "fact_transactions", rows))
    assert to_multiset(members_df) == {
        (node_type, name, name, 1, 1, 1.0): 1
        for node_type in ("card", "terminal")
        for name in "ab"
    }
    assert {dict(df.dtypes)["node"] for df in pins if "weight" in df.columns} == {
        "bigint"
    }


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 3), Fraction(1)])
def test_similarity_join_matches_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "_SETS_PER_TILE", 7)
    rng = random.Random(0)
    sets = {
        f"small{i}": {0, *rng.sample(range(14), rng.randint(1, 9))} for i in range(150)
    }
    sets |= {f"large{i}": set(rng.sample(range(400), 300)) for i in range(6)}
    sets |= {f"copy{i}": {1, 2, 3} for i in range(30)}
    expected = Counter(
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            sorted(name for name in sets if len(sets[name]) >= 3), 2
        )
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    )
    members_df = frame(
        spark,
        "set_id string, member long",
        [(name, member) for name in sets for member in sets[name]] * 2,
    )
    assert (
        to_multiset(similarity.find_similar_sets(members_df, threshold, least_size=3))
        == expected
    )
