"""Test the graph algorithms against in-memory reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from meritline.graph import communities, distance
from meritline.graph.communities import find_communities
from meritline.graph.components import connected_components
from meritline.graph.hits import compute_hits
from meritline.graph.pagerank import page_rank
from meritline.plans import networks, networks_sql
from tests.support import make_df, rows, run_sql

EDGES_SCHEMA = "a bigint, b bigint"
LINKS_SCHEMA = "source bigint, target bigint, weight bigint"


def reference_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_modularity(edges, labels):
    total_weight = sum(weight for *_, weight in edges)
    volume = Counter()
    for a, b, weight in edges:
        volume[labels[a]] += weight
        volume[labels[b]] += weight
    internal_weight = sum(weight for a, b, weight in edges if labels[a] == labels[b])
    return internal_weight / total_weight - sum(
        (v / (2 * total_weight)) ** 2 for v in volume.values()
    )


def build_adjacency_matrix(links):
    weights = np.zeros((1 + max(max(link[:2]) for link in links),) * 2)
    for source, target, weight in links:
        weights[source, target] = weight
    return weights


def test_connected_components_handles_long_paths_hubs_self_loops_and_duplicate_edges(
    spark,
):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *[(1999, leaf) for leaf in range(1000, 1500)],
        *[(rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)],
        *[(5000, 5000), (5002, 5001), (5001, 5002), (5002, 5002)],
    ]
    result_df = connected_components(make_df(spark, EDGES_SCHEMA, edges))
    assert rows(result_df) == sorted(reference_connected_components(edges).items())


def test_find_nearest_sources_handles_long_paths_ties_and_unreachable_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr(distance, "_LEVELS_PER_TABLE", 4)
    edges_df = make_df(spark, EDGES_SCHEMA, [*pairwise(range(13)), (1, 0), (50, 51)])
    result_df = distance.find_nearest_sources(
        edges_df, make_df(spark, "node bigint", [(12,), (0,), (99,), (None,)])
    )
    expected_reachable = [(n, min(n, 12 - n), 0 if n <= 6 else 12) for n in range(13)]
    assert rows(result_df) == [*expected_reachable, (50, None, None), (51, None, None)]


@pytest.mark.parametrize(
    "links",
    [
        [(0, 1, 3), (0, 2, 1), (1, 0, 1), (1, 3, 2), (4, 1, 5)],
        [(0, 1, 1), (1, 0, 1), (2, 0, 4)],
    ],
    ids=["with sinks", "without sinks"],
)
def test_page_rank_matches_power_iteration(spark, links):
    weights = build_adjacency_matrix(links)
    in_weights, n = weights.sum(axis=0), len(weights)
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(n, 1 / n)
    for _ in range(7):
        expected = 0.15 / n + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    actual = np.array(
        rows(page_rank(make_df(spark, LINKS_SCHEMA, links), iterations=7))
    )
    assert actual == pytest.approx(
        np.column_stack([range(n), in_weights, expected]), rel=1e-12
    )


def test_hits_does_not_overflow_on_large_weights(spark):
    links = [(0, 1, 3 * 10**14), (0, 2, 10**14), (1, 2, 2 * 10**14), (3, 1, 1)]
    weights = build_adjacency_matrix(links)
    hub = np.ones(4)
    for _ in range(11):
        authority = hub @ weights / (hub @ weights).sum()
        hub = weights @ authority / (weights @ authority).sum()
    link_rows = [("big", *link) for link in links] + [("small", 1, 0, 1)]
    links_df = make_df(spark, f"graph string, {LINKS_SCHEMA}", link_rows)
    actual = rows(compute_hits(links_df, 11))
    scores = np.array([row[2:] for row in actual[:4]])
    assert scores == pytest.approx(np.column_stack([authority, hub]), rel=1e-12, abs=0)
    assert actual[4:] == [("small", 0, 1.0, 0.0), ("small", 1, 0.0, 1.0)]


def test_find_communities_merges_heavily_weighted_pairs_into_their_cliques(spark):
    cliques = [range(0, 6), range(10, 16)]
    edges = [
        (a, b, 3 if a // 2 == b // 2 else 2)
        for c in cliques
        for a, b in combinations(c, 2)
    ]
    result_df = find_communities(
        make_df(spark, f"{EDGES_SCHEMA}, weight bigint", [*edges, (5, 10, 1)])
    )
    assert rows(result_df, "node", "community") == [
        (n, clique[0]) for clique in cliques for n in clique
    ]


def test_find_communities_converges_quickly_on_hub_and_spoke_graph(spark, monkeypatch):
    calls, original_mergers = [], communities._mergers
    monkeypatch.setattr(
        communities,
        "_mergers",
        lambda *args: calls.append(1) or original_mergers(*args),
    )
    pairs = [(2 * n, 2 * n + 1, 3) for n in range(201)]
    edges = pairs + [(0, 2 * n, 2) for n in range(1, 201)]
    result_df = find_communities(
        make_df(spark, f"{EDGES_SCHEMA}, weight bigint", edges)
    )
    labels = dict(rows(result_df, "node", "community"))
    assert len(calls) <= 5
    best_modularity = max(
        compute_modularity(
            edges, {node: node // 2 * (node // 2 > n_merged) for node in labels}
        )
        for n_merged in range(201)
    )
    assert compute_modularity(edges, labels) == pytest.approx(
        best_modularity, abs=1e-12
    )


def test_tag_communities_are_connected_and_no_worse_than_strongest_neighbour_baseline(
    spark, data_dir
):
    pairs = run_sql(networks_sql.TAG_COOCCURRENCE, data_dir).to_pylist()
    edges = [(pair["tag_a"], pair["tag_b"], pair["n_both"]) for pair in pairs]
    adjacency = defaultdict(list)
    for a, b, weight in edges:
        adjacency[a].append((-weight, b))
        adjacency[b].append((-weight, a))

    actual = rows(networks.tag_communities(spark, data_dir))
    labels = {tag: label for tag, _, label, _ in actual}
    sizes = Counter(labels.values())
    components = reference_connected_components(
        [(a, b) for a, b, _ in edges if labels[a] == labels[b]]
    )
    degree = {
        tag: -sum(weight for weight, _ in neighbours)
        for tag, neighbours in adjacency.items()
    }
    assert actual == sorted(
        (tag, degree[tag], components[tag], sizes[components[tag]]) for tag in adjacency
    )
    baseline = reference_connected_components(
        [(tag, min(neighbours)[1]) for tag, neighbours in adjacency.items()]
    )
    assert (
        compute_modularity(edges, labels) >= compute_modularity(edges, baseline) - 1e-12
    )
