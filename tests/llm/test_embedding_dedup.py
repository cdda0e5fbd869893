"""Test tiled cosine similarity against a brute-force all-pairs reference on synthetic vectors."""

import numpy as np
import pytest

from meritline.llm import cosine_tiles, embedding_dedup, packets, queries
from meritline.llm.cosine_tiles import PrincipalAxes, directions, iter_similarity_panels
from meritline.llm.embedding_dedup import find_embedding_duplicates
from tests.llm.corpus import sort_records, with_conflicting_columns
from tests.support import make_df, rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_duplicate_groups(ids, matrix, threshold):
    adjacency = directions(matrix) @ directions(matrix).T >= threshold
    component_ids = ids
    while (
        (min_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1))
        < component_ids
    ).any():
        component_ids = min_ids
    columns = ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids
    return sorted(zip(*[column.tolist() for column in columns]))


def generate_mixed_vectors(rng):
    """Generate random vectors, a near-threshold cluster, duplicates, multiples and an arc chain."""
    unrelated = rng.normal(size=(500, 24))
    cluster = unrelated[0] + 0.36 * rng.normal(size=(400, 24))
    duplicates = np.repeat(cluster[:3], 150, axis=0)
    angles = np.linspace(0, 3, 12)[:, None]
    chain = np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1]
    return np.vstack(
        [unrelated, cluster, duplicates, 3 * unrelated[5:9], -unrelated[9:12], chain]
    )


@pytest.mark.parametrize("threshold", [0.5, 0.9, 0.99])
def test_early_termination_finds_all_similar_pairs(threshold):
    matrix = generate_mixed_vectors(np.random.default_rng(1))
    basis = PrincipalAxes.of(np.cov(directions(matrix).T))
    panels = iter_similarity_panels(matrix, len(matrix), 0, basis, threshold)
    pairs = sorted(
        (a[i], b[j]) for a, b, panel in panels for i, j in np.argwhere(panel).tolist()
    )
    cosines = directions(matrix) @ directions(matrix).T
    assert pairs == list(
        map(tuple, np.argwhere(np.triu(cosines >= threshold, 1)).tolist())
    )


def test_unrelated_vectors_are_pruned_before_exact_comparison(monkeypatch):
    matrix = np.random.default_rng(2).normal(size=(3000, 64))
    original_survivors = cosine_tiles._survivors
    comparison_counts = []

    def survivors_spy(*args):
        a, b = original_survivors(*args)
        comparison_counts.append(len(a) * len(b))
        return a, b

    monkeypatch.setattr(cosine_tiles, "_survivors", survivors_spy)
    list(
        iter_similarity_panels(matrix, 3000, 0, PrincipalAxes.of(np.cov(matrix.T)), 0.9)
    )
    assert comparison_counts and not any(comparison_counts)


@pytest.mark.parametrize("tile_rows", [150, 10**6])
def test_groups_match_brute_force_for_any_tile_size(spark, tile_rows):
    rng = np.random.default_rng(3)
    matrix = generate_mixed_vectors(rng)
    ids = rng.permutation(len(matrix)) - 7
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, list(zip(ids.tolist(), matrix.tolist()))
    ).repartition(3)
    result_df = find_embedding_duplicates(
        vectors_df, 0.9, tile_bytes=tile_rows * 24 * 8
    )
    assert rows(result_df) == reference_duplicate_groups(ids, matrix, 0.9)


def test_dense_cluster_edge_count_stays_bounded_across_passes(spark, monkeypatch):
    rng = np.random.default_rng(7)
    cluster = np.ones(8) + 0.3 * rng.normal(size=(240, 8))
    edge_counts = []
    original_components = embedding_dedup.connected_components

    def components_spy(edges, keep):
        edge_counts.append(edges.count())
        return original_components(edges, keep)

    monkeypatch.setattr(embedding_dedup, "connected_components", components_spy)
    monkeypatch.setattr(embedding_dedup, "_PASSES_PER_FOLD", 1)
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(cluster.tolist())))
    result_df = find_embedding_duplicates(
        vectors_df, tile_bytes=60 * 8 * 8, tiles_per_pass=1
    )
    assert rows(result_df) == reference_duplicate_groups(np.arange(240), cluster, 0.9)
    # Per vector: one edge from earlier passes, one in its own tile and one in a tile it is sent to.
    assert (
        len(edge_counts) == 3
        and max(edge_counts) < 3 * 240
        and edge_counts[-1] < edge_counts[-2]
    )


@pytest.mark.parametrize("density", [0.002, 0.01, 0.9])
def test_union_panel_matches_union_over_all_edges(density):
    rng = np.random.default_rng(8)
    a, b = np.split(rng.permutation(400), 2)
    panel = rng.random((200, 200)) < density
    actual, expected = np.arange(400), np.arange(400)
    embedding_dedup._union_panel(actual, a, b, panel)
    for row, column in np.argwhere(panel):
        min_root, max_root = sorted(expected[[a[row], b[column]]])
        expected[expected == max_root] = min_root
    assert actual.tolist() == expected.tolist()


def test_distant_tile_pairs_are_pruned(spark, monkeypatch):
    noise = np.random.default_rng(4).normal(size=(400, 8)) * 0.02
    angles = np.repeat([0.3, 1.2, 1.9, 2.8], 100)[:, None]
    matrix = np.cos(angles) * np.eye(8)[0] + np.sin(angles) * np.eye(8)[1] + noise
    shuffled_counts = []
    original_receive = packets.receive

    def receive_spy(routed_df, *args):
        shuffled_counts.append(routed_df.count())
        return original_receive(routed_df, *args)

    monkeypatch.setattr(packets, "receive", receive_spy)
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    result_df = find_embedding_duplicates(vectors_df, 0.95, tile_bytes=50 * 8 * 8)
    assert rows(result_df) == reference_duplicate_groups(np.arange(400), matrix, 0.95)
    assert shuffled_counts == [400 + 4 * 50]


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [-np.inf, 1.0],
    ]
    records = [
        *enumerate(invalid_vectors * 2),
        *[
            (20, [1e300, 1e300]),
            (21, [1e-300, 1e-300]),
            (None, [1.0, 1.0]),
            (22, [1.0, 1.0, 0.0]),
        ],
        *[
            (30, [1.0, -1.0]),
            (30, [1.0, -1.0]),
            (30, [-1.0, 0.0]),
            (None, [-5.0]),
            (None, None),
        ],
        *[(40, [1.0] * 3000), (41, [1.0] * 2999 + [2.0])],
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, records), "content", "kept", "tile"
    )
    assert rows(find_embedding_duplicates(vectors_df)) == sort_records(
        [
            *[(n, 0, n, True) for n in range(14)],
            *[
                (20, 2, 20, True),
                (21, 2, 20, False),
                (None, 2, 20, False),
                (22, 0, 22, True),
            ],
            *[(30, 1, 30, True), (30, 1, 30, True), (30, 0, 30, True)],
            *[
                (None, 0, None, True),
                (None, 0, None, True),
                (40, 1, 40, True),
                (41, 1, 40, False),
            ],
        ]
    )


def test_threshold_is_applied_in_double_precision(spark):
    def make_unit_vector(cosine, sign):
        return [cosine, sign * (1 - cosine**2) ** 0.5]

    records = [
        (1, [1.0, 0.0]),
        (2, make_unit_vector(0.9 + 1e-12, 1)),
        (3, make_unit_vector(0.9 - 1e-12, -1)),
    ]
    result_df = find_embedding_duplicates(make_df(spark, VECTORS_SCHEMA, records))
    assert rows(result_df, "vec_id", "component_id") == [(1, 1), (2, 1), (3, 3)]


def test_handles_input_without_valid_vectors(spark):
    assert rows(find_embedding_duplicates(make_df(spark, VECTORS_SCHEMA, []))) == []
    assert rows(
        find_embedding_duplicates(make_df(spark, VECTORS_SCHEMA, [(1, None)]))
    ) == [(1, 0, 1, True)]


def test_query_compares_single_precision_vectors_across_labels(spark, tmp_path):
    matrix = generate_mixed_vectors(np.random.default_rng(5)).astype(np.float32)
    records = [(n, vector, n % 3) for n, vector in enumerate(matrix.tolist())]
    embeddings_df = make_df(
        spark, "vec_id bigint, embedding array<float>, label int", records
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = reference_duplicate_groups(
        np.arange(len(matrix)), matrix.astype(float), 0.9
    )
    assert rows(queries.embedding_duplicates(spark, str(tmp_path))) == expected
