"""Test user similarity search and fuzzy name matching against brute-force comparison."""

import random
from collections import Counter, defaultdict

import numpy as np

from meritline.operators import identity, similarity
from meritline.operators.similarity import find_similar_users
from meritline.plans import experts, rollups_sql
from tests.support import make_df, rows, run_sql


def assert_similar_pairs(actual, tags_by_user, min_recall):
    users = [user for user, tags in tags_by_user.items() if len(tags) >= 5]
    vocabulary = set().union(*tags_by_user.values())
    tag_matrix = np.array(
        [[tag in tags_by_user[user] for tag in vocabulary] for user in users],
        dtype=float,
    )
    overlap = tag_matrix @ tag_matrix.T
    sizes = tag_matrix.sum(axis=1)
    jaccard = overlap / (np.add.outer(sizes, sizes) - overlap)
    true_pairs = {
        (users[a], users[b], int(overlap[a, b]), float(jaccard[a, b]))
        for a, b in np.argwhere(jaccard >= 0.5)
        if a != b
    }
    assert set(actual) <= true_pairs and len(set(actual)) == len(actual)
    assert max(Counter(user for user, *_ in actual).values()) <= 5
    max_matches = sum(
        min(n, 5) for n in Counter(user for user, *_ in true_pairs).values()
    )
    assert len(actual) >= min_recall * max_matches


def test_similar_experts_has_high_recall(spark, data_dir):
    tags_by_user = defaultdict(set)
    for row in run_sql(rollups_sql.TAG_USER_ANSWERS, data_dir).to_pylist():
        tags_by_user[row["user_id"]].add(row["tag"])
    assert_similar_pairs(
        rows(experts.similar_experts(spark, data_dir)), tags_by_user, 0.95
    )


def test_find_similar_users_handles_duplicate_tag_sets_and_dense_clusters(spark):
    rng = random.Random(2)
    duplicates = [{"a", "b", "c", "d", "e"}] * 200
    near_duplicates = [{"p", "q", "r", "s", "t", f"own{n}"} for n in range(150)]
    weakly_similar = [
        {"x", "y", "z", *map(str, rng.sample(range(400), 3))} for _ in range(250)
    ]
    tags_by_user = dict(
        enumerate(
            [*duplicates, *near_duplicates, *weakly_similar, {"a", "b", "c", "d"}]
        )
    )
    user_tags = [(user, tag) for user, tags in tags_by_user.items() for tag in tags]
    user_tags_df = make_df(spark, "user_id bigint, tag string", user_tags * 2)

    assert_similar_pairs(rows(find_similar_users(user_tags_df)), tags_by_user, 0.99)


def test_exhaustive_search_finds_similar_users_in_different_cells(spark):
    rng = random.Random(3)
    tags_by_user = {
        user: {str(int(60 ** rng.random())) for _ in range(rng.randint(5, 20))}
        for user in range(800)
    }
    user_tags = [(user, tag) for user, tags in tags_by_user.items() for tag in tags]
    user_tags_df = make_df(spark, "user_id bigint, tag string", user_tags)

    # With one sort order and small cells, most pairs are only found by the exact search.
    result_df = find_similar_users(user_tags_df, orders=1, cell_size=4, exhaustive=True)
    assert_similar_pairs(rows(result_df), tags_by_user, 1)


def test_comparisons_scale_linearly_on_skewed_tags_with_high_recall(spark, monkeypatch):
    rng = np.random.default_rng(5)
    affinity = rng.gumbel(size=(80_000, 400)) - np.log(np.arange(1, 401))
    min_affinity = np.take_along_axis(
        np.sort(affinity), -rng.integers(5, 13, (80_000, 1)), axis=1
    )
    tag_matrix = affinity >= min_affinity
    comparisons = Counter()

    def count_comparisons(search_fn):
        def wrapper(*args):
            candidates_df = search_fn(*args)
            comparisons[n_users] += candidates_df.count()
            return candidates_df

        return wrapper

    for fn_name in "neighbouring_sets", "_sets_sharing_a_rare_tag":
        monkeypatch.setattr(
            similarity, fn_name, count_comparisons(getattr(similarity, fn_name))
        )
    for n_users in 20_000, 80_000:
        user_tags = [
            (user, str(tag)) for user, tag in np.argwhere(tag_matrix[:n_users]).tolist()
        ]
        result_df = find_similar_users(
            make_df(spark, "user_id bigint, tag string", user_tags)
        )
    assert comparisons[80_000] < 5 * comparisons[20_000]

    sizes = tag_matrix.sum(axis=1)
    overlap = tag_matrix[:500].astype("f4") @ tag_matrix.T.astype("f4")
    true_match_counts = (3 * overlap >= sizes[:500, None] + sizes).sum(axis=1) - 1
    n_found = result_df.filter("user_id < 500").count()
    assert n_found >= 0.95 * np.minimum(true_match_counts, 5).sum()


def test_large_dissimilar_sets_are_pruned_before_tag_lookup(spark, monkeypatch):
    rng = random.Random(6)
    tags_by_user = {
        user: set(map(str, rng.sample(range(2000), 300))) for user in range(60)
    }
    tags_by_user[60] = set(sorted(tags_by_user[0])[:150])
    user_tags = [(user, tag) for user, tags in tags_by_user.items() for tag in tags]
    looked_up_pairs = []
    original_lookup = similarity.lookup

    def lookup_spy(left_df, *args, **kwargs):
        if left_df.columns == ["set_id", "other_set"]:
            looked_up_pairs.extend(rows(left_df))
        return original_lookup(left_df, *args, **kwargs)

    monkeypatch.setattr(similarity, "lookup", lookup_spy)
    result_df = find_similar_users(
        make_df(spark, "user_id bigint, tag string", user_tags)
    )
    assert rows(result_df) == [(0, 60, 150, 0.5), (60, 0, 150, 0.5)]
    assert looked_up_pairs == [(60, 0)]


def edit_distance(a, b):
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]


def test_identity_links_match_all_names_within_edit_distance_one(spark):
    rng = random.Random(4)
    names = ["".join(rng.choices("ab", k=rng.randint(5, 8))) for _ in range(300)]
    committers = [(f"c{n % 40}", name) for n, name in enumerate(names[:60])]
    users = list(enumerate(names[60:]))
    min_edits = {}
    for committer, name in committers:
        for user, display_name in users:
            edits = edit_distance(name, display_name)
            if (
                committer != "c0"
                and min(len(name), len(display_name)) >= 6
                and edits <= 1
            ):
                min_edits[committer, user] = min(
                    edits, min_edits.get((committer, user), 1)
                )
    candidate_counts = Counter(committer for committer, _ in min_edits)

    unnormalized_users = [
        (user, f" {name[:2].upper()}-é{name[2:]}7") for user, name in users
    ]
    result_df = identity.suggest_identity_links(
        make_df(spark, "committer_id string, full_name string", committers * 2),
        make_df(spark, "committer_id string", [("c0",), ("C1",), (None,)]),
        make_df(
            spark,
            "user_id bigint, display_name string",
            [*unnormalized_users, (999, None)],
        ),
    )
    assert rows(result_df) == sorted(
        (c, u, edits, candidate_counts[c]) for (c, u), edits in min_edits.items()
    )
