"""Test that models beat simple baselines on held-out data, without data leakage."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from meritline.models import (
    acceptance,
    recommendation,
    reputation,
    segments,
    tagging,
    voting,
)
from meritline.operators import attribution, parsing
from meritline.plans import credits_sql, inbox_sql, predictions, topics_sql
from meritline.plans.forum import ForumDataset
from meritline.sources.catalog import with_history_version
from tests.support import day, make_df, make_question, rows, run_sql, vote

CUTOFF = date(2023, 1, 1)


def compute_auc(scores, labels):
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return rank_sum / (positives * (len(labels) - positives))


def assert_ranked(result, group_col, score_col, k):
    for _, group in result.sort_values("pos").groupby(group_col):
        assert list(group.pos) == list(range(1, k + 1)) and group.tag.is_unique
        assert group[score_col].is_monotonic_decreasing


def test_acceptance_model_beats_author_rate_baseline_without_label_leakage(
    spark, data_dir
):
    examples = run_sql(
        f"""WITH entries AS ({credits_sql.POST_INDEX})
            SELECT a.post_id, a.user_id, a.created_on,
                   q.accepted_answer_id IS NOT DISTINCT FROM a.post_id AS accepted
            FROM entries a JOIN entries q ON a.parent_id = q.post_id
            WHERE a.post_type = 2 AND q.post_type = 1 AND a.user_id > 0 ORDER BY 1""",
        data_dir,
    ).to_pandas()
    train = examples[examples.created_on < CUTOFF]
    test = examples[examples.created_on >= CUTOFF]
    result = (
        predictions.predict_answer_acceptance(spark, data_dir)
        .orderBy("post_id")
        .toPandas()
    )
    columns = ["post_id", "user_id", "accepted"]
    assert result[columns].values.tolist() == test[columns].values.tolist()

    author_rates = train.groupby("user_id").accepted.agg(
        lambda y: (y.sum() + 1) / (len(y) + 3)
    )
    baseline_auc = compute_auc(
        result.user_id.map(author_rates).fillna(1 / 3), result.accepted
    )
    assert compute_auc(result.probability, result.accepted) > baseline_auc + 0.1
    errors = [
        ((predicted - result.accepted) ** 2).mean()
        for predicted in (result.probability, train.accepted.mean())
    ]
    assert errors[0] < errors[1]

    is_held_out = (
        f"accepted_answer_id IN ({', '.join(map(str, test.post_id[test.accepted]))})"
    )
    masked_index = ForumDataset(spark, data_dir).index.withColumn(
        "accepted_answer_id", F.expr(f"if({is_held_out}, NULL, accepted_answer_id)")
    )
    masked_result = (
        acceptance.predict_answer_acceptance(masked_index, CUTOFF)
        .orderBy("post_id")
        .toPandas()
    )
    assert not masked_result.accepted.any()
    assert list(masked_result.probability) == pytest.approx(
        list(result.probability), rel=1e-9
    )


def test_reputation_model_beats_linear_upvote_baseline_without_label_leakage(
    spark, data_dir
):
    result = (
        predictions.estimate_reputation(spark, data_dir).orderBy("user_id").toPandas()
    )
    totals = run_sql(
        f"FROM ({topics_sql.USER_TOTALS}) WHERE user_id > 0 ORDER BY user_id", data_dir
    )
    assert list(result.user_id) == totals["user_id"].to_pylist()
    assert list(result.split == "unknown") == list(result.reputation.isna())
    assert np.isfinite(result.estimate).all() and (result.estimate >= 0).all()

    log_upvotes = np.log1p(totals["up"].to_numpy())
    target = np.log1p(result.reputation.clip(lower=0))
    is_train = result.split == "train"
    is_test = result.split == "test"
    baseline = np.polyval(
        np.polyfit(log_upvotes[is_train], target[is_train], 1), log_upvotes
    )
    errors = [
        ((predicted - target)[is_test] ** 2).mean()
        for predicted in (np.log1p(result.estimate), baseline)
    ]
    assert errors[0] < 0.9 * errors[1]

    forum = ForumDataset(spark, data_dir)
    masked_users = forum.users("reputation").selectExpr(
        "user_id", "if(user_id % 5 = 0, 0, reputation) AS reputation"
    )
    masked_result = reputation.estimate_reputation(
        forum.posts, forum.votes, forum.index, masked_users
    )
    estimates = [estimate for _, estimate in rows(masked_result, "user_id", "estimate")]
    assert estimates == pytest.approx(list(result.estimate), rel=1e-6)


def test_recommendations_exclude_seen_tags_and_beat_popularity_baseline(
    spark, data_dir
):
    answers_sql = f"FROM ({credits_sql.POST_TAG_FACTS}) WHERE post_type = 2"
    facts = run_sql(answers_sql, data_dir).to_pylist()
    train = {(f["user_id"], f["tag"]) for f in facts if f["day"] < CUTOFF}
    test = {(f["user_id"], f["tag"]) for f in facts if f["day"] >= CUTOFF}
    users = {user for user, _ in train}
    popular_tags = [
        tag for tag, _ in Counter(sorted(tag for _, tag in train)).most_common()
    ]
    baseline = {
        (u, t)
        for u in users
        for t in [t for t in popular_tags if (u, t) not in train][:5]
    }

    result = predictions.recommend_topics(spark, data_dir).toPandas()
    assert_ranked(result, "user_id", "affinity", 5)
    recommended = set(zip(result.user_id, result.tag))
    assert (
        set(result.user_id) == users
        and set(result.tag) <= set(popular_tags)
        and not recommended & train
    )
    assert len(recommended & test) >= 2 * len(baseline & test)


def test_recommends_remaining_tags_when_user_has_seen_nearly_all(spark):
    counts = [(1, f"t{n}", 1) for n in range(40)] + [(2, "rare", 3)]
    counts_df = make_df(spark, "user_id bigint, tag string, answers bigint", counts)
    result = rows(
        recommendation.recommend_topics(counts_df, k=2, tags_per_pass=20),
        "user_id",
        "tag",
    )
    assert result == [(1, "rare"), (2, "t0"), (2, "t1")]


def test_fourth_ranked_topic_affects_recommendations(spark):
    tag_groups = [("a", "b", "c"), ("rust", "cargo"), ("sql", "joins")]
    counts = [(100 + n, tag, 3) for n in range(90) for tag in tag_groups[n % 3]]
    counts += [(user, tag, 9) for user in (1, 2) for tag in tag_groups[0]]
    counts += [(1, "rust", 1), (2, "sql", 1)]
    counts_df = make_df(spark, "user_id bigint, tag string, answers bigint", counts)
    result = recommendation.recommend_topics(counts_df, k=1).where("user_id < 100")
    assert rows(result, "user_id", "tag") == [(1, "cargo"), (2, "joins")]


def test_high_cardinality_tags_get_distinct_feature_indices(spark):
    # The two groups' tags are exactly 65,536 ranks apart, so an index collision would merge them.
    filler_df = spark.range(4 * 65_535).selectExpr("id % 4", "'m' || (id div 4)", "1L")
    groups_df = spark.range(4, 12).selectExpr("id", "if(id < 8, 'a', 'z')", "10L")
    result = segments.cluster_experts(
        filler_df.union(groups_df).toDF("user_id", "tag", "answers"), k=3
    )
    clusters = [cluster for _, cluster in rows(result, "user_id", "cluster_no")]
    assert sorted(clusters[::4]) == [0, 1, 2] and clusters == list(
        np.repeat(clusters[::4], 4)
    )


def test_experts_are_assigned_to_nearest_centroid(spark, data_dir):
    shares = run_sql(
        f"""FROM ({topics_sql.EXPERTISE_SHARE})
            QUALIFY sum(answers) OVER (PARTITION BY user_id) >= 10""",
        data_dir,
    ).to_pandas()
    vectors = shares.pivot(index="user_id", columns="tag", values="pct").fillna(0) / 100
    result = predictions.cluster_experts(spark, data_dir).toPandas()
    result = result.set_index("user_id").sort_index()
    assert result.answers.to_dict() == shares.groupby("user_id").answers.sum().to_dict()

    centroids = vectors.groupby(result.cluster_no).mean()
    assert len(centroids) >= 10 and set(centroids.index) <= set(range(12))
    assigned_sq_dist = (
        (vectors.values - centroids.loc[result.cluster_no].values) ** 2
    ).sum(axis=1)
    min_sq_dist = np.min(
        [((vectors.values - c) ** 2).sum(axis=1) for c in centroids.values], axis=0
    )
    assert list(result.sq_distance) == pytest.approx(list(assigned_sq_dist), abs=1e-9)
    assert (assigned_sq_dist <= min_sq_dist + 1e-12).mean() >= 0.98


def test_tag_suggestions_beat_most_frequent_tags_baseline(spark, data_dir):
    posts = run_sql(
        f"FROM ({inbox_sql.DUMPED_POSTS}) ORDER BY file_mtime, file_name, line_no",
        data_dir,
    )
    latest_posts = {post["post_id"]: post for post in posts.to_pylist()}
    tag_counts, held_out = Counter(), {}
    for post in (post for post in latest_posts.values() if post["post_type"] == 1):
        if post["tags"] and post["created_on"] < date(2024, 10, 1):
            tag_counts.update(set(post["tags"]))
        else:
            held_out[post["post_id"]] = post["tags"]
    baseline_hits = sum(
        tag in tags
        for tag, _ in tag_counts.most_common(3)
        for tags in held_out.values()
    )

    result = predictions.suggest_question_tags(spark, data_dir).toPandas()
    assert_ranked(result, "post_id", "confidence", 3)
    assert set(result.post_id) == set(held_out) and set(result.tag) <= set(tag_counts)
    hits = sum(
        tag in held_out[post_id] for post_id, tag in zip(result.post_id, result.tag)
    )
    assert hits >= 2.5 * baseline_hits


def test_tagging_uses_full_text_and_handles_null_text(spark):
    schema = "post_id bigint, title string, body string, tags array<string>"
    training = [(n, "Slow join", None, ["sql"]) for n in range(6)]
    training += [(n, None, "<p>heap&nbsp;dump</p>", ["java"]) for n in range(4)]
    unlabeled = [(1, "", "filler " * 50_000 + "HEAP", []), (2, None, None, [])]
    tokenized = [
        tagging.with_words(make_df(spark, schema, split))
        for split in (training, unlabeled)
    ]
    result = rows(tagging.suggest_tags(*tokenized), "post_id", "pos", "tag")
    assert result == [(1, 1, "java"), (1, 2, "sql"), (2, 1, "sql"), (2, 2, "java")]


def test_flags_injected_vote_anomalies_but_not_organic_popularity(spark):
    rng = random.Random(6)
    (
        serial_user,
        burst_user,
        sustained_user,
        prolific_user,
        viral_user,
        redelivered_user,
    ) = range(1, 7)
    posts = [
        make_question(100 * user + n, user, "<a>")
        for user in range(1, 60)
        for n in range(20)
    ]
    prolific_posts = [
        make_question(10_000 + n, prolific_user, "<a>") for n in range(1000)
    ]

    def sample_vote_events(target_posts, count):
        return [
            (rng.choice(target_posts)["post_id"], rng.randrange(20, 700))
            for _ in range(count)
        ]

    # Synthetic votes: random background activity for all users, plus six special cases.
    events = sample_vote_events(posts, 2500) + sample_vote_events(
        prolific_posts, 15_000
    )
    events += [
        (100 * serial_user + n, day_no) for n in range(20) for day_no in (300, 310, 320)
    ]
    events += [(100 * burst_user, 400)] * 40
    events += [(100 * sustained_user, day_no) for day_no in range(20, 700)] * 30
    events += [(100 * viral_user, 2)] * 500
    votes = [vote(n, post_id, on=day_no) for n, (post_id, day_no) in enumerate(events)]
    votes += [vote(-1, 100 * redelivered_user, on=500)] * 100

    versioned = with_history_version(
        parsing.with_tags(make_df(spark, "forum_posts", posts + prolific_posts))
    )
    index = attribution.post_index(versioned)
    result = voting.flag_unusual_voting(make_df(spark, "forum_votes", votes), index)
    by_user = {row.user_id: row for row in result.collect()}
    assert len(by_user) == 59
    flagged = {
        user: (row.pattern, row.unusual_days)
        for user, row in by_user.items()
        if row.flagged
    }
    assert flagged == {
        serial_user: ("burst", 3),
        burst_user: ("burst", 1),
        sustained_user: ("stream", 0),
    }
    assert (by_user[burst_user].peak_day, by_user[burst_user].peak_upvotes) == (
        day(400),
        40,
    )
    assert by_user[serial_user].peak_upvotes == 20
