"""Find experts by topic, project and location, and route unanswered questions to them.

``counts`` holds per-user topic counts, as produced by ``topics.sum_by_user_and_tag``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.codes import ANSWER, DOWNVOTE, QUESTION, UPVOTE
from meritline.functions.text import ascii_lower, trim_blanks
from meritline.operators import attribution
from meritline.operators.ranking import top_k
from meritline.operators.relational import (
    sum_by_key,
    lookup,
    hint_sort_merge_join,
    union_all,
)


def find_topic_experts(
    accounts: DataFrame, counts: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` scored accounts per tag by acceptances, then upvotes, then score."""
    # A user's accounts differ only in the last sort keys, so only their top k can make the result.
    candidates = top_k(
        accounts.filter("user_id IS NOT NULL"),
        ["user_id"],
        ["score DESC", "account_id"],
        k,
    ).selectExpr("user_id", "account_id", "score", "projects")
    answer_stats = counts.filter("answers > 0").selectExpr(
        "tag", "user_id", "answers", "accepted", "a_up AS upvotes"
    )
    order_by = ["accepted DESC", "upvotes DESC", "score DESC", "account_id"]
    return top_k(
        lookup(answer_stats, candidates, ["user_id"]), ["tag"], order_by, k
    ).selectExpr(
        "tag",
        "pos",
        "account_id",
        "user_id",
        "answers",
        "accepted",
        "upvotes",
        "score",
        "projects",
    )


def project_topic_expertise(
    project_users: DataFrame, counts: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` tags per project by the number of answers from its users."""
    project_tag_stats = (
        lookup(project_users, counts.filter("answers > 0"), ["user_id"])
        .groupBy("project", "tag")
        .agg(
            F.expr("count(*) AS n_experts"),
            F.expr("sum(answers) AS answers"),
            F.expr("sum(accepted) AS accepted"),
        )
    )
    return top_k(project_tag_stats, ["project"], ["answers DESC", "tag"], k).selectExpr(
        "project", "pos", "tag", "n_experts", "answers", "accepted"
    )


def location_topic_leaders(
    users: DataFrame, counts: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` answerers per location and tag, with the group's answerer count."""
    location = ascii_lower(trim_blanks("user_location")).alias("place")
    located_users = users.select("user_id", "reputation", location).filter(
        "place <> ''"
    )
    answerers = lookup(counts, located_users, ["user_id"]).filter("answers > 0")
    group_sizes = answerers.groupBy("place", "tag").agg(F.expr("count(*) AS n_local"))
    leaders = top_k(
        answerers, ["place", "tag"], ["answers DESC", "reputation DESC", "user_id"], k
    )
    return leaders.join(group_sizes, ["place", "tag"]).selectExpr(
        "place", "tag", "pos", "user_id", "answers", "reputation", "n_local"
    )


def route_open_questions(
    posts: DataFrame, index: DataFrame, leaders: DataFrame, k: int = 3
) -> DataFrame:
    """Recommend ``k`` users for each unanswered question from the ``leaders`` of its tags.

    Users who lead in more of the question's tags rank first. The asker is excluded.
    """
    answered = (
        posts.filter(f"post_type = {ANSWER}")
        .selectExpr("parent_id AS post_id")
        .distinct()
    )
    unanswered = (
        index.filter(f"post_type = {QUESTION}")
        .join(hint_sort_merge_join(answered), "post_id", "left_anti")
        .selectExpr(
            "post_id AS question_id",
            "user_id AS asker_id",
            "explode(array_distinct(tags)) AS tag",
        )
    )
    candidates = (
        lookup(unanswered, leaders.selectExpr("tag", "user_id", "cnt"), ["tag"])
        .filter("user_id <> asker_id")
        .groupBy("question_id", "user_id")
        .agg(F.expr("count(*) AS n_tags"), F.expr("sum(cnt) AS strength"))
    )
    ranked = top_k(
        candidates, ["question_id"], ["n_tags DESC", "strength DESC", "user_id"], k
    )
    return ranked.selectExpr("question_id", "pos", "user_id", "n_tags", "strength")


def user_post_totals(index: DataFrame, votes: DataFrame) -> DataFrame:
    """Return totals per real user, counting each post, acceptance and vote exactly once."""
    vote_counts = (
        attribution.deduplicate_votes(votes)
        .groupBy("post_id")
        .agg(
            F.expr(f"count_if(vote_type = {UPVOTE}) AS upvotes"),
            F.expr(f"count_if(vote_type = {DOWNVOTE}) AS downvotes"),
        )
    )
    post_stats = index.join(
        hint_sort_merge_join(vote_counts), "post_id", "left"
    ).selectExpr(
        "user_id",
        f"int(post_type = {QUESTION}) AS questions",
        f"int(post_type = {ANSWER}) AS answers",
        "0 AS accepted",
        "upvotes",
        "downvotes",
    )
    accepted = attribution.join_answers_to_questions(index).filter("accepted")
    records = union_all([post_stats, accepted.selectExpr("user_id", "1 AS accepted")])
    totals = sum_by_key(records.filter("user_id > 0"), ["user_id"])
    return totals.selectExpr("*", "try_divide(accepted, answers) AS acceptance_rate")
