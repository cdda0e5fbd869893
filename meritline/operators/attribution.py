"""Attribute questions, answers, acceptances and votes to a user, tag and day.

``posts`` has one row per ingested version of a post, with the columns in ``INDEX_COLUMNS`` and a
``version`` of any sortable type that identifies the latest record for an id. A re-ingested post
is credited again, but the lookup side of every join is deduplicated by id first, so a duplicate
question never fans out its answers or votes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.codes import ANSWER, QUESTION, SYSTEM_USER
from meritline.operators.relational import (
    get_latest_records,
    lookup,
    hint_sort_merge_join,
    salted_lookup,
    estimate_num_partitions,
)

INDEX_COLUMNS = (
    "post_id",
    "post_type",
    "user_id",
    "created_on",
    "parent_id",
    "accepted_answer_id",
    "tags",
)

# Filter null ids up front. Otherwise joins push that predicate down into only some uses of a
# subplan, which prevents Spark from reusing the shuffle exchange between them.
_HAS_OWNER = "post_id IS NOT NULL AND user_id IS NOT NULL"


def filter_owned_questions(posts: DataFrame) -> DataFrame:
    """Return the question records with a known owner."""
    return posts.filter(f"post_type = {QUESTION} AND {_HAS_OWNER}")


def filter_owned_answers(posts: DataFrame) -> DataFrame:
    """Return the answer records with a known owner."""
    return posts.filter(f"post_type = {ANSWER} AND {_HAS_OWNER}")


def filter_untagged_answers(posts: DataFrame) -> DataFrame:
    """Return the owned answers that must inherit their question's tags (nearly all of them)."""
    return filter_owned_answers(posts).filter("size(tags) = 0")


def get_latest_questions(posts: DataFrame) -> DataFrame:
    """Return the latest owned record for each question."""
    return get_latest_records(
        filter_owned_questions(posts).selectExpr(*INDEX_COLUMNS, "version"), ["post_id"]
    )


def post_index(posts: DataFrame) -> DataFrame:
    """Return one row per post that can receive votes and acceptances, with its owner and tags.

    Includes owned questions and their untagged answers, which inherit the question's current
    tags. Other records are ignored and never replace an index entry.
    """
    questions = get_latest_questions(posts)
    answers = lookup(
        filter_untagged_answers(posts).drop("tags"),
        hint_sort_merge_join(questions.selectExpr("post_id AS parent_id", "tags")),
        ["parent_id"],
    )
    candidates = questions.unionByName(answers.selectExpr(*INDEX_COLUMNS, "version"))
    return get_latest_records(candidates, ["post_id"]).drop("version")


def inherit_answer_tags(posts: DataFrame) -> DataFrame:
    """Return owned answers with their own tags or their question's, flagged by ``inherited``."""
    parents = get_latest_questions(posts).selectExpr(
        "post_id AS parent_id", "tags AS parent_tags"
    )
    answers = lookup(
        filter_owned_answers(posts),
        hint_sort_merge_join(parents),
        ["parent_id"],
        "left",
    )
    tagged = answers.withColumns(
        {
            "inherited": F.expr("size(tags) = 0"),
            "tags": F.expr("if(size(tags) = 0, parent_tags, tags)"),
        }
    )
    return tagged.filter("size(tags) > 0").drop("parent_tags")


def resolve_posts(posts: DataFrame) -> DataFrame:
    """Resolve the effective ``tags`` of owned questions and answers in a single pass.

    ``indexable`` indicates whether the record qualifies for ``post_index``.
    """
    parents = get_latest_questions(posts).selectExpr(
        "post_id AS parent_id", "tags AS parent_tags"
    )
    # Questions join on their own id to avoid skew from a null join key.
    owned_posts = posts.filter(
        f"post_type IN ({QUESTION}, {ANSWER}) AND {_HAS_OWNER}"
    ).withColumn("parent_id", F.expr(f"if(post_type = {ANSWER}, parent_id, post_id)"))
    inherits_tags = (
        f"post_type = {ANSWER} AND size(tags) = 0 AND parent_tags IS NOT NULL"
    )
    resolved = lookup(
        owned_posts, hint_sort_merge_join(parents), ["parent_id"], "left"
    ).withColumns(
        {
            "indexable": F.expr(f"post_type = {QUESTION} OR {inherits_tags}"),
            "tags": F.expr(f"if({inherits_tags}, parent_tags, tags)"),
        }
    )
    return resolved.drop("parent_id", "parent_tags")


def get_authored_posts(posts: DataFrame) -> DataFrame:
    """Return questions and answers written by real users, with their effective tags."""
    columns = ("post_id", "created_on AS day", "user_id", "tags", "post_type")
    questions = filter_owned_questions(posts).selectExpr(*columns)
    answers = inherit_answer_tags(posts).selectExpr(*columns)
    return questions.unionByName(answers).filter("user_id > 0")


def resolve_accepted_answers(posts: DataFrame, index: DataFrame) -> DataFrame:
    """Join each question record to the real user who owns its accepted post.

    The day and tags come from the question. The accepted post's type and parent are not validated
    here; ``audits.acceptance_audit`` reports how often they are wrong.
    """
    questions = filter_owned_questions(posts).selectExpr(
        "post_id AS question_id",
        "accepted_answer_id AS answer_id",
        "created_on AS day",
        "tags",
    )
    owners = index.filter("user_id > 0").selectExpr("post_id AS answer_id", "user_id")
    return lookup(questions, hint_sort_merge_join(owners), ["answer_id"])


def filter_vote_targets(index: DataFrame) -> DataFrame:
    """Return the index entries not owned by the system user, hinted for a join with votes."""
    return hint_sort_merge_join(index.filter(f"user_id <> {SYSTEM_USER}")).selectExpr(
        "post_id", "user_id", "post_type", "created_on AS posted_on", "tags"
    )


def attribute_votes(votes: DataFrame, index: DataFrame) -> DataFrame:
    """Join each vote to its post's owner, type and tags. Unmatched votes are dropped."""
    vote_events = votes.selectExpr(
        "vote_id", "post_id", "created_on AS day", "vote_type"
    )
    return salted_lookup(vote_events, filter_vote_targets(index), ["post_id"])


def count_daily_votes(votes: DataFrame) -> DataFrame:
    """Count votes per post, day and vote type as ``cnt``."""
    return votes.groupBy("post_id", F.expr("created_on AS day"), "vote_type").agg(
        F.expr("count(*) AS cnt")
    )


def attribute_daily_vote_counts(votes: DataFrame, index: DataFrame) -> DataFrame:
    """Like ``attribute_votes``, but pre-aggregate the votes with ``count_daily_votes``.

    This limits skew: even a heavily voted post contributes only a few rows per day to the join.
    """
    return count_daily_votes(votes).join(filter_vote_targets(index), "post_id")


def post_tag_facts(posts: DataFrame) -> DataFrame:
    """Return one row per authored post and tag, dated by the post's creation day."""
    return get_authored_posts(posts).selectExpr(
        "post_id", "day", "user_id", "explode(tags) AS tag", "post_type"
    )


def answer_tag_facts(posts: DataFrame) -> DataFrame:
    """Return ``post_tag_facts`` filtered to answers."""
    return post_tag_facts(posts).filter(f"post_type = {ANSWER}")


def accepted_tag_facts(posts: DataFrame, index: DataFrame) -> DataFrame:
    """Return one row per acceptance and question tag, attributed to the answerer."""
    return resolve_accepted_answers(posts, index).selectExpr(
        "question_id", "answer_id", "day", "user_id", "explode(tags) AS tag"
    )


def vote_tag_facts(votes: DataFrame, index: DataFrame) -> DataFrame:
    """Return one row per vote and post tag, attributed to the post's owner on the vote's day."""
    return attribute_votes(votes, index).selectExpr(
        "vote_id",
        "post_id",
        "day",
        "user_id",
        "explode(tags) AS tag",
        "post_type",
        "vote_type",
    )


def vote_tag_counts(daily_counts: DataFrame, index: DataFrame) -> DataFrame:
    """Like ``vote_tag_facts``, but take the output of ``count_daily_votes`` and keep ``cnt``."""
    return daily_counts.join(filter_vote_targets(index), "post_id").selectExpr(
        "day", "user_id", "explode(tags) AS tag", "post_type", "vote_type", "cnt"
    )


def join_answers_to_questions(index: DataFrame) -> DataFrame:
    """Join indexed answers to their question's ``asker_id``, ``asked_on`` and ``tags``.

    ``accepted`` indicates whether the answer is the question's accepted answer.
    """
    questions = index.filter(f"post_type = {QUESTION}").selectExpr(
        "post_id AS parent_id",
        "user_id AS asker_id",
        "created_on AS asked_on",
        "accepted_answer_id",
        "tags",
    )
    answers = index.filter(f"post_type = {ANSWER}").selectExpr(
        "post_id", "user_id", "created_on", "parent_id"
    )
    return (
        lookup(answers, hint_sort_merge_join(questions), ["parent_id"])
        .withColumn("accepted", F.expr("post_id <=> accepted_answer_id"))
        .drop("accepted_answer_id")
    )


def deduplicate_votes(votes: DataFrame) -> DataFrame:
    """Return the latest record for each vote.

    Columns are aggregated individually rather than as a struct so that Spark uses hash aggregation
    on the largest table. Records with the same id and load time are exact duplicates, so the
    resulting row is consistent. Few ids repeat, so votes are repartitioned first to bound task size.
    """
    columns = ("post_id", "vote_type", "created_on")
    partitioned = votes.repartition(estimate_num_partitions(votes), "vote_id")
    return partitioned.groupBy("vote_id").agg(
        *[F.expr(f"max_by({column}, loaded_at) AS {column}") for column in columns],
        F.expr("max(loaded_at) AS loaded_at"),
    )
