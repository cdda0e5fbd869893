"""Referential integrity checks for the links that attribution depends on.

A link has a ``kind`` (answer, acceptance or vote), a ``source_id`` and a ``target_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.codes import QUESTION
from meritline.operators import attribution
from meritline.operators.relational import (
    hint_sort_merge_join,
    salted_lookup,
    union_all,
)

_LINK_KINDS = ("answer", "acceptance", "vote")
_TARGET_STATUS_AGGS = [
    f"any({flag}) AS {flag}" for flag in ("owned", "is_question", "indexed")
]
_IS_UNRESOLVED = "if(kind = 'answer', is_question, indexed) IS NOT TRUE"
_UNRESOLVED_REASON = """CASE WHEN target_id IS NULL THEN 'no_target'
                  WHEN owned IS NULL THEN 'unknown_post'
                  WHEN NOT owned THEN 'ownerless'
                  ELSE 'not_eligible' END AS reason"""


def extract_post_links(posts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the links needed to attribute posts: answer to question, and question to answer."""
    answers = attribution.filter_untagged_answers(posts).selectExpr(
        "'answer' AS kind",
        "post_id AS source_id",
        *extra_columns,
        "parent_id AS target_id",
    )
    acceptances = attribution.filter_owned_questions(posts).selectExpr(
        "'acceptance' AS kind",
        "post_id AS source_id",
        *extra_columns,
        "accepted_answer_id AS target_id",
    )
    return answers.unionByName(acceptances.filter("target_id IS NOT NULL"))


def extract_vote_links(votes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the link from each vote to its post."""
    return votes.selectExpr(
        "'vote' AS kind", "vote_id AS source_id", *extra_columns, "post_id AS target_id"
    )


def unresolved_links(links: DataFrame, posts: DataFrame, index: DataFrame) -> DataFrame:
    """Return the links whose target post is missing or ineligible, with a ``reason``."""
    targets = (
        _target_status_rows(posts, index)
        .groupBy("target_id")
        .agg(*map(F.expr, _TARGET_STATUS_AGGS))
    )
    joined = salted_lookup(links, hint_sort_merge_join(targets), ["target_id"], "left")
    return joined.filter(_IS_UNRESOLVED).selectExpr(*links.columns, _UNRESOLVED_REASON)


def count_missing_targets(
    links: DataFrame, posts: DataFrame, index: DataFrame
) -> DataFrame:
    """Sum ``cnt`` of unresolved links per kind and target, using a union instead of a join."""
    count_aggs = [
        f"sum(cnt) FILTER (WHERE kind = '{kind}') AS n_{kind}" for kind in _LINK_KINDS
    ]
    targets = (
        union_all(
            [
                _target_status_rows(posts, index),
                links.selectExpr("target_id", "kind", "cnt"),
            ]
        )
        .groupBy("target_id")
        .agg(*map(F.expr, _TARGET_STATUS_AGGS + count_aggs))
    )
    stack_args = ", ".join(f"'{kind}', n_{kind}" for kind in _LINK_KINDS)
    return (
        targets.selectExpr(
            "*", f"stack({len(_LINK_KINDS)}, {stack_args}) AS (kind, cnt)"
        )
        .filter(f"cnt <> 0 AND {_IS_UNRESOLVED}")
        .selectExpr("kind", "target_id", _UNRESOLVED_REASON, "cnt")
    )


def _target_status_rows(posts: DataFrame, index: DataFrame) -> DataFrame:
    post_flags = posts.selectExpr(
        "post_id AS target_id",
        "user_id IS NOT NULL AS owned",
        f"user_id IS NOT NULL AND post_type = {QUESTION} AS is_question",
    )
    return union_all(
        [post_flags, index.selectExpr("post_id AS target_id", "true AS indexed")]
    )
