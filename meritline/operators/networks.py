"""Forum graphs: user acceptance edges, user answer edges and tag co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.codes import QUESTION
from meritline.operators import attribution, audits
from meritline.operators.relational import sum_by_key, lookup
from meritline.sources.scratch import materialize, materialize_and_measure


def build_acceptance_edges(index: DataFrame) -> DataFrame:
    """Build asker-to-answerer edges between real users, weighted by valid acceptance count."""
    return (
        audits.acceptance_audit(index)
        .filter("verdict = 'ok' AND asker_id > 0")
        .groupBy(F.expr("asker_id AS source"), F.expr("answerer_id AS target"))
        .agg(F.expr("count(*) AS weight"))
    )


def build_answer_edges(index: DataFrame) -> DataFrame:
    """Build asker-to-answerer edges between real users per tag, weighted by answer count.

    The tag is stored in ``graph``. Self-answers are excluded.
    """
    return (
        attribution.join_answers_to_questions(index)
        .filter("asker_id > 0 AND user_id > 0 AND asker_id <> user_id")
        .selectExpr(
            "explode(array_distinct(tags)) AS graph",
            "asker_id AS source",
            "user_id AS target",
        )
        .groupBy("graph", "source", "target")
        .agg(F.expr("count(*) AS weight"))
    )


def mutual_acceptance_pairs(edges: DataFrame) -> DataFrame:
    """Return user pairs who accept each other's answers.

    Includes the share of each user's received acceptances that comes from the other.
    """
    edges = materialize(edges)
    canonical_edges = edges.selectExpr(
        "least(source, target) AS user_a",
        "greatest(source, target) AS user_b",
        "if(source < target, weight, 0) AS a_accepts_b",
        "if(source < target, 0, weight) AS b_accepts_a",
    )
    pairs = sum_by_key(canonical_edges, ["user_a", "user_b"]).filter(
        "a_accepts_b > 0 AND b_accepts_a > 0"
    )
    received_totals = sum_by_key(edges.drop("source"), ["target"])
    with_a_total = lookup(pairs, received_totals.toDF("user_a", "a_total"), ["user_a"])
    return lookup(
        with_a_total, received_totals.toDF("user_b", "b_total"), ["user_b"]
    ).selectExpr(
        *pairs.columns,
        "b_accepts_a / a_total AS a_dependence",
        "a_accepts_b / b_total AS b_dependence",
    )


def count_tag_sets(index: DataFrame) -> DataFrame:
    """Count the questions (``n``) for each distinct, sorted ``tag_set``."""
    return (
        index.filter(f"post_type = {QUESTION} AND size(tags) > 0")
        .groupBy(F.expr("sort_array(array_distinct(tags)) AS tag_set"))
        .agg(F.expr("count(*) AS n"))
    )


def count_tag_pairs(tag_sets: DataFrame) -> DataFrame:
    """Count the questions (``n_both``) that have both tags of each pair, with ``tag_a < tag_b``.

    Pairs are generated within a question's short tag list, and only once per distinct list.
    """
    pairs = tag_sets.selectExpr("*", "posexplode(tag_set) AS (i, tag_a)").selectExpr(
        "tag_a", "explode(slice(tag_set, i + 2, size(tag_set))) AS tag_b", "n AS n_both"
    )
    return sum_by_key(pairs, ["tag_a", "tag_b"])


def tag_cooccurrence(index: DataFrame) -> DataFrame:
    """Compute the co-occurrence count, Jaccard index and lift of each pair of question tags."""
    tag_sets, metrics = materialize_and_measure(
        count_tag_sets(index), questions="coalesce(sum(n), 0)"
    )
    tag_counts = sum_by_key(
        tag_sets.selectExpr("explode(tag_set) AS tag", "n"), ["tag"]
    )
    with_a_count = lookup(
        count_tag_pairs(tag_sets), tag_counts.toDF("tag_a", "n_a"), ["tag_a"]
    )
    return lookup(with_a_count, tag_counts.toDF("tag_b", "n_b"), ["tag_b"]).selectExpr(
        "*",
        "n_both / (n_a + n_b - n_both) AS jaccard",
        f"double(n_both) * {metrics['questions']} / (double(n_a) * n_b) AS lift",
    )
