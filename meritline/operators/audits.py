"""Data quality audits: input file profiles, invalid acceptances and duplicate records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.codes import ANSWER, QUESTION
from meritline.functions.text import BLANK, ascii_label, is_integer
from meritline.functions.xml import parse_xml_attributes
from meritline.operators.relational import (
    lookup,
    hint_sort_merge_join,
    estimate_num_partitions,
    union_all,
    with_group_size,
)


def build_file_manifest(lines_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Return the size and line counts of each file, numbered in load order."""
    files = (
        _union_with_kind(lines_by_kind)
        .groupBy("kind", "file_name")
        .agg(
            F.expr("max(file_mtime) AS file_mtime"),
            F.expr("count(*) AS n_lines"),
            F.expr("sum(octet_length(line_text) + 1L) AS n_bytes"),
            F.expr(rf"count_if(line_text RLIKE r'\A{BLANK}*+<row') AS n_row_lines"),
        )
    )
    pos = "bigint(row_number() OVER (PARTITION BY kind ORDER BY file_mtime, file_name)) AS pos"
    return files.selectExpr(
        "kind", "file_name", "file_mtime", pos, "n_lines", "n_bytes", "n_row_lines"
    )


def profile_attributes(lines_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the frequency and value statistics of each attribute in the well-formed rows.

    Row totals are computed in the same pass by counting each row's first attribute, or the null
    placeholder of a row with no attributes.
    """
    rows = _union_with_kind(lines_by_kind).select(
        "kind",
        F.explode(F.array(parse_xml_attributes("line_text"))).alias("attributes"),
    )
    values = rows.filter("attributes IS NOT NULL").selectExpr(
        "kind", "posexplode_outer(attributes) AS (place, attribute_name, value)"
    )
    attribute_stats = values.groupBy("kind", "attribute_name").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(coalesce(place, 0) = 0) AS n_first"),
        F.expr("count_if(value = '') AS n_empty"),
        F.count_if(is_integer("value")).alias("n_integer"),
        F.expr("bigint(max(length(value))) AS max_length"),
    )
    pct = "n_rows / sum(n_first) OVER (PARTITION BY kind) * 100 AS pct"
    return attribute_stats.selectExpr(
        "kind", "attribute_name", "n_rows", pct, "n_empty", "n_integer", "max_length"
    ).filter("attribute_name IS NOT NULL")


def acceptance_audit(index: DataFrame) -> DataFrame:
    """Validate that each accepted post is an answer to that question by another real user."""
    questions = index.filter(
        f"post_type = {QUESTION} AND accepted_answer_id IS NOT NULL"
    ).selectExpr(
        "post_id AS question_id",
        "user_id AS asker_id",
        "accepted_answer_id AS answer_id",
        "created_on AS asked_on",
    )
    targets = index.selectExpr(
        "post_id AS answer_id",
        "user_id AS answerer_id",
        "post_type",
        "parent_id",
        "created_on",
    )
    return lookup(
        questions, hint_sort_merge_join(targets), ["answer_id"], "left"
    ).selectExpr(
        "question_id",
        "asker_id",
        "answer_id",
        "answerer_id",
        "datediff(created_on, asked_on) AS wait_days",
        f"""CASE WHEN answerer_id IS NULL THEN 'unresolved'
                 WHEN post_type <> {ANSWER} THEN 'not_an_answer'
                 WHEN parent_id <> question_id THEN 'other_question'
                 WHEN answerer_id <= 0 THEN 'no_real_owner'
                 WHEN answerer_id = asker_id THEN 'self'
                 ELSE 'ok' END AS verdict""",
    )


def tag_labels(posts: DataFrame) -> DataFrame:
    """Return each tag's usage count, ASCII label and the number of tags sharing that label."""
    tag_counts = (
        posts.selectExpr("explode(tags) AS tag")
        .groupBy("tag")
        .agg(F.expr("count(*) AS n_uses"))
    )
    return with_group_size(
        tag_counts.withColumn("label", ascii_label("tag")), ["label"], "n_sharing"
    )


def audit_load_overlap(records: DataFrame, id_column: str) -> DataFrame:
    """Count the new, unchanged and changed ids in each load.

    Exact duplicates are aggregated before the window, which then holds one row per id and load.
    Both steps share a single shuffle, partitioned to bound task size.
    """
    value_columns = [
        column for column in records.columns if column not in (id_column, "loaded_at")
    ]
    partitioned = records.repartition(estimate_num_partitions(records), id_column)
    versions = partitioned.groupBy(id_column, "loaded_at", *value_columns).agg(
        F.expr("count(*) AS copies")
    )
    row_struct = f"struct({', '.join(value_columns)})"
    previous_row = (
        f"lag({row_struct}) OVER (PARTITION BY {id_column} ORDER BY loaded_at)"
    )
    compared = versions.selectExpr(
        "loaded_at", "copies", f"{row_struct} = {previous_row} AS same"
    )
    return compared.groupBy("loaded_at").agg(
        F.expr("sum(copies) AS n_rows"),
        F.expr("count(*) AS n_ids"),
        F.expr("count_if(same IS NULL) AS n_new"),
        F.expr("count_if(same) AS n_same"),
        F.expr("count_if(NOT same) AS n_changed"),
    )


def classify_merge_outcomes(
    before: DataFrame,
    after: DataFrame,
    key: Sequence[str],
    incoming: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of a keyed table after a merge, with their ``outcome`` and ``old`` row.

    The outcome is ``inserted``, ``updated`` or ``unchanged``. If ``incoming`` is given (one row per
    key), existing rows whose key is absent from it are ``kept`` rather than ``unchanged``.
    """
    row_struct = f"struct({', '.join(after.columns)})"
    old_rows = hint_sort_merge_join(before.selectExpr(*key, f"{row_struct} AS old"))
    compared = after.join(old_rows, list(key), "left")
    if incoming is None:
        compared = compared.selectExpr("*", "true AS mentioned")
    else:
        incoming_keys = hint_sort_merge_join(
            incoming.selectExpr(*key, "true AS mentioned")
        )
        compared = compared.join(incoming_keys, list(key), "left")
    outcome = f"""CASE WHEN old IS NULL THEN 'inserted'
                       WHEN mentioned IS NULL THEN 'kept'
                       WHEN old = {row_struct} THEN 'unchanged'
                       ELSE 'updated' END AS outcome"""
    return compared.selectExpr(*after.columns, outcome, "old")


def _union_with_kind(dfs_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.withColumn("kind", F.lit(kind)) for kind, df in dfs_by_kind.items()
    )
