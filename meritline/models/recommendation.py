"""New topics for an answerer, learned from what everyone answers.

The model is implicit-feedback matrix factorisation (Hu, Koren and Volinsky, 2008). Its cost is
linear in the pairs of user and tag, so it uses all of them, however many tags a user has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.operators.ranking import number_rows, top_k
from meritline.operators.relational import lookup, repartition_for_fanout, union_all
from meritline.sources.scratch import materialize, materialize_and_measure
from meritline.sources.shipping import ship_library

# Affinities are whole multiples of one in this many, so rounding noise cannot decide a tie.
_POINTS = 10**5
_RATINGS_PER_BLOCK = 2_000_000
_MAX_SCORES_PER_BATCH = 2**22


def recommend_topics(
    counts: DataFrame,
    k: int = 5,
    factors: int = 32,
    tags_per_pass: int = 2**16,
    seed: int = 7,
) -> DataFrame:
    """The ``k`` new tags of highest ``affinity`` for each user of ``(user_id, tag, answers)``.

    Every tag is scored for every user, so a user gets fewer than ``k`` only if no more exist. Ties
    go to the more popular tag. The factors of ``tags_per_pass`` tags are broadcast at a time.
    """
    counts, seen = materialize_and_measure(counts, pairs="count(*)")
    if not seen["pairs"]:
        return counts.selectExpr("user_id", "0 AS pos", "tag", "0D AS affinity")
    users = _with_sequential_index(
        counts.select("user_id").distinct(), ["user_id"], "user"
    )
    tags = _with_sequential_index(
        counts.groupBy("tag").count(), ["count DESC", "tag"], "item"
    )
    pairs = materialize(
        lookup(lookup(counts, users, ["user_id"]), tags, ["tag"]).selectExpr(
            "user_id", "user", "item", "log1p(answers) AS rating"
        )
    )
    learner = ALS(
        rank=factors, maxIter=6, regParam=2, alpha=20, implicitPrefs=True, seed=seed
    )
    model = learner.setNumBlocks(seen["pairs"] // _RATINGS_PER_BLOCK + 2).fit(pairs)

    known = pairs.groupBy("user_id", F.expr("`user` AS id")).agg(
        F.expr("collect_list(item) known")
    )
    tastes = repartition_for_fanout(
        materialize(known.join(model.userFactors, "id")), "user_id"
    )
    tag_factors = materialize(model.itemFactors)
    shortlists = union_all(
        _top_k_unseen_tags(
            tastes, tag_factors.filter(f"id div {tags_per_pass} = {part}"), k
        )
        for part in range((tags.count() - 1) // tags_per_pass + 1)
    )
    best = top_k(shortlists, ["user_id"], ["points DESC", "item"], k)
    return lookup(best, tags, ["item"]).selectExpr(
        "user_id", "int(pos) AS pos", "tag", f"points / {_POINTS} AS affinity"
    )


def _with_sequential_index(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    return (
        number_rows(rows, [], order)
        .withColumn(name, F.expr("int(pos - 1)"))
        .drop("pos")
    )


def _top_k_unseen_tags(tastes: DataFrame, tag_factors: DataFrame, k: int) -> DataFrame:
    """Each user's ``k`` best unknown tags among some with consecutive numbers."""
    table = tag_factors.toArrow().sort_by("id")
    first, n_tags = table["id"][0].as_py(), len(table)
    shared = tastes.sparkSession.sparkContext.broadcast(
        _to_numpy_matrix(table["features"].combine_chunks())
    )

    def shortlist(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, _MAX_SCORES_PER_BATCH // n_tags)
        for users in (
            batch[n : n + step] for batch in batches for n in range(0, len(batch), step)
        ):
            points = np.rint(
                _to_numpy_matrix(users["features"]) @ shared.value.T * _POINTS
            )
            known = users["known"].flatten().to_numpy() - first
            owner = np.repeat(np.arange(len(users)), users["known"].value_lengths())
            here = (known >= 0) & (known < n_tags)
            points[owner[here], known[here]] = -np.inf
            untied = np.arange(n_tags) / n_tags - points
            best = np.argpartition(untied, min(k, n_tags) - 1, axis=1)[:, :k]
            row, column = np.nonzero(
                np.isfinite(np.take_along_axis(points, best, axis=1))
            )
            yield pa.record_batch(
                {
                    "user_id": users["user_id"].take(row),
                    "item": first + best[row, column].astype(np.int32),
                    "points": points[row, best[row, column]].astype(np.int64),
                }
            )

    ship_library(tastes.sparkSession)
    return tastes.mapInArrow(shortlist, "user_id long, item int, points long")


def _to_numpy_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
