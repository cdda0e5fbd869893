"""Expert segmentation: k-means clustering on each user's topic distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meritline.operators.ranking import number_rows
from meritline.operators.relational import sum_by_key, lookup
from meritline.sources.scratch import materialize, materialize_and_measure


def cluster_experts(
    counts: DataFrame, k: int = 12, min_answers: int = 10, seed: int = 7
) -> DataFrame:
    """Assign each user with at least ``min_answers`` answers to one of ``k`` clusters.

    ``counts`` has the columns ``(user_id, tag, answers)``. Each tag is one feature dimension.
    Users are sparse vectors, and only the ``k`` centroids are dense. ``sq_distance`` is the
    squared distance to the mean of the cluster's members.
    """
    shares, metrics = materialize_and_measure(
        counts.selectExpr("*", "sum(answers) OVER (PARTITION BY user_id) AS total")
        .filter(f"total >= {min_answers}")
        .selectExpr("user_id", "tag", "total AS answers", "answers / total AS share"),
        n="count(*)",
    )
    if not metrics["n"]:
        return shares.selectExpr(
            "user_id", "answers", "0 AS cluster_no", "0D AS sq_distance"
        )
    vectors = materialize(_build_sparse_vectors(shares))
    # The block solver, which Spark may pick otherwise, fails on fewer than k distinct points.
    kmeans = KMeans(
        k=k, seed=seed, maxIter=40, tol=1e-3, solver="row", predictionCol="cluster_no"
    )
    assignments = materialize(kmeans.fit(vectors).transform(vectors).drop("features"))
    return _distances_to_centroids(shares, assignments)


def _build_sparse_vectors(shares: DataFrame) -> DataFrame:
    ranked_tags = number_rows(shares.groupBy("tag").count(), [], ["count DESC", "tag"])
    tag_indices, metrics = materialize_and_measure(
        ranked_tags.selectExpr("tag", "int(pos - 1) AS axis"), size="max(axis) + 1"
    )
    entries = (
        lookup(shares, tag_indices, ["tag"])
        .groupBy("user_id")
        .agg(F.expr("sort_array(collect_list(struct(axis, share))) AS entries"))
    )
    # Spark has no function that builds a sparse vector, but it can parse one from JSON.
    vector_fields = f"0 AS type, {metrics['size']} AS size, entries.axis AS indices, entries.share AS values"
    parsed = F.from_json(
        F.expr(f"to_json(struct(struct({vector_fields}) AS features))"),
        StructType().add("features", VectorUDT()),
    )
    return entries.select("user_id", parsed["features"].alias("features"))


def _distances_to_centroids(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each user's squared distance to their cluster centroid.

    Uses |x - m|^2 = |m|^2 + sum of x(x - 2m), where the sum needs only the user's own tags.
    """
    points = shares.join(assignments, "user_id")
    share_sums = sum_by_key(
        points.selectExpr("cluster_no", "tag", "share"), ["cluster_no", "tag"]
    )
    centroids = materialize(
        lookup(
            share_sums, assignments.groupBy("cluster_no").count(), ["cluster_no"]
        ).selectExpr("cluster_no", "tag", "share / count AS mean")
    )
    squared_norms = centroids.groupBy("cluster_no").agg(
        F.expr("sum(mean * mean) AS norm")
    )
    user_terms = (
        lookup(points, centroids, ["cluster_no", "tag"])
        .groupBy("user_id", "answers", "cluster_no")
        .agg(F.expr("sum(share * (share - 2 * mean)) AS own"))
    )
    return lookup(user_terms, squared_norms, ["cluster_no"]).selectExpr(
        "user_id", "answers", "cluster_no", "greatest(norm + own, 0) AS sq_distance"
    )
