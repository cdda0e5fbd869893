"""Test that dropping a few near-duplicates does not shuffle the text of all other documents."""

from meritline.llm.near_dedup import drop_near_duplicates
from tests.support import rows, settings


def test_non_candidate_documents_stay_in_their_partition(spark):
    # Synthetic single-word texts; only the last one is a duplicate.
    docs = spark.range(0, 201, 1, 4).selectExpr(
        "int(id) AS doc_id",
        "md5(string(id % 200)) AS text",
        "spark_partition_id() AS task",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(docs)
        assert rows(deduplicated_df, "doc_id") == [(n,) for n in range(200)]
        partition_ids = rows(deduplicated_df.selectExpr("task", "spark_partition_id()"))
    assert sum(before != after for before, after in partition_ids) < 10
