"""Test the per-token and per-distinct-line cost of line deduplication on synthetic texts."""

from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meritline.llm.columns import document_key
from meritline.llm.line_dedup import _verify_candidate_pairs, remove_similar_lines
from meritline.llm.prefix_filter import JaccardThreshold, Postings
from meritline.llm.token_order import ExactTokenOrder, BucketedTokenOrder
from meritline.llm.workspace import disk_cache
from meritline.sources.scratch import materialize
from tests.llm.corpus import documents
from tests.support import get_final_plan, rows, settings


def get_shuffle_records_written(spark):
    metrics = spark.sparkContext._jsc.sc().env().metricsSystem()
    registry = metrics.getSourcesByName("executor").head().metricRegistry()
    return registry.getCounters()["shuffleRecordsWritten"].getCount()


def get_cached_rdd_ids(spark):
    return set(spark.sparkContext._jsc.getPersistentRDDs())


@pytest.mark.parametrize(
    "order", [BucketedTokenOrder(), ExactTokenOrder()], ids=["slots", "exact"]
)
def test_counting_and_ranking_share_one_input_scan(spark, order):
    read_count = spark.sparkContext.accumulator(0)

    def read_document(doc_id):
        read_count.add(1)
        return doc_id, f"entry{doc_id} entry{doc_id}\nfooter"

    docs = (
        spark.sparkContext.parallelize(range(10), 2)
        .map(read_document)
        .toDF("doc_id long, text string")
    )
    cached_before = get_cached_rdd_ids(spark)
    result_df = remove_similar_lines(docs, order=order)
    assert read_count.value == 10
    assert get_cached_rdd_ids(spark) <= cached_before
    assert rows(result_df) == [
        (n, f"entry{n} entry{n}" + "\nfooter" * (n == 0)) for n in range(10)
    ]


def test_disk_cache_unpersists_on_exception(spark):
    cached_before = get_cached_rdd_ids(spark)
    with pytest.raises(RuntimeError, match="stop"), disk_cache() as persist:
        cached_df = persist(spark.range(10).select(F.array("id")))
        assert cached_df.count() == 10 and get_cached_rdd_ids(spark) - cached_before
        assert cached_df.storageLevel.useDisk and not cached_df.storageLevel.useMemory
        raise RuntimeError("stop")
    assert get_cached_rdd_ids(spark) <= cached_before


def test_removes_near_duplicates_at_any_line_number(spark):
    lines = [
        f"a{n} b{n} c{n} d{n}{suffix}"
        for n in range(70)
        for suffix in ("", " e", " x y z")
    ]
    actual = rows(remove_similar_lines(documents(spark, [(1, "\n".join(lines))])))
    assert actual == [(1, "\n".join(line for line in lines if not line.endswith(" e")))]


def test_tokens_are_aggregated_before_union_with_empty_buckets(spark):
    tokens_df = spark.range(1000).selectExpr("xxhash64(id % 10) AS token")
    rank_table = BucketedTokenOrder().table(tokens_df)
    assert "partial_count" in get_final_plan(rank_table).partition("Union")[2]
    assert len(rank_table.first()[0]) == 2**16


def test_verifying_one_pair_does_not_shuffle_all_sets(spark):
    docs = documents(spark, [(1, "a b c d\na b c d e" + "\nother" * 20_000)])
    keyed_df = docs.select(document_key().alias("document"), "text")
    lines_df = keyed_df.selectExpr(
        "document", "posexplode(split(text, '\n')) AS (line_no, line)"
    )
    sets_df = lines_df.selectExpr(
        "bigint(line_no) AS set_id", "struct(document, line_no) AS place"
    )
    pairs_df = spark.sql("SELECT 0L AS a, 1L AS b")
    shuffled_before = get_shuffle_records_written(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        duplicates_df = _verify_candidate_pairs(
            pairs_df, sets_df, keyed_df, JaccardThreshold(0.8), materialize
        )
    assert get_shuffle_records_written(spark) - shuffled_before < 2000
    assert rows(duplicates_df, "set_id") == [(1,)]


def test_hashes_are_written_without_dictionary_encoding(spark):
    column_chunks = []
    original_candidate_pairs = Postings.candidate_pairs

    def candidate_pairs_spy(postings, also):
        for uri in postings.probes.inputFiles():
            for row_group in pq.read_metadata(urlparse(uri).path).to_dict()[
                "row_groups"
            ]:
                column_chunks.extend(row_group["columns"])
        return original_candidate_pairs(postings, also)

    docs = documents(spark, [(1, "\n".join(f"entry {n}" for n in range(2000)))])
    with patch.object(Postings, "candidate_pairs", candidate_pairs_spy):
        assert rows(remove_similar_lines(docs)) == rows(docs)
    assert column_chunks and not any(
        chunk["has_dictionary_page"] for chunk in column_chunks
    )


def test_removes_near_duplicates_from_null_id_and_duplicate_rows(spark):
    records = [
        (None, "a b c d\na b c d e\nend"),
        (1, "a b c d f"),
        (1, "a b c d f"),
        (1, "own"),
    ]
    actual = rows(remove_similar_lines(documents(spark, records)))
    assert actual == [(None, "a b c d\nend"), (1, ""), (1, ""), (1, "own")]
