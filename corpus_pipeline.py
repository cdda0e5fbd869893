"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last return the columns of ``docs``.

No stage truncates long texts, and empty input produces empty output. Rows with the same id and
text are kept or dropped together, and each is packed once. Deduplication keeps the lowest id.
Extra columns pass through the filters regardless of their names and are ignored by packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritline.llm.decontamination import remove_contaminated
from meritline.llm.line_dedup import remove_similar_lines
from meritline.llm.near_dedup import drop_near_duplicates
from meritline.llm.packing import compute_packing_metadata, pack_documents
from meritline.llm.quality import filter_by_quality
from meritline.llm.queries import quality_rules, read_corpus_table, load_word_encoder
from meritline.sources.scratch import materialize, temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_by_quality(docs, quality_rules(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents with no words left.

    Documents with null text are also dropped. ``n_chars`` is recomputed if the column exists.
    """
    deduped = remove_similar_lines(docs).filter(F.col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster. Rows with no words or no id pass through."""
    return drop_near_duplicates(docs, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts never match."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. Null or empty text yields only an end token."""
    return pack_documents(compute_packing_metadata(docs, load_word_encoder()))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
            checkpoint.release_all_but(docs)
        return materialize(final_stage(spark, docs, sf_dir))
