"""Tag suggestions based on word-tag associations learned from tagged questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.operators.ranking import top_k
from meritline.operators.relational import sum_by_key, lookup
from meritline.sources.scratch import materialize, materialize_and_measure

_MARKUP_PATTERN = r"<[^<>]*+>|&#?\w++;"
_WORD_PATTERN = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}_+#]*+"
# Weight of a tag's prior frequency in its evidence. Breaks ties and provides fallback suggestions.
_FREQUENCY_WEIGHT = 1e-3


def with_words(questions: DataFrame) -> DataFrame:
    """Tokenize the full ``title`` and HTML ``body``, replacing them with distinct ``words``."""
    text = F.lower(
        F.concat_ws(" ", "title", F.regexp_replace("body", _MARKUP_PATTERN, " "))
    )
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0))
    return questions.withColumn("words", words).drop("title", "body")


def suggest_tags(
    training: DataFrame,
    questions: DataFrame,
    k: int = 3,
    min_precision: float = 0.05,
    min_lift: float = 2.0,
) -> DataFrame:
    """Suggest ``k`` tags per row of ``questions (post_id, words)`` from ``training (words, tags)``.

    A word predicts a tag if at least ``min_precision`` of the questions containing it have the
    tag, and it multiplies the odds of the tag by at least ``min_lift``. Each predictor in a
    question adds its squared precision to the tag's evidence. The precision threshold also limits
    each word to a few tags, so common words do not cause join fan-out.
    """
    training, metrics = materialize_and_measure(
        training.selectExpr("words", "array_distinct(tags) AS tags"),
        n="greatest(count(*), 1)",
    )
    priors = materialize(
        training.selectExpr("explode(tags) AS tag")
        .groupBy("tag")
        .agg(F.expr(f"count(*) / {metrics['n']} AS prior"))
    )
    tokens = training.selectExpr("explode(words) AS word", "tags")
    pair_counts = (
        tokens.selectExpr("word", "explode(tags) AS tag").groupBy("word", "tag").count()
    )
    word_counts = tokens.groupBy("word").agg(F.expr("count(*) AS uses"))
    candidate_pairs = (
        lookup(pair_counts, word_counts, ["word"])
        .selectExpr("word", "tag", "count / (uses + 1) AS precision")
        .filter(f"precision >= {min_precision}")
    )
    predictors = lookup(candidate_pairs, priors, ["tag"]).filter(
        f"precision * (1 - prior) >= {min_lift} * prior * (1 - precision)"
    )

    matches = lookup(
        questions.selectExpr("post_id", "explode(words) AS word"), predictors, ["word"]
    )
    top_tags = priors.orderBy(F.desc("prior"), "tag").limit(k)
    defaults = top_tags.selectExpr(
        f"collect_list(struct(tag, {_FREQUENCY_WEIGHT}D * prior AS evidence))"
    ).scalar()
    evidence = sum_by_key(
        matches.selectExpr(
            "post_id", "tag", "precision * precision AS evidence"
        ).unionByName(
            questions.withColumn("defaults", defaults).selectExpr(
                "post_id", "inline(defaults)"
            )
        ),
        ["post_id", "tag"],
    )
    # Round so that floating-point summation order cannot break ties between tags.
    scored = evidence.selectExpr(
        "post_id", "tag", "round(evidence / (1 + evidence), 9) AS confidence"
    )
    return top_k(scored, ["post_id"], ["confidence DESC", "tag"], k).selectExpr(
        "post_id", "int(pos) AS pos", "tag", "confidence"
    )
