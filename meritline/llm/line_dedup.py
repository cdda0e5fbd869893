"""Remove near-duplicate lines with an exact set-similarity join, keeping first occurrences.

The implementation uses only built-in DataFrame functions.

1. Hash the tokens of every line once and count them, to order them by ascending frequency.
2. Deduplicate the lines into token sets, each with its first location and its rarest tokens.
3. Compare all sets with a few *pivots* from each large *family* (a group of similar lines). A set
   that matches an earlier pivot is flagged as ``settled``, which avoids a self-join of the family.
4. Generate candidates for all other sets with prefix, positional, length and bitmap filters. A rare
   token is a join key on its own, while a frequent token is paired with a second one.
5. Verify the candidates on their full token sets, and rebuild the texts from the retained lines.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritline.llm.columns import document_key, quoted
from meritline.llm.key_filter import bloom_might_contain
from meritline.llm.prefix_filter import JaccardThreshold, Postings
from meritline.llm.token_order import BucketedTokenOrder, TokenOrder
from meritline.llm.unrolled import transform_first, xor_all
from meritline.llm.workspace import disk_cache, working_tables
from meritline.operators.ranking import top_k
from meritline.operators.relational import lookup, hint_sort_merge_join
from meritline.sources.scratch import Materialize, materialize, materialize_and_measure

# Broadcast up to this many pivot prefix tokens (about 50 MB). Above that, use a shuffle join.
_MAX_BROADCAST_ENTRIES = 500_000
# Each token flips one bit of its set's ``bitmap``. That filters large sets poorly, so they also get
# ``half``, a bitmap over half of the token space, which doubles the effective width.
_WIDE_BITMAP_THRESHOLD = 48
_PIVOTS_PER_SET = 3
# The intermediate tables hold hashes, which do not benefit from Parquet dictionary encoding.
_PLAIN_ENCODING = {"parquet.enable.dictionary": "false"}


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    min_tokens: int = 1,
    order: TokenOrder = BucketedTokenOrder(),
    large_family: int = 32,
) -> DataFrame:
    """Drop lines whose token set has Jaccard similarity >= ``threshold`` with an earlier line's.

    Lines are split on line feeds, and tokens on spaces, tabs and carriage returns. Tokens are
    compared by 63-bit hash, without normalization. A line is earlier if it has a smaller ``doc_id``
    or comes first in the same text, and it counts even if it is dropped itself. Lines with fewer
    than ``min_tokens`` distinct tokens are excluded from matching, so blank lines are always kept.

    Returns all rows and columns, with ``text`` reduced to the retained lines, which may leave it
    empty. A null text stays null. Null ids sort first, rows with the same id are ordered by text
    hash, and rows with the same id and text are treated as one document. Long texts and lines are
    compared in full, and empty input returns no rows.

    ``order`` ranks the tokens; ``ExactTokenOrder`` is more selective for large vocabularies. Tokens
    it classifies as frequent are only looked up in pairs, which takes more index entries but avoids
    most comparisons. Families with at least ``large_family`` lines get pivots. Both settings affect
    only the number of comparisons, not the result.
    """
    jaccard = JaccardThreshold(threshold)
    min_tokens = max(min_tokens, 1)
    column_aliases = [
        "text" if name == "text" else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    keyed_docs = docs.select(document_key(), *map(quoted, docs.columns)).toDF(
        "document", *column_aliases
    )
    with working_tables(docs.sparkSession) as temp_tables:
        materialize_fn = partial(temp_tables, options=_PLAIN_ENCODING)
        with disk_cache() as cache_fn:
            distinct_sets = _deduplicate_token_sets(
                _rank_line_tokens(keyed_docs, order, cache_fn),
                order,
                min_tokens,
                jaccard,
            )
            first_occurrences = _nest_location(
                materialize_fn(_flatten_location(distinct_sets))
            )
        sets = first_occurrences.filter(f"size >= {min_tokens}")
        pivot_pairs = _generate_pivot_pairs(sets, large_family, jaccard, materialize_fn)
        pivot_matches = _verify_candidate_pairs(
            pivot_pairs, sets, keyed_docs, jaccard, materialize_fn
        )
        other_matches = _verify_candidate_pairs(
            _generate_candidate_pairs(sets, pivot_matches, jaccard),
            sets,
            keyed_docs,
            jaccard,
            materialize_fn,
        )
        retained_lines = materialize(
            _collect_retained_lines(
                first_occurrences, pivot_matches.union(other_matches)
            )
        )
    annotated_docs = keyed_docs.join(
        retained_lines.hint("shuffle_hash"), "document", "left"
    )
    return (
        _filter_text_lines(annotated_docs).select(*column_aliases).toDF(*docs.columns)
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _normalize_whitespace(text: Column) -> Column:
    """Replace tabs and carriage returns with spaces; splitting on a regex is much slower."""
    text_bytes = text.cast("binary")
    has_tab_or_cr = F.contains(text_bytes, F.lit(b"\t")) | F.contains(
        text_bytes, F.lit(b"\r")
    )
    normalized = F.replace(
        F.replace(text, F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    return F.when(has_tab_or_cr, normalized).otherwise(text)


def _split_tokens(line: Column) -> Column:
    """Split a normalized line into tokens, keeping duplicates; extra spaces give empty strings."""
    return F.split(line, " ")


def _hash_tokens(line: Column) -> Column:
    hashes = F.transform(_split_tokens(line), lambda token: F.xxhash64(token))
    return F.array_remove(hashes, F.xxhash64(F.lit("")))


def _token_set(line: Column) -> Column:
    return F.array_distinct(_hash_tokens(line))


def _flatten_location(df: DataFrame) -> DataFrame:
    """Flatten ``place`` into columns, which Spark stores, reads and sorts faster than structs."""
    return df.selectExpr("* EXCEPT (place)", "place.document.*", "place.line_no")


def _nest_location(df: DataFrame) -> DataFrame:
    location_expr = "struct(struct(doc_id, text_hash) AS document, line_no) AS place"
    return df.selectExpr("* EXCEPT (doc_id, text_hash, line_no)", location_expr)


def _rank_line_tokens(
    docs: DataFrame, order: TokenOrder, cache_fn: Materialize = lambda lines: lines
) -> DataFrame:
    """Return each line's location ``place`` and the codes of its distinct ``tokens``, rarest first.

    The hashed lines are read twice, to count and to rank. Pass ``cache_fn`` to avoid rehashing.
    """
    exploded_lines = F.posexplode(_split_lines(_normalize_whitespace(F.col("text"))))
    lines = docs.select("document", exploded_lines.alias("line_no", "line"))
    tokenize = _hash_tokens if order.counts_repeats else _token_set
    lines = cache_fn(
        lines.select("document", "line_no", tokenize(F.col("line")).alias("tokens"))
    )
    code_table = order.table(lines.selectExpr("explode(tokens) AS token"))
    token_codes = F.transform("tokens", lambda token: order.code(F.col("codes"), token))
    # The table is referenced only once, so it is inlined as a constant and not copied into rows.
    return lines.withColumn("codes", code_table.scalar()).select(
        F.struct("document", "line_no").alias("place"),
        F.sort_array(
            F.array_distinct(token_codes) if order.counts_repeats else token_codes
        ).alias("tokens"),
    )


def _deduplicate_token_sets(
    ranked_lines: DataFrame,
    order: TokenOrder,
    min_tokens: int,
    jaccard: JaccardThreshold,
) -> DataFrame:
    """Deduplicate lines into one row per distinct token set.

    Each row has the ``set_id``, first ``place``, ``copies``, ``size``, bitmaps, prefix and family.
    If the prefix ends in frequent tokens, ``n_rare`` counts its rare tokens, and ``tail`` holds the
    following tokens that the frequent ones may be paired with. Otherwise both are null.

    Variants of a line differ in their rarest tokens, so the family key uses the last two tokens of
    the prefix. This splits the variants across a few families, which is acceptable. Lines shorter
    than ``min_tokens`` are not deduplicated, so each counts as a first occurrence.
    """
    prefix_length = jaccard.prefix_length("size(tokens)")
    prefix = f"slice(tokens, 1, {prefix_length})"
    tail = f"slice(tokens, {prefix_length} + 1, {jaccard.tail_length('size(tokens)')})"
    min_frequent_code = f"{order.least_frequent_code}L"
    has_frequent_token = f"get(tokens, {prefix_length} - 1) >= {min_frequent_code}"
    bitmap_expr = xor_all("tokens", "shiftleft(1L, int({} & 63))".format)
    half_bitmap_expr = xor_all(
        "tokens", "shiftleft(shiftright({0}, 6) & 1, int({0} & 63))".format
    )
    return (
        ranked_lines.selectExpr(
            "place",
            "size(tokens) AS size",
            "xxhash64(tokens) AS digest",
            f"{bitmap_expr} AS bitmap",
            f"if(size(tokens) >= {_WIDE_BITMAP_THRESHOLD}, {half_bitmap_expr}, NULL) AS half",
            f"{transform_first('tokens', prefix_length, 'hash({})'.format)} AS prefix",
            f"if({has_frequent_token}, size(filter({prefix}, token -> token < {min_frequent_code})), NULL) AS n_rare",
            f"if({has_frequent_token}, transform({tail}, token -> hash(token)), NULL) AS tail",
            f"if(size(tokens) < {min_tokens}, place, NULL) AS apart",
        )
        # Arrays stay packed as grouping keys; an aggregate would copy them element by element.
        .groupBy(
            "digest", "size", "bitmap", "half", "apart", "prefix", "n_rare", "tail"
        )
        .agg(F.expr("min(place) AS place"), F.expr("count(*) AS copies"))
        .selectExpr(
            "monotonically_increasing_id() AS set_id",
            "place",
            "copies",
            "size",
            "bitmap",
            "half",
            "prefix",
            "n_rare",
            "tail",
            "xxhash64(size, get(prefix, size(prefix) - 1),"
            " if(size(prefix) > 2, get(prefix, size(prefix) - 2), NULL)) AS family",
        )
    )


def _explode_prefixes(sets: DataFrame) -> DataFrame:
    return sets.selectExpr(
        "* EXCEPT (prefix, tail)", "posexplode(prefix) AS (position, token)"
    )


def _explode_with_preceding_tokens(sets: DataFrame) -> DataFrame:
    """Explode prefix and tail tokens; each frequent token lists the frequent tokens before it."""
    preceding_tokens = (
        "if(position >= n_rare, slice(tokens, n_rare + 1, position - n_rare), NULL)"
    )
    return (
        sets.selectExpr("*", "if(tail IS NULL, prefix, concat(prefix, tail)) AS tokens")
        .selectExpr("*", "size AS shareable", "posexplode(tokens) AS (position, token)")
        .selectExpr(
            "* EXCEPT (prefix, n_rare, tail, tokens)", f"{preceding_tokens} AS partners"
        )
    )


def _generate_pivot_pairs(
    sets: DataFrame,
    large_family: int,
    jaccard: JaccardThreshold,
    materialize_fn: Materialize,
) -> DataFrame:
    """Pair each set with its nearest earlier pivots by bitmap Hamming distance.

    A family's pivots are its earliest set and its most frequent set. They are joined on two tokens
    from the middle of their prefix, which the prefixes of most variants also contain.
    """
    pivot_ids = materialize_fn(
        sets.groupBy("family")
        .agg(
            F.expr("sum(copies) AS lines"),
            F.expr(
                "array(min_by(set_id, place.document.doc_id), max_by(set_id, copies)) AS ids"
            ),
        )
        .filter(f"lines >= {large_family}")
        .selectExpr("explode(array_distinct(ids)) AS set_id")
    )
    middle_tokens = F.expr("slice(prefix, int((size(prefix) + 1) div 2), 2)")
    entries = _explode_prefixes(
        sets.join(pivot_ids, "set_id").withColumn("prefix", middle_tokens)
    )
    entries = entries.select("set_id", "place", "size", "bitmap", "token")
    pivots, metrics = materialize_and_measure(entries, materialize_fn, n="count(*)")
    pivots = (
        F.broadcast(pivots)
        if metrics["n"] <= _MAX_BROADCAST_ENTRIES
        else hint_sort_merge_join(pivots)
    )
    join_conditions = [
        "x.token = y.token",
        jaccard.sizes_allow("x.size", "y.size"),
        jaccard.bitmaps_allow("x.bitmap ^ y.bitmap"),
        "y.place < x.place",
    ]
    pairs = (
        _explode_prefixes(sets)
        .alias("x")
        .join(pivots.alias("y"), list(map(F.expr, join_conditions)))
        .selectExpr(
            "y.set_id AS a",
            "x.set_id AS b",
            "bit_count(x.bitmap ^ y.bitmap) AS distance",
        )
    )
    return top_k(pairs.distinct(), ["b"], ["distance", "a"], _PIVOTS_PER_SET).select(
        "a", "b"
    )


def _generate_candidate_pairs(
    sets: DataFrame, pivot_matches: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    flagged_sets = sets.join(
        pivot_matches.selectExpr("set_id", "true AS settled"), "set_id", "left"
    )
    # Columns read from Parquet are nullable, which would add null checks for each pair in the join.
    prepared_sets = flagged_sets.fillna(
        {"settled": False, "set_id": 0, "size": 0, "bitmap": 0}
    ).selectExpr(
        "*",
        "place.document.doc_id",
        "if(settled, place.document.doc_id, NULL) AS settled_at",
    )
    half_bitmap_diffs = ["x.half ^ y.half", "x.half ^ y.half ^ x.bitmap ^ y.bitmap"]
    conditions = [
        jaccard.bitmaps_allow("x.bitmap ^ y.bitmap"),
        f"({jaccard.bitmaps_allow(*half_bitmap_diffs)}) IS NOT FALSE",
        # A set that already matched a pivot only needs to be compared with later sets.
        "(y.settled_at > x.doc_id) IS NOT TRUE",
    ]
    postings = Postings.of(_explode_with_preceding_tokens(prepared_sets), jaccard)
    return postings.candidate_pairs(" AND ".join(conditions))


def _verify_candidate_pairs(
    pairs: DataFrame,
    sets: DataFrame,
    docs: DataFrame,
    jaccard: JaccardThreshold,
    materialize_fn: Materialize,
) -> DataFrame:
    """Return the later set's ``set_id`` and ``place`` for each pair that meets the threshold."""
    pairs = materialize_fn(pairs)
    if pairs.isEmpty():
        return sets.select("set_id", "place").limit(0)
    candidate_ids = pairs.selectExpr("explode(array(a, b)) AS set_id")
    locations_by_doc = materialize_fn(
        sets.filter(bloom_might_contain(candidate_ids, "set_id"))
        .join(candidate_ids.distinct(), "set_id")
        .groupBy("place.document")
        .agg(F.expr("collect_list(struct(set_id, place)) AS wanted"))
    )
    lines = materialize_fn(
        docs.filter(bloom_might_contain(locations_by_doc, "document.doc_id"))
        .join(locations_by_doc.hint("shuffle_hash"), "document")
        .select("wanted", _split_lines(F.col("text")).alias("lines"))
        .selectExpr(
            "inline(transform(wanted, w -> struct(w.set_id, w.place, lines[w.place.line_no] line)))"
        )
        .distinct()
        .select(
            "set_id",
            "place",
            _token_set(_normalize_whitespace(F.col("line"))).alias("tokens"),
        )
    )
    for side in "a", "b":
        pairs = lookup(pairs, lines.toDF(side, f"{side}_place", f"{side}_set"), [side])
    intersection_size = "size(array_intersect(a_set, b_set))"
    return materialize_fn(
        pairs.filter(
            jaccard.reached_by(intersection_size, "size(a_set)", "size(b_set)")
        )
        .selectExpr(
            "if(a_place > b_place, a, b) AS set_id",
            "greatest(a_place, b_place) AS place",
        )
        .distinct()
    )


def _collect_retained_lines(
    first_occurrences: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Collect each ``document``'s retained line numbers into ``staying``, in a single shuffle."""
    locations = first_occurrences.selectExpr("place", "false AS goes").union(
        duplicates.selectExpr("place", "true")
    )
    line_bit = "shiftleft(1L, line_no & 63)"
    offsets = "filter(sequence(0, last & 63), offset -> bit_get(bits, offset) = 1)"
    return (
        _flatten_location(locations)
        .repartition("doc_id", "text_hash")
        # Spark sorts the rows it collects, so first pack each block of 64 lines into one bitmask.
        .groupBy("doc_id", "text_hash", F.expr("line_no & -64 AS start"))
        .agg(
            F.expr(f"bit_or({line_bit}) & ~bit_or(if(goes, {line_bit}, 0L)) AS bits"),
            F.expr("max(line_no) AS last"),
        )
        .withColumn(
            "numbers", F.expr(f"transform({offsets}, offset -> start + offset)")
        )
        .groupBy("doc_id", "text_hash")
        .agg(F.expr("flatten(collect_list(numbers)) AS staying"))
        .selectExpr("struct(doc_id, text_hash) AS document", "staying")
    )


def _filter_text_lines(annotated_docs: DataFrame) -> DataFrame:
    """Rebuild each ``text`` from the lines whose numbers are listed in ``staying``."""
    retained_lines = (
        "transform(sort_array(coalesce(staying, array())), line_no -> lines[line_no])"
    )
    # Referencing ``lines`` twice stops Spark from inlining it into the lambda, which would split
    # the text again for every line.
    text = F.when(
        F.col("lines").isNotNull(), F.array_join(F.expr(retained_lines), "\n")
    )
    return annotated_docs.withColumn("lines", _split_lines(F.col("text"))).withColumn(
        "text", text
    )
