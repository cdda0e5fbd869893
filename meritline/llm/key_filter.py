"""Bloom filter for pruning a wide table before a shuffle join, using only built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEYS_PER_WORD = 4


def bloom_might_contain(keys: DataFrame, key: str, max_words: int = 2**20) -> Column:
    """Return a predicate that is true for every ``key`` value present in ``keys``, including null.

    It probes a blocked Bloom filter that sets three bits of one 64-bit word per key and has a false
    positive rate of about 1%. The filter has at most ``max_words`` words, 8 MB by default. Beyond
    about four million keys the false positive rate rises, but there are never false negatives.
    ``keys`` is read twice, and ``key`` must have the same type on both sides.
    """
    n_words = min(keys.count() // _KEYS_PER_WORD + 1, max_words)
    word_index = f"int(shiftrightunsigned(xxhash64({key}), 18) % {n_words})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = (
        keys.selectExpr(f"{word_index} AS word", f"{bit_mask} AS bits")
        .union(keys.sparkSession.range(n_words).selectExpr("int(id)", "0L"))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .selectExpr("sort_array(collect_list(struct(word, bits))).bits")
    )
    unset_bits = F.bitwise_not(F.get(bloom_filter.scalar(), F.expr(word_index)))
    return unset_bits.bitwiseAND(F.expr(bit_mask)).eqNullSafe(0)
