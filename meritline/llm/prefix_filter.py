"""Exact candidate generation for a Jaccard similarity join, using built-in DataFrame functions.

When all sets sort their tokens in one global order, rarest first, two similar sets must share a
prefix token (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
Large sets often share one rare token by chance, so their prefixes are extended slightly and must
share several (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012).

Sets with the same join key form a *posting list* and are compared pairwise, so two techniques keep
these lists short. Frequent tokens are indexed in pairs (Wang et al., "Local Similarity Search for
Unstructured Text", 2016), and lists that are still long can be split into tiles to reduce skew.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate
from math import ceil, floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.operators.relational import lookup, hint_sort_merge_join
from meritline.sources.scratch import Materialize

_TOKENS_PER_PREFIX_EXTENSION = 96
# Pairing is quadratic in the prefix length, so sets of 2 ** 9 tokens or more probe by single token.
_PAIRED_OCTAVES = 9


class JaccardThreshold:
    """Builds SQL for a Jaccard threshold in integer arithmetic, so boundary pairs are never lost."""

    def __init__(self, threshold: float):
        if not 0.1 <= threshold <= 1:
            raise ValueError("the threshold must lie between 0.1 and 1")
        self._p, self._q = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def reached_by(self, overlap: str, size: str, other_size: str) -> str:
        """Return a predicate for whether two sets sharing ``overlap`` tokens meet the threshold."""
        return (
            f"{self._p + self._q}L * {overlap} >= {self._p}L * ({size} + {other_size})"
        )

    def sizes_allow(self, size: str, other_size: str) -> str:
        """Return the length filter: whether two sets of these sizes can meet the threshold."""
        return self.reached_by(f"least({size}, {other_size})", size, other_size)

    def partner_sizes(self, size: str, max_overlap: str) -> tuple[str, str]:
        """Return size bounds for a similar set that shares at most ``max_overlap`` tokens."""
        max_size = f"{self._p + self._q}L * least({size}, {max_overlap}) div {self._p} - {size}"
        return f"greatest({self._p}L * {size} div {self._q}, 1)", max_size

    def bitmaps_allow(self, *xor_words: str) -> str:
        """Return the bitmap filter of Sandes, Teodoro and Melo (2020) for the sets ``x`` and ``y``.

        Each token flips one bit of its set's bitmap, so every differing bit implies a token that is
        in only one of the sets. ``xor_words`` is the XOR of the bitmaps, one expression per word.
        """
        hamming_distance = " + ".join(f"bit_count({word})" for word in xor_words)
        return self.reached_by(
            f"((x.size + y.size - ({hamming_distance})) div 2)", "x.size", "y.size"
        )

    def prefix_length(self, size: str) -> str:
        """Return SQL for the prefix length ``Postings`` needs when all prefix tokens are rare."""
        max_unmatched = f"{self._q - self._p}L * {size} div {self._q}"
        return f"int({max_unmatched} + 1 + {size} div {_TOKENS_PER_PREFIX_EXTENSION})"

    def tail_length(self, size: str) -> str:
        """Return SQL for the number of extra tokens needed when the prefix has a frequent token."""
        size_bucket = f"int(log2(greatest({self._q}L * {size} div {self._p}, 1)))"
        max_classes = ", ".join(map(str, accumulate(self._classes(), max)))
        return f"get(array({max_classes}), least({size_bucket}, {_PAIRED_OCTAVES - 1}))"

    def classes(self, size_bucket: str) -> str:
        """Return SQL for the number of frequent-token classes for probes in a log2 size bucket.

        Only tokens in the same class are paired. Two similar sets share more tokens than there are
        classes, so by the pigeonhole principle they share such a pair. Zero disables pairing.
        """
        return f"coalesce(get(array({', '.join(map(str, self._classes()))}), {size_bucket}), 0)"

    def _classes(self) -> list[int]:
        threshold = Fraction(self._p, self._q)
        class_counts = []
        for size in (2**size_bucket for size_bucket in range(_PAIRED_OCTAVES)):
            max_classes = (
                ceil(threshold * size) - 1 - 2 * size // _TOKENS_PER_PREFIX_EXTENSION
            )
            class_counts.append(min(max(floor((1 - threshold) * size), 1), max_classes))
        return class_counts


@dataclass(frozen=True)
class Postings:
    """The probe and index sides of the candidate join, with the join key in ``posting``."""

    probes: DataFrame
    index: DataFrame
    jaccard: JaccardThreshold

    @classmethod
    def of(cls, entries: DataFrame, jaccard: JaccardThreshold) -> Postings:
        """Build postings from ``entries (set_id, size, position, token)``, one row per prefix token.

        Three more columns control the search. ``shareable`` is an upper bound on the set's overlap
        with any other set. ``partners`` is null for a rare token, and otherwise lists the preceding
        frequent tokens; rare tokens must come first. Two ``settled`` entries are never paired, which
        avoids a self-join of a large group of sets that are already resolved.
        """
        # The join key encodes part of the length filter: an entry only joins probes in the log2 size
        # buckets (``octave``) that it can match. The smaller set of a pair is on the index side,
        # where a shorter prefix is sufficient.
        probes = entries.filter("NOT settled").selectExpr(
            "*", "int(log2(size)) AS octave"
        )
        max_overlap = _overlap_upper_bound(
            f"if(partners IS NULL, 0, {jaccard.tail_length('size')})"
        )
        min_size, max_size = jaccard.partner_sizes("size", max_overlap)
        size_buckets = (
            f"sequence(int(log2(if(settled, {min_size}, size))), int(log2({max_size})))"
        )
        index = entries.filter(
            f"settled OR {jaccard.reached_by(max_overlap, 'size', 'size')}"
        )
        index = index.selectExpr("*", f"explode({size_buckets}) AS octave")
        min_probe_size = "greatest(shiftleft(1, octave), if(settled, reach, size))"
        return cls(
            _build_postings(probes, jaccard, "reach"),
            _build_postings(index, jaccard, min_probe_size),
            jaccard,
        )

    def tiled(self, materialize: Materialize, side: int = 1024) -> Postings:
        """Split each posting list into tiles of about ``side`` probes by ``side`` index entries.

        Salting the join key spreads a long list over many tasks, and each pair still joins once.
        Entries that would fail the positional filter against their whole list are pruned first.
        """
        probe_stats, index_stats = (
            entries.groupBy("posting").agg(
                F.expr(
                    f"struct(count(*) AS n, min(size) AS size, max(reach) AS reach) AS {name}"
                )
            )
            for entries, name in ((self.probes, "probing"), (self.index, "indexed"))
        )
        posting_stats = materialize(probe_stats.join(index_stats, "posting"))

        def assign_tiles(
            entries: DataFrame, this_side: str, other_side: str
        ) -> DataFrame:
            max_overlap = f"least(reach, {other_side}.reach)"
            return (
                lookup(entries, hint_sort_merge_join(posting_stats), ["posting"])
                .filter(
                    self.jaccard.reached_by(max_overlap, "size", f"{other_side}.size")
                )
                .selectExpr(
                    "*",
                    f"pmod(xxhash64(set_id), 1 + {this_side}.n div {side}) AS {this_side}_part",
                    f"explode(sequence(0L, {other_side}.n div {side})) AS {other_side}_part",
                )
                .withColumn(
                    "posting", F.xxhash64("posting", "probing_part", "indexed_part")
                )
                .select(*entries.columns)
            )

        return replace(
            self,
            probes=assign_tiles(self.probes, "probing", "indexed"),
            index=assign_tiles(self.index, "indexed", "probing"),
        )

    def workload(self) -> DataFrame:
        """Return the number of ``comparisons`` that the join makes for each ``posting``."""
        probe_counts, index_counts = (
            entries.groupBy("posting").count().toDF("posting", name)
            for entries, name in ((self.probes, "probing"), (self.index, "indexed"))
        )
        posting_counts = probe_counts.join(index_counts, "posting")
        return posting_counts.selectExpr("posting", "probing * indexed AS comparisons")

    def candidate_pairs(self, extra_condition: str = "true") -> DataFrame:
        """Return the pairs of sets ``a < b`` that pass the prefix, positional and length filters.

        ``extra_condition`` is an additional join predicate on the probe ``x`` and index entry ``y``.
        """
        conditions = [
            "x.posting = y.posting",
            self.jaccard.reached_by("least(x.reach, y.reach)", "x.size", "y.size"),
            "y.settled OR y.size < x.size OR y.size = x.size AND y.set_id < x.set_id",
            extra_condition,
        ]
        join_condition = F.expr(
            " AND ".join(f"({condition})" for condition in conditions)
        )
        return (
            self.probes.alias("x")
            .join(self.index.hint("merge").alias("y"), join_condition)
            .groupBy(
                F.expr("least(x.set_id, y.set_id) AS a"),
                F.expr("greatest(x.set_id, y.set_id) AS b"),
                F.expr(
                    f"least(x.size, y.size) div {_TOKENS_PER_PREFIX_EXTENSION} AS extra"
                ),
            )
            .count()
            .filter("count > extra")
            .select("a", "b")
        )


def _overlap_upper_bound(n_classes: str) -> str:
    """Return SQL for the maximum overlap of two sets if an entry is among their first shared tokens.

    The bound never exceeds the set's size, so the positional filter subsumes the length filter.
    """
    return f"int(least(shareable, size - position + size div {_TOKENS_PER_PREFIX_EXTENSION} + {n_classes}))"


def _build_postings(
    entries: DataFrame, jaccard: JaccardThreshold, min_other_size: str
) -> DataFrame:
    """Emit a row per ``posting`` key for entries whose ``reach`` can match a ``min_other_size`` set."""
    join_key = "if(classes = 0, token ^ octave, hash(partner, token, octave))"
    return (
        entries.selectExpr(
            "*", f"if(partners IS NULL, 0, {jaccard.classes('octave')}) AS classes"
        )
        .selectExpr("*", f"{_overlap_upper_bound('classes')} AS reach")
        .filter(jaccard.reached_by("reach", "size", min_other_size))
        .selectExpr("*", "explode_outer(if(classes = 0, NULL, partners)) AS partner")
        .filter("classes = 0 OR try_mod(bigint(partner) - token, classes) = 0")
        .withColumn("posting", F.expr(join_key))
        .drop(
            "position", "token", "shareable", "partners", "partner", "octave", "classes"
        )
    )
