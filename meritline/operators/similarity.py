"""Find users whose tag sets have high Jaccard similarity.

Identical tag sets are deduplicated. The sets are then sorted repeatedly by a MinHash-style
signature, each time under a different random permutation of all tags. More similar sets tend to
share a longer signature prefix, and so sort closer together. Each set is compared with a fixed
number of neighbours per permutation, so the work is linear regardless of tag skew: in dense
regions, neighbours simply share more tags. Every reported pair is verified exactly, but a few may
be missed.

Candidate pairs outnumber sets by thousands to one, so they are pruned with bitmaps in the task that
generates them. Only the few that remain are shuffled, each once and with integer-encoded tags.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritline.operators.ranking import number_rows, top_k
from meritline.operators.relational import (
    lookup,
    get_shuffle_partitions,
    repartition_for_fanout,
    with_group_size,
)
from meritline.sources.scratch import materialize, materialize_and_measure

# Number of tag hashes in the sort signature, enough to distinguish billions of sets.
_SORTED_TAGS = 8
# Larger inputs need more permutations, because more sets sort between any two similar ones.
_LEAST_ORDERS, _ORDERS_PER_DOUBLING = 64, 5
# Floating-point tolerance. The filters may allow false positives but never false negatives.
_SLACK = 1e-9
_FINGERPRINT = "aggregate(tags, 0L, (bits, t) -> bits | shiftleft(1L, hash(t))) AS bits"
# Large sets saturate the 64-bit fingerprint, so a bitmap adds at least this many bits per tag.
_BITS_PER_TAG = 6
_ROWS_PER_TASK = 400_000
_SET = ("set_id", "n", "bits", "bitmap")
_OTHER_SET = ("other_set", "other_n", "other_bits", "other_bitmap")


def find_similar_users(
    user_tags: DataFrame,
    threshold: float = 0.5,
    min_tags: int = 5,
    k: int = 5,
    orders: int | None = None,
    cell_size: int = 32,
    exhaustive: bool = False,
) -> DataFrame:
    """Find up to ``k`` similar users for each user with ``min_tags`` or more in ``(user_id, tag)``.

    The search is approximate and may miss the nearest neighbours. Candidates come from blocks of
    ``cell_size`` consecutive sets in each of ``orders`` permutations. By default, ``orders`` grows
    logarithmically with the number of sets. Raising either improves recall at a proportional cost.

    With ``exhaustive``, sets with too few matches are compared with every set that shares one of
    their rarest tags. A user then gets fewer than ``k`` matches only if no more exist, but the work
    is quadratic.
    """
    users = materialize(
        user_tags.distinct()
        .groupBy("user_id")
        .agg(F.expr("sort_array(collect_list(tag)) AS tags"))
        .filter(f"size(tags) >= {min_tags}")
    )
    # Keeping k + 1 users per set is enough to give every user k matches other than themselves.
    tag_sets, metrics = materialize_and_measure(
        top_k(users, ["tags"], ["user_id"], k + 1)
        .groupBy("tags")
        .agg(
            F.expr("min(user_id) AS set_id"), F.expr("collect_list(user_id) AS owners")
        ),
        n="count(*)",
    )
    orders = orders or max(
        _LEAST_ORDERS, round(_ORDERS_PER_DOUBLING * math.log2(metrics["n"] + 1))
    )
    encoded_sets = materialize(_encode_tag_sets(tag_sets))
    matches = _verify_candidates(
        neighbouring_sets(encoded_sets, orders, cell_size), encoded_sets, threshold, k
    )
    if exhaustive:
        approx_matches = materialize(matches)
        # Every set matches itself, so none is missing from this count.
        incomplete_ids = (
            approx_matches.groupBy("set_id")
            .count()
            .filter(f"count <= {k}")
            .select("set_id")
        )
        exact_matches = _verify_candidates(
            _sets_sharing_a_rare_tag(encoded_sets, incomplete_ids, threshold),
            encoded_sets,
            threshold,
            k,
        )
        matches = lookup(
            approx_matches, incomplete_ids, ["set_id"], "left_anti"
        ).unionByName(lookup(exact_matches, incomplete_ids, ["set_id"], "left_semi"))

    user_set_ids = lookup(users, tag_sets.drop("owners"), ["tags"]).drop("tags")
    user_matches = lookup(user_set_ids, matches, ["set_id"]).filter(
        "other_id <> user_id"
    )
    top_matches = top_k(user_matches, ["user_id"], ["jaccard DESC", "other_id"], k)
    return top_matches.selectExpr("user_id", "other_id", "n_shared", "jaccard")


def _encode_tag_sets(tag_sets: DataFrame) -> DataFrame:
    """Add each set's size ``n``, integer tag ``codes``, ``bits`` fingerprint and ``bitmap``."""
    set_tags = tag_sets.selectExpr("set_id", "explode(tags) AS tag")
    tag_codes = (
        lookup(
            set_tags,
            number_rows(set_tags.select("tag").distinct(), [], ["tag"]),
            ["tag"],
        )
        .groupBy("set_id")
        .agg(F.expr("collect_list(int(pos)) AS codes"))
    )
    num_words = (
        f"shiftleft(1, int(ceil(log2(greatest(n * {_BITS_PER_TAG} / 64, 1))))) AS words"
    )
    bit_mask = "if(pmod(xxhash64(c), words) = word, shiftleft(1L, hash(c)), 0L)"
    bitmap = f"transform(sequence(0, words - 1), word -> aggregate(codes, 0L, (w, c) -> w | {bit_mask}))"
    return (
        repartition_for_fanout(tag_sets, "set_id")
        .join(tag_codes, "set_id", "left")
        .selectExpr("*", "size(tags) AS n", _FINGERPRINT)
        .selectExpr("*", num_words)
        .selectExpr("* EXCEPT (words)", f"{bitmap} AS bitmap")
    )


def neighbouring_sets(tag_sets: DataFrame, orders: int, cell_size: int) -> DataFrame:
    """Generate candidate pairs within each block of ``cell_size`` sets, smaller set first.

    Both sides of a pair include their size ``n``, ``bits`` fingerprint and ``bitmap``. Sorting,
    blocking and pairing all share a single shuffle.
    """
    signature = (
        f"slice(sort_array(transform(tags, t -> hash(order_no, t))), 1, {_SORTED_TAGS})"
    )
    signatures_df = (
        repartition_for_fanout(tag_sets, "set_id")
        .selectExpr("*", f"explode(sequence(1, {orders})) AS order_no")
        .selectExpr(*_SET, "order_no", f"{signature} AS label")
        .selectExpr(*_SET, "xxhash64(order_no, label[0]) AS head", "label")
    )
    num_partitions = max(
        tag_sets.count() * orders // _ROWS_PER_TASK, get_shuffle_partitions(tag_sets)
    )
    row_number = "row_number() OVER (PARTITION BY head ORDER BY label, set_id)"
    blocks = (
        signatures_df.repartition(num_partitions, "head")
        .selectExpr("head", f"({row_number} - 1) div {cell_size} AS cell", *_SET)
        .groupBy("head", "cell")
        .agg(F.collect_list(F.struct(*_SET)).alias("members"))
    )
    return (
        blocks.select("members", F.inline("members"))
        .select(*_SET, F.inline("members").alias(*_OTHER_SET))
        .filter("n < other_n OR n = other_n AND set_id < other_set")
    )


def _sets_sharing_a_rare_tag(
    tag_sets: DataFrame, query_ids: DataFrame, threshold: float
) -> DataFrame:
    """Like ``neighbouring_sets``, but generate every possible match for the sets in ``query_ids``.

    Uses prefix filtering. With tags globally ordered rarest first, the overlap of two sets cannot
    exceed the tags either has remaining from their first common tag onward. Only a short prefix of
    each set therefore needs to be joined.
    """
    set_tags = tag_sets.selectExpr("set_id", "n", "bits", "explode(tags) AS tag")
    num_remaining = (
        "row_number() OVER (PARTITION BY set_id ORDER BY n_sets DESC, tag) AS n_left"
    )
    prefixes = materialize(
        with_group_size(set_tags, ["tag"], "n_sets")
        .selectExpr("tag", "set_id", "n", "bits", num_remaining)
        .filter(f"n_left >= n * {threshold - _SLACK}D")
    )
    query_prefixes = repartition_for_fanout(
        lookup(prefixes, query_ids, ["set_id"], "left_semi"), "set_id"
    )
    other_prefixes = prefixes.toDF(
        "tag", "other_set", "other_n", "other_bits", "other_left"
    )
    min_overlap = f"(n + other_n) * {threshold / (1 + threshold) - _SLACK}D"
    pairs = lookup(
        query_prefixes,
        other_prefixes,
        ["tag"],
        where=f"least(n_left, other_left) >= {min_overlap}",
    )
    # Leave the bitmaps null, as storing one per tag would take space quadratic in the set size.
    null_bitmap = F.lit(None).cast("array<bigint>")
    return pairs.filter("set_id <> other_set").withColumns(
        {"bitmap": null_bitmap, "other_bitmap": null_bitmap}
    )


def _prune_candidates(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct pairs that pass the size and bitmap filters, smaller set first.

    A bit set only in the other set's bitmap implies a tag that only that set has. Bitmap widths are
    powers of two, so a narrower bitmap is compared with each segment of a wider one.
    """
    max_difference = f"(n + other_n) * {(1 - threshold) / (1 + threshold) + _SLACK}D"
    min_overlap = f"(n + other_n) * {threshold / (1 + threshold) - _SLACK}D"
    unmatched_bits = (
        "transform(other_bitmap, (w, at) -> bit_count(w & ~bitmap[at % size(bitmap)]))"
    )
    below_min_overlap = f"other_n - aggregate({unmatched_bits}, 0, (total, own) -> total + own) < {min_overlap}"
    ordered_ids = "sort_array(array(struct(n, set_id), struct(other_n AS n, other_set AS set_id))).set_id"
    return (
        candidates.filter(
            f"greatest(abs(n - other_n), bit_count(bits ^ other_bits)) <= {max_difference}"
        )
        # Use explode, as a filter would be merged with the one above and disable its codegen.
        .selectExpr(
            f"explode(if({below_min_overlap}, NULL, array({ordered_ids}))) AS ends"
        )
        .selectExpr("ends[0] AS set_id", "ends[1] AS other_set")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, tag_sets: DataFrame, threshold: float, k: int
) -> DataFrame:
    """Return the top ``k + 1`` users per set, from the set itself and its verified candidates."""
    # A shuffle hash join avoids sorting the pairs, which are numerous and wide by this point.
    tag_codes = tag_sets.select("set_id", "codes").hint("shuffle_hash")
    pruned_pairs = lookup(
        _prune_candidates(candidates, threshold), tag_codes, ["set_id"]
    )
    encoded_pairs = lookup(
        pruned_pairs, tag_codes.toDF("other_set", "other_codes"), ["other_set"]
    )
    overlap = "bigint(size(array_intersect(codes, other_codes))) AS n_shared"
    both_directions = (
        "stack(2, set_id, other_set, other_set, set_id) AS (set_id, other_set)"
    )
    similar_pairs = (
        encoded_pairs.selectExpr(
            "*", overlap, "size(codes) + size(other_codes) AS sizes"
        )
        .filter(f"n_shared * (1 + {threshold}) >= {threshold} * sizes")
        .selectExpr(
            both_directions, "n_shared", "n_shared / (sizes - n_shared) AS jaccard"
        )
        .union(tag_sets.selectExpr("set_id", "set_id", "bigint(n)", "1D"))
    )
    # A set's ID is its lowest user ID, so the top users always belong to the top sets.
    nearest_sets = top_k(
        similar_pairs, ["set_id"], ["jaccard DESC", "other_set"], k + 1
    )
    owners_df = lookup(
        nearest_sets,
        tag_sets.selectExpr("set_id AS other_set", "owners"),
        ["other_set"],
    )
    user_matches = owners_df.selectExpr(
        "set_id", "explode(owners) AS other_id", "n_shared", "jaccard"
    )
    return top_k(user_matches, ["set_id"], ["jaccard DESC", "other_id"], k + 1).drop(
        "pos"
    )
