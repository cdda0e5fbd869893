"""Map token hashes to codes that sort by ascending frequency, using built-in DataFrame functions.

For each ordering, ``table`` aggregates a ``token`` column of 64-bit hashes into a lookup table: one
row with one bounded-size array, shared with every task. ``code`` looks up a token in that table.
Tokens that occur at least ``frequent_from`` times get codes of ``least_frequent_code`` or higher.
``counts_repeats`` indicates whether the input should contain every occurrence of a token or be
deduplicated within each line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOT_RANK_BITS = 2


@dataclass(frozen=True)
class BucketedTokenOrder:
    """Counts tokens once per line, bucketed into slots by the top ``bits`` bits of their hash.

    This is cheap, but hash collisions mask a token's frequency unless it dominates its slot. Its
    count is estimated as the slot's count minus the median slot count.
    """

    frequent_from: int = 10_000
    bits: int = 16
    least_frequent_code = 0
    counts_repeats = False

    def table(self, tokens: DataFrame) -> DataFrame:
        """Build a lookup table of XOR masks that map each slot number to its frequency rank."""
        threshold_expr = f"slots[{2 ** (self.bits - 1)}].count + {self.frequent_from}"
        mask_expr = f"shiftleft(slot ^ (rank - n_rare), {63 - self.bits}) AS flip"
        masks_expr = f"transform(slots.slot, (slot, rank) -> struct(slot, {mask_expr}))"
        return (
            tokens.select(_hash_bucket(F.col("token"), self.bits).alias("slot"))
            .groupBy("slot")
            .count()
            # Add empty slots after counting, as an earlier union would copy every token into a row.
            .union(tokens.sparkSession.range(2**self.bits).selectExpr("id", "0L"))
            .repartition("slot")
            .groupBy("slot")
            .agg(F.sum("count").alias("count"))
            .selectExpr("sort_array(collect_list(struct(count, slot))) AS slots")
            .selectExpr(
                "slots",
                f"size(filter(slots, s -> s.count < {threshold_expr})) AS n_rare",
            )
            # Prevent ``n_rare`` from being inlined into the lambda and recomputed for every slot.
            .selectExpr("inline(array(struct(slots, n_rare)))")
            .selectExpr(f"sort_array({masks_expr}).flip")
        )

    def code(self, table: Column, token: Column) -> Column:
        xor_mask = F.coalesce(table[_hash_bucket(token, self.bits)], F.lit(0))
        return F.shiftrightunsigned(token, 1).bitwiseXOR(xor_mask)


@dataclass(frozen=True)
class ExactTokenOrder:
    """Counts each token exactly and stores the four most frequent per slot (7 MB at most).

    All other tokens are treated as the rarest. This ordering stays accurate at any vocabulary size,
    but counting and lookups take about 50% longer.
    """

    frequent_from: int = 10_000
    bits: int = 16
    counts_repeats = True

    @property
    def least_frequent_code(self) -> int:
        return self.frequent_from << (_SLOT_RANK_BITS + self.bits)

    def table(self, tokens: DataFrame) -> DataFrame:
        """Build a token-to-code map per slot. Each code packs the count, rank in slot, and slot."""
        rank_expr = "row_number() OVER (PARTITION BY slot ORDER BY count DESC, token)"
        code_expr = f"shiftleft(shiftleft(count, {_SLOT_RANK_BITS}) + seat - 1, {self.bits}) + slot"
        return (
            tokens.groupBy("token")
            .count()
            .filter("count > 1")
            .select(
                _hash_bucket(F.col("token"), self.bits).alias("slot"), "token", "count"
            )
            .union(tokens.sparkSession.range(2**self.bits).selectExpr("id", "0L", "0L"))
            .repartition("slot")
            .selectExpr("*", f"{rank_expr} AS seat")
            .filter(f"seat <= {2**_SLOT_RANK_BITS}")
            .groupBy("slot")
            .agg(
                F.expr(
                    f"collect_list(struct(token, {code_expr})) FILTER (WHERE count > 0) AS entries"
                )
            )
            .selectExpr(
                "sort_array(collect_list(struct(slot, entries))).entries AS slots"
            )
            .selectExpr("transform(slots, entries -> map_from_entries(entries))")
        )

    def code(self, table: Column, token: Column) -> Column:
        return F.coalesce(
            table[_hash_bucket(token, self.bits)][token], token.bitwiseOR(-(2**63))
        )


TokenOrder = BucketedTokenOrder | ExactTokenOrder


def _hash_bucket(token: Column, bits: int) -> Column:
    return F.shiftrightunsigned(token, 64 - bits)
