"""Test that packing places each token once, respects conflicts and picks the best-fit bin."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from meritline.llm import queries
from meritline.llm.packing import (
    pack_best_fit,
    compute_packing_metadata,
    compute_near_dedup_packing_metadata,
    pack_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    sort_records,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, make_df, rows

SIZES_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster_id bigint"


def validate_bins(chunks, capacity):
    """Assert that bins are contiguous from offset 0, within capacity and free of conflicts; return them."""
    bins = defaultdict(list)
    for chunk in sorted((c for c in chunks if c.n_tokens), key=lambda c: c.bin_offset):
        bins[chunk.bin_id].append(chunk)
    for bin_chunks in bins.values():
        end_offsets = list(accumulate(chunk.n_tokens for chunk in bin_chunks))
        assert [chunk.bin_offset for chunk in bin_chunks] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= capacity
        for column in "source", "cluster_id":
            values = [
                chunk[column] for chunk in bin_chunks if chunk[column] is not None
            ]
            assert len(values) == len(set(values))
    return bins


def test_best_fit_picks_fullest_compatible_bin():
    rng = random.Random(5)
    items = [
        (rng.randint(1, 40), 1 << rng.randrange(5), rng.choice([0, 1, 2, 1 << 200]))
        for _ in range(600)
    ]
    bins, expected = [], []
    for item in items:
        length, source, cluster = item
        candidate_bins = [
            (-load, bin_id)
            for bin_id, bin_items in enumerate(bins)
            if (load := sum(other[0] for other in bin_items)) + length <= 64
            and not any(
                other[1] == source or other[2] == cluster != 0 for other in bin_items
            )
        ]
        negated_load, bin_id = min(candidate_bins, default=(0, len(bins)))
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item)
        expected.append((bin_id, -negated_load))
    assert pack_best_fit(*zip(*items), 64) == expected


def test_packs_skewed_groups_and_edge_case_rows_with_high_utilisation(spark):
    rng = random.Random(6)
    records = [
        (n, rng.randint(1, 150), f"s{n % 3 and n % 17}", 0 if n % 3 == 1 else n)
        for n in range(1500)
    ]
    records += [(None, 5, None, None)] * 3 + [(1, 100, "s0", 0), (2, 10_001, None, 2)]
    records += [(-1, None, "s", 1), (-2, 0, "s", 1), (-3, -4, None, None)]
    sizes_df = with_conflicting_columns(
        make_df(spark, SIZES_SCHEMA, records), "to", "bin_id", "length"
    )
    packed_df = pack_documents(sizes_df.repartition(5), capacity=100, pool_size=600)

    assert rows(packed_df, "doc_id", "doc_offset", "n_tokens") == sort_records(
        (doc_id, offset, min(100, length - offset))
        for doc_id, length in (
            (record[0], max(record[1] or 0, 0)) for record in records
        )
        for offset in range(0, max(length, 1), 100)
    )
    chunks = packed_df.collect()
    assert all((chunk.bin_id is None) == (chunk.n_tokens == 0) for chunk in chunks)
    n_bins = len(validate_bins(chunks, 100))
    assert sum(chunk.n_tokens for chunk in chunks) > 0.9 * 100 * n_bins
    assert n_bins < 1.03 * len(
        validate_bins(pack_documents(sizes_df, 100, 10**6).collect(), 100)
    )
    assert rows(pack_documents(sizes_df.coalesce(1), 100, 600)) == rows(packed_df)


def test_duplicates_share_a_cluster_and_empty_texts_have_an_eos_token(spark):
    docs = documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "string(NULL) AS source", "0 AS n_tokens"
    )
    sizes_df = compute_packing_metadata(docs, queries.load_word_encoder())
    metadata_by_id = {row.doc_id: row for row in sizes_df.collect()}
    assert [metadata_by_id[n][2:] for n in (9001, 9002, 9003)] == [(1, None)] * 3
    assert (
        metadata_by_id[9004].cluster_id
        == metadata_by_id[9005].cluster_id
        != metadata_by_id[9007].cluster_id
    )


def test_near_duplicates_never_share_a_sequence(spark, tmp_path):
    rng = random.Random(7)
    original = random_sentence(rng, 150)
    variants = [
        (0, original),
        (None, original),
        (None, apply_random_edits(rng, original, 2)),
    ]
    variants += [(n, apply_random_edits(rng, original, 3)) for n in range(1, 80)]
    records = [
        (doc_id, " ".join(words), f"s{n}") for n, (doc_id, words) in enumerate(variants)
    ]
    records += [(doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS]
    schema = "doc_id bigint, text string, source string, node int, cluster_id int, n_tokens int"
    table = make_arrow_table(schema, [(*record, 1, 1, 1) for record in records])
    pq.write_table(table, tmp_path / "documents.parquet")

    chunks = queries.packed_sequences(spark, str(tmp_path)).collect()
    validate_bins(chunks, 2048)
    assert len({chunk.bin_id for chunk in chunks if chunk.source}) == len(variants)
    (cluster_id,) = {chunk.cluster_id for chunk in chunks if chunk.source}
    assert cluster_id not in {chunk.cluster_id for chunk in chunks if not chunk.source}
    assert all((chunk.cluster_id is None) == (chunk.n_tokens == 1) for chunk in chunks)
    packed_ids = [(chunk.doc_id,) for chunk in chunks if chunk.doc_offset == 0]
    assert sort_records(packed_ids) == sort_records(record[:1] for record in records)

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    remaining_tokens = Counter()
    for doc_id, text, *_ in records:
        remaining_tokens[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    for chunk in chunks:
        remaining_tokens[chunk.doc_id] -= chunk.n_tokens
    assert set(remaining_tokens.values()) == {0}


def test_handles_empty_input(spark):
    assert rows(pack_documents(make_df(spark, SIZES_SCHEMA, []))) == []
    empty_df = make_df(spark, "doc_id bigint, text string, source string", [])
    assert (
        rows(compute_near_dedup_packing_metadata(empty_df, queries.load_word_encoder()))
        == []
    )
