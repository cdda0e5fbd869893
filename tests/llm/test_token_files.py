"""Test that token files round-trip the exact IDs produced by tokenizing each full text."""

import os
import random
import shutil
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meritline.llm import queries
from meritline.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from meritline.llm.tokenizing import Encoder
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_records,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import rows

END = 1


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_encoder():
    return Encoder(tokenizer_path("word_bpe_49k.json"), by_word=True, cached_words=40)


TEXT_FRAGMENTS = [
    "ΟΔΟΣ",
    "İ",
    "'s",
    "\u0301",
    "<|endoftext|>",
    '"',
    "12",
    *"e'.,~ \t\n\v\x1c\x85\xa0",
]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    forgetful_encoder, plain_ids, texts
):
    ids, offsets = forgetful_encoder.encode(pa.array(texts, pa.string()))
    assert [list(ids[a:b]) for a, b in zip(offsets, offsets[1:])] == list(
        map(plain_ids, texts)
    )


def test_whitespace_sensitive_tokenizer_requires_full_text_encoding():
    path = tokenizer_path("byte_bpe_50k.json")
    text = "two  spaces\n"
    with pytest.raises(ValueError, match="word by word"):
        Encoder(path, by_word=True).encode(pa.array([text]))
    ids, _ = Encoder(path).encode(pa.array([text, None]))
    assert list(ids) == Tokenizer.from_file(path).encode(text).ids


def test_round_trip_across_multiple_files_and_batches(spark, tmp_path, plain_ids):
    rng = random.Random(2)
    records = [
        (n, " ".join(random_sentence(rng, n % 40))) for n in rng.sample(range(999), 150)
    ]
    records += [*EDGE_CASE_ROWS, (9100, 'the end id is also the id of a quote: "§')]
    assert END in plain_ids(records[-1][1])
    docs = with_conflicting_columns(documents(spark, records), "part", "start")
    output_dir = tmp_path / "token files"
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        write_token_files(
            docs,
            str(output_dir),
            queries.load_word_encoder(),
            END,
            16,
            tokens_per_file=500,
        )

    manifest = rows(read_manifest(spark, str(output_dir)), "file", "n_sequences")
    shutil.copy(
        output_dir / manifest[0][0], output_dir / "left-by-a-lost-executor.arrows"
    )
    stored = rows(
        read_token_files(spark, str(output_dir)), "start", "doc_id", "n_tokens", "ids"
    )
    decoded = [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for _, doc_id, _, ids in stored
    ]
    expected = sort_records(
        (doc_id, [*plain_ids(text), END]) for doc_id, text in records
    )
    assert sort_records(decoded) == expected
    assert [doc_id for doc_id, _ in decoded] == [doc_id for doc_id, _ in expected]
    assert [row[0] for row in stored] == [0, *accumulate(row[2] for row in stored[:-1])]

    files = [TokenFile(output_dir / name) for name, _ in manifest]
    assert len(files) > 5 and list(map(len, files)) == [n for _, n in manifest]
    sequences = [file[n] for file in files for n in range(len(file))]
    assert all(
        len(ids) == len(mask) == 16 and not ids.flags.owndata for ids, mask in sequences
    )
    unpadded = [
        i
        for ids, mask in sequences
        for i, is_token in zip(ids, mask.to_pylist())
        if is_token
    ]
    assert unpadded == [token for _, ids in decoded for token in ids]


def test_writes_empty_table_and_rejects_overwrite(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), queries.load_word_encoder(), END
    )
    assert rows(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            documents(spark, []), str(tmp_path), queries.load_word_encoder(), END
        )


def test_report_matches_reference_on_sample_documents(spark, tiny_dir, plain_ids):
    records = rows(
        queries.read_corpus_table(spark, tiny_dir, "documents"), "doc_id", "text"
    )
    expected, start = [], 0
    for doc_id, text in records:
        ids = np.array([*plain_ids(text), END], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert rows(queries.token_files(spark, tiny_dir)) == expected
