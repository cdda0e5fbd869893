"""Test that encoder optimizations preserve token IDs. All texts and vocabularies are synthetic."""

import json
import os
import random
from pathlib import Path
from string import punctuation

import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

from meritline.llm.tokenizing import Encoder


def unchanged(tokenizer):
    return tokenizer


def with_added_tokens(tokenizer):
    tokenizer.add_tokens(["xy", "x!", AddedToken("#x", single_word=True)])
    return tokenizer


def with_a_rule_for_two_letters(tokenizer):
    replace_rule = normalizers.Replace("xy", "z")
    tokenizer.normalizer = normalizers.Sequence([tokenizer.normalizer, replace_rule])
    return tokenizer


def without_tokens_for_some_letters(tokenizer):
    config = json.loads(tokenizer.to_str())
    tokens = ["x", "y", "x</w>", "!", "!</w>", "~</w>"]
    config["model"] |= {
        "vocab": {token: n for n, token in enumerate(tokens)},
        "merges": [],
    }
    return Tokenizer.from_str(json.dumps(config | {"added_tokens": []}))


def cutting_only_at_stops_and_commas(tokenizer):
    splitters = [pre_tokenizers.Split(delimiter, "isolated") for delimiter in ".,"]
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), *splitters]
    )
    return tokenizer


@pytest.mark.parametrize(
    "change",
    [
        unchanged,
        with_added_tokens,
        with_a_rule_for_two_letters,
        without_tokens_for_some_letters,
        cutting_only_at_stops_and_commas,
    ],
)
def test_ids_and_counts_match_full_text_encoding(tmp_path, change):
    config_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    tokenizer = change(Tokenizer.from_str(config_json))
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    fragments = [
        *map(chr, range(256)),
        *punctuation,
        *"xy " * 70,
        "<|endoftext|>",
        "'s",
        "\u0301",
    ]
    rng = random.Random(3)
    encoder = Encoder(path, by_word=True)
    for n_texts in 0, 1, 400, 400:
        texts = [
            None,
            *("".join(rng.choices(fragments, k=n % 200)) for n in range(n_texts)),
        ]
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        batch = pa.array(texts, pa.string())
        ids, offsets = encoder.encode(batch)
        assert [list(ids[a:b]) for a, b in zip(offsets, offsets[1:])] == expected
        assert list(encoder.count(batch)) == list(map(len, expected))
    assert list(Encoder(path).count(batch)) == list(map(len, expected))
