"""Small test corpora and helpers. All text is synthetic."""

import random
import re

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Nulls, blank text, unusual characters, duplicate rows, duplicate IDs and a very long text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\v\f "),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "Ünï çödé 😀 é\u00a0É\u2028x\x00y \x1c z\n\n" * 4),
    (9007, "the same row twice, word for word, and long enough to hold fifty bytes"),
    (9007, "the same row twice, word for word, and long enough to hold fifty bytes"),
    (9008, "one id with a first text that nobody else has written down anywhere"),
    (9008, "one id with another text"),
    (None, "a row that has lost its id but still has a text of quite ordinary length"),
    (None, None),
    (-5, "a negative id comes before all others\nand it has a second line"),
    (9009, " ".join(f"long{n % 7919}" for n in range(30_000))),
]


def documents(spark, records, partitions=3):
    return make_df(spark, DOCUMENTS_SCHEMA, records).repartition(partitions)


def with_conflicting_columns(docs, *names):
    """Add columns whose names collide with internal or output columns, plus a dotted name."""
    return docs.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in (*names, "odd.name")]
    )


def random_sentence(
    rng: random.Random, length: int, vocab_size: int = 3000
) -> list[str]:
    """Generate random words with a skewed frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = f"new{rng.randrange(10**9)}"
    return edited


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_records(records):
    """Sort records in the same order as ``rows``, with nulls first."""
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )
