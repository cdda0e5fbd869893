"""Synthetic training data for the PII tagger, for corpora without PII labels.

Each example is a snippet of plain words from the corpus with one synthetic value inserted: either
PII of a known kind or a hard negative that resembles PII. The tagger rarely detects formats that
are missing from its training data, so add templates for the formats you need.
"""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_EXAMPLES = 2000

# Braces delimit the labelled span. Placeholders: # digit, ^ uppercase letter, ~ word, ? hex digit,
# _ alphanumeric character.
TEMPLATES = {
    "email": ["{~.##@~#.~.com}", "{~@~.org}", "{~ at ~ dot com}", "{~[at]~[dot]org}"],
    "ip": [
        "{1##.##.#.1##}",
        "{##.1##.1##.##}",
        "{????:????:????:????:????:????:????:????}",
    ],
    "card": [
        "{################}",
        "{#### #### #### ####}",
        "card {####-####-####-####}",
    ],
    "phone": [
        "{+# (###) ###-####}",
        "{(###) ###-####}",
        "{###-###-####}",
        "tel {0## #### ####}",
    ],
    "national_id": ["{###-##-####}", "SSN {###-##-####}"],
    "secret": [
        'token = "{' + "?" * 40 + '}"',
        "key: {" + "_" * 32 + "}",
        "Bearer {" + "_" * 40 + "}",
        "password={_________#}",
    ],
    "name": ["Dr. {^~ ^~}", "Mrs {^~ ^~}", "Mr. {^~}"],
    None: [
        "~",
        "^~ ^~",
        "~. ^~",
        "~, ~",
        "at ~",
        "~ | ~ |",
        "^^^^ ^^^",
        '"~"',
        "(~)",
        "~-~",
        "~: ~",
        "Version #.#.",
        "version #.",
        "^^-^^ #.#.",
        "v#.##.#",
        "####-##-##",
        "##:##",
        "#,###.##",
        "####",
        "##",
        "(####)",
        "##-##",
        "order ######",
        "~ = ##",
        "at at at at at at at at",
        "^^^!! ^~!! ^~.!! ^~!! ^^!!",
        "~### ^~$$$ ^~.&&& ^~***",
    ],
}
_SUFFIXES = [""] * 8 + [".", ",", "!!", "###", "***", "$$$", "%%%", "&&&"]
_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "?": "0123456789abcdef",
    "_": string.ascii_letters + string.digits,
}


def generate_labelled_examples(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Generate ``NUM_EXAMPLES`` rows ``(text, spans)`` with context from hash-sampled documents."""
    leading_words = F.regexp_extract(
        F.col("text").cast("string"), r"^(?:[\p{L},.]{1,30} ){8}", 0
    )
    # Downsample first so that each task does not send a full-size sample of its own.
    sample_fraction = min(8 * NUM_EXAMPLES / max(docs.count(), 1), 1)
    snippets_df = (
        docs.filter(F.abs(F.hash("doc_id").cast("long")) <= sample_fraction * 2**31)
        .select(leading_words.alias("words"))
        .filter("words != ''")
        .orderBy(F.xxhash64("words", F.lit(seed)), "words")
        .limit(NUM_EXAMPLES)
    )
    contexts = [row.words.split() for row in snippets_df.collect()] or [["a", "text"]]
    rng, rows = random.Random(seed), []
    for i in range(NUM_EXAMPLES):
        words = contexts[i % len(contexts)]
        kind = rng.choice([*TEMPLATES, None, None, None])
        insert_at = rng.randint(0, len(words))
        value = _fill_template(rng.choice(TEMPLATES[kind]), rng) + rng.choice(_SUFFIXES)
        marked_text = " ".join([*words[:insert_at], value, *words[insert_at:]])
        spans = (
            [(kind, marked_text.index("{"), marked_text.index("}") - 1)] if kind else []
        )
        rows.append((marked_text.replace("{", "").replace("}", ""), spans))
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    return docs.sparkSession.createDataFrame(rows, schema)


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        return rng.choice(_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))
