"""Column expressions and naming helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key() -> Column:
    """Return a composite key that handles duplicate or null ids. It sorts by id, nulls first."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def columns_except(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the names not in ``excluded``, comparing case-insensitively as Spark does."""
    excluded = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded]


def unique_column_name(name: str, existing: Iterable[str]) -> str:
    """Return a temporary column name based on ``name`` that does not collide with ``existing``."""
    existing = list(existing)
    while not columns_except([name], existing):
        name += "_"
    return name
