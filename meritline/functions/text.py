"""Strict parsing and normalization of string columns."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank characters are the space and all control characters below it (0x00-0x20).
BLANK = r"[\x00-\x20]"
_BLANK_CHARACTERS = "".join(map(chr, range(0x21)))

_INTEGER = r"\A[+-]?[0-9]++\z"
_LEADING_DATE = r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})(?:T|\z)"
# The "><" delimiter between tags, plus any padding and one optional extra bracket on each side.
_TAG_SEPARATOR = rf">?{BLANK}*+><{BLANK}*+<?"


def trim_blanks(text: Column | str) -> Column:
    """Remove spaces and control characters from both ends."""
    return F.btrim(text, F.lit(_BLANK_CHARACTERS))


def is_integer(text: Column | str) -> Column:
    """Check whether the text is an optional sign followed by ASCII digits, with no range check."""
    return F.rlike(text, F.lit(_INTEGER))


def to_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse an integer, returning null if it is padded, fractional or overflows ``data_type``."""
    return F.regexp_extract(text, _INTEGER, 0).try_cast(data_type)


def to_day(text: Column | str) -> Column:
    """Parse the date part of ``yyyy-MM-dd[T...]``, returning null for invalid dates."""
    return F.regexp_extract(text, _LEADING_DATE, 1).try_cast("date")


def split_tags(text: Column | str) -> Column:
    """Split ``<a><b>`` into ``[a, b]``, preserving order, case and duplicates; never null.

    Adding a delimiter at both ends lets one pattern handle the first and last tags like the rest.
    """
    delimiter = F.lit("><")
    parts = F.split(F.concat(delimiter, text, delimiter), _TAG_SEPARATOR)
    return F.coalesce(F.array_remove(parts, ""), F.array())


def ascii_label(text: Column | str) -> Column:
    """Strip non-ASCII characters, for charts that cannot render them."""
    return F.regexp_replace(text, r"[^\x00-\x7F]", "")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A-Z, so that the result is locale-independent."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def letters_only(text: Column | str) -> Column:
    """Keep only the ASCII letters of a name and lowercase them, for matching across sites."""
    return ascii_lower(F.regexp_replace(text, "[^A-Za-z]+", ""))
