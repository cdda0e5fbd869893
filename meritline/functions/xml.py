"""Parse attributes from the single-line ``<row ... />`` elements of a dump.

Spark's XML source drops the rest of a file after one malformed row, and ``from_xml`` ignores the
element name, the case of attribute names and any trailing content. Lines are therefore parsed
with regexes, and ``from_xml`` is only used to validate the rare non-standard line.

``line_col`` is the name of a string column. Values are returned unescaped and untrimmed, and the
result is null unless the line is exactly one well-formed element named ``row``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# XML whitespace escapes and predefined entities. The ampersand must be unescaped last.
_COMMON_ESCAPES = {
    "&#x9;": "\t",
    "&#xA;": "\n",
    "&#xD;": "\r",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&amp;": "&",
}

# These patterns are embedded in SQL string literals, so the apostrophe is written as \x27.

# Printable ASCII that needs no escaping. Java matches individually listed characters with a
# bitmap; a character class made of several ranges was measured to be ten times slower.
_PLAIN_TEXT = (
    r"[ !#$%\x27()*+,\-./0123456789:;=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ\[\\\]^_`"
    r"abcdefghijklmnopqrstuvwxyz{|}~]*"
)
# Escapes and non-ASCII characters that are known to be valid XML.
_SPECIAL = (
    r"&(?:lt|gt|quot|amp|apos|#x[23456789ABCDEF]\p{XDigit}|#x[9AD]|#[1-9]\d{2,3});"
    r"|[\x80-\x{FFFD}]|[\x{10000}-\x{10FFFF}]"
)
_SAFE_VALUE = rf'(?>{_PLAIN_TEXT}(?:(?!")(?:{_SPECIAL}){_PLAIN_TEXT})*+)'
_ROW_START = r"\A[ \t]*+<row"
_ROW_END = r" ?/>[ \t]*+\z"

# The standard dump row format. A match is well-formed unless it has duplicate attribute names.
_PLAIN_ROW = rf'{_ROW_START}(?: \p{{Alpha}}++="{_SAFE_VALUE}")*+{_ROW_END}'

# Permissive fallback for any other line that may be a single row element.
_ANY_ATTRIBUTE = r'\s++[^ \t\r\n=<>]++\s*+=\s*+(?:"[^"<]*+"|\x27[^\x27<]*+\x27)'
_POSSIBLE_ROW = (
    r"(?s)\A(?!.*[\x{FFFE}\x{FFFF}])\x{FEFF}?"
    rf"\s*+<row(?:{_ANY_ATTRIBUTE})*+\s*+(?:/>|>.*</row\s*+>)\s*+\z"
)

# One name-value pair. Each match is anchored to the end of the previous one, so text inside a
# value or after the start tag is never mistaken for an attribute.
_NEXT_ATTRIBUTE = r'\G(?:\A[^<]*+<row)?\s++([^ \t\r\n=<>]++)\s*+=\s*+["\x27]((?<=")[^"]*|[^\x27]*)["\x27]'


def parse_xml_attributes(line_col: str) -> Column:
    """Parse all attributes of the line into a map."""
    values = f"transform(r.texts, raw -> {_unescape_sql('raw')})"
    return F.expr(_with_attributes_sql(line_col, f"map_from_arrays(r.names, {values})"))


def extract_xml_values(
    line_col: str, names: Sequence[str], expected_order: Sequence[str] = ()
) -> Column:
    """Extract the values of the named attributes as an array, with null for missing ones.

    ``expected_order`` lists all attributes, including ``names``, in their usual order. It never
    affects the result, but enables a fast path that validates and parses a line with one regex.
    """
    names_sql = ", ".join(f"'{name}'" for name in names)
    selected = f"transform(array({names_sql}), n -> get(r.texts, int(array_position(r.names, n)) - 1))"
    fast_path = _extract_ordered_values_sql(line_col, names, expected_order or names)
    raw_values = f"coalesce({fast_path}, {_with_attributes_sql(line_col, selected)})"
    return F.expr(f"transform({raw_values}, raw -> {_unescape_sql('raw')})")


def _extract_ordered_values_sql(
    line_col: str, names: Sequence[str], order: Sequence[str]
) -> str:
    """Build SQL that returns the raw values of a line in the expected format, or null otherwise.

    The line is rewritten as its ``<``-delimited values. Each keeps its opening quote to distinguish
    empty from missing values. Other lines match the regex's second alternative and capture nothing.
    """
    attributes = "".join(
        (
            f'(?: {name}=("{_SAFE_VALUE})")?'
            if name in names
            else f'(?: {name}="{_SAFE_VALUE}")?'
        )
        for name in order
    )
    captured_names = [name for name in order if name in names]
    replacement = "<".join(f"${captured_names.index(name) + 1}" for name in names)
    pattern = rf"{_ROW_START}{attributes}{_ROW_END}|(?s)\A.*"
    values = f"nullif(regexp_replace({line_col}, r'{pattern}', '{replacement}'), '{'<' * (len(names) - 1)}')"
    return f"transform(split({values}, '<'), quoted -> if(quoted = '', NULL, substr(quoted, 2)))"


def _with_attributes_sql(line_col: str, result_sql: str) -> str:
    """Build SQL that evaluates ``result_sql`` over a valid line's ``r.names`` and ``r.texts``."""
    document = f"concat('<dump-line>', {line_col}, '</dump-line>')"
    is_parsable = f"size(from_xml({document}, 'row array<string>').row) = 1"
    is_row = f"{line_col} RLIKE r'{_PLAIN_ROW}' OR ({line_col} RLIKE r'{_POSSIBLE_ROW}' AND {is_parsable})"
    names, raw_values = (
        f"regexp_extract_all({line_col}, r'{_NEXT_ATTRIBUTE}', {i})" for i in (1, 2)
    )
    validated_result = (
        f"if(size(array_distinct(r.names)) = size(r.names), {result_sql}, NULL)"
    )
    # Wrap the attributes in a one-element array so they are extracted once, not on every use.
    attributes = f"array(struct({names} AS names, {raw_values} AS texts))"
    return f"if({is_row}, transform({attributes}, r -> {validated_result})[0], NULL)"


def _unescape_sql(raw: str) -> str:
    """Build SQL that unescapes a value and, per XML, turns literal tabs and newlines into spaces.

    The text is split at each uncommon numeric escape, so all later parts start with a code point.
    """
    parts = rf"split(regexp_replace({raw}, r'\r\n?|[\t\n]', ' '), '&#(?!x[9AD];)')"
    code_point = "substring_index(piece, ';', 1)"
    hex_code = f"if(piece LIKE 'x%', conv(substr({code_point}, 2), 16, 16), conv({code_point}, 10, 16))"
    # Prepend a byte order mark so that an escaped U+FEFF is not consumed as one.
    character = f"decode(unhex(concat('0000FEFF', lpad({hex_code}, 8, '0'))), 'UTF-32')"
    remainder = "substr(piece, if(i = 0, 1, instr(piece, ';') + 1))"
    for escape, replacement in _COMMON_ESCAPES.items():
        remainder = f"regexp_replace({remainder}, '{escape}', chr({ord(replacement)}))"
    unescaped = f"transform({parts}, (piece, i) -> concat(if(i = 0, '', {character}), {remainder}))"
    return rf"if({raw} RLIKE r'\A[^&\t\n\r]*+\z', {raw}, array_join({unescaped}, ''))"
