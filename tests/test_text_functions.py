"""Test text Column functions against plain Python on edge cases and exhaustive short strings."""

from datetime import date
from itertools import product

from meritline.functions import text
from tests.support import make_df

TRIM_CHARS = "".join(map(chr, range(0x21)))


def apply(spark, column_fn, values):
    input_df = make_df(spark, "value string", [(value,) for value in values])
    return dict(map(tuple, input_df.select("value", column_fn("value")).collect()))


def test_split_tags_matches_python_reference(spark):
    def reference_split_tags(raw):
        tokens = (
            t.strip(TRIM_CHARS).removeprefix("<").removesuffix(">")
            for t in raw.split("><")
        )
        return [token for token in tokens if token]

    values = ["".join(chars) for n in range(7) for chars in product("<> \na", repeat=n)]
    assert apply(spark, text.split_tags, values) == {
        v: reference_split_tags(v) for v in values
    }


def test_split_tags_preserves_order_case_duplicates_and_unicode(spark):
    expected = {
        None: [],
        "<b><A><b>": ["b", "A", "b"],
        "<café><null>": ["café", "null"],
    }
    assert apply(spark, text.split_tags, expected) == expected


def test_to_integer_is_strict(spark):
    valid = {"0": 0, "-1": -1, "+7": 7, "0" * 30 + "12": 12, str(2**63 - 1): 2**63 - 1}
    invalid = dict.fromkeys(
        [None, "", " 5", "5\n", "1.0", "1e3", "0x1", "-", "٣", str(2**63)]
    )
    assert apply(spark, text.to_integer, valid | invalid) == valid | invalid


def test_to_integer_returns_null_on_overflow(spark):
    expected = {str(-(2**31)): -(2**31), str(2**31): None}
    assert (
        apply(spark, lambda value: text.to_integer(value, "int"), expected) == expected
    )


def test_to_day_accepts_only_valid_dates(spark):
    valid = dict.fromkeys(
        ["2024-02-29", "2024-02-29T23:59:59.999", "2024-02-29T?"], date(2024, 2, 29)
    )
    invalid = dict.fromkeys(
        [
            None,
            "",
            "2023-02-29",
            "2024-13-01",
            "2024-2-9",
            "2024-02-29 10:00",
            "0000-01-01",
            "2024",
        ]
    )
    assert apply(spark, text.to_day, valid | invalid) == valid | invalid


def test_trim_blanks_strips_control_characters_but_not_unicode_whitespace(spark):
    nbsp_prefixed = "\N{NO-BREAK SPACE}a"
    expected = {
        "\x00\t a b\r\n": "a b",
        nbsp_prefixed: nbsp_prefixed,
        " ": "",
        None: None,
    }
    assert apply(spark, text.trim_blanks, expected) == expected


def test_ascii_functions_preserve_or_strip_non_ascii_characters(spark):
    assert apply(spark, text.ascii_label, ["café 𝔷", "雲"]) == {
        "café 𝔷": "caf ",
        "雲": "",
    }
    assert apply(spark, text.ascii_lower, ["ÉCOLE"]) == {"ÉCOLE": "École"}
    assert apply(spark, text.letters_only, ["Zoë O'Neil 2"]) == {
        "Zoë O'Neil 2": "zooneil"
    }
