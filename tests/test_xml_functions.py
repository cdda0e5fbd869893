"""Test the XML functions against ElementTree on well-formed and malformed lines."""

import random
from xml.etree import ElementTree

import pytest

from meritline.functions.xml import parse_xml_attributes, extract_xml_values
from tests.support import make_df

ATTRIBUTE_NAMES = ["Tags", "Id"]
ORDER = ["Id", "Body", "Tags"]

# All lines are synthetic, and many are deliberately malformed.
SAMPLE_LINES = [
    '  <row Id="1" Body="a &amp; b&#xA;" Tags="&lt;c#&gt;" />',
    '\t<row Tags="x" Id="2"/>  ',
    "<row/>",
    '<row Id="" Tags="" />',
    "<row Id = '3' Body='say \"Tags=\"no\"\"' />",
    '<row Body=" Id=" Tags="\'" />',
    '<row id="4" ID="5" Id="6" data-x.y="7" größe="8" />',
    '<row Id="&#49;&#x32;" Tags="&#38;lt; &amp;#38; &amp;lt; &#x1F600;&#xFEFF;&#000065;&#xa;;" />',
    '<row Tags="a\tb&#x9;c > é 𝔷 $1 \\" />',
    '<row Id="1"></row>',
    '<row Id="1">text Tags="no" <child Tags="no"/><!-- note --><![CDATA[<]]></row >',
    '<row Id="1"><child></row>',
    '<row Id="1"></row><row Id="2"></row>',
    '<row Id="1" /><row Id="2" />',
    '<row Id="1" /> trailing',
    '<row Id="1" Id="2" />',
    '<row Id="1" Body="a" Body="b" />',
    '<row Id="1"Tags="a" />',
    "<row Id=1 />",
    '<row Id="1" Body="this & that" />',
    '<row Id="1" Tags="<a>" />',
    '<row Id="1" Body="&nbsp;" />',
    '<row Id="1" Body="&#0;" />',
    '<row Id="1" Body="&#x1F;" />',
    '<row Id="1" Body="&#xD800;" />',
    '<row Id="1" Body="&#99999999999999999999999;" />',
    '<row Id="1" Body="\x01" />',
    f'<row Id="1" Body="{chr(0xFFFF)}" />',
    '<row 1d="1" />',
    '<rows Id="1" />',
    '<Row Id="1" />',
    '<entry Id="1" />',
    '<row Id="1" Body="cut off',
    'Id="1" />',
    "<",
    "",
    f'<row Id="1" Body="{"&lt;p&gt;é word " * 20_000}" Tags="end" />',
    f'<row Tags="{"&#x20AC;&amp;x" * 20_000}" Id="1" />',
]


def generate_corrupted_lines(count):
    rng = random.Random(5)
    fragments = [*"<>&;#\"'= /\tx1é", "&amp;", "&#x41;", "&#65;", ' Id="9"', "</row>"]
    for _ in range(count):
        line = rng.choice(SAMPLE_LINES[:6] + SAMPLE_LINES[8:10])
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", *fragments])
                + line[pos + rng.randint(0, 2) :]
            )
        yield line


def reference_parse_row(line):
    try:
        element = ElementTree.fromstring(line)
    except ElementTree.ParseError:
        return None
    return element.attrib if element.tag == "row" else None


@pytest.mark.parametrize(
    "lines",
    [SAMPLE_LINES, list(generate_corrupted_lines(20_000))],
    ids=["shapes", "damaged"],
)
def test_attributes_and_values_match_reference_parser(spark, lines):
    df = make_df(spark, "line string", [(line,) for line in lines]).repartition(4)
    df = df.select(
        "line",
        parse_xml_attributes("line"),
        extract_xml_values("line", ATTRIBUTE_NAMES, ORDER),
        extract_xml_values("line", ATTRIBUTE_NAMES),
    )
    assert {reference_parse_row(line) is None for line in lines} == {True, False}
    for line, attributes, values, values_without_order in df.collect():
        expected = reference_parse_row(line)
        expected_values = (
            None
            if expected is None
            else [expected.get(name) for name in ATTRIBUTE_NAMES]
        )
        assert (attributes, values, values_without_order) == (
            expected,
            expected_values,
            expected_values,
        ), line[:200]
