"""Tests for parsing lines into fields and serializing fields back to lines."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from feedwright.functions import fields
from feedwright.functions.sql import literal


def evaluate_expression(spark, expression: str, lines: list[str]) -> list:
    return [
        row[0]
        for row in spark.createDataFrame(pa.table({"line": lines}))
        .selectExpr(expression)
        .collect()
    ]


def build_split_sql(separator: str, line_expr: str = "line") -> str:
    return fields.split_delimited_sql(
        line_expr, fields.separator_pattern_sql(literal(separator))
    )


def test_delimited_lines_are_split_only_outside_quotes(spark):
    cases = {
        '1,"a,b",x': ["1", "a,b", "x"],
        r'"say \"hi\"","c:\\tmp","a\b"': ['say "hi"', r"c:\tmp", r"a\b"],
        r'back\,slash\\,""': ["back\\", "slash\\\\", ""],
        ' a , b ,"c",': [" a ", " b ", "c", ""],
        ",,": ["", "", ""],
        "": [""],
        'x\u2028y,"\u0085"': ["x\u2028y", "\u0085"],
    }
    assert evaluate_expression(spark, build_split_sql(","), list(cases)) == list(
        cases.values()
    )


def test_long_quoted_field_is_parsed_intact(spark):
    assert evaluate_expression(
        spark, build_split_sql("|"), ['a|"' + '\\"|' * 100_000 + '"']
    ) == [["a", '"|' * 100_000]]


@pytest.mark.parametrize("separator", ["|", "\t", " ", "¦", ".", "$", "~^", "E", "😀"])
def test_delimited_fields_round_trip(spark, separator):
    rng = random.Random(separator)
    alphabet = ["a", "é", " ", '"', "\\", separator]
    records = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(300)
    ]
    quoted_sql = ", ".join(
        fields.quote_field_sql(f"line[{index}]", separator) for index in range(3)
    )
    assert (
        evaluate_expression(
            spark,
            build_split_sql(
                separator, f"concat_ws({literal(separator)}, {quoted_sql})"
            ),
            records,
        )
        == records
    )


def test_fixed_width_positions_count_characters(spark):
    split_sql = fields.split_fixed_width_sql(
        "line", [(1, 4), (5, 9), None, (12, 10**15), (10**15, 10**16)]
    )
    assert evaluate_expression(
        spark, split_sql, ["0042ab", "é😀  x y  --rest ", ""]
    ) == [
        ["0042", "ab", "", "", ""],
        ["é😀", "x y", "", "rest", ""],
        ["", "", "", "", ""],
    ]


def test_xml_fields_are_extracted_by_name_from_well_formed_rows(spark):
    well_formed = {
        "<row><B> x &amp; y&#233; </B><OTHER><A>no</A></OTHER><A>007</A></row>": [
            "007",
            "x & yé",
        ],
        '<row id="1"><A unit="m">1</A><B><![CDATA[<2>]]></B></row>': ["1", "<2>"],
        "<row><a>lower case</a><B/></row>": [None, ""],
        "<row/>": [None, None],
        "<row>t<A>1</A>u<B>2</B>v</row>": ["1", "2"],
        "<row>only text</row>": [None, None],
        "<row><A>1</A></row><!-- c -->": ["1", None],
        '<?xml version="1.0"?><!-- <row> --> <row a=">"><!-- c --><B>2</B></row>': [
            None,
            "2",
        ],
    }
    # Deliberately malformed synthetic records.
    malformed = [
        "",
        "<row><A>1</A><B>2",
        "<row><A>1</B></row>",
        "<row><A>a & b</A></row>",
        "<row><A>1</A></row>junk",
        "<row><A>1</A></row><row><A>2</A></row>",
        "<row><A>1</A></row></line><line><row></row>",
        "<other><A>1</A></other>",
        '<!DOCTYPE row [<!ENTITY e "x">]><row><A>&e;</A></row>',
    ]
    actual = evaluate_expression(
        spark,
        fields.extract_xml_fields_sql(fields.parse_xml_rows_sql("line"), ["A", "B"]),
        [*well_formed, *malformed],
    )
    assert actual == [*well_formed.values(), *[None] * len(malformed)]


def test_sql_literal_preserves_special_characters(spark):
    text = "it's \\ \\u0041 \\% ${env:HOME} `x` \x00\n\u0085 😀"
    assert evaluate_expression(spark, literal(text), [""]) == [text]
