"""Tests that regex screening lets typical lines skip field-level validation without hiding invalid values. All data is synthetic."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa

from feedwright.functions import fields, screening
from feedwright.functions.sql import literal
from feedwright.functions.values import ValueType
from feedwright.operators import validation
from tests.installation import collect_sorted_rows

NUMBERS = [
    f"{sign}{integer_part}{fraction}"
    for sign in ("", "-", "+", " ", "--")
    for integer_part in (
        "",
        "0",
        "007",
        "128",
        "32768",
        str(2**31),
        str(2**63),
        *("9" * n for n in (2, 3, 4, 9, 18, 38, 39)),
    )
    for fraction in ("", ".", ".0", ".99", ".995", "e1", " ", "\t", "d")
]
DATE_PARTS = list(
    product(
        ("0000", "1900", "2023", "2024"), range(14), (0, 1, 9, 10, 28, 29, 30, 31, 32)
    )
)
TIME_STRINGS = ("00:00:00", "23:59:59", "24:00:00", "12:60:00", "12:00:60")
FIELD_VALUES_BY_TYPE = {
    **{
        (name, None): NUMBERS
        for name in ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
    },
    **{
        (f"DECIMAL({precision_and_scale})", None): NUMBERS
        for precision_and_scale in ("5,2", "38,0", "38,38")
    },
    ("BOOLEAN", None): [
        "true",
        "FALSE",
        "Yes",
        "no",
        "T",
        "f",
        "y",
        "N",
        "0",
        "1",
        "2",
        "on",
        "yeſ",
        "truer",
    ],
    ("DATE", None): [f"{y}-{m:02}-{d:02}" for y, m, d in DATE_PARTS],
    ("TIMESTAMP", "M/d/yyyy"): [f"{m}/{d:02}/{y}" for y, m, d in DATE_PARTS],
    ("TIMESTAMP", "dd.MM.yy"): [f"{d:02}.{m:02}.{y[2:]}" for y, m, d in DATE_PARTS],
    ("TIMESTAMP", "yyMMdd"): [f"{y[2:]}{m:02}{d:02}" for y, m, d in DATE_PARTS],
    ("TIMESTAMP", "yyyyMMdd'T'HH:mm:ss"): [
        f"20240131T{time_of_day}" for time_of_day in TIME_STRINGS
    ],
    ("TIMESTAMP", "yyyy-MM-dd HH:mm:ss.SSS"): [
        f"2024-01-31 {time_of_day}.999" for time_of_day in TIME_STRINGS
    ],
}


def assert_clean_lines_are_valid(
    spark, cases: list[tuple[list[str], str, str]]
) -> None:
    """Assert that lines passing screening are valid. Each case is (lines, regex, SQL predicate detecting an invalid ``line``)."""
    rows = [
        {"no": case_id, "line": line}
        for case_id, (lines, _, _) in enumerate(cases)
        for line in lines
    ]
    clean_branches = " ".join(
        f"WHEN {case_id} THEN line RLIKE {literal(pattern)}"
        for case_id, (_, pattern, _) in enumerate(cases)
    )
    invalid_branches = " ".join(
        f"WHEN {case_id} THEN {invalid_sql}"
        for case_id, (_, _, invalid_sql) in enumerate(cases)
    )
    clean_df = spark.createDataFrame(pa.Table.from_pylist(rows)).where(
        f"CASE no {clean_branches} END"
    )
    validated_rows = clean_df.selectExpr(
        "*", f"CASE no {invalid_branches} END AS misfit"
    ).collect()
    assert not [row for row in validated_rows if row.misfit]
    assert {row.no for row in validated_rows if row.line.strip()} == set(
        range(len(cases))
    )


def test_invalid_boundary_values_never_pass_screening(spark):
    lines_by_type = {
        ValueType.declared(*declaration): lines
        for declaration, lines in FIELD_VALUES_BY_TYPE.items()
    }
    cases = [
        (
            lines,
            screening.build_delimited_pattern("|", [dtype]),
            dtype.misfit_sql("line"),
        )
        for dtype, lines in lines_by_type.items()
    ]
    assert_clean_lines_are_valid(spark, cases)


def test_quotes_newlines_and_multibyte_characters_do_not_hide_invalid_fields(spark):
    rng = random.Random(1)
    types = [
        ValueType.declared(name)
        for name in ("STRING", "TINYINT", "STRING", "DECIMAL(2,1)")
    ]

    def make_lines(*extra_tokens: str) -> list[str]:
        return [
            "".join(
                rng.choices([*'1110 -.x"\\\r\n🌿', *extra_tokens], k=rng.randrange(13))
            )
            for _ in range(4000)
        ]

    def invalid_sql(fields_sql: str) -> str:
        return " OR ".join(
            types[index].misfit_sql(f"get({fields_sql}, {index})") for index in (1, 3)
        )

    spans = [(1, 1), (2, 4), None, (5, 6)]
    cases = [
        (
            make_lines(*"11  "),
            screening.build_fixed_width_pattern(spans, types),
            invalid_sql(fields.split_fixed_width_sql("line", spans)),
        )
    ]
    for sep in "| ¦]":
        fields_sql = fields.split_delimited_sql(
            "line", fields.separator_pattern_sql(literal(sep))
        )
        cases.append(
            (
                make_lines(*sep * 9, '"1"', f'"{sep}"', '""'),
                screening.build_delimited_pattern(sep, types),
                invalid_sql(fields_sql),
            )
        )
    assert_clean_lines_are_valid(spark, cases)


def test_non_utf8_fixed_width_line_falls_back_to_field_validation(spark):
    pattern_sql = literal(
        screening.build_fixed_width_pattern([(4, 4)], [ValueType.declared("INT")])
    )
    lines = (
        f"string(X'{'éab1xx'.encode(encoding).hex()}')"
        for encoding in ("utf-8", "latin-1")
    )
    assert collect_sorted_rows(
        spark.range(1).selectExpr(*(f"{line} RLIKE {pattern_sql}" for line in lines))
    ) == [(True, False)]


def test_clean_lines_skip_field_validation_and_all_lines_are_counted(shop, capsys):
    shop.define(1, "SALES", "ID INT, DAY DATE")
    shop.define(2, "BRIEF", "ID INT", raw="SALES")
    shop.deliver(
        "SALES", "1|2024-01-31", "2147483647|2024-02-29", "2147483648|2023-02-29", "4|x"
    )
    shop.define(
        3, "FIXED", "ID INT 1-2, AMOUNT DOUBLE 3-5", table_delimiter="NO DELIMITER"
    )
    shop.deliver("FIXED", " 12.5", " 11e3", "x11e3")
    shop.define(4, "MARKED", table_data_file_format="xml")
    xml_bodies = ("<ID>1</ID><NAME>a</NAME>", "<NAME>a</NAME><ID>1</ID>", "<ID>x</ID>")
    shop.deliver("MARKED", *(f"<row>{body}</row>" for body in xml_bodies))
    shop.define(5, "DASHED", "ID INT, DAY DATE", table_delimiter="-")
    shop.deliver("DASHED", "1-2024-01-31")
    for request_id, feed in enumerate(["SALES", "FIXED", "MARKED", "DASHED"]):
        shop.request(request_id, feed, feed)
    deliveries = shop.site().deliveries
    clean_df = deliveries.screened_lines().where("is_clean")
    assert collect_sorted_rows(clean_df, "tableid", "line_no") == [
        (1, 2),
        (2, 2),
        (2, 5),
        (3, 2),
        (4, 2),
    ]
    metrics_df = validation.compute_delivery_metrics(deliveries)
    metrics_df.explain("formatted")
    assert "WHEN (is_clean#" in capsys.readouterr().out
    counts = collect_sorted_rows(metrics_df, "tableid", "table_records", "misfits")
    assert counts == [(1, 4, 3), (2, 4, 1), (3, 3, 1), (4, 3, 1), (5, 1, 1)]
