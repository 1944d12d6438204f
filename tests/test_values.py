"""Tests for casting string fields to their declared types."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from feedwright.functions.values import cast_to_declared_type

CASES = {
    ("INT", None): {
        "12": 12,
        " +007 ": 7,
        "-2147483648": -(2**31),
        "0" * 30 + "5": 5,
        **dict.fromkeys(
            [
                "",
                " ",
                None,
                "x",
                "1.5",
                "1.",
                "1e3",
                "2147483648",
                "1 2",
                "\t1",
                "1\u0085",
                "١٢",
                "-",
            ]
        ),
    },
    (" bigint ", None): {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "5L": None,
    },
    ("SMALLINT", None): {"32767": 32767, "32768": None},
    ("DOUBLE", None): {
        ".5": 0.5,
        "5.": 5.0,
        "-1.5E3": -1500.0,
        "1e308": 1e308,
        "1e-999": 0.0,
        **dict.fromkeys(
            ["1e309", "NaN", "Infinity", "1d", "0x1p3", "1,5", ".", "e3", "1e"]
        ),
    },
    ("FLOAT", None): {"0.5": 0.5, "1e39": None},
    ("DECIMAL(5, 2)", None): {
        "10.005": Decimal("10.01"),
        "-10.005": Decimal("-10.01"),
        "1.5E2": Decimal("150.00"),
        "999.994": Decimal("999.99"),
        "0E999": Decimal("0.00"),
        "1E-999999999": Decimal("0.00"),
        **dict.fromkeys(["999.995", "1E999999999", "ten"]),
    },
    ("BOOLEAN", None): {"true": True, " FALSE": False, "maybe": None},
    ("DATE", "M/d/yyyy"): {
        "2024-02-29": date(2024, 2, 29),
        "1500-01-01": date(1500, 1, 1),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-2-9",
                "2024",
                "2024-02-29T10",
                "0000-01-01",
                "3/7/1985",
            ]
        ),
    },
    ("TIMESTAMP", "M/d/yyyy"): {
        "3/7/1985": datetime(1985, 3, 7),
        "12/31/1985": datetime(1985, 12, 31),
        **dict.fromkeys(["2/30/1985", "3/7/85", "003/7/1985", "3/7/1985 0:00"]),
    },
    ("TIMESTAMP", "yyMMdd"): {
        "371231": datetime(2037, 12, 31),
        "380101": datetime(1938, 1, 1),
        "000229xy": datetime(2000, 2, 29),
        **dict.fromkeys(["ab0101", "37123", "990229"]),
    },
    ("TIMESTAMP", "yyyy-MM-dd HH:mm:ss.SSS"): {
        "2024-03-10 02:30:00.999": datetime(2024, 3, 10, 2, 30),
        "1969-12-31 23:59:59.500": datetime(1969, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            [
                "2024-03-10 24:00:00.000",
                "2024-03-10 02:30:60.000",
                "2024-03-10 02:30:00.9",
                "2024-03-10",
            ]
        ),
    },
    ("TIMESTAMP", "dd.MM.yy'T'HHmm"): {
        "10.03.24T0230": datetime(2024, 3, 10, 2, 30),
        "10x03x24T0230": None,
    },
    ("TIMESTAMP", "dd-MMM-yyyy hh:mm a"): {
        "10-Mar-2024 02:30 AM": datetime(2024, 3, 10, 2, 30),
        "10-Mar": None,
    },
    ("TIMESTAMP", "EEE, d MMMM yy h:mma XXX"): {
        "Sun, 1 march 98 12:05am +09:00": datetime(1998, 3, 1, 0, 5),
        "Mon, 30 June 25 1:05PM Z": datetime(2025, 6, 30, 13, 5),
        **dict.fromkeys(
            [
                "Mon, 31 June 25 1:05PM Z",
                "Mon, 30 Jun 25 1:05PM Z",
                "Mon, 30 June 25 13:05PM Z",
            ]
        ),
    },
    ("TIMESTAMP", "yyyyDDD"): {
        "2024366": datetime(2024, 12, 31),
        "2023366": None,
        "2024000": None,
    },
    ("TIMESTAMP", "YYYY-MM-DD"): {"2024-01-01": None},
    ("TIMESTAMP", " "): {"2024-01-01": None},
    ("", None): {" kept as is ": " kept as is "},
    ("GEOMETRY", None): {"POINT(1 2)": "POINT(1 2)"},
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(("type_name", "date_format"), CASES)
def test_casts_valid_values_and_returns_null_for_invalid_values(
    spark, configure, ansi, type_name, date_format
):
    configure("spark.sql.ansi.enabled", ansi)
    expected = CASES[type_name, date_format]
    input_df = spark.createDataFrame(
        [(raw_value,) for raw_value in expected], "field STRING"
    ).coalesce(1)
    assert (
        dict(
            input_df.select(
                "field", cast_to_declared_type("field", type_name, date_format)
            ).collect()
        )
        == expected
    )
