"""Tests for copybook parsing, field encodings, and mainframe file I/O."""

from __future__ import annotations

import random
import zlib
from decimal import Decimal

import pytest

from feedwright import BinaryFiles, Layout, Site
from feedwright.functions import ebcdic
from feedwright.operators import mainframe
from feedwright.plans import mainframe as jobs
from feedwright.sources.copybook import CopybookError
from feedwright.sources.tables import SPLIT_BYTES_SETTING
from tests.installation import collect_sorted_rows

PARCEL = """\
       01 PARCEL-REC.
           03 PARCEL-NO PIC S9(6).
           03 FILLER    PIC XX.
           03 LABEL     PIC X(5).
           03 WEIGHT    PIC S9(5)V99 COMP-3.
           03 SHELF     PIC S9(4) COMP-5.
"""

# (PIC clause, hex bytes, value), computed by hand to catch bugs shared by the encoder and decoder.
ROUND_TRIP_CASES = [
    ("S9999", "F0F5F7C1", 571),
    ("S9(10)", "F0F0F0F0F0F0F0F0F4D2", -42),
    ("9", "F7", 7),
    ("SV9(8)", "F0F0F0F0F0F0F0D1", Decimal("-0.00000001")),
    ("9(20)", "F9" * 20, Decimal(10**20 - 1)),
    ("S9(5)V99 COMP-3", "0186384C", Decimal("1863.84")),
    ("S9(5)V99 PACKED-DECIMAL", "0099428D", Decimal("-994.28")),
    ("9(4) COMP-3", "01234F", 1234),
    ("S9999 COMP-5", "04D2", 1234),
    ("S9(4) COMP-4", "8000", -32768),
    ("9(4) COMP", "FFFE", 65534),
    ("S9(7)V99 COMP-4", "FFFFFFFF", Decimal("-0.01")),
    ("S9(18) BINARY", "8000000000000000", -(2**63)),
    ("9(18) COMP-5", "FFFFFFFFFFFFFFFF", Decimal(2**64 - 1)),
    ("X(7)", "40888593939640", " hello"),
    ("XX", "4040", ""),
]
DECODE_ONLY_CASES = [
    ("99", "41D2", -12),
    ("S99", "F0D0", 0),
    ("9(4) COMP-3", "99999C", 99999),
    ("9(3) COMP-3", "1A3F", None),
    ("9V99 COMP-3", "1E3F", None),
    ("9(3) COMP-3", "123B", None),
    ("99", "FAF1", None),
    ("99", "4040", None),
]
UNENCODABLE_CASES = [
    ("S99", "100"),
    ("99", "-1"),
    ("9V9 COMP-3", "9.95"),
    ("9(4) COMP", "-1"),
    ("XX", "'abc'"),
    ("XX", "'€'"),
]


def picture(pic_clause: str) -> ebcdic.Picture:
    return Layout.from_copybook(f"01 FIELD PIC {pic_clause}.").leaves[0].picture


def evaluate_expressions(spark, expressions) -> list:
    return list(
        spark.range(1)
        .selectExpr(*(f"{sql} AS c{n}" for n, sql in enumerate(expressions)))
        .first()
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_fields_are_decoded_and_encoded_exactly(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    cases = ROUND_TRIP_CASES + DECODE_ONLY_CASES
    values = [value for _, _, value in cases]
    assert (
        evaluate_expressions(
            spark,
            (ebcdic.decode_sql(f"X'{data}'", picture(pic)) for pic, data, _ in cases),
        )
        == values
    )
    text_values = [
        value if value is None or isinstance(value, str) else f"{Decimal(value):f}"
        for value in values
    ]
    assert (
        evaluate_expressions(
            spark,
            (
                ebcdic.text_form_sql(f"X'{data}'", picture(pic))
                for pic, data, _ in cases
            ),
        )
        == text_values
    )
    encoded = evaluate_expressions(
        spark,
        (
            ebcdic.encode_sql(f"'{value}'", picture(pic))
            for pic, _, value in ROUND_TRIP_CASES
        ),
    )
    assert [data.hex().upper() for data in encoded] == [
        data for _, data, _ in ROUND_TRIP_CASES
    ]
    assert set(
        evaluate_expressions(
            spark,
            (
                ebcdic.encode_sql(value, picture(pic))
                for pic, value in UNENCODABLE_CASES
            ),
        )
    ) == {None}


def test_all_256_code_page_characters_round_trip(spark):
    decoded = ebcdic.decode_sql(f"X'{bytes(range(256)).hex()}'", picture("X(256)"))
    encoded = ebcdic.encode_sql(decoded, picture("X(256)"))
    assert evaluate_expressions(spark, [decoded, encoded]) == [
        bytes(range(256)).decode("cp037"),
        bytes(range(256)),
    ]


def test_copybook_flattens_to_named_leaf_fields():
    layout = Layout.from_copybook("""\
000100 01 ORDER-REC .
000200* Sequence numbers, comments and conditions take no room.
           05 STATE PIC X VALUE '. '.
               88 IS-OPEN VALUE 'O'.
           05 filler pic x(2).
           05 ITEM OCCURS 2 TIMES USAGE IS COMP-3.
               10 QTY PIC 9(3).
               10 PRICE PICTURE IS
                   S9(3)V99.
           05 STAMP PIC X(4).
           05 STAMP-PARTS REDEFINES STAMP.
               10 PART PIC 99 OCCURS 3.
           05 LAST-ONE PIC S9(9) COMPUTATIONAL-5.""")
    assert [
        (leaf.name, leaf.offset, leaf.picture.size, leaf.redefines)
        for leaf in layout.leaves
    ] == [
        ("state", 0, 1, False),
        ("filler4", 1, 2, False),
        ("qty", 3, 2, False),
        ("price", 5, 3, False),
        ("qty1", 8, 2, False),
        ("price1", 10, 3, False),
        ("stamp", 13, 4, False),
        ("part", 13, 2, True),
        ("part1", 15, 2, True),
        ("part2", 17, 2, True),
        ("last_one", 19, 4, False),
    ]
    assert layout.record_length == 23


@pytest.mark.parametrize(
    "copybook",
    [
        "",
        "01 A PIC ZZ9.99.",
        "01 A COMP-2.",
        "01 A PIC S9 SIGN LEADING SEPARATE.",
        "01 R. 05 A PIC X OCCURS 1 TO 5 DEPENDING ON N.",
        "01 R. 05 A REDEFINES B PIC X.",
        "01 R PIC X. 05 A PIC X.",
    ],
)
def test_rejects_invalid_or_unsupported_copybook(copybook):
    with pytest.raises(CopybookError):
        Layout.from_copybook(copybook)


@pytest.mark.parametrize("split_bytes", [19 * 20, 500, 10**6])
def test_exported_records_are_read_exactly_once_for_any_split_size(
    spark, configure, tmp_path, split_bytes
):
    configure(SPLIT_BYTES_SETTING, split_bytes)
    rng = random.Random(2)
    layout = Layout.from_copybook(PARCEL)
    parcels = [
        (
            n - 100,
            rng.choice(["", "a|b", "Zoë"]),
            Decimal(rng.randrange(-(10**6), 10**6)) / 100,
            n % 7 - 3,
        )
        for n in range(200)
    ]
    unencodable = [
        (10**6, "", Decimal(0), 0),
        (1, "too long", Decimal(0), 0),
        (2, "", None, 0),
    ]
    df = spark.createDataFrame(
        parcels + unencodable,
        "parcel_no BIGINT, label STRING, weight DECIMAL(7,2), shelf INT",
    )
    rejected_df = jobs.export_records(
        df.repartition(3), layout, str(tmp_path / "café 100%")
    )
    assert collect_sorted_rows(rejected_df, "parcel_no") == [(1,), (2,), (10**6,)]
    assert (
        sum(path.stat().st_size for path in (tmp_path / "café 100%").iterdir())
        == 200 * 19
    )

    source = BinaryFiles.under(spark, str(tmp_path))
    assert (
        collect_sorted_rows(
            mainframe.read_feed(source, "CAFÉ 100%", layout), *df.columns
        )
        == parcels
    )
    preview_df = mainframe.preview_records(source, {"CAFÉ 100%": layout}, 2)
    assert collect_sorted_rows(preview_df, "record_no") == [(1,)] * 3 + [(2,)] * 3


@pytest.fixture
def cut_off_file(tmp_path):
    """Write a truncated file: two complete records, the second with an invalid weight, and a partial third."""
    first = (
        bytes.fromhex("F0F0F0F0F4D2 4040")
        + 'a|"\n '.encode("cp037")
        + bytes.fromhex("0000150C 0007")
    )
    second = (
        bytes.fromhex("F0F0F0F0F0C6 4040")
        + "     ".encode("cp037")
        + bytes.fromhex("00AB150C FFFF")
    )
    (tmp_path / "parcel").mkdir()
    (tmp_path / "parcel" / "day1.dat").write_bytes(first + second + first[:5])
    return tmp_path / "parcel" / "day1.dat"


def test_truncated_file_loads_complete_records_and_is_reported(
    spark, tmp_path, cut_off_file, caplog
):
    site = Site.sandbox(
        spark, str(tmp_path), mainframe_source=BinaryFiles.under(spark, str(tmp_path))
    )
    loaded_df = jobs.load_feed(site, "PARCEL", Layout.from_copybook(PARCEL))
    assert collect_sorted_rows(loaded_df, "record_offset", "parcel_no", "weight") == [
        (0, -42, Decimal("1.50")),
        (19, 6, None),
    ]
    errors_df = site.warehouse.read(jobs.MAINFRAME_DATABASE, "PARCEL_ERRORS")
    assert collect_sorted_rows(errors_df, "records", "leftover_bytes") == [(2, 5)]
    assert "end in mid-record" in caplog.text


def test_text_table_compares_numbers_as_strings(spark, tmp_path, cut_off_file):
    site = Site.sandbox(
        spark, str(tmp_path), mainframe_source=BinaryFiles.under(spark, str(tmp_path))
    )
    table = jobs.register_text_table(site, "PARCEL", Layout.from_copybook(PARCEL))
    assert collect_sorted_rows(
        spark.sql(f"SELECT parcel_no, shelf FROM {table} WHERE parcel_no > '570'")
    ) == [("6", "-1")]


@pytest.mark.parametrize(("delimiter", "separator"), [("pipe", "|"), ("tab", "\t")])
def test_converts_folder_to_quoted_delimited_text(
    spark, tmp_path, cut_off_file, delimiter, separator
):
    (tmp_path / "parcel.cbl").write_text(PARCEL)
    paths = (str(tmp_path / name) for name in ("parcel.cbl", "parcel", "text"))
    assert collect_sorted_rows(jobs.convert_folder(spark, *paths, delimiter)) == [
        (separator.join(["-42", "", r'"a|\" "', "1.50", "7"]),),
        (separator.join(["6", "", "", "", "-1"]),),
    ]


def test_round_trip_reports_fields_changed_by_reencoding(spark, configure, tmp_path):
    configure(SPLIT_BYTES_SETTING, 12)
    layout = Layout.from_copybook(
        "01 R. 03 QTY PIC S99. 03 FEE PIC 99 COMP-3. 03 T PIC X. 03 N REDEFINES T PIC 9."
    )
    valid = "F1C2012F00"
    wide_and_negative = "F1D2999DFF"
    invalid = "FAC2012F40"
    unsigned = "F1F2012F40"
    negative_zero = "F0D0000F40"
    files = {
        "a": [valid, invalid, wide_and_negative, unsigned, negative_zero, "F1"],
        "b": [valid] * 2,
        "c": [],
    }
    (tmp_path / "in").mkdir()
    for name, records in files.items():
        (tmp_path / "in" / name).write_bytes(bytes.fromhex("".join(records)))

    def compute_checksum(*records: str) -> int:
        return sum(zlib.crc32(bytes.fromhex(record)) for record in records)

    source = BinaryFiles.under(spark, str(tmp_path / "in"), "FEES")
    assert collect_sorted_rows(
        jobs.verify_round_trip(source, {"FEES": layout}, str(tmp_path / "out")).drop(
            "feed", "file_id"
        )
    ) == [
        (0, 0, 0, [], 0),
        (2, 0, 0, [], compute_checksum(valid, valid)),
        (
            5,
            1,
            2,
            ["QTY"],
            compute_checksum(valid, wide_and_negative, "F1C2012F40", "F0C0000F40"),
        ),
    ]


def test_unsupported_copybook_blocks_only_its_own_feed(shop, caplog):
    shop.define(1, "PARCEL", copybook=PARCEL)
    shop.define(2, "RATES", copybook="01 R. 03 RATE COMP-1.")
    assert list(shop.site().layouts) == ["PARCEL"]
    assert "RATES" in caplog.text
