"""Spark expressions to encode and decode mainframe fields: code page 037 text and zoned, packed and binary numbers.

Numbers are converted via hex strings and decimals, never floating point, so no precision is lost. Because every field
is a native expression, Spark decodes only the fields that a query uses.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from feedwright.functions.sql import literal

# Code page 037 is a permutation of Latin-1, so ``translate`` converts between the two. Byte 0 maps to itself.
_LATIN_1_CHARS = literal(bytes(range(1, 256)).decode("latin-1"))
_CP037_CHARS = literal(bytes(range(1, 256)).decode("cp037"))


class Encoding(Enum):
    """Storage encoding of a mainframe field."""

    TEXT = "text"
    ZONED = "zoned"
    PACKED = "packed"
    BINARY = "binary"


@dataclass(frozen=True)
class Picture:
    """A field's storage format (COBOL PICTURE). ``digits`` is the length for text, or the precision for numbers."""

    encoding: Encoding
    digits: int
    scale: int = 0
    signed: bool = False

    @property
    def size(self) -> int:
        """The field's length in bytes."""
        if self.encoding is Encoding.PACKED:
            return self.digits // 2 + 1
        if self.encoding is Encoding.BINARY:
            return 2 if self.digits <= 4 else 4 if self.digits <= 9 else 8
        return self.digits

    @property
    def stored_digits(self) -> int:
        """The number of digits the field's bytes can store, which may exceed the declared precision."""
        if self.encoding is Encoding.PACKED:
            return 2 * self.size - 1
        if self.encoding is Encoding.BINARY:
            return len(str(2 ** (8 * self.size - self.signed)))
        return self.digits

    @property
    def sql_type(self) -> str:
        if self.encoding is Encoding.TEXT:
            return "STRING"
        return (
            f"DECIMAL({self.stored_digits},{self.scale})"
            if self.scale
            else self.unscaled_type
        )

    @property
    def unscaled_type(self) -> str:
        """The SQL type of the unscaled integer value."""
        fits_bigint = self.stored_digits <= 18 or (
            self.encoding is Encoding.BINARY and self.signed
        )
        return "BIGINT" if fits_bigint else f"DECIMAL({self.stored_digits},0)"


def decode_sql(field: str, picture: Picture) -> str:
    """Return SQL that decodes the binary expression ``field``. An invalid digit or sign yields null."""
    if picture.encoding is Encoding.TEXT:
        return f"rtrim(translate(decode({field}, 'ISO-8859-1'), {_LATIN_1_CHARS}, {_CP037_CHARS}))"
    nibbles = f"hex({field})"
    if picture.encoding is Encoding.BINARY:
        return _decode_binary_sql(nibbles, picture)
    if picture.encoding is Encoding.ZONED:
        low_nibbles = "".join(
            f"${group_index}" for group_index in range(1, picture.size + 1)
        )
        digits = (
            f"regexp_replace({nibbles}, '{'.(.)' * picture.size}', '{low_nibbles}')"
        )
        sign = f"substr({nibbles}, -2, 1)"
    else:
        digits = f"substr({nibbles}, 1, {picture.stored_digits})"
        sign = f"substr({nibbles}, -1)"
    exponent = f"E-{picture.scale}" if picture.scale else ""
    number = f"try_cast(concat(if({sign} = 'D', '-', ''), {digits}, '{exponent}') AS {picture.sql_type})"
    return f"CASE WHEN {is_decodable_sql(field, picture)} THEN {number} END"


def text_form_sql(field: str, picture: Picture) -> str:
    """Return SQL that decodes the field to a string at the picture's full scale, with no leading zeros or exponent."""
    return f"try_cast({decode_sql(field, picture)} AS STRING)"


def is_decodable_sql(field: str, picture: Picture) -> str:
    """Return SQL that is true unless a zoned or packed field has a digit above 9 or a sign other than C, D or F."""
    if picture.encoding is Encoding.ZONED:
        return f"hex({field}) RLIKE '^{'.[0-9]' * (picture.size - 1)}[CDF][0-9]'"
    if picture.encoding is Encoding.PACKED:
        return f"hex({field}) RLIKE '^[0-9]*+[CDF]$'"
    return "true"


def encode_sql(value: str, picture: Picture, strict: bool = True) -> str:
    """Return SQL that encodes ``value`` as bytes, yielding null if it does not fit the field.

    Null text is encoded as spaces. Numbers are rounded half away from zero to the picture's scale. If ``strict`` is
    false, any value the bytes can represent is accepted, even with extra digits or a sign the picture does not declare.
    """
    if picture.encoding is Encoding.TEXT:
        text = f"coalesce(CAST({value} AS STRING), '')"
        encodable_pattern = literal(rf"\A[\x00-\xff]{{0,{picture.size}}}\z")
        padded = f"CASE WHEN {text} RLIKE {encodable_pattern} THEN rpad({text}, {picture.size}, ' ') END"
        return f"encode(translate({padded}, {_CP037_CHARS}, {_LATIN_1_CHARS}), 'ISO-8859-1')"

    precision = (
        picture.digits
        if strict and picture.encoding is not Encoding.BINARY
        else picture.stored_digits
    )
    number = f"try_cast({value} AS DECIMAL({precision},{picture.scale}))"
    if picture.encoding is Encoding.BINARY:
        return _encode_binary_sql(number, picture)
    width = picture.stored_digits
    digits = f"lpad(ltrim('0', translate(try_cast({number} AS STRING), '-.', '')), {width}, '0')"
    negative_sign = literal("D" if picture.signed or not strict else None)
    positive_sign = literal("C" if picture.signed else "F")
    sign = f"if({number} < 0, {negative_sign}, {positive_sign})"
    if picture.encoding is Encoding.PACKED:
        return f"unhex(concat({digits}, {sign}))"
    leading_digits = f"regexp_replace(substr({digits}, 1, {width - 1}), '.', 'F$0')"
    return f"unhex(concat({leading_digits}, {sign}, substr({digits}, -1)))"


def _decode_binary_sql(nibbles: str, picture: Picture) -> str:
    if picture.signed:
        shift_bits = 64 - 8 * picture.size
        unscaled = f"shiftright(shiftleft(CAST(conv({nibbles}, 16, -10) AS BIGINT), {shift_bits}), {shift_bits})"
    else:
        unscaled = f"CAST(conv({nibbles}, 16, 10) AS {picture.unscaled_type})"
    return (
        f"CAST(concat({unscaled}, 'E-{picture.scale}') AS {picture.sql_type})"
        if picture.scale
        else unscaled
    )


def _encode_binary_sql(number: str, picture: Picture) -> str:
    modulus = 2 ** (8 * picture.size)
    min_value = -modulus // 2 if picture.signed else 0
    unscaled = f"CAST(replace(try_cast({number} AS STRING), '.', '') AS DECIMAL(21,0))"
    in_range_value = f"CASE WHEN {unscaled} >= {min_value}BD AND {unscaled} < {min_value + modulus}BD THEN {unscaled} END"
    return f"unhex(lpad(conv(CAST(pmod({in_range_value}, {modulus}BD) AS STRING), 10, 16), {2 * picture.size}, '0'))"
