"""Convert texts to templates: lowercase tokens with typed placeholders for numbers, names and units."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from feedwright.llm.batches import (
    RollingHash,
    build_character_table,
    to_code_points,
    splitmix64,
    mark_run_starts,
)

WORD, NUMBER, NAME, UNIT = range(4)

# English number words. "One" is excluded because it is usually a pronoun.
NUMBER_WORDS = """zero two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
# Units of length, area, mass, volume, time, money, data and power. Plurals ending in "s" also match.
UNIT_NAMES = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram kilo ton tonne ounce pound lb milliliter millilitre liter litre pint quart gallon
    second sec minute min hour hr day week month year dollar euro cent rupee peso franc degree
    byte kilobyte megabyte gigabyte watt kilowatt volt joule calorie""".split()
# Abbreviated units, and those without a regular plural.
UNIT_FORMS = """mm cm m km inch inches foot feet ft mi mg g kg oz ml l ms h mph kph usd eur gbp yen pence percent
    celsius fahrenheit kelvin kb mb gb tb kw kwh hz""".split()
UNIT_SYMBOLS = "$%£¥°€₹"
# English words that often start a sentence or question, so capitalization does not indicate a name.
SENTENCE_STARTERS = """the an this that these those there each every all some any no one he she it they we you his her its
    their our your my who whom whose what which when where why how if then and but or so as because although while
    after before during since until in on at by for from of to with is are was were do does did has have had can could
    will would should given suppose assume let find calculate compute solve determine explain write""".split()

_GAP, _LETTER, _DIGIT, _SIGN = range(4)
# Kana and Han characters are written without spaces, so each is a token.
_CJK_RANGE = slice(0x3041, 0xA000)


@dataclass(frozen=True)
class Template:
    """Hashed ``tokens`` for a batch of texts, stored as a ragged array with row offsets in ``starts``.

    ``slots`` holds the hash of the value each placeholder replaces, or 0 for a literal word. ``firsts`` and ``ends``
    are token start and end offsets, in code points from the start of the text.
    """

    tokens: np.ndarray
    slots: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    starts: np.ndarray


class Canonicaliser:
    """Tokenizes texts and replaces numbers, names and units with placeholders.

    Tokens are runs of letters, runs of digits, and unit symbols. A name starts with an uppercase letter followed by
    a lowercase one, and is not a number word, unit or sentence starter. Placeholders of the same type at most one
    character apart are merged, as in ``1,250.75``, ``twenty-five`` and ``Mary Ann``.
    """

    def __init__(self) -> None:
        self._hasher = RollingHash()
        units = [
            *UNIT_NAMES,
            *(f"{name}s" for name in UNIT_NAMES),
            *UNIT_FORMS,
            *UNIT_SYMBOLS,
        ]
        kinds = (
            dict.fromkeys(SENTENCE_STARTERS, WORD)
            | dict.fromkeys(NUMBER_WORDS, NUMBER)
            | dict.fromkeys(units, UNIT)
        )
        code_points, offsets = to_code_points(pa.array(kinds))
        self._listed = pd.Index(
            self._hasher.spans(code_points, offsets[:-1], offsets[1:] - 1)
        )
        self._listed_kinds = np.array(list(kinds.values()), np.uint8)

    def forms(self, texts: pa.Array) -> tuple[Template, Template]:
        """Return the templated form and the literal form (no placeholders) of non-null ``texts``.

        The literal form catches duplicates that the templated form misses: texts whose casing was changed, which
        breaks name detection, and texts that consist almost entirely of placeholders.
        """
        code_points, text_offsets = to_code_points(texts)
        char_table = build_character_table(code_points)
        is_upper = np.char.isupper(char_table)
        lowercase_map = np.arange(len(char_table), dtype=np.uint32)
        lowercase_map[is_upper] = [
            ord(char.lower()[0]) for char in char_table[is_upper]
        ]
        lowercased = lowercase_map[code_points]

        char_classes = _classify_characters(char_table)[code_points]
        boundaries = np.flatnonzero(
            mark_run_starts(char_classes) | (char_classes == _SIGN)
        )
        is_token = char_classes[boundaries[:-1]] != _GAP
        starts = boundaries[:-1][is_token]
        ends = boundaries[1:][is_token]
        word_hashes = self._hasher.spans(lowercased, starts, ends)

        kinds = np.zeros(len(word_hashes), np.uint8)
        kinds[
            is_upper[code_points[starts]]
            & np.char.islower(char_table)[code_points[starts + 1]]
        ] = NAME
        kinds[char_classes[starts] == _DIGIT] = NUMBER
        vocab_idx = self._listed.get_indexer(word_hashes)
        kinds[vocab_idx >= 0] = self._listed_kinds[vocab_idx[vocab_idx >= 0]]

        row_offsets = np.searchsorted(starts, text_offsets)
        is_group_start = np.ones(len(word_hashes) + 1, bool)
        is_group_start[1:-1] = (
            (kinds[1:] == WORD)
            | (kinds[1:] != kinds[:-1])
            | (starts[1:] - ends[:-1] > 1)
        )
        is_group_start[row_offsets] = True
        first_idx = np.flatnonzero(is_group_start[:-1])
        last_idx = np.flatnonzero(is_group_start[1:])
        tokens = word_hashes[first_idx]
        slots = np.zeros(len(first_idx), np.uint64)
        is_slot = kinds[first_idx] != WORD
        tokens[is_slot] = splitmix64(kinds[first_idx[is_slot]].astype(np.uint64))
        slots[is_slot] = self._hasher.spans(
            word_hashes, first_idx[is_slot], last_idx[is_slot] + 1
        )

        base_offsets = np.repeat(text_offsets[:-1], np.diff(row_offsets))
        starts = starts - base_offsets
        ends = ends - base_offsets
        template = Template(
            tokens,
            slots,
            starts[first_idx],
            ends[last_idx],
            np.searchsorted(first_idx, row_offsets),
        )
        return template, Template(
            word_hashes, np.zeros_like(word_hashes), starts, ends, row_offsets
        )


def _classify_characters(char_table: np.ndarray) -> np.ndarray:
    char_classes = np.full(len(char_table), _GAP, np.uint8)
    char_classes[np.char.isalpha(char_table)] = _LETTER
    char_classes[_CJK_RANGE][char_classes[_CJK_RANGE] == _LETTER] = _SIGN
    char_classes[np.char.isdigit(char_table)] = _DIGIT
    char_classes[
        [ord(symbol) for symbol in UNIT_SYMBOLS if ord(symbol) < len(char_table)]
    ] = _SIGN
    return char_classes
