"""Noisy-channel deobfuscation of words obscured by leetspeak, spacing or repeated letters.

Each observed character can be kept, replaced with a similar-looking letter or deleted, each at a cost, so a word
forms a lattice of candidates. Viterbi decoding finds the path that minimises the sum of the edit costs and the
surprisal under a character-level language model trained on the corpus. Costs are in nats.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.batches import (
    EncodedWords,
    build_character_table,
    to_code_points,
    concat_ranges,
    mark_run_starts,
    split_batches,
    lengths_to_offsets,
    iter_text_slices,
)
from feedwright.llm.corpus import map_texts, sanitize_text

# Candidate letters for each character: leetspeak, masked vowels, and Cyrillic and Greek homoglyphs.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{"!": "il", "$": "s", "*": "aeiou", "+": "t", "@": "a", "|": "il", "€": "e"},
    **{
        "α": "a",
        "ι": "i",
        "ο": "o",
        "а": "a",
        "е": "e",
        "о": "o",
        "р": "p",
        "с": "c",
        "у": "y",
        "х": "x",
        "і": "i",
    },
}
# Characters inserted between letters to space out a word. The last two are a soft hyphen and a zero-width space.
SEPARATOR_CHARS = " *,-./_~\u00ad\u200b"

# The model's alphabet: a word boundary (0), a to z ignoring accents, and one symbol for all other letters.
ORDER, SYMBOLS = 5, 28
_NUM_CONTEXTS = SYMBOLS ** (ORDER - 1)
_STEPS_PER_NAT = 8

_SWAP, _KEEP_LOOK_ALIKE = 1.0, 9.0
_DROP_SECOND = 7.0
_DROP_IN_STRETCH = 1.0
_KEEP_THIRD = 6.0
_DROP_SPACER, _KEEP_IN_SPACED = 7.0, 2.0
_EMPTY_CODE_POINT = 0
# Longer words are decoded in chunks of this many characters.
_CHUNK_LENGTH = 128
# Bytes of text decoded per batch. The lattices use about 30 times as much memory.
DECODED_BYTES = 2**20


def fit_character_model(docs: DataFrame, text_column: str = "text") -> Broadcast:
    """Fit a character 5-gram model on the words in ``docs`` and broadcast its surprisal table.

    Uses Witten-Bell interpolation. The table has a fixed size of 17 MB. An empty corpus yields a uniform model.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = EncodedWords.split(batch["text"])
            code_points, offsets = to_code_points(pc.utf8_lower(words.vocabulary))
            counts = np.repeat(
                np.bincount(words.codes, minlength=len(offsets) - 1), np.diff(offsets)
            )
            ngrams = pa.table(
                {
                    "gram": _encode_ngrams(
                        _build_symbol_table(code_points)[code_points]
                    ),
                    "uses": counts,
                }
            )
            yield from ngrams.group_by("gram", use_threads=False).aggregate(
                [("uses", "sum")]
            ).to_batches()

    partial_counts = map_texts(
        docs.select(sanitize_text(text_column).alias("text")),
        count_ngrams,
        "gram INT, uses_sum BIGINT",
    )
    totals = (
        partial_counts.where("gram != 0")
        .groupBy("gram")
        .agg(F.sum("uses_sum").alias("uses"))
        .toArrow()
    )
    return docs.sparkSession.sparkContext.broadcast(
        _compute_surprisals(totals["gram"].to_numpy(), totals["uses"].to_numpy())
    )


def deobfuscate_text(text: Column | str, model: Broadcast) -> Column:
    """Lowercase the text and restore its obfuscated words. Null input returns an empty string."""

    @F.arrow_udf("STRING")
    def deobfuscate_udf(texts: pa.Array) -> pa.Array:
        results = []
        for rows in iter_text_slices(texts, DECODED_BYTES):
            words, code_points, offsets = deobfuscate_words(texts[rows], model.value)
            lengths = np.diff(offsets)[words.codes]
            batch_code_points = code_points[
                concat_ranges(offsets[words.codes], lengths)
            ]
            parts = np.split(
                batch_code_points, lengths_to_offsets(lengths)[words.starts[1:-1]]
            )
            results += [part.tobytes().decode("utf-32-le") for part in parts]
        return pa.array(results, pa.string())

    return deobfuscate_udf(sanitize_text(text))


def deobfuscate_words(
    texts: pa.Array, surprisals: np.ndarray
) -> tuple[EncodedWords, np.ndarray, np.ndarray]:
    """Return the words in ``texts`` and the best decoding of each distinct word as a ragged array of code points."""
    words = _join_spaced_letters(EncodedWords.cut(texts))
    code_points, offsets = to_code_points(pc.utf8_lower(words.vocabulary))
    positions, candidates, costs = _build_lattice(code_points, offsets)
    is_word_end = np.zeros(len(code_points), bool)
    is_word_end[offsets[1:] - 1] = True
    decoded = code_points.copy()
    decoded[positions] = viterbi_decode(
        candidates, costs, is_word_end[positions], surprisals
    )
    keep_mask = ~is_word_end & (
        (decoded != _EMPTY_CODE_POINT) | (code_points == _EMPTY_CODE_POINT)
    )
    return words, decoded[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def viterbi_decode(
    candidates: np.ndarray,
    costs: np.ndarray,
    is_word_end: np.ndarray,
    surprisals: np.ndarray,
) -> np.ndarray:
    """Find the minimum-cost path through each word's lattice, vectorised across all words.

    Each row of ``candidates`` holds the candidate code points for one character, with 0 meaning deletion. Only
    entries with finite ``costs`` are valid. ``is_word_end`` marks each word's last row. A state consists of a word
    and its most recently emitted symbols.
    """
    symbols = _build_symbol_table(candidates)[candidates]
    is_word_end = is_word_end.copy()
    word_lengths = np.diff(np.flatnonzero(is_word_end), prepend=-1)
    is_word_end[
        concat_ranges(np.ones_like(word_lengths), word_lengths) % _CHUNK_LENGTH == 0
    ] = True
    row = np.flatnonzero(np.roll(is_word_end, 1))
    context = np.zeros(len(row), np.int64)
    path_cost = np.zeros(len(row), np.float32)
    state = np.arange(len(row))
    backpointers = []
    while len(row):
        source, option = np.nonzero(np.isfinite(costs[row]))
        row, context = row[source], context[source]
        emits = candidates[row, option] != _EMPTY_CODE_POINT
        symbol = symbols[row, option]
        ngram = context * SYMBOLS + symbol
        path_cost = (
            path_cost[source]
            + costs[row, option]
            + emits * surprisals[ngram] / np.float32(_STEPS_PER_NAT)
        )
        context = np.where(emits, ngram % _NUM_CONTEXTS * (symbol > 0), context)
        order = np.lexsort((path_cost, state_keys := row * _NUM_CONTEXTS + context))
        best = order[mark_run_starts(state_keys[order])]
        row = row[best]
        context = context[best]
        path_cost = path_cost[best]

        final_states = np.flatnonzero(is_word_end[row])
        final_states = final_states[
            np.lexsort((path_cost[final_states], row[final_states]))
        ]
        backpointers.append(
            (
                row,
                option[best],
                state[source[best]],
                final_states[mark_run_starts(row[final_states])],
            )
        )
        state = np.flatnonzero(~is_word_end[row])
        row = row[state] + 1
        context = context[state]
        path_cost = path_cost[state]

    decoded = np.zeros(len(candidates), candidates.dtype)
    path_states = np.zeros(0, np.int64)
    for row, option, parent, best_final_states in reversed(backpointers):
        path_states = np.concatenate([path_states, best_final_states])
        decoded[row[path_states]] = candidates[row[path_states], option[path_states]]
        path_states = parent[path_states]
    return decoded


def _build_symbol_table(code_points: np.ndarray) -> np.ndarray:
    table = np.char.isalpha(build_character_table(code_points)) * np.uint8(SYMBOLS - 1)
    for code_point in np.flatnonzero(table[:0x250]).tolist():
        if "a" <= (base := unicodedata.normalize("NFD", chr(code_point))[0]) <= "z":
            table[code_point] = ord(base) - ord("a") + 1
    return table


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Encode each symbol and its context as one integer. The context never crosses a word boundary."""
    ngrams = symbols.astype(np.int32)
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, ORDER):
        lagged_symbols = np.roll(symbols, lag)
        in_word &= lagged_symbols > 0
        ngrams += (lagged_symbols * in_word).astype(np.int32) * SYMBOLS**lag
    return ngrams


def _compute_surprisals(ngrams: np.ndarray, ngram_counts: np.ndarray) -> np.ndarray:
    def to_quantized_surprisal(probs: np.ndarray) -> np.ndarray:
        return np.minimum(np.rint(-np.log(probs) * _STEPS_PER_NAT), 255).astype(
            np.uint8
        )

    seen_contexts, probs = np.zeros(1, np.int64), np.full((1, SYMBOLS), 1 / SYMBOLS)
    table = to_quantized_surprisal(probs)
    for order in range(1, ORDER + 1):
        contexts, row = np.unique(
            ngrams % SYMBOLS**order // SYMBOLS, return_inverse=True
        )
        counts = np.bincount(
            row * SYMBOLS + ngrams % SYMBOLS, ngram_counts, len(contexts) * SYMBOLS
        ).reshape(-1, SYMBOLS)
        num_successors = np.count_nonzero(counts, axis=1, keepdims=True)
        lower_order_probs = probs[np.searchsorted(seen_contexts, contexts % len(table))]
        seen_contexts, probs = contexts, (
            counts + num_successors * lower_order_probs
        ) / (counts.sum(axis=1, keepdims=True) + num_successors)
        table = np.tile(table, (SYMBOLS ** (order - 1) // len(table), 1))
        table[seen_contexts] = to_quantized_surprisal(probs)
    table[0, 0] = 0
    return table.ravel()


def _join_spaced_letters(words: EncodedWords) -> EncodedWords:
    """Merge runs of three or more single-character words into one word so that they share a lattice."""
    is_single_char = pc.match_substring_regex(
        words.vocabulary, r"^\s*[\"(]?[\pL\pN@$!|]$"
    ).to_numpy(False)[words.codes]
    is_continuation = pc.match_substring_regex(
        words.vocabulary, r"^ [\pL\pN@$!|]\pP*$"
    ).to_numpy(False)[words.codes]
    merge_mask = np.append(is_continuation & np.roll(is_single_char, 1), False)
    merge_mask[words.starts] = False
    merge_mask &= np.roll(merge_mask, 1) | np.roll(merge_mask, -1)
    run_starts, run_ends = np.flatnonzero(np.diff(merge_mask)).reshape(-1, 2).T
    letters = words.vocabulary.take(
        words.codes[concat_ranges(run_starts, run_ends - run_starts + 1)]
    )
    runs = pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(run_ends - run_starts + 1), letters
        ),
        "",
    )
    codes = words.codes.copy()
    codes[run_starts] = len(words.vocabulary) + np.arange(len(run_starts))
    return EncodedWords(
        pa.concat_arrays([words.vocabulary, runs]),
        codes[~merge_mask[:-1]],
        lengths_to_offsets(~merge_mask[:-1])[words.starts],
    )


def _build_lattice(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the character positions, candidates and costs for all words with more than one possible decoding.

    Option 0 keeps the character, option 1 deletes it, and the remaining options substitute a letter.
    """
    characters = build_character_table(code_points)
    homoglyph_index = np.zeros(len(characters), np.uint8)
    substitutions = np.zeros(
        (len(HOMOGLYPHS) + 1, max(map(len, HOMOGLYPHS.values()))), np.uint32
    )
    for index, (character, letters) in enumerate(HOMOGLYPHS.items(), 1):
        homoglyph_index[ord(character) : ord(character) + 1] = index
        substitutions[index, : len(letters)] = list(map(ord, letters))

    def is_in_charset(charset: str) -> np.ndarray:
        return np.isin(characters, list(charset))[code_points]

    def any_in_word(mask: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.diff(lengths_to_offsets(mask)[offsets]) > 0, np.diff(offsets)
        )

    is_letter = np.char.isalpha(characters)[code_points]
    is_word_char = is_letter | is_in_charset("0123456789$@€")
    is_replaceable = (homoglyph_index[code_points] > 0) & (
        is_word_char | np.roll(is_word_char, -1)
    )
    is_word_char |= is_replaceable & (code_points != ord("*"))
    is_separator = (
        is_in_charset(SEPARATOR_CHARS)
        & np.roll(is_word_char, 1)
        & np.roll(is_word_char, -1)
    )
    is_letter_spacing = (
        is_separator & ~np.roll(is_word_char, 2) & ~np.roll(is_word_char, -2)
    )
    is_repeat = is_word_char & (code_points == np.roll(code_points, 1))
    is_excess_repeat = is_repeat & np.roll(is_repeat, 1)
    in_latin_word = any_in_word((code_points >= ord("a")) & (code_points <= ord("z")))
    positions = np.flatnonzero(
        any_in_word(is_replaceable | is_separator | is_repeat) & in_latin_word
    )

    candidates = np.column_stack(
        [
            code_points[positions],
            np.zeros_like(code_points[positions]),
            substitutions[
                homoglyph_index[code_points[positions]] * is_replaceable[positions]
            ],
        ]
    )
    costs = np.where(candidates > 0, _SWAP, np.inf).astype(np.float32)
    costs[:, 0] = np.select(
        [
            is_letter_spacing[positions],
            is_replaceable[positions],
            is_excess_repeat[positions],
        ],
        [_KEEP_IN_SPACED, _KEEP_LOOK_ALIKE, _KEEP_THIRD],
    )
    deletion_masks = (
        is_letter_spacing | is_excess_repeat,
        is_separator,
        is_repeat & np.roll(is_repeat, -1),
        is_repeat,
    )
    costs[:, 1] = np.select(
        [mask[positions] for mask in deletion_masks],
        [0, _DROP_SPACER, _DROP_IN_STRETCH, _DROP_SECOND],
        np.inf,
    )
    return positions, candidates, costs
