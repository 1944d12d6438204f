"""Vectorised NumPy operations on batches of text that avoid Python loops over words or characters.

A ragged array is stored as flat values plus offsets: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task processes at once. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 4 * 2**20
_HASH_BASE = 0x9E3779B97F4A7C15


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with about ``max_bytes`` of text each."""
    _, offsets = to_ragged_bytes(texts)
    boundaries = np.flatnonzero(mark_run_starts(offsets[:-1] // max_bytes))
    return (
        slice(start, end) for start, end in pairwise([*boundaries.tolist(), len(texts)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that each holds about ``max_bytes`` in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], max_bytes)
    )


def release_memory() -> None:
    """Release unused memory to the OS. Python workers outlive their tasks and would otherwise retain it while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of non-null strings or binaries as a ragged array of bytes."""
    _, offsets_buffer, data_buffer = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_arrow_binary(
    values: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.binary()
) -> pa.Array:
    """Convert a ragged array to an Arrow binary or string array holding the bytes of each row."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        dtype,
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))],
    )


def to_arrow_list(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null strings to a ragged array of code points, terminating each row with a line feed."""
    joined = "\n".join([*texts.to_numpy(zero_copy_only=False), ""])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy() + 1
    )


def build_character_table(code_points: np.ndarray) -> np.ndarray:
    """Return all characters up to the largest of ``code_points``, for building lookup tables with ``np.char``."""
    return np.arange(int(code_points.max(initial=0)) + 1, dtype=np.uint32).view("U1")


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: ``codes`` index into ``vocabulary``, so each distinct word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace, dropping empty tokens."""
        tokens = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.binary_length(tokens.flatten()).to_numpy() > 0
        offsets = lengths_to_offsets(is_nonempty)[
            lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
        ]
        return cls.of(tokens.flatten().filter(is_nonempty), offsets)

    @classmethod
    def cut(cls, texts: pa.Array) -> EncodedWords:
        """Split texts losslessly into words that keep their leading whitespace.

        A boundary lies between a character that is definitely not whitespace and a following space, tab or line
        ending. It depends only on those two characters.
        """
        data, offsets = to_ragged_bytes(texts)
        candidates = np.flatnonzero((data[1:] <= 0x20) & (data[:-1] > 0x20)) + 1
        # Every non-ASCII whitespace character has one of these values as its second-to-last byte.
        is_ambiguous = (data[candidates - 1] >= 0x80) & np.isin(
            data[candidates - 2], [0x80, 0x81, 0x9A, 0xC2]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            candidates[np.isin(data[candidates], list(b" \t\n\r")) & ~is_ambiguous]
        ] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls.of(
            to_arrow_binary(data, boundaries, pa.string()),
            np.searchsorted(boundaries, offsets),
        )

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        """Dictionary-encode a ragged array of already split words."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def joined(self, replacements: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word with its entry in ``replacements`` and return the texts as a ragged array of bytes."""
        data, offsets = to_ragged_bytes(replacements.take(self.codes))
        return data, offsets[self.starts]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RollingHash:
    """Karp-Rabin hashes modulo 2**64. Prefix sums give the hash of any span in constant time."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(0, np.uint64)

    def spans(
        self, values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each ``values[start:end]``."""
        if len(self._powers) <= len(values):
            self._powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
            self._inverses = np.cumprod(
                np.full(len(values) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
            )
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, self._powers[: len(values)], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        return splitmix64(
            (prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts]
        )

    def windows(self, values: np.ndarray, width: int) -> np.ndarray:
        """Return the hash of each sliding window of ``width`` values."""
        return self.spans(
            values, slice(max(len(values) - width + 1, 0)), slice(width, None)
        )


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per ``bucket``, with that bucket's values from each column packed into a binary.

    Shuffling packed rows moves little more than the raw values; one row per value would triple the shuffle size.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_starts = np.flatnonzero(mark_run_starts(buckets[order]))
    offsets = np.append(bucket_starts, len(order))
    packed = {
        name: to_arrow_binary(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[bucket_starts]].astype(np.int64), **packed}
    )


def unpack_column(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Unpack a binary column produced by ``pack_by_bucket`` into a flat array."""
    return np.frombuffer(
        b"".join(
            to_ragged_bytes(chunk)[0] for chunk in table[column].chunks if len(chunk)
        ),
        dtype,
    )
