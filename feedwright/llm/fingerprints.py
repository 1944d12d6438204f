"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for each character ``k``-gram, and the minimum of every ``window`` consecutive hashes is
selected along with its position. Two texts with a common substring of ``window + k - 1`` characters are guaranteed
to share a selected hash, and matches shorter than ``k`` characters are never detected. About ``2 / (window + 1)``
of the hashes are selected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.llm.batches import (
    RollingHash,
    to_arrow_list,
    mark_run_starts,
    lengths_to_offsets,
)
from feedwright.llm.corpus import sanitize_text

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def winnow(text: Column | str, k: int = 16, window: int = 24) -> Column:
    """Compute a fingerprint: the selected ``hashes``, their ``positions`` in code points, and a hex ``digest`` of both.

    A text with fewer than ``window`` hashes keeps only the minimum. A text shorter than ``k`` characters, including
    an empty one, is hashed whole. Null is treated as empty. Hashing is sensitive to case and whitespace, so
    normalise the text first to ignore them. Does not trigger a shuffle.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be at least 1")

    @F.arrow_udf("STRUCT<hashes: ARRAY<BIGINT>, positions: ARRAY<INT>, digest: STRING>")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        hasher = RollingHash()
        hashes = [np.zeros(0, np.int64)]
        positions = [np.zeros(0, np.int32)]
        digests = []
        for text_scalar in texts:
            code_points = np.frombuffer(
                text_scalar.as_py().encode("utf-32-le"), np.uint32
            )
            kgram_hashes = hasher.windows(code_points, min(k, len(code_points)))
            positions.append(find_rightmost_minima(kgram_hashes, window))
            hashes.append(kgram_hashes[positions[-1]].view(np.int64))
            digests.append(
                xxhash.xxh3_128_hexdigest(
                    hashes[-1].tobytes() + positions[-1].tobytes()
                )
            )
        offsets = lengths_to_offsets([len(text_hashes) for text_hashes in hashes[1:]])
        list_arrays = (
            to_arrow_list(np.concatenate(parts), offsets)
            for parts in (hashes, positions)
        )
        return pa.StructArray.from_arrays(
            [*list_arrays, pa.array(digests, pa.string())],
            ["hashes", "positions", "digest"],
        )

    return fingerprint_udf(sanitize_text(text))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, from 0 to 1. Identical texts score 1."""
    intersection = F.array_intersect(left["hashes"], right["hashes"])
    union = F.array_union(left["hashes"], right["hashes"])
    return F.size(intersection) / F.size(union)


def find_matches(left: Column, right: Column) -> Column:
    """Return the first ``position`` and ``other_position`` of each shared hash, ordered by position in ``left``.
    Matching is sort-based, so it scales to very long texts. Returns null if either fingerprint is null.
    """

    @F.arrow_udf("ARRAY<STRUCT<position: INT, other_position: INT>>")
    def find_matches_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        matches = [
            _find_shared_positions(a, b) if a.is_valid and b.is_valid else None
            for a, b in zip(left_batch, right_batch)
        ]
        return pa.array(
            matches,
            pa.list_(pa.struct({"position": pa.int32(), "other_position": pa.int32()})),
        )

    return find_matches_udf(left, right)


def find_rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the sliding-window minima, choosing the rightmost on ties.

    Hashes are ranked by their upper 32 bits. The lower 32 bits are replaced with the inverted position, so a plain
    minimum breaks ties. Doubling the width on each pass yields the minima of all windows in a few passes.
    """
    keys = (hashes | _LOW_32_BITS_MASK) - np.arange(len(hashes), dtype=np.uint64)
    width, window = 1, min(window, len(hashes))
    while width < window:
        step = min(width, window - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return (~keys[mark_run_starts(keys)] & _LOW_32_BITS_MASK).astype(np.int32)


def _find_shared_positions(
    left: pa.StructScalar, right: pa.StructScalar
) -> list[tuple[int, int]]:
    _, left_indices, right_indices = np.intersect1d(
        left["hashes"].values, right["hashes"].values, return_indices=True
    )
    left_positions, right_positions = (
        side["positions"].values.to_numpy() for side in (left, right)
    )
    return sorted(
        zip(
            left_positions[left_indices].tolist(),
            right_positions[right_indices].tolist(),
        )
    )
