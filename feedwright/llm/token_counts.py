"""Exact token counts, updated incrementally after edits without re-encoding the whole document.

A tokenizer never merges across pre-token boundaries, so a document's count is the sum over short chunks of
pre-tokens. These chunks are the leaves of a segment tree of character and token counts, stored alongside the text.
An edit locates the affected leaves by character count, re-encodes them, and updates their ancestors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from feedwright.llm.batches import EncodedWords, iter_text_slices
from feedwright.llm.corpus import sanitize_text
from feedwright.llm.tokenization import ID_BYTES, WordEncoder
from feedwright.scale.lookup import CheckpointedTable

WORDS_PER_LEAF = 8
# The tree is rebuilt when an edit would put more than this many words in a leaf.
_MAX_WORDS_PER_LEAF = 8 * WORDS_PER_LEAF
_WORD_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\n\r])")
_COUNT_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "tree": pa.binary(),
        "n_tokens": pa.int64(),
        "n_tokens_before": pa.int64(),
        "reencoded_chars": pa.int64(),
    }
)


def count_tokens(
    text: Column | str,
    tokenizer: Broadcast,
    tree: Column | None = None,
    edits: Column | None = None,
) -> Column:
    """Apply ``edits`` to ``text`` and count its tokens, without a shuffle.

    Returns a struct of the edited ``text``, its ``tree``, ``n_tokens``, ``n_tokens_before`` and ``reencoded_chars``.

    ``tree`` must come from an earlier count with the same text and tokenizer. If it is null, the whole text is
    encoded once to build it. ``edits`` is an array of (``start``, ``removed``, ``inserted``) applied in order, with
    positions in code points of the text after the preceding edits. Ranges are clamped to the text. A null text or
    insertion is treated as empty, a null ``removed`` as 0, and an edit with a null ``start`` is skipped.
    """

    @F.arrow_udf(from_arrow_type(_COUNT_RESULT_TYPE))
    def count(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = WordEncoder(tokenizer.value)
        for texts, trees, edit_lists in batches:
            for rows in iter_text_slices(texts):
                docs = zip(
                    _load_or_build_trees(texts[rows], trees[rows], encoder),
                    edit_lists[rows].to_pylist(),
                )
                yield pa.array(
                    [
                        _apply_edits(doc_tree, doc_edits or (), encoder)
                        for doc_tree, doc_edits in docs
                    ],
                    _COUNT_RESULT_TYPE,
                )

    no_edits = F.lit(None).cast(
        "ARRAY<STRUCT<start: BIGINT, removed: BIGINT, inserted: STRING>>"
    )
    tree = F.lit(None).cast("binary") if tree is None else tree
    return count(sanitize_text(text), tree, no_edits if edits is None else edits)


def apply_edit_log(
    counts_df: DataFrame, log_df: DataFrame, tokenizer: Broadcast
) -> DataFrame:
    """Apply the edits in ``log_df`` to ``counts_df`` (``doc_id``, ``text``, ``tree``) and update the token counts.

    ``log_df`` has ``doc_id``, ``edit_no``, ``start``, ``removed`` and ``inserted``. Identical rows are deduplicated,
    ties on ``edit_no`` are broken by the other columns, and edits with null or unknown IDs are ignored. Returns
    ``doc_id`` and the fields of ``count_tokens``, so the result can be passed back in with the next log.
    """
    sorted_edits = F.sort_array(
        F.collect_set(F.struct("edit_no", "start", "removed", "inserted"))
    ).alias("edits")
    edits_by_doc = CheckpointedTable.of(
        log_df.where("doc_id IS NOT NULL").groupBy("doc_id").agg(sorted_edits)
    )
    joined_df = edits_by_doc.attach(
        counts_df.select("doc_id", "text", "tree"),
        ["doc_id"],
        "left",
        spread_by=["doc_id"],
    )
    updated_counts = count_tokens("text", tokenizer, F.col("tree"), F.col("edits"))
    return joined_df.select("doc_id", updated_counts.alias("counted")).select(
        "doc_id", "counted.*"
    )


class TokenCountTree:
    """A text and its segment tree of character and token counts.

    ``sums[node]`` holds both counts for a node's subtree. The root is node 1, the children of ``n`` are ``2n`` and
    ``2n + 1``, and the leaves occupy the second half of the array.
    """

    def __init__(self, text: str, sums: np.ndarray) -> None:
        if sums[1, 0] != len(text):
            raise ValueError("The tree was built for another text")
        self.text, self.sums = text, sums

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def edit(
        self, start: int, removed: int, inserted: str, encoder: WordEncoder
    ) -> int:
        """Replace ``removed`` characters at ``start`` with ``inserted``; return the number of re-encoded characters.

        A word boundary depends on the characters on both sides of it. The edited range is therefore extended by one
        character each way when selecting leaves, so the outer boundaries of the re-encoded region stay valid.
        """
        start = min(max(start, 0), len(self.text))
        end = min(start + max(removed, 0), len(self.text))
        first, region_start = self._leaf_at(max(start - 1, 0))
        last, region_end = self._leaf_at(end)
        region_end += int(self.sums[last, 0])
        region = self.text[region_start:start] + inserted + self.text[end:region_end]
        self.text = self.text[:region_start] + region + self.text[region_end:]

        word_sizes = np.array(
            [(len(word), encoder.count(word)) for word in _WORD_BOUNDARY.split(region)]
        )
        words_per_leaf = -(-len(word_sizes) // (last - first + 1))
        if words_per_leaf > _MAX_WORDS_PER_LEAF:
            leaves = [
                self.sums[len(self.sums) // 2 : first],
                _build_leaves(word_sizes, WORDS_PER_LEAF),
                self.sums[last + 1 :],
            ]
            self.sums = _build_segment_tree(
                np.concatenate([part[part[:, 0] > 0] for part in leaves])
            )
            return len(region)
        leaves = _build_leaves(word_sizes, words_per_leaf)
        self.sums[first : last + 1] = 0
        self.sums[first : first + len(leaves)] = leaves
        _update_ancestor_sums(self.sums, first, last)
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` (the last non-empty leaf if past the end) and its start offset."""
        node, offset, char_counts = 1, 0, self.sums[:, 0]
        while 2 * node < len(char_counts):
            node *= 2
            if position >= offset + char_counts.item(node) and char_counts.item(
                node + 1
            ):
                offset = offset + char_counts.item(node)
                node = node + 1
        return node, offset


def _build_leaves(word_sizes: np.ndarray, words_per_leaf: int) -> np.ndarray:
    return np.add.reduceat(word_sizes, np.arange(0, len(word_sizes), words_per_leaf))


def _build_segment_tree(leaves: np.ndarray) -> np.ndarray:
    first_leaf = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = np.zeros((2 * first_leaf, 2), "<i4")
    sums[first_leaf : first_leaf + len(leaves)] = leaves
    _update_ancestor_sums(sums, first_leaf, len(sums) - 1)
    return sums


def _update_ancestor_sums(sums: np.ndarray, first: int, last: int) -> None:
    while first > 1:
        first, last = first // 2, last // 2
        sums[first : last + 1] = (
            sums[2 * first : 2 * last + 2 : 2] + sums[2 * first + 1 : 2 * last + 2 : 2]
        )


def _load_or_build_trees(
    texts: pa.Array, trees: pa.Array, encoder: WordEncoder
) -> Iterator[TokenCountTree]:
    words = EncodedWords.cut(texts.filter(trees.is_null()))
    token_counts = (
        pc.binary_length(encoder.packed_ids(words.vocabulary)).to_numpy() // ID_BYTES
    )
    word_sizes = np.column_stack(
        [pc.utf8_length(words.vocabulary).to_numpy(), token_counts]
    )[words.codes]
    new_trees = (
        _build_segment_tree(_build_leaves(word_sizes[start:end], WORDS_PER_LEAF))
        for start, end in pairwise(words.starts.tolist())
    )
    for text, tree in zip(texts.to_pylist(), trees.to_pylist()):
        yield TokenCountTree(
            text,
            (
                next(new_trees)
                if tree is None
                else np.frombuffer(tree, "<i4").reshape(-1, 2).copy()
            ),
        )


def _apply_edits(
    tree: TokenCountTree, edits: list[dict | None], encoder: WordEncoder
) -> tuple:
    n_tokens_before = tree.tokens
    valid_edits = (edit for edit in edits if edit and edit["start"] is not None)
    reencoded_chars = sum(
        tree.edit(edit["start"], edit["removed"] or 0, edit["inserted"] or "", encoder)
        for edit in valid_edits
    )
    return tree.text, tree.sums.tobytes(), tree.tokens, n_tokens_before, reencoded_chars
