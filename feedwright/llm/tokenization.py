"""Batch tokenization that encodes each distinct word only once."""

from __future__ import annotations

import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from feedwright import storage
from feedwright.llm.batches import EncodedWords, to_arrow_binary, to_ragged_bytes

ID_BYTES = 4
_REMEMBERED_WORDS, _REMEMBERED_CHARS = 340_000, 40
_LATIN_LETTERS = "".join(
    letter for letter in map(chr, range(0x100)) if letter.isalpha()
)
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")
_TRAILING_PUNCTUATION = '.,;:!?")]#$%&*'
_PROBE_TEXT = (
    "It's  12.50  €, isn't it?\n\n Grüße aus Köln, McCoy\tand 日本 語 \r\nend "
)


def broadcast_tokenizer(
    spark: SparkSession, name: str, directory: str | None = None
) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file to the executors. ``directory`` defaults to ``$TOKENIZER_DIR``.

    It must be a BPE tokenizer whose tokens never span a word and the whitespace after it, which holds for most.
    """
    path = f"{directory or os.environ['TOKENIZER_DIR']}/{name}"
    tokenizer_json = (
        storage.read_text(spark, path)
        if "://" in path
        else Path(path).read_text(encoding="utf-8")
    )
    if not WordEncoder(tokenizer_json).agrees_with_tokenizer(_PROBE_TEXT):
        raise ValueError(f"{path} cannot be applied word by word")
    return spark.sparkContext.broadcast(tokenizer_json)


class WordEncoder:
    """Produces the same token IDs as its tokenizer with ``add_special_tokens=False``, caching recent words."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._spelling = [self._spelled(chr(code_point)) for code_point in range(0x100)]
        self._spelling[ord(" ")] = self._spelled(" a").removesuffix(self._spelled("a"))
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of non-null ``texts`` as a ragged array."""
        words = EncodedWords.cut(texts)
        data, offsets = words.joined(self.packed_ids(words.vocabulary))
        return data.view("<u4"), offsets // ID_BYTES

    def packed_ids(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of each word from ``EncodedWords.cut``, packed as little-endian uint32 values.

        Punctuation after a plain word is a separate pre-token, so the two are encoded separately.
        """
        data, offsets = to_ragged_bytes(words)
        stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
        stem_ends = np.where(
            _is_plain_word(stems),
            offsets[:-1] + pc.binary_length(stems).to_numpy(),
            offsets[1:],
        )
        part_offsets = np.insert(offsets, np.arange(1, len(offsets)), stem_ends)
        parts = EncodedWords.of(
            to_arrow_binary(data, part_offsets, pa.string()),
            2 * np.arange(len(offsets)),
        )
        unique_parts = zip(
            parts.vocabulary.to_numpy(zero_copy_only=False),
            _is_plain_word(parts.vocabulary).tolist(),
        )
        get_cached = self._known.get
        encode_word = self._learn
        packed = pa.array(
            [
                get_cached(part) or encode_word(part, is_plain)
                for part, is_plain in unique_parts
            ],
            pa.binary(),
        )
        return to_arrow_binary(*parts.joined(packed))

    def count(self, word: str) -> int:
        """Return the token count of a single word, as split by ``EncodedWords.cut``."""
        return (
            len(
                self._known.get(word)
                or self._learn(word, bool(_PLAIN_WORD.fullmatch(word)))
            )
            // ID_BYTES
        )

    def agrees_with_tokenizer(self, text: str) -> bool:
        ids, _ = self.encode(pa.array([text]))
        return (
            ids.tolist() == self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _learn(self, word: str, is_plain: bool) -> bytes:
        """Encode ``word`` and cache its token IDs if it is short enough.

        A plain word is a single pre-token, so it skips normalization and pre-tokenization, the slowest steps.
        """
        if is_plain:
            ids = array(
                "I", [token.id for token in self._merge(word.translate(self._spelling))]
            ).tobytes()
        else:
            ids = array(
                "I", self._tokenizer.encode(word, add_special_tokens=False).ids
            ).tobytes()
        if len(self._known) >= _REMEMBERED_WORDS:
            self._known.clear()
        if len(word) <= _REMEMBERED_CHARS:
            self._known[word] = ids
        return ids

    def _spelled(self, text: str) -> str:
        """Return ``text`` after normalization and pre-tokenization, as the tokenizer's model receives it."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        )


def _is_plain_word(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, f"^{_PLAIN_WORD.pattern}$").to_numpy(
        zero_copy_only=False
    )
