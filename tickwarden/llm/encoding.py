"""Encode texts with the `tokenizers` library, caching the token ids of each distinct word.

A byte-level tokenizer splits a text into pre-tokens and encodes each independently. Some of those boundaries can be
detected from the two adjacent characters. Splitting there gives *segments*, mostly single words, whose ids don't
depend on context. Other tokenizer types receive each text unsplit.
"""

import os
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from tickwarden.llm import ragged
from tickwarden.llm.tasks import split_by_weight

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# DataFrames always store token ids as a binary value of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_MEMO_BYTES = 8 * 2**20
_BYTES_PER_CALL = 2**11
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_STOPS = b".,;:!?"
_SPACE_OR_STOP = bytes(byte in b" " + _STOPS for byte in range(256))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


class EncodedSegments(NamedTuple):
    """A batch of texts, split into segments and encoded."""

    data: np.ndarray
    byte_bounds: np.ndarray
    ids: np.ndarray
    id_bounds: np.ndarray
    text_bounds: np.ndarray


class Encoder:
    """A tokenizer with a bounded cache of encoded segments. Texts are never truncated or padded."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _splits_at_word_ends(self._tokenizer)
        self._known = pa.array([], pa.large_binary())
        self._lengths = np.zeros(0, np.int32)
        self._ids = np.zeros(0, ID_TYPE)

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the bounds of each text."""
        segments = self.segments(texts)
        bounds = segments.id_bounds[segments.text_bounds]
        return np.insert(segments.ids, bounds[1:], end_id), bounds + np.arange(
            len(bounds)
        )

    def segments(self, texts: pa.Array) -> EncodedSegments:
        """Split and encode texts. Text `i` has segments `text_bounds[i]` up to `text_bounds[i + 1]`, none if empty."""
        data, bounds = ragged.from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = True
        if self._can_cut:
            is_boundary[_find_word_ends(data)] = True
        byte_bounds = np.flatnonzero(is_boundary)
        cache_indices = self._recall(ragged.to_binary(data, byte_bounds))
        lengths = self._lengths[cache_indices]
        ids = self._ids[
            ragged.concat_ranges(
                ragged.lengths_to_bounds(self._lengths)[cache_indices], lengths
            )
        ]
        self._forget()
        return EncodedSegments(
            data,
            byte_bounds,
            ids,
            ragged.lengths_to_bounds(lengths),
            np.searchsorted(byte_bounds, bounds),
        )

    def _recall(self, segments: pa.Array) -> np.ndarray:
        """Return each segment's cache index, encoding and caching any misses.

        Cache entries are looked up in the batch because the batch needs the smaller hash table.
        """
        encoded = segments.dictionary_encode()
        batch_indices = (
            pc.index_in(self._known, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(encoded.dictionary.take(misses))
        return cache_indices[encoded.indices.to_numpy()]

    def _learn(self, new_segments: pa.Array) -> None:
        lengths, ids = [self._lengths], [self._ids]
        for chunk in split_by_weight(
            pc.binary_length(new_segments).to_numpy(), _BYTES_PER_CALL
        ):
            strings = [
                segment.decode()
                for segment in new_segments[chunk].to_numpy(zero_copy_only=False)
            ]
            encoding = self._tokenizer.encode(
                strings, is_pretokenized=True, add_special_tokens=False
            )
            lengths.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(strings)
                ).astype(np.int32)
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
        self._lengths, self._ids = np.concatenate(lengths), np.concatenate(ids)
        self._known = pa.concat_arrays([self._known, new_segments])

    def _forget(self) -> None:
        """Evict a full cache down to 75% of its limit, keeping the oldest segments as they include the frequent ones."""
        data, bounds = ragged.from_binary(self._known)
        if len(data) > _MEMO_BYTES:
            n_retained = int(np.searchsorted(bounds, _MEMO_BYTES * 3 // 4)) - 1
            self._known, self._lengths = (
                self._known[:n_retained],
                self._lengths[:n_retained],
            )
            self._ids = self._ids[: self._lengths.sum()]


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file, by default `DEFAULT_TOKENIZER` in the directory `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, whose cache is reused across tasks."""
    # Spark runs a task on every core already.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _splits_at_word_ends(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    plain_added_tokens = all(
        not (
            token.lstrip
            or token.rstrip
            or token.single_word
            or any(token.content.encode().translate(_SPACE_OR_STOP))
        )
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    return is_byte_level and plain_added_tokens and tokenizer.normalizer is None


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return offsets where a space follows known non-whitespace, or punctuation in `_STOPS` follows an ASCII letter."""
    positions = (
        np.flatnonzero(
            np.frombuffer(data[1:].tobytes().translate(_SPACE_OR_STOP), bool)
        )
        + 1
    )
    prev_bytes = data[positions - 1]
    follows_non_space = (prev_bytes > ord(" ")) & (
        (prev_bytes < 0x80) | ~_WIDE_SPACE_BYTES[data[positions - 2]]
    )
    return positions[
        _IS_LETTER[prev_bytes] | (follows_non_space & (data[positions] == ord(" ")))
    ]
