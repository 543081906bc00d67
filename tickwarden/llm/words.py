"""Vectorized tokenization of text batches, without allocating a Python object per word."""

import re
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tickwarden.llm import ragged

_SPACE = ord(" ")
_HASH_BATCH_SIZE = 2**14
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def build_translation_table(separator_pattern: bytes, lower_case: bool) -> bytes:
    """Build a byte translation table that optionally lowercases A-Z, then maps matching ASCII separators to spaces."""
    table = bytes(range(256))
    return re.sub(separator_pattern, b" ", table.lower() if lower_case else table)


WHITESPACE_TABLE = build_translation_table(rb"[\x20\x09-\x0D]", lower_case=False)
WHITESPACE_LOWERCASE_TABLE = build_translation_table(
    rb"[\x20\x09-\x0D]", lower_case=True
)
ALPHANUMERIC_LOWERCASE_TABLE = build_translation_table(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", lower_case=True
)


class TokenizedBatch:
    """Tokenized texts with batch-wide word indices: text `i` contains the words in `[bounds[i], bounds[i + 1])`.

    `raw` holds the texts' bytes with a space after each text. `text_bounds`, `starts` and `ends` are offsets into it.
    """

    def __init__(self, texts: pa.Array, table: bytes) -> None:
        empty, space = (pa.scalar(value, texts.type) for value in ("", " "))
        self.raw, self.text_bounds = ragged.from_binary(
            pc.binary_join_element_wise(texts, empty, space)
        )
        self._folded = np.frombuffer(self.raw.tobytes().translate(table), np.uint8)
        word_boundaries = np.flatnonzero(np.diff(self._folded != _SPACE, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return int(self.bounds[-1])

    @cached_property
    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """A byte buffer of all words, each followed by one space, and the word offsets into it."""
        keep_mask = self._folded != _SPACE
        keep_mask[self.ends] = True
        return self._folded[keep_mask], ragged.lengths_to_bounds(
            self.ends - self.starts + 1
        )

    @cached_property
    def _dictionary(self) -> pa.DictionaryArray:
        return ragged.to_binary(*self.spaced).dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words, each with a trailing space."""
        return self._dictionary.dictionary

    @property
    def codes(self) -> np.ndarray:
        """Each word's index in `vocabulary`. Codes are only comparable within this batch."""
        return self._dictionary.indices.to_numpy()

    def keep_only_codes(self) -> None:
        """Free the text buffers and word offsets, which dominate memory usage. `codes` and `bounds` remain available."""
        _ = self.codes
        del self.raw, self._folded, self.starts, self.ends, self.spaced
        pa.default_memory_pool().release_unused()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return hash_values(self.vocabulary)[self.codes]

    def phrase(self, start: int, end: int) -> bytes:
        """Return the words in `[start, end)`, joined by single spaces."""
        data, bounds = self.spaced
        return data[bounds[start] : bounds[end]][:-1].tobytes()

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of `width` words that lies within a single text."""
        return ragged.concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def characters(
        self, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word spans to start and end code point offsets within their texts."""
        byte_offsets = np.stack(
            [
                self.text_bounds[self.text_of(span_starts)],
                self.starts[span_starts],
                self.ends[span_ends - 1],
            ]
        )
        text_start, start, end = ragged.byte_to_char_offsets(self.raw, byte_offsets)
        return start - text_start, end - text_start


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    binary = values.cast(pa.large_binary())
    chunks = (
        binary[offset : offset + _HASH_BATCH_SIZE]
        for offset in range(0, len(binary), _HASH_BATCH_SIZE)
    )
    byte_strings = chain.from_iterable(
        chunk.to_numpy(zero_copy_only=False) for chunk in chunks
    )
    return np.fromiter(map(xxh3_64_intdigest, byte_strings), np.uint64, len(values))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes along the last axis, indexed by window start."""
    num_windows = max(hashes.shape[-1] - width + 1, 0)
    combined = np.zeros((*hashes.shape[:-1], num_windows), np.uint64)
    for offset in range(width):
        combined *= _GOLDEN_RATIO
        combined += hashes[..., offset : offset + num_windows]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
