"""An FM-index over a sequence of word codes. All operations are vectorized over arrays of queries."""

import numpy as np

from tickwarden.llm import ragged


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = ragged.lengths_to_bounds(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def bit_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        word = self._words[positions >> 6]
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        return (word & mask) > 0, self._ones_before[positions >> 6] + np.bitwise_count(
            word & (mask - 1)
        )


class WaveletTree:
    """A pointerless wavelet tree (wavelet matrix): each level's nodes share one bit vector, zero children first."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels: list[tuple[int, BitVector]] = []
        for level in reversed(range((alphabet_size - 1).bit_length())):
            is_set = (symbols & (1 << level)) > 0
            self._levels.append((1 << level, BitVector(is_set)))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and the number of its earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for mask, vector in self._levels:
            bit, ranks = vector.bit_and_rank(positions)
            symbols += mask * bit
            positions = np.where(bit, vector.zeros + ranks, positions - ranks)
        return symbols, positions - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for mask, vector in self._levels:
            _, ranks = vector.bit_and_rank(positions)
            positions = np.where(
                symbols & mask, vector.zeros + ranks, positions - ranks
            )
        return positions


class FMIndex:
    """The Burrows-Wheeler transform in a wavelet tree, plus a suffix array sampled every `sample_rate` text positions.

    Symbols in `text` must be in `[1, alphabet_size)`; 0 is appended as the terminator.
    """

    def __init__(
        self, text: np.ndarray, alphabet_size: int, sample_rate: int = 16
    ) -> None:
        text = np.append(text, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        self._tree = WaveletTree(text[suffixes - 1], alphabet_size)
        self._smaller = ragged.lengths_to_bounds(
            np.bincount(text, minlength=alphabet_size)
        )
        is_sampled = suffixes % sample_rate == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count of each pattern `symbols[end - length : end]`, by backward search."""
        rows = np.tile([[0], [self._smaller[-1]]], len(ends))
        for step in range(lengths.max(initial=0)):
            active = np.flatnonzero((rows[0] < rows[1]) & (lengths > step))
            symbol = symbols[ends[active] - 1 - step]
            rows[:, active] = self._smaller[symbol] + self._tree.rank(
                symbol, rows[:, active]
            )
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF-mapping back to a sampled position."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled, sample_indices = self._sampled.bit_and_rank(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            symbols, ranks = self._tree.symbol_and_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._smaller[symbols] + ranks
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. `text` must end in its only 0."""
    size = len(text)
    bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // bits, size)
    keys = np.zeros(size, np.int64)
    for step in range(prefix_length):
        keys <<= bits
        keys[: size - step] |= text[step:]

    suffixes = np.arange(size)
    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        tied_suffixes = suffixes[tied] = suffixes[tied][order]
        is_group_start = np.diff(keys[order], prepend=-1) != 0
        ranks[tied_suffixes] = np.maximum.accumulate(tied * is_group_start)
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = ranks[tied_suffixes] * size + ranks[tied_suffixes + prefix_length]
        prefix_length *= 2
    return suffixes
