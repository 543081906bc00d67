"""Word shingling, b-bit MinHash signatures, and estimated and exact Jaccard similarity."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tickwarden.llm import ragged
from tickwarden.llm.words import TokenizedBatch, mix64, rolling_hashes

_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH scheme for texts whose `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    `miss_probability` bounds each source of false negatives for a pair exactly at the threshold: sharing no band, and
    an underestimated similarity. Both rates fall steeply above the threshold. It also determines the number of bands.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    bits: int = 2
    rows_per_band: int = 6
    miss_probability: float = 1e-6

    @cached_property
    def bands(self) -> int:
        band_miss_prob = 1 - float(self.threshold) ** self.rows_per_band
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def permutations(self) -> int:
        return self.bands * self.rows_per_band

    @cached_property
    def lowest_estimate(self) -> float:
        """The estimated similarity cutoff that rejects a pair at the threshold with at most `miss_probability`."""
        collision_prob = 2.0**-self.bits
        num_perm = self.permutations
        match_prob = collision_prob + (1 - collision_prob) * float(self.threshold)
        binomial_pmf = np.polynomial.polynomial.polypow(
            [1 - match_prob, match_prob], num_perm, maxpower=num_perm
        )
        min_matches = (
            np.searchsorted(np.cumsum(binomial_pmf), self.miss_probability) - 0.5
        )
        return (min_matches / num_perm - collision_prob) / (1 - collision_prob)

    def sketch(
        self, words: TokenizedBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count, band keys, and the low `bits` of its min-hashes as packed bit planes."""
        shingles, bounds = self._shingle_hashes(words)
        multipliers = (
            mix64(np.arange(1, self.permutations + 1, dtype=np.uint64)) | 1
        ).astype(np.uint32)[:, None]
        sizes = np.zeros(len(words.counts), np.int64)
        min_hashes = np.full((len(sizes), self.permutations), 2**32 - 1, np.uint32)
        for text_idx, (start, end) in enumerate(pairwise(bounds)):
            sorted_hashes = np.sort(shingles[start:end])
            sizes[text_idx] = len(sorted_hashes) - np.count_nonzero(
                sorted_hashes[1:] == sorted_hashes[:-1]
            )
            values = sorted_hashes.astype(np.uint32) | 1
            for offset in range(0, len(values), _SHINGLES_PER_STEP):
                permuted = multipliers * values[offset : offset + _SHINGLES_PER_STEP]
                np.minimum(
                    min_hashes[text_idx], permuted.min(axis=1), out=min_hashes[text_idx]
                )

        # The low bits of a product are poorly mixed, so rehash each min-hash salted with its permutation index.
        min_hashes = mix64(
            min_hashes + (np.arange(self.permutations, dtype=np.uint64) << 32)
        )
        band_keys = rolling_hashes(
            min_hashes.reshape(len(sizes), self.bands, -1), self.rows_per_band
        )[..., 0]
        low_bits = np.pad(
            min_hashes.astype(np.uint8), ((0, 0), (0, -self.permutations % 64))
        )
        planes = [
            np.packbits(low_bits & (1 << bit), axis=1) for bit in range(self.bits)
        ]
        return sizes, band_keys.view(np.int64), np.concatenate(planes, axis=1)

    def estimate(self, signatures: pa.Array) -> np.ndarray:
        """Estimate pairwise Jaccard similarity as the fraction of matching min-hashes, corrected for random collisions."""
        planes = (
            ragged.from_binary(signatures)[0]
            .view(np.uint64)
            .reshape(len(signatures), self.bits, -1)
        )
        mismatches = np.zeros((len(planes), len(planes)), np.int32)
        for word in planes.transpose(2, 1, 0):
            mismatches += np.bitwise_count(
                np.bitwise_or.reduce(word[:, :, None] ^ word[:, None, :])
            )
        collision_prob = 2.0**-self.bits
        return (1 - mismatches / self.permutations - collision_prob) / (
            1 - collision_prob
        )

    def plausible(self, signatures: pa.Array) -> np.ndarray:
        """Return a boolean matrix of the signature pairs that may be near-duplicates."""
        return self.estimate(signatures) >= self.lowest_estimate

    def confirmed(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of near-duplicate pairs by exact Jaccard similarity. Every text must contain a word."""
        shingle_ids: dict[tuple[bytes, ...], int] = {}
        shingle_sets = []
        for text in texts.cast(pa.binary()).to_pylist():
            words = text.lower().split()
            shingles = set(
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                )
            )
            shingle_sets.append(
                np.array(
                    [
                        shingle_ids.setdefault(shingle, len(shingle_ids))
                        for shingle in shingles
                    ]
                )
            )
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        intersections = _intersection_sizes(np.concatenate(shingle_sets), sizes)
        return (
            intersections * self.threshold.denominator
            >= (sizes[:, None] + sizes - intersections) * self.threshold.numerator
        )

    def _shingle_hashes(self, words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-text bounds. A non-empty text shorter than a shingle is padded to form one."""
        padding = np.where(
            words.counts > 0, np.maximum(self.shingle_words - words.counts, 0), 0
        )
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        counts = np.maximum(words.counts + padding - self.shingle_words + 1, 0)
        starts = ragged.concat_ranges(
            ragged.lengths_to_bounds(words.counts + padding)[:-1], counts
        )
        return rolling_hashes(padded, self.shingle_words)[
            starts
        ], ragged.lengths_to_bounds(counts)


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix times its transpose, skipping elements unique to one set."""
    is_shared = np.bincount(elements) > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared[elements]]
    columns = (np.cumsum(is_shared) - 1)[elements[is_shared[elements]]]
    order = np.argsort(columns)
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, end in pairwise(
        ragged.lengths_to_bounds(np.bincount(columns // _SHINGLES_PER_STEP))
    ):
        incidence = np.zeros((len(sizes), _SHINGLES_PER_STEP), np.float32)
        incidence[
            rows[order[start:end]], columns[order[start:end]] % _SHINGLES_PER_STEP
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
