"""A linear-chain conditional random field (CRF) that tags each word as inside or outside a span.

With two tags, and every text starting and ending outside, the score of a tag sequence reduces to an emission score
for each inside word plus a transition score (`cohesion`) for each pair of adjacent inside words. An emission score
is the sum of the weights of the word's hashed features: the word itself, its prefixes and its suffixes.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwarden.llm import ragged
from tickwarden.llm.tasks import split_by_weight
from tickwarden.llm.words import TokenizedBatch, hash_values, mix64

PREFIX_LENGTHS = (5, 7)
SUFFIX_LENGTHS = (5,)

_UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„…–—"
_MAX_EXPONENT = 40.0
# Whole texts are concatenated into chains of about this length, so the working arrays fit in the CPU cache.
_WORDS_PER_CHAIN = 2**15


class Tagger(NamedTuple):
    """A fitted CRF model. Its size is bounded by the size of the training sample."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    cohesion: float

    def marginals(self, words: TokenizedBatch) -> np.ndarray:
        """Return each word's probability of being inside a span."""
        hashes = word_features(words)
        indices = np.searchsorted(self.features, hashes).clip(
            max=len(self.features) - 1
        )
        emissions = self.bias + (
            self.weights[indices] * (self.features[indices] == hashes)
        ).sum(axis=0)
        return forward_backward(emissions[words.codes], words.bounds, self.cohesion)[0]


def word_features(words: TokenizedBatch) -> np.ndarray:
    """Return feature hashes with a column per distinct word. Rows hold the word, its prefixes, then its suffixes."""
    normalized = pc.utf8_lower(
        pc.utf8_trim(
            words.vocabulary.cast(pa.large_string()), " " + _UNICODE_PUNCTUATION
        )
    )
    rows = [hash_values(normalized)]
    for start, stop in [
        *((0, n) for n in PREFIX_LENGTHS),
        *((-n, None) for n in SUFFIX_LENGTHS),
    ]:
        affixes = pc.utf8_slice_codeunits(normalized, start, stop).dictionary_encode()
        rows.append(
            mix64(hash_values(affixes.dictionary) + len(rows))[
                affixes.indices.to_numpy()
            ]
        )
    return np.stack(rows)


def forward_backward(
    emissions: np.ndarray, bounds: np.ndarray, transition: float
) -> tuple[np.ndarray, float, float]:
    """Return word marginals, the expected count of adjacent inside pairs and the log partition over all texts."""
    marginals = np.zeros(len(emissions))
    expected_pairs = 0.0
    log_z = 0.0
    for text_slice in split_by_weight(np.diff(bounds), _WORDS_PER_CHAIN):
        offsets = bounds[text_slice.start : text_slice.stop + 1]
        word_slice = slice(offsets[0], offsets[-1])
        marginals[word_slice], chain_pairs, chain_log_z = _forward_backward_chain(
            emissions[word_slice], offsets - offsets[0], transition
        )
        expected_pairs = expected_pairs + chain_pairs
        log_z = log_z + chain_log_z
    return marginals, expected_pairs, log_z


def _forward_backward_chain(
    emissions: np.ndarray, bounds: np.ndarray, transition: float
) -> tuple[np.ndarray, float, float]:
    positions = np.arange(len(emissions)) + ragged.row_indices(bounds) + 1
    # A sentinel with zero odds of being inside precedes each text, keeping the texts in a chain independent.
    odds = np.zeros(len(emissions) + len(bounds))
    odds[positions] = np.exp(emissions.clip(-_MAX_EXPONENT, _MAX_EXPONENT))
    pair_potential = np.exp(np.clip(transition, -_MAX_EXPONENT, _MAX_EXPONENT))
    forward, backward = (
        _solve_forward_recurrence(pair_potential * seq, seq, np.ones(len(seq)))
        for seq in (odds, odds[::-1])
    )
    posterior_odds = forward[positions] * backward[::-1][positions] / odds[positions]
    marginals = posterior_odds / (1 + posterior_odds)
    prev_odds = pair_potential * forward[positions - 1]
    return (
        marginals,
        float((marginals * prev_odds / (1 + prev_odds)).sum()),
        float(np.log1p(forward).sum()),
    )


def _solve_forward_recurrence(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> np.ndarray:
    """Return all values of the forward recurrence in odds form, `x = (a * x + b) / (c * x + 1)`, from `x = 0`.

    Two steps compose into one of the same form, so a vectorized prefix scan replaces the sequential loop.
    """
    values = b.copy()
    if len(a) > 1:
        (a1, a2), (b1, b2), (c1, c2) = (
            (terms[:-1:2], terms[1::2]) for terms in (a, b, c)
        )
        scale = 1 / (c2 * b1 + 1)
        values[1::2] = _solve_forward_recurrence(
            (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
        )
        values[2::2] = (a[2::2] * values[1:-1:2] + b[2::2]) / (
            c[2::2] * values[1:-1:2] + 1
        )
    return values


def fit_tagger(
    words: TokenizedBatch,
    labels: np.ndarray,
    penalty: float = 0.02,
    iterations: int = 30,
) -> Tagger:
    """Fit a tagger by maximizing the conditional log-likelihood of `labels`, with L2 regularization `penalty`."""
    hashes = word_features(words)
    pa.default_memory_pool().release_unused()
    features, feature_indices = np.unique(
        np.append(hashes, np.uint64(0)), return_inverse=True
    )
    feature_indices = feature_indices[:-1].reshape(hashes.shape)
    observed_pairs = np.count_nonzero(labels) - len(
        ragged.find_runs(labels, words.bounds)[0]
    )

    def count_features(by_word: np.ndarray, pair_count: float) -> np.ndarray:
        """Return, for each parameter, the sum over the words or pairs that it applies to."""
        by_code = np.bincount(words.codes, by_word, len(words.vocabulary))
        by_feature = np.bincount(
            feature_indices.ravel(),
            np.tile(by_code, len(feature_indices)),
            len(features),
        )
        return np.append(by_feature, [by_code.sum(), pair_count])

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = parameters[-2] + parameters[feature_indices].sum(axis=0)
        marginals, expected_pairs, log_z = forward_backward(
            emissions[words.codes], words.bounds, parameters[-1]
        )
        deviation = parameters - prior
        loss = log_z - observed @ parameters + penalty / 2 * deviation @ deviation
        return (
            loss,
            count_features(marginals, expected_pairs) - observed + penalty * deviation,
        )

    observed = count_features(labels, observed_pairs)
    prior = np.zeros(len(features) + 2)
    prior[-2] = np.log((np.count_nonzero(labels) + 1) / (len(labels) + 1000))
    curvature = (
        observed + count_features(np.full(len(labels), np.exp(prior[-2])), 1) + penalty
    )
    fitted = _minimize_lbfgs(loss_and_gradient, prior, 1 / curvature, iterations)
    return Tagger(features, fitted[:-2], *fitted[-2:])


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    scales: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimize by L-BFGS with backtracking line search. `scales` approximates the diagonal of the inverse Hessian."""
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=6)
    for _ in range(iterations):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        direction *= scales
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ (scales * grad_diff))
        for step, grad_diff in history:
            direction += step * (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            )
        if gradient @ direction > -1e-6:
            break
        while (trial := objective(point + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        point, (value, gradient) = point + direction, trial
    return point
