"""A linear-chain conditional random field (CRF) for word-level language identification."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelwright.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    segment_ids,
    ragged_range,
)
from panelwright.llm.batches import flatten_bytes

FEATURE_BITS = 18
GRAM_LENGTHS = (1, 2, 3, 4)
AFFIX_LENGTHS = (1, 2, 3, 4)

# Feature id 0 marks a missing feature. Its weights stay 0.
_ABSENT_FEATURE = 0
_GRAM, _PREFIX, _SUFFIX, _LEXICON = (feature_type << 56 for feature_type in range(1, 5))
_PURITY_BANDS = 4
_FREQUENCY_BANDS = 5

_TRAINING_STEPS = 120
_SEQUENCES_PER_STEP = 32
_WORDS_PER_SEQUENCE = 48
_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.3
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class Lexicon:
    """Known words, each with a feature encoding its dominant language, purity and frequency."""

    words: pa.Array
    features: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, labels: np.ndarray, n_labels: int) -> Lexicon:
        """Build a lexicon from per-word label counts."""
        encoded = pc.dictionary_encode(words)
        counts = np.zeros((len(encoded.dictionary), n_labels), np.int32)
        np.add.at(counts, (encoded.indices.to_numpy(), labels), np.int32(1))
        totals = counts.sum(axis=1)
        purity = _PURITY_BANDS * counts.max(axis=1) // totals
        frequency = np.minimum(np.frexp(totals)[1], _FREQUENCY_BANDS)
        packed_features = counts.argmax(axis=1) << 16 | purity << 8 | frequency
        return cls(encoded.dictionary, _hash_features(_LEXICON, packed_features))

    def lookup(self, words: pa.Array) -> np.ndarray:
        """Return each word's feature id, or ``_ABSENT_FEATURE`` if it is out of vocabulary."""
        indices = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        return np.append(self.features, _ABSENT_FEATURE)[indices]


@dataclass(frozen=True)
class Features:
    """Hashed word features: n-grams per byte, plus affixes and a lexicon entry per word."""

    per_byte: np.ndarray
    per_word: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, lexicon: Lexicon) -> Features:
        """Extract features from words, which must be non-empty."""
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        bytes_left = np.repeat(offsets[1:], lengths) - np.arange(len(data))
        per_byte = []
        per_word = [lexicon.lookup(words)]
        ngrams = np.ones(len(data), np.int64)
        for n in range(1, max(*GRAM_LENGTHS, *AFFIX_LENGTHS) + 1):
            ngrams = ngrams << 8 | np.roll(data, 1 - n)
            if n in GRAM_LENGTHS:
                per_byte.append(_hash_features(_GRAM, ngrams) * (bytes_left >= n))
            if n in AFFIX_LENGTHS:
                suffix_starts = np.maximum(offsets[1:] - n, 0)
                per_word.append(
                    _hash_features(_PREFIX, ngrams[offsets[:-1]]) * (lengths >= n)
                )
                per_word.append(
                    _hash_features(_SUFFIX, ngrams[suffix_starts]) * (lengths >= n)
                )
        return cls(np.stack(per_byte), np.stack(per_word), offsets)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute emission scores by summing feature weights for each word and label."""
        byte_scores = sum(
            weights.take(feature_ids, axis=0) for feature_ids in self.per_byte
        )
        word_scores = sum(
            weights.take(feature_ids, axis=0) for feature_ids in self.per_word
        )
        return word_scores + np.add.reduceat(byte_scores, self.offsets[:-1])

    def gradient(self, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient: active feature ids and ``errors`` summed per feature."""
        feature_ids = np.append(self.per_byte, self.per_word)
        word_indices = np.append(
            np.tile(segment_ids(np.diff(self.offsets)), len(self.per_byte)),
            np.tile(np.arange(len(errors)), len(self.per_word)),
        )
        active_ids, inverse = np.unique(feature_ids, return_inverse=True)
        grad = np.stack(
            [np.bincount(inverse, column[word_indices]) for column in errors.T], axis=1
        )
        return (
            active_ids[active_ids != _ABSENT_FEATURE],
            grad[active_ids != _ABSENT_FEATURE],
        )


class Lattice:
    """Batched forward-backward algorithm for variable-length sequences.

    Words are packed in time-major order, longest sequence first, so each step processes one
    position across all sequences that are long enough.
    """

    def __init__(
        self, scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
    ) -> None:
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
        self._places = starts[ragged_range(0, batch_sizes)] + segment_ids(batch_sizes)
        self._reaching = batch_sizes
        self._moves = np.exp(transitions)
        step_bounds = list(pairwise(lengths_to_offsets(batch_sizes).tolist()))
        scores = scores.take(self._places, axis=0)
        self._local = np.exp(
            scores - np.ascontiguousarray(scores.T).max(axis=0)[:, None]
        )
        self._ones = np.ones((len(transitions), 1), scores.dtype)

        self._forward, self._backward = self._local.copy(), np.ones_like(self._local)
        for (prev_start, _), (start, stop) in pairwise(step_bounds):
            forward_message = (
                self._forward[prev_start : prev_start + stop - start] @ self._moves
            )
            self._forward[start:stop] *= self._normalised(forward_message)
        for (prev_start, _), (start, stop) in reversed(list(pairwise(step_bounds))):
            backward_message = (
                self._local[start:stop] * self._backward[start:stop]
            ) @ self._moves.T
            self._backward[prev_start : prev_start + stop - start] = self._normalised(
                backward_message
            )

    def marginals(self) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its full sequence."""
        marginals = np.empty_like(self._forward)
        marginals[self._places] = self._normalised(self._forward * self._backward)
        return marginals

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        next_indices = np.arange(self._reaching[0], len(self._places))
        prev_alpha = self._forward[
            next_indices - np.repeat(self._reaching[:-1], self._reaching[1:])
        ]
        weighted_beta = (self._local * self._backward)[next_indices]
        return (
            (prev_alpha / ((prev_alpha @ self._moves * weighted_beta) @ self._ones)).T
            @ weighted_beta
            * self._moves
        )

    def _normalised(self, rows: np.ndarray) -> np.ndarray:
        return rows / (rows @ self._ones)


@dataclass(frozen=True)
class WordTagger:
    """A trained CRF with a weight per feature and label, and a transition weight per label pair."""

    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(
        self, words: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return label probabilities for sequences of ``token_ids``, which index into ``words``."""
        scores = Features.of(words, self.lexicon).scores(self.weights)
        return Lattice(
            scores.take(token_ids, axis=0), lengths, self.transitions
        ).marginals()


def fit_tagger(
    words: pa.Array,
    lengths: np.ndarray,
    labels: np.ndarray,
    n_labels: int,
    seed: int = 0,
) -> WordTagger:
    """Train a tagger on monolingual excerpts by maximising conditional likelihood with AdaGrad.

    Excerpts are randomly concatenated into code-switched sequences to learn the transitions. Every
    second excerpt is held out to build the lexicon, so the weights reflect how the lexicon performs
    on unseen text. Excerpts must be non-empty and sorted by label.
    """
    starts = lengths_to_offsets(lengths)[:-1]
    word_labels = np.repeat(labels, lengths)
    is_holdout = (np.arange(len(labels)) - np.searchsorted(labels, labels)) % 2 == 1
    holdout_indices = ragged_range(starts[is_holdout], lengths[is_holdout])
    lexicon = Lexicon.of(
        words.take(holdout_indices), word_labels[holdout_indices], n_labels
    )

    weights, grad_sq_sum = np.zeros((2, 2**FEATURE_BITS, n_labels), np.float32)
    transitions, transition_grad_sq_sum = np.zeros((2, n_labels, n_labels), np.float32)
    batch_shape = (_SEQUENCES_PER_STEP, _WORDS_PER_SEQUENCE)
    rng = np.random.default_rng(seed)
    for _ in range(_TRAINING_STEPS):
        excerpt_indices = rng.choice(np.flatnonzero(~is_holdout), np.prod(batch_shape))
        word_indices = ragged_range(starts[excerpt_indices], lengths[excerpt_indices])[
            : np.prod(batch_shape)
        ]
        features = Features.of(words.take(word_indices), lexicon)
        targets = word_labels[word_indices]
        lattice = Lattice(features.scores(weights), np.full(*batch_shape), transitions)

        active_ids, grad = features.gradient(
            lattice.marginals() - np.eye(n_labels)[targets]
        )
        grad += _L2_PENALTY * weights[active_ids]
        grad_sq_sum[active_ids] += grad**2
        weights[active_ids] -= (
            _LEARNING_RATE * grad / np.sqrt(1 + grad_sq_sum[active_ids])
        )

        grad = lattice.expected_transitions()
        label_sequences = targets.reshape(batch_shape)
        np.subtract.at(grad, (label_sequences[:, :-1], label_sequences[:, 1:]), 1)
        transition_grad_sq_sum += grad**2
        transitions -= (
            _TRANSITION_LEARNING_RATE * grad / np.sqrt(1 + transition_grad_sq_sum)
        )
    return WordTagger(lexicon, weights, transitions)


def _hash_features(feature_type: int, values: np.ndarray) -> np.ndarray:
    """Map values of one feature type to feature ids using multiplicative hashing."""
    return (
        (values | feature_type).view(np.uint64) * GOLDEN_RATIO_64 >> (64 - FEATURE_BITS)
    ).astype(np.int32)
