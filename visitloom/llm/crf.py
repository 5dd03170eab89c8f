"""A linear-chain conditional random field that labels the words of code-switched text (Lafferty et al., 2001).

A word's features are its character n-grams, its prefixes and suffixes, and a lexicon lookup. Features are hashed into
a fixed-size table and computed once per distinct word.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from visitloom.llm.ragged import (
    lengths_to_offsets,
    split_by_size,
    build_time_major_layout,
    get_parent_indices,
    concat_ranges,
    sum_segments,
)
from visitloom.llm.words import (
    TokenizedTexts,
    to_object_array,
    to_code_points,
    lookup_word_indices,
)

_HASH_BITS = 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_MIN_LEXICON_COUNT = 3
# A lexicon feature encodes a word's most frequent label and that label's relative frequency, binned by these edges.
_PURITY_EDGES = (0.6, 0.9)
# Clip scores at this value, relative to the word's best label, to avoid float32 underflow.
_MIN_SCORE = -30
_CELLS_PER_BATCH = 1 << 18

_SEQUENCES_PER_UPDATE = 128
_RUNS_PER_SEQUENCE = 3
_MAX_RUN_LENGTH = 40
_LEARNING_RATE = 0.1
_TRANSITION_RATE = 0.5


@dataclass(frozen=True)
class WordCrf:
    """Word-level CRF. `weights` is a feature-by-label matrix, and `transitions` holds the label-to-label scores."""

    lexicon: pa.LargeBinaryArray
    lexicon_features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def posteriors(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's label probabilities, conditioned on its entire text."""
        return forward_backward(
            self.emissions(words.vocabulary),
            words.codes,
            words.bounds,
            self.transitions,
        )[0]

    def emissions(self, vocabulary: pa.LargeBinaryArray) -> np.ndarray:
        """Compute emission scores by summing each word's feature weights."""
        num_labels = self.weights.shape[1]
        scores = np.empty((len(vocabulary), num_labels), np.float32)
        words = to_object_array(vocabulary)
        lexicon_feature_ids = self.lexicon_features[
            lookup_word_indices(vocabulary, self.lexicon)
        ]
        for start, end in split_by_size(
            np.fromiter(map(len, words), np.int64), _CELLS_PER_BATCH // num_labels
        ):
            features, offsets = word_features(
                words[start:end], lexicon_feature_ids[start:end]
            )
            scores[start:end] = sum_segments(
                self.weights.take(features, axis=0), offsets, np.float32
            )
        return scores


def word_features(
    words: np.ndarray, lexicon_features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened feature ids and per-word offsets. Requires at least one word."""
    chars = to_code_points(f" {b' '.join(words).decode(errors='replace').lower()} ")
    spaces = np.flatnonzero(chars == ord(" "))
    # Words are space-padded, so an n-gram with a space is an affix. `max_lengths` is the longest n-gram at each position.
    max_lengths = np.repeat(spaces[1:] + 1, np.diff(spaces)) - np.arange(spaces[-1])
    is_word_start = chars[:-1] == ord(" ")
    chars = np.pad(chars, (0, _MAX_AFFIX_LENGTH))
    feature_ids = np.empty((len(max_lengths), _MAX_AFFIX_LENGTH + 1), np.int32)
    hashes = np.zeros(len(max_lengths), np.uint32)
    is_valid = np.empty(feature_ids.shape, bool)
    for column in range(_MAX_AFFIX_LENGTH + 1):
        length = column + 1
        hashes = (hashes + chars[column : column + len(max_lengths)]) * np.uint32(
            0x9E3779B1
        )
        feature_ids[:, column] = hashes >> (32 - _HASH_BITS)
        is_valid[:, column] = (max_lengths >= length) & (
            (length <= _MAX_NGRAM_LENGTH) | is_word_start | (max_lengths == length)
        )
    # The leading-space unigram is uninformative, so reuse its slot for the lexicon feature.
    feature_ids[spaces[:-1], 0] = lexicon_features
    valid_indices = np.flatnonzero(is_valid)
    return feature_ids.take(valid_indices), np.searchsorted(
        valid_indices, spaces * feature_ids.shape[1]
    )


def forward_backward(
    emissions: np.ndarray,
    codes: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    count: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the label marginals at each sequence position and, if `count` is set, the expected transition counts.

    Position i has the scores `emissions[codes[i]]`. Every step is normalized, so sequences of any length are stable.
    """
    layout = build_time_major_layout(offsets)
    exp_transitions = np.exp(transitions - transitions.max())
    potentials = np.exp(
        np.maximum(emissions - emissions.max(axis=1, keepdims=True), _MIN_SCORE)
    )
    beliefs = potentials.take(layout.arrange(codes), axis=0)
    steps = list(pairwise(layout.steps.tolist()))
    ones = np.ones_like(exp_transitions)
    previous = None
    for start, end in steps:
        current = beliefs[start:end]
        if previous is not None:
            current *= previous[: end - start] @ exp_transitions
        current /= current @ ones
        previous = current

    # Backward pass: convert the forward probabilities into marginals conditioned on the whole sequence.
    counts = np.zeros_like(exp_transitions)
    for (start, end), (prev_start, _) in pairwise(reversed(steps)):
        prev_beliefs = beliefs[prev_start : prev_start + end - start]
        smoothing_ratio = beliefs[start:end] / (prev_beliefs @ exp_transitions)
        if count:
            counts += prev_beliefs.T @ smoothing_ratio
        prev_beliefs *= smoothing_ratio @ exp_transitions.T
    return beliefs.take(layout.places, axis=0), counts * exp_transitions


def train_crf(
    words: TokenizedTexts,
    text_labels: np.ndarray,
    num_labels: int,
    num_steps: int = 150,
    seed: int = 0,
) -> WordCrf:
    """Train the CRF by maximizing the conditional likelihood with AdaGrad. At least one text must contain a word.

    Labels are per text, so code-switched examples are synthesized by concatenating word spans from random texts.
    """
    lexicon, lexicon_features = _build_lexicon(words, text_labels, num_labels)
    num_features = (1 << _HASH_BITS) + num_labels * (len(_PURITY_EDGES) + 1) + 1
    weights = np.zeros((num_features, num_labels), np.float32)
    transitions = np.zeros((num_labels, num_labels), np.float32)
    crf = WordCrf(lexicon, lexicon_features, weights, transitions)
    vocabulary = to_object_array(words.vocabulary)
    lexicon_feature_ids = lexicon_features[
        lookup_word_indices(words.vocabulary, lexicon)
    ]
    weight_accumulator = np.ones_like(crf.weights)
    transition_accumulator = np.ones_like(crf.transitions)
    rng = np.random.default_rng(seed)
    for _ in range(num_steps):
        codes, targets, offsets = _spliced_examples(words, text_labels, rng)
        unique_codes, codes = np.unique(codes, return_inverse=True)
        features, feature_offsets = word_features(
            vocabulary[unique_codes], lexicon_feature_ids[unique_codes]
        )
        emissions = sum_segments(
            crf.weights.take(features, axis=0), feature_offsets, np.float32
        )
        emission_grad, transition_grad = forward_backward(
            emissions, codes, offsets, crf.transitions, count=True
        )

        emission_grad[np.arange(len(targets)), targets] -= 1
        for label in range(num_labels):
            word_grad = np.bincount(codes, emission_grad[:, label])
            weight_grad = np.bincount(
                features, np.repeat(word_grad, np.diff(feature_offsets)), num_features
            )
            _apply_adagrad_step(
                crf.weights[:, label],
                weight_accumulator[:, label],
                weight_grad,
                _LEARNING_RATE,
            )
        observed_transitions = np.delete(
            targets[:-1] * num_labels + targets[1:], offsets[1:-1] - 1
        )
        transition_grad -= np.bincount(
            observed_transitions, minlength=num_labels**2
        ).reshape(num_labels, num_labels)
        _apply_adagrad_step(
            crf.transitions, transition_accumulator, transition_grad, _TRANSITION_RATE
        )
    return crf


def _apply_adagrad_step(
    weights: np.ndarray,
    accumulator: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float,
) -> None:
    accumulator += gradient**2
    weights -= learning_rate * gradient / np.sqrt(accumulator)


def _build_lexicon(
    words: TokenizedTexts, text_labels: np.ndarray, num_labels: int
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return the words that meet the minimum count and their feature ids, plus a final id for out-of-lexicon words."""
    is_frequent = np.bincount(words.codes) >= _MIN_LEXICON_COUNT
    in_lexicon = is_frequent[words.codes]
    flat_indices = (np.cumsum(is_frequent) - 1)[
        words.codes[in_lexicon]
    ] * num_labels + text_labels[get_parent_indices(words.bounds)[in_lexicon]]
    counts = np.bincount(
        flat_indices, minlength=is_frequent.sum() * num_labels
    ).reshape(-1, num_labels)
    purity_bins = np.digitize(counts.max(axis=1) / counts.sum(axis=1), _PURITY_EDGES)
    return (
        words.vocabulary.filter(is_frequent),
        (1 << _HASH_BITS)
        + np.r_[1 + purity_bins * num_labels + counts.argmax(axis=1), 0],
    )


def _spliced_examples(
    words: TokenizedTexts, text_labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Return the word codes, labels and offsets of a batch of synthetic sequences, sampling labels uniformly."""
    lengths = np.diff(words.bounds)
    non_empty = np.flatnonzero(lengths)
    sample_weights = 1 / np.bincount(text_labels[non_empty])[text_labels[non_empty]]
    span_offsets = lengths_to_offsets(
        rng.integers(1, _RUNS_PER_SEQUENCE + 1, _SEQUENCES_PER_UPDATE)
    )
    text_indices = rng.choice(
        non_empty, span_offsets[-1], p=sample_weights / sample_weights.sum()
    )
    span_lengths = np.minimum(
        rng.integers(1, _MAX_RUN_LENGTH + 1, len(text_indices)), lengths[text_indices]
    )
    starts = words.bounds[text_indices] + rng.integers(
        0, lengths[text_indices] - span_lengths + 1
    )
    return (
        words.codes[concat_ranges(starts, span_lengths)],
        np.repeat(text_labels[text_indices], span_lengths),
        lengths_to_offsets(span_lengths)[span_offsets],
    )
