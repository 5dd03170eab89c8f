"""Measure how well the trained languages cover a text's trigrams. Unlike language proportions, this can be low for all."""

from dataclasses import dataclass

import numpy as np

from visitloom.llm.ragged import (
    split_by_size,
    get_parent_indices,
    concat_ranges,
    sum_segments,
)
from visitloom.llm.words import TokenizedTexts, to_object_array, to_code_points

# Minimum document frequency for a known trigram, so that a text cannot inflate its own coverage.
_MIN_TEXTS = 2
# A language's threshold is this fraction of its held-out coverage at the outlier quantile.
_FLOOR_SHARE = 2 / 3
_OUTLIER_FRACTION = 0.05
_BYTES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class TrigramCoverage:
    """The sorted `known` trigrams and the minimum coverage threshold for each label (`floors`).

    A text's coverage is the fraction of known character trigrams per word, averaged over its words.
    """

    known: np.ndarray
    floors: np.ndarray

    def accepts(self, words: TokenizedTexts, label_weights: np.ndarray) -> np.ndarray:
        """Return whether each text meets its label-weighted coverage threshold, within one worst-case standard error."""
        vocabulary = to_object_array(words.vocabulary)
        word_coverage = np.empty(len(words.vocabulary))
        for start, end in split_by_size(
            np.fromiter(map(len, vocabulary), np.int64), _BYTES_PER_BATCH
        ):
            trigrams, offsets = _extract_trigrams(vocabulary[start:end])
            word_coverage[start:end] = _segment_means(
                np.r_[self.known, -1][np.searchsorted(self.known, trigrams)]
                == trigrams,
                offsets,
            )
        max_std_error = 0.5 / np.sqrt(np.maximum(np.diff(words.bounds), 1))
        return (
            _segment_means(word_coverage[words.codes], words.bounds) + max_std_error
            >= label_weights @ self.floors
        )


def learn_coverage(
    words: TokenizedTexts, text_labels: np.ndarray, num_labels: int
) -> TrigramCoverage:
    """Learn the known trigrams and set thresholds from leave-one-out coverage. Every label needs at least one text."""
    trigrams, offsets = _extract_trigrams(to_object_array(words.vocabulary))
    unique_trigrams, trigrams = np.unique(trigrams, return_inverse=True)
    lengths = np.diff(offsets)[words.codes]
    occurrences = (
        np.repeat(get_parent_indices(words.bounds) * len(unique_trigrams), lengths)
        + trigrams[concat_ranges(offsets[words.codes], lengths)]
    )
    occurrences.sort()
    doc_freqs = np.bincount(
        occurrences[np.r_[True, occurrences[1:] != occurrences[:-1]]]
        % len(unique_trigrams)
    )
    held_out_coverage = _segment_means(
        _segment_means(doc_freqs[trigrams] > _MIN_TEXTS, offsets)[words.codes],
        words.bounds,
    )
    quantiles = np.array(
        [
            np.quantile(held_out_coverage[text_labels == label], _OUTLIER_FRACTION)
            for label in range(num_labels)
        ]
    )
    return TrigramCoverage(
        unique_trigrams[doc_freqs >= _MIN_TEXTS], _FLOOR_SHARE * quantiles
    )


def _extract_trigrams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram centered on each character of the space-padded words, and the per-word offsets."""
    chars = to_code_points(
        f" {b' '.join(words).decode(errors='replace').lower()} "
    ).astype(np.int64)
    spaces = np.flatnonzero(chars == ord(" "))
    centers = np.flatnonzero(chars != ord(" "))
    return chars[centers - 1] << 42 | chars[centers] << 21 | chars[
        centers + 1
    ], spaces - np.arange(len(spaces))


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return sum_segments(values, offsets) / np.maximum(np.diff(offsets), 1)
