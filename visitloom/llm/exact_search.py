"""Exact multi-pattern search for short phrases, traversing a trie from every possible word start."""

from collections.abc import Iterator

import numpy as np

from visitloom.llm.ragged import lengths_to_offsets, concat_ranges

_CHAR_BITS = 21
# All scripts before Thai in Unicode separate words with spaces.
_FIRST_UNSPACED_CODEPOINT = 0x0E00


class PhraseTrie:
    """Trie of normalized phrases. Phrase `labels[i]` is `chars[starts[i]:ends[i]]` and must be non-empty."""

    def __init__(
        self,
        chars: np.ndarray,
        labels: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ):
        self._levels, nodes = [], np.zeros(len(labels), np.int64)
        while len(labels):
            edge_keys, nodes = np.unique(
                nodes << _CHAR_BITS | chars[starts], return_inverse=True
            )
            is_terminal = starts + 1 == ends
            counts = np.bincount(nodes[is_terminal], minlength=len(edge_keys))
            self._levels.append(
                (
                    edge_keys,
                    counts,
                    lengths_to_offsets(counts),
                    labels[is_terminal][np.argsort(nodes[is_terminal])],
                )
            )
            labels, starts, ends, nodes = (
                values[~is_terminal] for values in (labels, starts + 1, ends, nodes)
            )

    def search(
        self, chars: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (labels, starts, ends) batches of matches aligned to word boundaries. `chars` must be zero-terminated."""
        if not self._levels:
            return
        in_word = (chars > ord(" ")) & (chars < _FIRST_UNSPACED_CODEPOINT)
        is_boundary = ~(in_word & np.roll(in_word, 1))
        starts = np.flatnonzero(is_boundary & (chars > ord(" ")))
        nodes = np.zeros_like(starts)
        for depth, (edge_keys, counts, offsets, labels) in enumerate(self._levels):
            lookup_keys = nodes << _CHAR_BITS | chars[starts + depth]
            nodes = np.searchsorted(edge_keys, lookup_keys)
            has_edge = edge_keys.take(nodes, mode="clip") == lookup_keys
            starts, nodes = starts[has_edge], nodes[has_edge]
            match_counts = counts[nodes] * is_boundary[starts + depth + 1]
            match_starts = np.repeat(starts, match_counts)
            yield labels[
                concat_ranges(offsets[nodes], match_counts)
            ], match_starts, match_starts + depth + 1
