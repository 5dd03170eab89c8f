"""Word shingle sets, MinHash signatures, and exact Jaccard comparison of a bounded number of sets."""

import numpy as np
import pyarrow as pa
import xxhash

from visitloom.llm.ragged import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    sum_segments,
)
from visitloom.llm.words import NON_SPACE, mix64, split_words, hash_words

NUM_MINHASH_PERMUTATIONS = 128

_MAX_CELLS_PER_BATCH = 1 << 22


def build_shingle_sets(
    texts: pa.LargeBinaryArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated 64-bit hashes of each text's word shingles, along with per-text offsets.

    A text with fewer than `shingle_size` words produces one shingle of all its words. A text with no words has none.
    """
    vocabulary, word_ids, word_offsets = split_words(texts, NON_SPACE)
    word_hashes = hash_words(vocabulary).take(word_ids)
    lengths = np.diff(word_offsets)
    shingle_counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    starts = concat_ranges(word_offsets[:-1], shingle_counts)
    text_lengths = np.repeat(lengths, shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(shingle_size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes.take(starts + shift, mode="clip") * (shift < text_lengths)

    hashes = mix64(hashes)
    offsets = lengths_to_offsets(shingle_counts)
    for shingles in np.split(hashes, offsets[1:-1]):
        shingles.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(
        sum_segments(is_first, offsets, np.int64)
    )


def compute_fingerprints(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 128-bit hash of each set as two 64-bit integers."""
    digests = b"".join(map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1])))
    return np.frombuffer(digests, "<i8").reshape(-1, 2)


def compute_minhash_signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each set's MinHash signature, with one 32-bit value per fixed permutation. Empty sets get zeros."""
    is_nonempty = offsets[1:] > offsets[:-1]
    min_hashes = np.zeros((NUM_MINHASH_PERMUTATIONS, len(is_nonempty)), np.uint64)
    starts = offsets[:-1][is_nonempty]
    permuted = np.empty_like(hashes)
    for row, multiplier in enumerate(
        mix64(np.arange(1, NUM_MINHASH_PERMUTATIONS + 1, dtype=np.uint64)) | 1
    ):
        min_hashes[row, is_nonempty] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts
        )
    return mix64(min_hashes.T).astype(np.int32, order="C")


def cluster_by_jaccard(
    hashes: np.ndarray, offsets: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Label each set with the lowest set index in its connected component.

    Two sets are adjacent if their Jaccard similarity is at least `threshold_percent`.
    """
    sizes = np.diff(offsets)
    intersections = _compute_intersection_sizes(hashes, offsets)
    adjacency = 100 * intersections >= threshold_percent * (
        sizes[:, None] + sizes - intersections
    )
    labels = np.arange(len(sizes))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(sizes)).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels
        labels = new_labels[new_labels]


def _compute_intersection_sizes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets, using incidence matrices of the shared hashes."""
    num_sets = len(offsets) - 1
    order = np.argsort(hashes)
    is_duplicate = np.diff(hashes[order]) == 0
    equals_prev = np.r_[False, is_duplicate]
    equals_next = np.r_[is_duplicate, False]
    is_shared = equals_prev | equals_next
    rows = get_parent_indices(offsets)[order[is_shared]]
    columns = np.cumsum(~equals_prev[is_shared]) - 1

    intersections = np.zeros((num_sets, num_sets), np.int64)
    batch_size = max(1, _MAX_CELLS_PER_BATCH // num_sets)
    for start in range(0, columns.max(initial=-1) + 1, batch_size):
        batch = slice(*np.searchsorted(columns, [start, start + batch_size]))
        incidence = np.zeros((num_sets, columns[batch][-1] + 1 - start), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
