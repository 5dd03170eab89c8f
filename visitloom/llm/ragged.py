"""Ragged arrays stored as flat `values` and `offsets`: sequence i is `values[offsets[i]:offsets[i + 1]]`."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each sequence. Empty sequences sum to zero."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return totals


def split_by_size(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Split items into contiguous ranges of similar total size. Each may exceed `target_size` by less than one item."""
    if not len(sizes):
        return []
    ends = np.cumsum(sizes)
    split_points = np.linspace(0, ends[-1], -(-int(ends[-1]) // target_size) + 1)[1:-1]
    return list(
        pairwise(
            np.unique(
                np.r_[0, np.searchsorted(ends, split_points) + 1, len(sizes)]
            ).tolist()
        )
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap each sequence as an Arrow binary value without copying the data."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, along with their offsets."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class TimeMajorLayout(NamedTuple):
    """Unpadded layout that groups values by time step, so a recurrence can process all sequences as one batch.

    Value i maps to index `places[i]`, and step t occupies `steps[t]:steps[t + 1]`. Within a step, sequences are sorted
    by descending length, so the active sequences are always a prefix of those in the previous step.
    """

    places: np.ndarray
    steps: np.ndarray

    def arrange(self, values: np.ndarray) -> np.ndarray:
        reordered = np.empty_like(values)
        reordered[self.places] = values
        return reordered


def build_time_major_layout(offsets: np.ndarray) -> TimeMajorLayout:
    lengths = np.diff(offsets)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    indices = step_offsets[concat_ranges(np.zeros_like(lengths), lengths)]
    indices += np.repeat(ranks, lengths)
    return TimeMajorLayout(indices, step_offsets)
