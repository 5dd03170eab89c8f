"""Approximate substring search for passages of many items at once, using a q-gram filter and banded local alignment.

By the q-gram lemma, if a passage of m characters occurs in a text with at most k edits, at least m + 1 - q(k + 1) of
its q-grams are preserved, and they lie on at most k + 1 adjacent diagonals (Jokinen and Ukkonen, 1991). The filter
counts q-gram hits in a sliding window along each such band of diagonals. When the count reaches this threshold, the
first hit seeds an alignment in both directions. The filter therefore has no false negatives, regardless of where the
passage starts in the item.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from visitloom.llm.exact_search import PhraseTrie
from visitloom.llm.ragged import lengths_to_offsets, split_by_size, concat_ranges
from visitloom.llm.words import to_code_points

_SPACE = ord(" ")
# Sentinel that separates items. It never occurs in normalized text.
_ITEM_GAP = 1
_HITS_AT_ONCE = 1 << 19
_ALIGNMENT_BATCH_SIZE = 2048
_COMPARISON_BATCH_SIZE = 1 << 18
# Each extra edit must extend a reported span by more than this many characters, which is rare in unrelated text.
_CHARS_PER_EDIT = 4


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for leak detection. Lengths count characters after lowercasing and collapsing punctuation to a space.

    A passage is any substring of an item with at least `passage_chars` characters, or the whole item if it is shorter.
    Up to `edits_per_100_chars` edits per 100 characters are allowed, capped so that at least one q-gram stays intact.
    Deletions count as edits, so the defaults detect exact quotations of 50 characters or more. Items shorter than
    `min_chars` can occur by chance, so they must match exactly and in full.
    """

    passage_chars: int = 55
    min_chars: int = 24
    edits_per_100_chars: int = 10
    q: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.q <= self.min_chars <= self.passage_chars:
            raise ValueError(
                "the lengths must satisfy 1 <= q <= min_chars <= passage_chars"
            )

    def edits(self, lengths: np.ndarray | int) -> np.ndarray:
        return np.minimum(
            lengths * self.edits_per_100_chars // 100, lengths // self.q - 1
        )

    def intact_grams(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - self.q * (self.edits(lengths) + 1)


class PassageIndex:
    """Inverted index from q-gram hashes to positions in the items. `is_short` flags items that need an exact match."""

    def __init__(self, items: list[str], tolerance: MatchThresholds):
        # Any longer passage has a half that is itself a passage with an equal or lower edit rate.
        max_length = 2 * tolerance.passage_chars - 1
        self._tolerance = tolerance
        self._q = tolerance.q
        self._band = int(tolerance.edits(max_length))
        self._reach = max_length + self._band
        self._folding = _build_normalization_table()
        self._chars, _, offsets = self._normalise(items)
        self._starts, self._ends = offsets[:-1], offsets[1:] - self._band - 1
        self._ends -= self._chars[self._ends - 1] == _SPACE
        self._chars[concat_ranges(self._ends, offsets[1:] - self._ends)] = _ITEM_GAP

        lengths = self._ends - self._starts
        is_long = lengths >= tolerance.min_chars
        self.is_short = ~is_long & (lengths > 0)
        short_ids = np.flatnonzero(self.is_short)
        self._short_items = PhraseTrie(
            self._chars, short_ids, self._starts[short_ids], self._ends[short_ids]
        )

        min_length = lengths[is_long].min(initial=tolerance.passage_chars)
        self._needed = int(
            tolerance.intact_grams(np.arange(min_length, max_length + 1)).min()
        )
        positions = concat_ranges(self._starts[is_long], lengths[is_long] - self._q + 1)
        self._bits = min(24, max(10, len(positions).bit_length() + 3))
        slots = self._slots(self._chars)[positions]
        self._postings = positions[np.argsort(slots)]
        self._slot_sizes = np.bincount(slots, minlength=1 << self._bits).astype(
            np.int32
        )
        self._slot_starts = lengths_to_offsets(self._slot_sizes).astype(np.int32)

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, item index, start, end, edits) per match. One occurrence can yield overlapping matches."""
        chars, source_pos, text_starts = self._normalise(texts)
        offsets = lengths_to_offsets([len(text) + self._band + 1 for text in texts])
        for anchors, item_ids, starts, ends, edits in self._matches(chars):
            text_ids = np.searchsorted(text_starts, anchors, "right") - 1
            first = (
                source_pos[np.maximum(starts, text_starts[text_ids])]
                - offsets[text_ids]
            )
            last = (
                source_pos[
                    np.minimum(ends, text_starts[text_ids + 1] - self._band - 1) - 1
                ]
                - offsets[text_ids]
            )
            yield from np.column_stack(
                [text_ids, item_ids, first, last + 1, edits]
            ).tolist()

    def _matches(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        for text_pos, item_pos in self._seeds(chars):
            yield self._align(chars, text_pos, item_pos)
        for item_ids, starts, ends in self._short_items.search(chars):
            yield starts, item_ids, starts, ends, np.zeros_like(item_ids)

    def _normalise(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the normalized characters, their original positions, and the text offsets.

        Each text is zero-padded so that no match can span two texts.
        """
        gap = self._band + 1
        chars = self._folding.take(to_code_points((" " * gap).join([*texts, ""])))
        offsets = lengths_to_offsets([len(text) + gap for text in texts])
        chars[concat_ranges(offsets[1:] - gap, np.full(len(texts), gap))] = 0
        keep_mask = chars != _SPACE
        keep_mask[1:] |= chars[:-1] > _SPACE
        source_pos = np.flatnonzero(keep_mask)
        return chars.take(source_pos), source_pos, np.searchsorted(source_pos, offsets)

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Return the hash table slot of the q-gram at each position. Collisions can only increase hit counts."""
        num_qgrams = max(0, len(chars) - self._q + 1)
        hashes = np.zeros(num_qgrams, np.uint32)
        for shift in range(self._q):
            hashes += chars[shift : shift + num_qgrams]
            hashes *= np.uint32(0x9E3779B1)
        return (hashes >> (32 - self._bits)).astype(np.intp)

    def _seeds(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of text and item positions that start a matching run and are followed by enough q-gram hits."""
        if not len(self._postings):
            return
        slots = self._slots(chars)
        sizes = self._slot_sizes.take(slots)
        hit_pos = np.flatnonzero(sizes > 0)
        slots = slots.take(hit_pos)
        sizes = sizes.take(hit_pos)
        for start, end in split_by_size(sizes, _HITS_AT_ONCE):
            chunk = slice(start, end + self._reach)
            item_pos = self._postings.take(
                concat_ranges(self._slot_starts.take(slots[chunk]), sizes[chunk])
            )
            text_pos, item_pos = self._dense(
                np.repeat(hit_pos[chunk], sizes[chunk]), item_pos
            )
            is_start = (chars[text_pos] == self._chars[item_pos]) & (
                chars[text_pos - 1] != self._chars[item_pos - 1]
            )
            seeds = np.flatnonzero(is_start & (text_pos <= hit_pos[end - 1]))
            for batch_start in range(0, len(seeds), _ALIGNMENT_BATCH_SIZE):
                batch = seeds[batch_start : batch_start + _ALIGNMENT_BATCH_SIZE]
                yield text_pos[batch], item_pos[batch]

    def _dense(
        self, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the hits that start a passage-length window with enough hits in the same bin of diagonals.

        Bins overlap by half so that every band fits entirely in one bin. Each hit's bin, item position and diagonal
        within the bin are packed into a single integer sort key.
        """
        bits = self._band.bit_length() + 1
        stride = len(self._chars) + self._reach
        diagonal_mask, candidates = (1 << bits) - 1, []
        for shift in (0, 1 << (bits - 1)):
            diagonals = text_pos - item_pos + shift
            hits = (
                (diagonals >> bits) * stride + item_pos
            ) << bits | diagonals & diagonal_mask
            hits.sort()
            window_ends = hits[self._needed - 1 :]
            hits = hits[
                np.flatnonzero(
                    window_ends - hits[: len(window_ends)] <= self._reach << bits
                )
            ]
            bins, positions = np.divmod(hits >> bits, stride)
            candidates.append(
                (positions + (bins << bits | hits & diagonal_mask) - shift) * stride
                + positions
            )
        return np.divmod(np.union1d(*candidates), stride)

    def _align(
        self, chars: np.ndarray, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the text position, item index, text span and minimum edit count for each seed within a match.

        Tries every split of the edit budget between the left and right sides of the seed.
        """
        item_ids = np.searchsorted(self._starts, item_pos, "right") - 1
        starts = self._starts[item_ids]
        ends = self._ends[item_ids]
        item_before, text_before = self._extend(
            chars, text_pos - 1, item_pos - 1, item_pos - starts, -1
        )
        item_after, text_after = self._extend(
            chars, text_pos, item_pos, ends - item_pos, 1
        )
        min_lengths = np.minimum(ends - starts, self._tolerance.passage_chars)
        seeds = np.flatnonzero(
            (item_before + item_after[::-1]).max(axis=0) >= min_lengths
        )

        edits, left_edits = np.tril_indices(self._band + 1)
        right_edits = edits - left_edits
        edits = edits[:, None]
        lengths = item_before[:, seeds][left_edits] + item_after[:, seeds][right_edits]
        matches = (lengths >= min_lengths[seeds]) & (
            edits <= self._tolerance.edits(lengths)
        )
        hit = matches.any(axis=0)
        seeds = seeds[hit]
        best = np.where(matches, lengths - _CHARS_PER_EDIT * edits, -np.inf).argmax(
            axis=0
        )[hit]
        anchors = text_pos[seeds]
        min_edits = edits[matches.argmax(axis=0)[hit], 0]
        span = (
            anchors - text_before[left_edits[best], seeds],
            anchors + text_after[right_edits[best], seeds],
        )
        return anchors, item_ids[seeds], *span, min_edits

    def _extend(
        self,
        chars: np.ndarray,
        text_pos: np.ndarray,
        item_pos: np.ndarray,
        max_lengths: np.ndarray,
        step: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend seeds in the direction of `step`, returning the aligned item and text lengths by edit count and seed.

        Each edit widens the band by one diagonal on each side. Each diagonal tracks only its furthest-reaching point.
        """
        furthest = np.zeros((1, len(max_lengths)), np.int64)
        item_lengths = []
        text_lengths = []
        for edits in range(self._band + 1):
            pos = item_pos + step * furthest
            diagonals = (
                text_pos - item_pos + step * np.arange(-edits, edits + 1)[:, None]
            )
            furthest += self._agreeing(
                chars, (pos + diagonals).ravel(), pos.ravel(), step
            ).reshape(pos.shape)
            item_lengths.append(furthest.max(axis=0))
            text_lengths.append(item_lengths[-1] + furthest.argmax(axis=0) - edits)
            padded = np.pad(furthest, ((2, 2), (0, 0)), constant_values=-1)
            furthest = np.minimum(
                np.maximum(padded[:-2], np.maximum(padded[1:-1], padded[2:]) + 1),
                max_lengths,
            )
        return np.array(item_lengths), np.array(text_lengths)

    def _agreeing(
        self, chars: np.ndarray, text_pos: np.ndarray, item_pos: np.ndarray, step: int
    ) -> np.ndarray:
        """Count consecutive matching characters from each pair of text and item positions."""
        counts = (chars.take(text_pos) == self._chars.take(item_pos)).astype(np.int64)
        active, block_size = np.flatnonzero(counts), 1
        while len(active):
            offsets = step * (counts[active] + np.arange(block_size)[:, None])
            text = chars.take(text_pos[active] + offsets, mode="wrap")
            is_match = np.logical_and.accumulate(
                text == self._chars.take(item_pos[active] + offsets, mode="wrap")
            )
            counts[active] += is_match.sum(axis=0)
            active, block_size = active[is_match[-1]], min(
                2 * block_size, _COMPARISON_BATCH_SIZE // len(active) + 1
            )
        return counts


def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that lowercases alphanumeric code points and maps all others to a space."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    is_alnum = np.char.isalnum(characters)
    table = np.full(len(characters), _SPACE, np.uint32)
    table[is_alnum] = [
        ord(character.lower()[0]) for character in characters[is_alnum].tolist()
    ]
    return table
