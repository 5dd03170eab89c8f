"""Pack documents into fixed-capacity training sequences using large-item matching and best-fit decreasing.

A sequence holds at most two pieces longer than a third of its capacity, so these are paired greedily: the largest with
the largest other piece that fits. Smaller pieces are then placed, longest first, into the smallest gap that fits.

Pieces of equal length are interchangeable, so the packing is planned on a length histogram whose size is bounded by the
capacity. Each piece's position follows from its length and its rank among pieces of that length. The result is
equivalent to packing the whole corpus at once, although each task only processes its own partition.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from visitloom.llm.ragged import concat_ranges, to_binary
from visitloom.llm.tasks import MEGABYTE, select_id_and_text, share, iter_text_chunks
from visitloom.llm.tokenizing import Encoder
from visitloom.plans.joins import broadcast_if_small
from visitloom.plans.lineage import materialize
from visitloom.sources.tables import create_local_df


class Placement(NamedTuple):
    """An assignment of a rank range of equal-length pieces to consecutive sequences, `per_sequence` pieces each."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048
) -> DataFrame:
    """Return one row per packed piece: `doc_id`, `piece`, `start`, `length`, `ids`, `sequence_id` and `offset`.

    Only documents longer than `capacity` are split, into full-length pieces and a remainder. `start` is a piece's
    position in its document and `offset` its position in its sequence; `ids` holds little-endian uint32 token ids. A
    null or empty text encodes to just the end token. Every row is packed, even if its `doc_id` is null or duplicated.
    Pieces of equal length are placed in input order. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("the capacity must be at least one token")
    pieces = materialize(_split_documents(select_id_and_text(docs), encoder, capacity))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    partition_stats = materialize(
        pieces.groupBy("length", "part").count().withColumn("ranks_before", rank_offset)
    )

    histogram = dict(partition_stats.groupBy("length").agg(F.sum("count")).collect())
    schema = StructType([StructField(name, LongType()) for name in Placement._fields])
    plan = create_local_df(docs.sparkSession, plan_packing(histogram, capacity), schema)
    return (
        pieces.join(broadcast_if_small(partition_stats), ["length", "part"])
        .withColumn("rank", F.col("ranks_before") + F.col("rank_in_part"))
        .join(broadcast_if_small(plan), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            *("doc_id", "piece", "start", "length", "ids"),
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence, with `ids`, `doc_ids` and `lengths` in order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths. The runtime does not depend on the counts."""
    plan = _PackingPlan(histogram, capacity)
    plan.match_large(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        plan.fit_small(length)
    return plan.placements


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    size: int


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._unplaced = dict(histogram)
        self._capacity, self._sequences = capacity, 0
        self._runs: list[_SequenceRun] = []

    def match_large(self, lengths: list[int]) -> None:
        """Allocate sequences for all pieces of `lengths` (sorted ascending), pairing pieces wherever two fit."""
        while lengths:
            largest = lengths[-1]
            num_candidates = len(lengths) - (self._unplaced[largest] == 1)
            num_fitting = bisect_right(
                lengths, self._capacity - largest, hi=num_candidates
            )
            pair = [largest, lengths[num_fitting - 1]] if num_fitting else [largest]
            run = self._open(
                min(self._unplaced[length] // pair.count(length) for length in pair)
            )
            for length in pair:
                run = self._place(run, length, 1)
                if not self._unplaced[length]:
                    del lengths[bisect_left(lengths, length)]
            insort(self._runs, run)

    def fit_small(self, length: int) -> None:
        """Place all pieces of `length` by best fit. A gap remains the best fit until it cannot hold another piece."""
        while unplaced := self._unplaced[length]:
            best_fit_idx = bisect_left(self._runs, (length,))
            if best_fit_idx < len(self._runs):
                run = self._runs.pop(best_fit_idx)
            else:
                run = self._open(max(1, unplaced // (self._capacity // length)))
            per_sequence = min(run.gap // length, unplaced)
            num_filled = min(run.size, unplaced // per_sequence)
            insort(
                self._runs,
                self._place(run._replace(size=num_filled), length, per_sequence),
            )
            if num_filled < run.size:
                insort(
                    self._runs,
                    _SequenceRun(
                        run.gap, run.first + num_filled, run.size - num_filled
                    ),
                )

    def _open(self, num_sequences: int) -> _SequenceRun:
        self._sequences += num_sequences
        return _SequenceRun(
            self._capacity, self._sequences - num_sequences, num_sequences
        )

    def _place(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        rank = self._histogram[length] - self._unplaced[length]
        count = run.size * per_sequence
        self.placements.append(
            Placement(
                length,
                rank,
                rank + count,
                run.first,
                per_sequence,
                self._capacity - run.gap,
            )
        )
        self._unplaced[length] -= count
        return run._replace(gap=run.gap - length * per_sequence)


def _split_documents(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize and split documents, ranking each piece among those of equal length in its partition (`part`)."""
    shared_encoder = share(docs.sparkSession, encoder)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rank_offsets = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"], 4 * MEGABYTE):
                token_ids, doc_offsets = shared_encoder.value.encode(texts)
                piece_counts = -(-np.diff(doc_offsets) // capacity)
                doc_idx = np.repeat(np.arange(len(texts)), piece_counts)
                piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
                piece_offsets = np.r_[
                    doc_offsets[doc_idx] + piece_idx * capacity, len(token_ids)
                ]
                lengths = np.diff(piece_offsets)
                histogram = np.bincount(lengths, minlength=capacity + 1)
                ranks = np.empty_like(lengths)
                ranks[np.argsort(lengths, kind="stable")] = concat_ranges(
                    rank_offsets, histogram
                )
                rank_offsets += histogram
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": lengths,
                        "ids": to_binary(
                            token_ids.astype("<u4", copy=False), piece_offsets
                        ).cast(pa.binary()),
                        "rank_in_part": ranks,
                    }
                )

    pieces = docs.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary, rank_in_part long",
    )
    return pieces.withColumn("part", F.spark_partition_id())
