"""Near-duplicate document detection based on the Jaccard similarity of word shingles.

Documents with identical shingle sets are deduplicated first. A Chosen Path similarity join over MinHash signatures then
generates candidate blocks, edges are verified against the full sets, and the connected components form the groups.
Texts are scanned twice, but only candidate texts are shuffled, provided the candidate ids fit in a broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.llm.block_links import find_verified_edges
from visitloom.llm.chosen_path import candidate_blocks
from visitloom.llm.ragged import to_lists
from visitloom.llm.shingles import (
    NUM_MINHASH_PERMUTATIONS,
    compute_fingerprints,
    compute_minhash_signatures,
    build_shingle_sets,
)
from visitloom.llm.tasks import MEGABYTE, select_id_and_text, iter_text_chunks
from visitloom.plans.components import find_connected_components
from visitloom.plans.joins import broadcast_if_small, skew_join
from visitloom.plans.lineage import Stage, reduce_partitions, materialize, staging

_SKETCHES_SCHEMA = "doc_id long, key long, check long, n_shingles long, tokens array<int>, bits_a long, bits_b long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose `shingle_words`-word shingle sets reach a Jaccard similarity of `percent`.

    There are no false positives. A pair exactly at the threshold is found with probability at least `recall`, and more
    similar pairs with higher probability. The remaining fields tune performance: nodes with up to `leaf_size` sets
    become leaves, `depth` is the maximum path length, and each task compares about `tile_sets` full sets at a time.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.9999
    leaf_size: int = 64
    depth: int = 4
    tile_sets: int = 512

    def __post_init__(self) -> None:
        if (
            min(
                self.shingle_words,
                self.percent,
                self.leaf_size,
                self.depth,
                self.tile_sets,
            )
            < 1
            or self.percent > 100
        ):
            raise ValueError("sizes must be positive, and the percentage at most 100")


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the component's minimum id) and a `kept` flag for each row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size produces a
    single shingle of all its words. A null or blank text has no shingles and matches nothing. Rows with the same id
    share their matches. A row with a null id matches nothing, has a null component and is kept. Other columns are
    ignored, and empty input returns no rows.
    """
    with staging(docs.sparkSession) as stage:
        sketches = stage(
            _compute_sketches(select_id_and_text(docs), config.shingle_words)
        )
        edges = _find_component_edges(
            select_id_and_text(docs), sketches, config, stage
        ).toDF("doc_id", "low")
        grouped = skew_join(
            sketches.select("doc_id", "n_shingles"), edges, "doc_id", "left"
        )
        return materialize(
            grouped.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(low, doc_id) AS component_id",
                "low IS NULL AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` keeps, with all columns, deduplicated on id and text."""
    id_counts = (
        near_duplicate_groups(docs, config)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    flagged_ids = materialize(
        reduce_partitions(id_counts.filter("NOT kept OR count > 1"))
    )
    deduped = docs.join(
        broadcast_if_small(flagged_ids.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_ids = flagged_ids.filter("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        deduped = deduped.union(
            docs.join(duplicate_ids, "doc_id", "left_semi").dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return deduped.to(docs.schema)


def _find_component_edges(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return an edge from each id to the minimum id in its connected component, excluding self-loops."""
    sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    sketch_aggs = (
        F.first(name).alias(name)
        for name in ("n_shingles", "tokens", "bits_a", "bits_b")
    )
    id_range_aggs = F.min("doc_id").alias("low"), F.max("doc_id").alias("last")
    unique_sketches = stage(
        sketches.groupBy("key", "check").agg(*id_range_aggs, *sketch_aggs)
    )
    duplicate_groups = stage(
        reduce_partitions(
            unique_sketches.filter("low < last").select("key", "check", "low")
        )
    )
    exact_edges = skew_join(
        sketches, duplicate_groups, "key", also_on=["check"]
    ).selectExpr("doc_id AS high", "low")

    blocking_args = config.percent / 100, config.recall, config.leaf_size, config.depth
    blocks = stage(
        reduce_partitions(candidate_blocks(unique_sketches, *blocking_args, stage))
    )
    candidate_ids = stage(
        reduce_partitions(
            unique_sketches.join(blocks, "key", "left_semi").select(
                F.col("low").alias("doc_id")
            )
        )
    )
    candidates = docs.join(
        broadcast_if_small(candidate_ids), "doc_id", "left_semi"
    ).distinct()
    shingle_sets = stage(_compute_shingle_sets(candidates, config.shingle_words))
    return find_connected_components(
        exact_edges.union(
            find_verified_edges(
                blocks, shingle_sets, config.percent, config.tile_sets, stage
            )
        )
    )


def _compute_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, hashes, offsets in _shingle_batches(batches, shingle_words):
            signatures = compute_minhash_signatures(hashes, offsets)
            (key, checksum), (bits_a, bits_b) = (
                compute_fingerprints(hashes, offsets).T,
                np.packbits(signatures & 1, 1).view("<i8").T,
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "key": key,
                    "check": checksum,
                    "n_shingles": np.diff(offsets),
                    "tokens": to_lists(
                        signatures.ravel(),
                        np.arange(len(offsets)) * NUM_MINHASH_PERMUTATIONS,
                    ),
                    "bits_a": bits_a,
                    "bits_b": bits_b,
                }
            )

    return docs.mapInArrow(sketch_partition, _SKETCHES_SCHEMA)


def _compute_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, hashes, offsets in _shingle_batches(batches, shingle_words):
            columns = [
                compute_fingerprints(hashes, offsets)[:, 0],
                doc_ids,
                to_lists(hashes.view(np.int64), offsets),
            ]
            yield pa.record_batch(columns, ["key", "doc_id", "shingles"])

    return docs.mapInArrow(
        shingle_partition, "key long, doc_id long, shingles array<long>"
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"], MEGABYTE):
            yield batch["doc_id"][rows], *build_shingle_sets(texts, shingle_words)
