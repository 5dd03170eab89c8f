"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard and merging the results.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors are spread across shards. The index
is a regular table with one row per shard, and can be saved and searched later. Each query block searches every shard.

Both public functions expect `vec_id` and `embedding` columns. A row is skipped if its id is null, or if its vector is
null, empty, all zeros, or has a null or non-finite component. Rows are deduplicated by id, keeping the
lexicographically smallest vector. Only vectors with the same number of dimensions are compared.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.llm.hnsw import Graph
from visitloom.llm.ragged import lengths_to_offsets, concat_ranges
from visitloom.plans.hot_keys import get_shuffle_partitions
from visitloom.plans.joins import broadcast_if_small
from visitloom.plans.lineage import materialize
from visitloom.plans.ranking import top_k_per_group

# Node i of a shard's graph is the i-th of its distinct `vectors`, and maps to `vec_ids[bounds[i]:bounds[i + 1]]`.
_ARRAY_DTYPES = {
    "vectors": "<f8",
    "vec_ids": "<i8",
    "bounds": "<i8",
    "layer_sizes": "<i8",
    "neighbours": "<i4",
}
_INDEX_SCHEMA = "dimensions long, shard long, degree long, " + ", ".join(
    f"{name} binary" for name in _ARRAY_DTYPES
)
_QUERIES_PER_BLOCK = 1024
_RESCORE_BATCH_SIZE = 64


def build_index(
    embeddings: DataFrame, shard_rows: int = 8192, degree: int = 16, beam: int = 64
) -> DataFrame:
    """Build an index over all valid rows. The result has one row per shard, and is empty if no rows are valid."""
    if degree < 2:
        raise ValueError("a node needs a degree of at least 2")
    sharded = _assign_partitions(embeddings, "shard", shard_rows)
    # This stage is CPU-heavy for its input size, so fix the partition count rather than derive it from the data size.
    shards = sharded.repartition(
        get_shuffle_partitions(embeddings.sparkSession), "dimensions", "shard"
    )

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        return _build_shard(
            key[0].as_py(), key[1].as_py(), rows.sort_by("vec_id"), degree, beam
        )

    return materialize(
        shards.groupBy("dimensions", "shard").applyInArrow(build, _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 20, beam: int = 128
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours as `query_id`, `rank` (1-based), `vec_id` and `score`.

    The score is the inner product of the original vectors in double precision. Ties are broken by ascending `vec_id`,
    and the query's own id is excluded. A wider `beam` improves recall.
    """
    blocks = _assign_partitions(queries, "block", _QUERIES_PER_BLOCK).groupBy(
        "dimensions", "block"
    )
    blocks = blocks.agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("queries")
    )
    shard_queries = blocks.join(
        broadcast_if_small(index.select("dimensions", "shard")), "dimensions"
    )

    shard_keys = ["dimensions", "shard"]
    num_partitions = get_shuffle_partitions(index.sparkSession)
    # Sort each shard's index row ahead of its query blocks, so a task loads the shard only once.
    search_input = index.unionByName(
        shard_queries, allowMissingColumns=True
    ).repartition(num_partitions, *shard_keys)
    search_input = search_input.sortWithinPartitions(
        *shard_keys, F.asc_nulls_first("block")
    )
    search = partial(_search_shards, k=k, beam=max(beam, k + 1))
    candidates = search_input.mapInArrow(
        search, "query_id long, vec_id long, score double"
    )
    top_k = top_k_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _assign_partitions(
    embeddings: DataFrame, partition_col: str, rows_per_partition: int
) -> DataFrame:
    """Return valid rows with `dimensions` and a hash partition id, targeting `rows_per_partition` rows each."""
    typed = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid = typed.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    dimensions = F.size("embedding").cast("long").alias("dimensions")
    partition_counts = materialize(
        valid.groupBy(dimensions).agg(
            F.ceil(F.count("*") / rows_per_partition).alias("parts")
        )
    )
    return (
        valid.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .select("*", dimensions)
        .join(broadcast_if_small(partition_counts), "dimensions")
        .select(
            "dimensions",
            F.pmod(F.xxhash64("vec_id"), "parts").alias(partition_col),
            "vec_id",
            "embedding",
        )
    )


def _build_shard(
    dimensions: int, shard_id: int, rows: pa.Table, degree: int, beam: int
) -> pa.Table:
    # Deduplicate vectors; otherwise duplicates would fill each other's neighbour lists and disconnect the graph.
    vectors, nodes = np.unique(
        _to_matrix(rows["embedding"].combine_chunks()), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(shard_id).permutation(len(vectors))
    vectors = vectors[permutation]
    nodes = np.argsort(permutation)[nodes.ravel()]
    graph = Graph.build(_scale_vectors(vectors), degree, beam, seed=shard_id)
    arrays = {
        "vectors": vectors,
        "vec_ids": rows["vec_id"].to_numpy()[np.argsort(nodes, kind="stable")],
        "bounds": lengths_to_offsets(np.bincount(nodes)),
        "layer_sizes": graph.layer_sizes,
        "neighbours": graph.neighbours,
    }
    serialized = {
        name: arrays[name].astype(dtype).tobytes()
        for name, dtype in _ARRAY_DTYPES.items()
    }
    return pa.Table.from_pylist(
        [{"dimensions": dimensions, "shard": shard_id, "degree": degree, **serialized}]
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int, beam: int
) -> Iterator[pa.RecordBatch]:
    shard = None
    for batch in batches:
        for row_idx, queries in enumerate(batch["queries"]):
            if queries.is_valid:
                query_ids, embeddings = queries.values.flatten()
                yield from shard.nearest(
                    query_ids.to_numpy(), _to_matrix(embeddings), k, beam
                )
            else:
                shard = _Shard(batch.slice(row_idx, 1).to_pylist()[0])


class _Shard:
    def __init__(self, row: dict):
        arrays = {
            name: np.frombuffer(row[name], dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        }
        self._vectors = arrays["vectors"].reshape(-1, row["dimensions"])
        self._vec_ids = arrays["vec_ids"]
        self._bounds = arrays["bounds"]
        self._graph = Graph(
            _scale_vectors(self._vectors),
            row["degree"],
            arrays["layer_sizes"],
            arrays["neighbours"],
        )

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, beam: int
    ) -> Iterator[pa.RecordBatch]:
        candidates = self._graph.search(_scale_vectors(queries, axis=1), beam)
        for start in range(0, len(queries), _RESCORE_BATCH_SIZE):
            batch_slice = slice(start, start + _RESCORE_BATCH_SIZE)
            yield self._best_rows(
                query_ids[batch_slice], queries[batch_slice], candidates[batch_slice], k
            )

    def _best_rows(
        self, query_ids: np.ndarray, queries: np.ndarray, candidates: np.ndarray, k: int
    ) -> pa.RecordBatch:
        query_idx = np.nonzero(candidates >= 0)[0]
        nodes = candidates[candidates >= 0]
        scores = (self._vectors[nodes] * queries[query_idx]).sum(axis=1)
        # Only a node's k smallest ids can reach the top k; take one extra in case the query's own id is among them.
        ids_per_node = np.minimum(np.diff(self._bounds)[nodes], k + 1)
        vec_ids = self._vec_ids[concat_ranges(self._bounds[nodes], ids_per_node)]
        query_idx = np.repeat(query_idx, ids_per_node)
        scores = np.repeat(scores, ids_per_node)
        order = np.lexsort((vec_ids, -scores, query_idx))
        order = order[(vec_ids != query_ids[query_idx])[order]]
        counts = np.bincount(query_idx[order])
        top_k = order[
            concat_ranges(lengths_to_offsets(counts)[:-1], np.minimum(counts, k))
        ]
        return pa.record_batch(
            {
                "query_id": query_ids[query_idx[top_k]],
                "vec_id": vec_ids[top_k],
                "score": scores[top_k],
            }
        )


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def _scale_vectors(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Apply max-abs scaling so inner products cannot overflow, then cast to float32. Scaling preserves rankings."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)
