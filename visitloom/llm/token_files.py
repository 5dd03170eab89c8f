"""Write and read a corpus as bit-packed token files sorted by document ID.

Each task streams one file, with a unique name per attempt. Spark commits the folder's `manifest` table, so it lists
only files from successful attempts. A lost executor leaves at most an orphan file that is never read.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitloom.llm.bit_packing import Block, TokenFile, write_blocks
from visitloom.llm.ragged import to_binary
from visitloom.llm.tasks import MEGABYTE, select_id_and_text, share, iter_text_chunks
from visitloom.llm.tokenizing import Encoder
from visitloom.sources.folders import Folder

_MANIFEST_SCHEMA = "part long, file string, n_documents long, n_tokens long"


def write_token_files(docs_df: DataFrame, encoder: Encoder, path: str) -> None:
    """Tokenize all documents into `path`, which must have no manifest yet and be accessible to both Spark and PyArrow.

    A null or empty text is encoded as just the end token. Rows are not deduplicated: those with the same `doc_id` are
    written consecutively, sorted by text hash, and null IDs sort last. Empty input produces an empty manifest.
    """
    folder = Folder(docs_df.sparkSession, path)
    uri = folder.uri()
    encoder_bc = share(docs_df.sparkSession, encoder)
    bits = max(1, encoder.largest_id.bit_length())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            Block(batch["doc_id"].take(np.r_[rows]), *encoder_bc.value.encode(texts))
            for batch in batches
            for rows, texts in iter_text_chunks(batch["text"], 4 * MEGABYTE)
        )
        if (first_block := next(blocks, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.bits"
        fs, root = _locate(uri)
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{name}") as stream:
            n_docs, n_tokens = write_blocks(stream, chain([first_block], blocks), bits)
        yield pa.record_batch(
            {
                "part": [partition_id],
                "file": [name],
                "n_documents": [n_docs],
                "n_tokens": [n_tokens],
            }
        )

    # The last two sort keys avoid skew: they let range partitioning split rows with the same ID, even exact duplicates.
    keyed_df = select_id_and_text(docs_df).withColumns(
        {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "digest", "origin"]
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        folder.child("manifest").path
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file: `part` (partition ID), `file`, `n_documents`, `n_tokens` and `start` (token offset)."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        Folder(spark, path).child("manifest").path
    )
    return manifest_df.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's `doc_id`, `start` (token offset), `n_tokens` and `ids` (little-endian 32-bit integers)."""
    uri = Folder(spark, path).uri()
    manifest_df = read_manifest(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _locate(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as stream:
                yield from _iter_document_batches(TokenFile(stream), entry["start"])

    repartitioned_df = manifest_df.repartition(max(1, manifest_df.count()))
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _iter_document_batches(
    token_file: TokenFile, start: int
) -> Iterator[pa.RecordBatch]:
    for doc_ids, token_ids, offsets in map(
        token_file.block, range(token_file.block_count)
    ):
        columns = [
            doc_ids,
            start + offsets[:-1],
            np.diff(offsets),
            to_binary(token_ids, offsets).cast(pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
        start += len(token_ids)


def _locate(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
