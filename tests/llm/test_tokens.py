"""Tests for encoding, sequence packing and token files, checked against the tokenizer and a reference packer."""

import io
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models

from tests.llm.corpora import documents, edge_case_documents, generate_text
from tests.support import sort_rows, collect_sorted_rows
from visitloom.llm import queries
from visitloom.llm.bit_packing import Block, TokenFile, pack_bits, write_blocks
from visitloom.llm.packing import assemble_sequences, pack_documents, plan_packing
from visitloom.llm.settings import create_packing_encoder, create_storage_encoder
from visitloom.llm.token_files import read_token_files, write_token_files
from visitloom.llm.tokenizing import Encoder, get_tokenizer_path

ROWS = [
    *edge_case_documents(5000),
    *((index * 7 % 40, generate_text(index, index * 3)) for index in range(40)),
]


def reference_token_ids(
    name: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.large_binary())
    )
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    parts = [
        *"   \n\n\t\r\x0b\x1c\x00\x7f\x85\xa0   　.,.,!'aeZΣİ7é́文😀",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(4000)]
    encoder = Encoder(get_tokenizer_path(name), end_id=5)
    assert (
        encode_texts(encoder, texts)
        == encode_texts(encoder, texts)
        == reference_token_ids(name, texts, 5)
    )
    assert encode_texts(encoder, ["", ""]) == [[5], [5]]


def test_encodes_full_text_when_tokenizer_merges_across_words(tmp_path):
    vocabulary = {"q": 0, " ": 1, "z": 2, "q ": 3, "q z": 4}
    Tokenizer(models.BPE(vocabulary, [("q", " "), ("q ", "z")])).save(
        f"{tmp_path}/merging.json"
    )
    assert encode_texts(Encoder(f"{tmp_path}/merging.json", end_id=9), ["q z"]) == [
        [4, 9]
    ]


def reference_packed_lengths(lengths: list[int], capacity: int) -> list[int]:
    """Pack chunks one at a time and return the sorted sequence lengths."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    packed_lengths = []
    while large_lengths:
        packed_lengths.append(large_lengths.pop())
        if pair_candidates := [
            length
            for length in large_lengths
            if packed_lengths[-1] + length <= capacity
        ]:
            large_lengths.remove(pair_candidates[-1])
            packed_lengths[-1] += pair_candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if fit_candidates := [
            packed_length
            for packed_length in packed_lengths
            if packed_length + length <= capacity
        ]:
            packed_lengths[packed_lengths.index(max(fit_candidates))] += length
        else:
            packed_lengths.append(length)
    return sorted(packed_lengths)


def test_histogram_packing_plan_matches_reference_packer():
    rng = random.Random(0)
    for _ in range(300):
        capacity = rng.randint(1, 60)
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=rng.randint(1, 20)),
            k=rng.randrange(90),
        )
        packed_lengths = defaultdict(int)
        assigned_counts = Counter()
        for (
            length,
            first_rank,
            end_rank,
            first_sequence,
            chunks_per_sequence,
            offset,
        ) in plan_packing(Counter(lengths), capacity):
            assert assigned_counts[length] == first_rank
            assigned_counts[length] = end_rank
            for sequence_id in range(
                first_sequence,
                first_sequence + (end_rank - first_rank) // chunks_per_sequence,
            ):
                assert packed_lengths[sequence_id] == offset
                packed_lengths[sequence_id] += chunks_per_sequence * length
        assert assigned_counts == Counter(lengths) and sorted(
            packed_lengths.values()
        ) == reference_packed_lengths(lengths, capacity)


def test_packed_sequences_contain_every_token_once_without_gaps(spark):
    chunks_df = pack_documents(
        documents(spark, ROWS), create_packing_encoder(), capacity=64
    )
    expected = [
        (
            doc_id,
            start // 64,
            start,
            len(ids[start : start + 64]),
            as_bytes(ids[start : start + 64]),
        )
        for (doc_id, _), ids in zip(
            ROWS,
            reference_token_ids("word_bpe_49k.json", [text for _, text in ROWS], 0),
        )
        for start in range(0, len(ids), 64)
    ]
    sorted_chunks = sorted(chunks_df.collect(), key=lambda chunk: chunk.offset)
    assert sort_rows(chunk[:5] for chunk in sorted_chunks) == sort_rows(expected)

    sequences = defaultdict(bytes)
    for chunk in sorted_chunks:
        assert 4 * chunk.offset == len(sequences[chunk.sequence_id])
        sequences[chunk.sequence_id] += chunk.ids
    assert sorted(
        len(ids) // 4 for ids in sequences.values()
    ) == reference_packed_lengths([row[3] for row in expected], 64)
    assert (
        dict(assemble_sequences(chunks_df).select("sequence_id", "ids").collect())
        == sequences
    )


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_documents_round_trip_at_any_bit_width(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 200, np.uint32)
    offsets = np.array([0, 1, 1, 64, 131, 200])
    packed_int = sum(int(value) << index * bits for index, value in enumerate(ids))
    assert pack_bits(ids, bits) == packed_int.to_bytes(256 * bits // 8, "little")

    stream = io.BytesIO()
    blocks = [
        Block(pa.array(doc_ids, pa.int64()), ids, offsets)
        for doc_ids in ([1, 2, 3, 4, 5], [6, 7, 8, 9, None])
    ]
    assert write_blocks(stream, blocks, bits) == (10, 400)
    token_file = TokenFile(stream)
    assert [document.tolist() for document in token_file] == [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] * 2
    assert token_file.doc_ids.to_pylist() == [*range(1, 10), None]
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(io.BytesIO(stream.getvalue()[:-1]))


def test_rejects_token_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="3 bits"):
        pack_bits(np.array([8], np.uint32), 3)


def test_token_files_round_trip_all_documents_in_order(spark, tmp_path):
    documents(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    session = spark.newSession()
    output_dir = tmp_path / "token files"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    output_dir.mkdir()
    (output_dir / "tokens-000000-lost.bits").write_bytes(
        b"what a lost task left behind"
    )
    actual = sorted(
        queries.packed_token_files(session, str(tmp_path), str(output_dir)).collect(),
        key=lambda row: row.start,
    )

    ids = reference_token_ids("byte_bpe_50k.json", [text for _, text in ROWS], 2)
    expected = sort_rows(
        (doc_id, len(doc_tokens), zlib.crc32(as_bytes(doc_tokens)))
        for (doc_id, _), doc_tokens in zip(ROWS, ids)
    )
    assert (
        sort_rows((row.doc_id, row.n_tokens, row.ids_crc32) for row in actual)
        == expected
    )
    assert [row.doc_id for row in actual] == [row[0] for row in expected]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    assert len(list(output_dir.glob("*.bits"))) > 3
    with pytest.raises(AnalysisException, match="already exists"):
        queries.packed_token_files(session, str(tmp_path), str(output_dir))


def test_empty_tables(spark, tmp_path):
    assert (
        collect_sorted_rows(
            pack_documents(documents(spark, []), create_packing_encoder())
        )
        == []
    )
    write_token_files(documents(spark, []), create_storage_encoder(), str(tmp_path))
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == []
