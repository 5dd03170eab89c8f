"""Bit-packed token file format that stores each token id in the minimum bit width for the vocabulary.

All integers are little-endian, and all except the token ids are 64 bits wide. File layout:

    blocks         token ids of whole documents, least significant bit first, each block padded to a multiple of 64 ids
    block offsets  starting byte offset of each block, followed by the end offset of the last block
    block bounds   index of the first document in each block, followed by the total document count
    id bounds      index of the first token in each document, followed by the total token count
    document ids   one per document, omitted for trailing documents with a null id
    footer         bit width, block count, document count, document id count and the magic bytes "TOKBITS1"

Each group of 64 token ids is word-aligned, so a document can be read without unpacking its entire block.
"""

import struct
from collections.abc import Iterable
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from visitloom.llm.ragged import lengths_to_offsets

_IDS_PER_GROUP = 64
_FOOTER_FORMAT = "<4q8s"
_MAGIC_BYTES = b"TOKBITS1"


class Block(NamedTuple):
    """A batch of tokenized documents, where document i has the token ids `ids[bounds[i]:bounds[i + 1]]`."""

    doc_ids: pa.Int64Array
    ids: np.ndarray
    bounds: np.ndarray


def pack_bits(token_ids: np.ndarray, bits: int) -> bytes:
    """Pack token ids into `bits` bits each (1 to 32), zero-padded to a multiple of 64 ids."""
    if int(token_ids.max(initial=0)) >> bits:
        raise ValueError(f"an id does not fit into {bits} bits")
    word_idx, shift, crosses_word = _layout(bits)
    groups = (
        np.pad(token_ids, (0, -len(token_ids) % _IDS_PER_GROUP))
        .astype(np.uint64)
        .reshape(-1, _IDS_PER_GROUP)
    )
    words = np.bitwise_or.reduceat(
        groups << shift, np.searchsorted(word_idx, np.arange(bits)), axis=1
    )
    words[:, word_idx[crosses_word] + 1] |= groups[:, crosses_word] >> (
        64 - shift[crosses_word]
    )
    return words.astype("<u8", copy=False).tobytes()


def unpack_bits(packed: bytes, bits: int) -> np.ndarray:
    """Unpack the token ids encoded by `pack_bits`, including the padding."""
    word_idx, shift, crosses_word = _layout(bits)
    words = np.frombuffer(packed, "<u8").reshape(-1, bits)
    groups = words.take(word_idx, axis=1)
    groups >>= shift
    groups[:, crosses_word] |= words[:, word_idx[crosses_word] + 1] << (
        64 - shift[crosses_word]
    )
    groups &= np.uint64((1 << bits) - 1)
    return groups.astype("<u4").ravel()


def _layout(bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index and bit offset of each id in a group, and whether it crosses a word boundary."""
    word_idx, shift = np.divmod(np.arange(_IDS_PER_GROUP) * bits, 64)
    return word_idx, shift.astype(np.uint64), shift + bits > 64


def write_blocks(
    stream: BinaryIO, blocks: Iterable[Block], bits: int
) -> tuple[int, int]:
    """Stream blocks to a token file and return the document and token counts. Null document ids must come last."""
    block_sizes = []
    doc_counts = []
    doc_lengths = [np.empty(0, np.int64)]
    doc_ids = [np.empty(0, np.int64)]
    for block in blocks:
        block_sizes.append(stream.write(pack_bits(block.ids, bits)))
        doc_counts.append(len(block.doc_ids))
        doc_lengths.append(np.diff(block.bounds))
        doc_ids.append(block.doc_ids.drop_null().to_numpy())
    token_offsets = lengths_to_offsets(np.concatenate(doc_lengths))
    non_null_ids = np.concatenate(doc_ids)
    for table in (
        lengths_to_offsets(block_sizes),
        lengths_to_offsets(doc_counts),
        token_offsets,
        non_null_ids,
    ):
        stream.write(table.astype("<i8").tobytes())
    stream.write(
        struct.pack(
            _FOOTER_FORMAT,
            bits,
            len(block_sizes),
            len(token_offsets) - 1,
            len(non_null_ids),
            _MAGIC_BYTES,
        )
    )
    return len(token_offsets) - 1, int(token_offsets[-1])


class TokenFile:
    """Random-access reader for the blocks and documents of a seekable file. `file[i]` returns document i's token ids."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_start = stream.seek(0, 2) - footer_size
        footer = self._read(max(footer_start, 0), footer_size)
        if footer_start < 0 or not footer.endswith(_MAGIC_BYTES):
            raise ValueError("this is not a complete token file")
        self.bits, self.block_count, num_docs, num_doc_ids, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        table_ends = np.cumsum(
            [self.block_count + 1, self.block_count + 1, num_docs + 1, num_doc_ids]
        )
        tables = np.frombuffer(
            self._read(footer_start - 8 * table_ends[-1], 8 * table_ends[-1]), "<i8"
        )
        self._block_offsets, self._block_bounds, self._id_bounds, doc_ids = np.split(
            tables, table_ends[:-1]
        )
        self.doc_ids = pa.concat_arrays(
            [pa.array(doc_ids), pa.nulls(num_docs - num_doc_ids, pa.int64())]
        )

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, doc_idx: int) -> np.ndarray:
        doc_idx = range(len(self))[doc_idx]
        return self._ids(
            np.searchsorted(self._block_bounds, doc_idx, "right") - 1,
            doc_idx,
            doc_idx + 1,
        )

    def block(self, block_idx: int) -> Block:
        start, end = self._block_bounds[block_idx : block_idx + 2]
        offsets = self._id_bounds[start : end + 1]
        return Block(
            self.doc_ids[start:end],
            self._ids(block_idx, start, end),
            offsets - offsets[0],
        )

    def _ids(self, block_idx: int, start_doc: int, end_doc: int) -> np.ndarray:
        start, end = (
            self._id_bounds[[start_doc, end_doc]]
            - self._id_bounds[self._block_bounds[block_idx]]
        )
        start_group = start // _IDS_PER_GROUP
        end_group = -(-end // _IDS_PER_GROUP)
        group_bytes = 8 * self.bits
        byte_offset = self._block_offsets[block_idx] + start_group * group_bytes
        token_ids = unpack_bits(
            self._read(byte_offset, (end_group - start_group) * group_bytes), self.bits
        )
        return token_ids[start % _IDS_PER_GROUP :][: end - start]

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(int(offset))
        return self._stream.read(int(size))
