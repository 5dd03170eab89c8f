"""Tokenize and dictionary-encode batches of texts, so downstream work runs once per distinct word."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from visitloom.llm.ragged import from_binary


def _folding(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lower-cases A-Z and then maps separators to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


# Translation tables that define word characters. Non-ASCII characters always count as word characters.
NON_SPACE = _folding(rb"[\x09-\x0d]")
ALPHANUMERIC = _folding(rb"[^0-9a-z\x80-\xff]")
ALPHABETIC = _folding(rb"[^a-z\x80-\xff]")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: `codes[bounds[i]:bounds[i + 1]]` holds the `vocabulary` indices of text i."""

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.LargeBinaryArray, translation_table: bytes) -> TokenizedTexts:
    """Split complete texts into words using one of the translation tables above."""
    data, offsets = from_binary(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(translation_table)),
    ]
    token_lists = pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
    )
    tokens = token_lists.values.view(pa.large_binary())
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets -= np.searchsorted(np.flatnonzero(~is_word), offsets)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_words(vocabulary: pa.LargeBinaryArray) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_object_array(vocabulary)),
        np.uint64,
        len(vocabulary),
    )


def lookup_word_indices(
    vocabulary: pa.LargeBinaryArray, known_words: pa.LargeBinaryArray
) -> np.ndarray:
    """Return the index of each word in `known_words`, or -1 if it is missing."""
    return pc.index_in(vocabulary, known_words).fill_null(-1).to_numpy()


def to_object_array(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
