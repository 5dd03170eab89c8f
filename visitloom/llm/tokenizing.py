"""Token ids from a `tokenizers` vocabulary file, computed once per distinct word instead of once per occurrence."""

import os
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from visitloom.llm.ragged import (
    lengths_to_offsets,
    split_by_size,
    from_binary,
    to_binary,
    to_lists,
)
from visitloom.llm.words import to_object_array

_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 32
_BYTES_PER_CALL = 2000
_PROBE_TEXT = (
    "It's  a probe,\n\n of 12 345 Words:\tnaïve ΟΔΟΣ 文字 . \n in the end.\nOr not?! \n"
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Gives the ids that the tokenizer gives for whole texts, followed by `end_id`.

    No special token is added, and the spelling of one within a text is ordinary text. Tokenizers that never merge
    across the end of a word are given only the words that this encoder does not remember; others get whole texts.
    """

    def __init__(self, path: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._remembered: dict[bytes, bytes] = {}
        self.end_id = end_id
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())

        probe = np.frombuffer(_PROBE_TEXT.encode(), np.uint8)
        words = [
            word.tobytes()
            for word in np.split(probe, np.flatnonzero(_find_word_boundaries(probe)))
        ]
        is_alike = (
            b"".join(self._tokenize(words)) == self._tokenize([probe.tobytes()])[0]
        )
        self._by_word = is_alike and _splits_words(self._tokenizer)

    def encode(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts as unsigned 32-bit integers, and each text's bounds within them."""
        data, text_bounds = from_binary(texts)
        is_cut = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_cut[text_bounds] = True
        word_bounds = np.flatnonzero(is_cut)
        words = to_binary(data, word_bounds).dictionary_encode()
        ids = self._ids_of(to_object_array(words.dictionary)).take(words.indices)
        bounds = ids.offsets.to_numpy()[np.searchsorted(word_bounds, text_bounds)]
        return np.insert(
            ids.values.to_numpy(), bounds[1:], self.end_id
        ), bounds + np.arange(len(bounds))

    def _ids_of(self, words: np.ndarray) -> pa.ListArray:
        packed = np.fromiter(map(self._remembered.get, words), object, len(words))
        unknown = np.flatnonzero(np.equal(packed, None))
        sizes = np.fromiter(map(len, words[unknown]), np.int64, len(unknown))
        for first, end in split_by_size(sizes, _BYTES_PER_CALL):
            packed[unknown[first:end]] = self._tokenize(words[unknown[first:end]])
        # Frequent words are met early, so the memory is simply closed when it is full.
        learned = unknown[sizes <= _MAX_CACHED_WORD_LENGTH][
            : _WORD_CACHE_SIZE - len(self._remembered)
        ]
        self._remembered.update(zip(words[learned], packed[learned]))
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        return to_lists(
            np.frombuffer(b"".join(packed), np.uint32), lengths_to_offsets(lengths)
        )

    def _tokenize(self, pieces: np.ndarray | list[bytes]) -> np.ndarray:
        # A task has one core, on which the library's own threads would only wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # This switch is lost when the tokenizer is sent to a task.
        self._tokenizer.encode_special_tokens = True
        texts = [piece.decode(errors="replace") for piece in pieces]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(
            (array("I", encoding.ids).tobytes() for encoding in encodings),
            object,
            len(texts),
        )


def _splits_words(tokenizer: Tokenizer) -> bool:
    return (
        tokenizer.pre_tokenizer is not None
        and len(tokenizer.pre_tokenizer.pre_tokenize_str("a b,c.")) >= 5
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Marks each space or line feed after what is certainly no white space, and each comma or stop after a-z."""
    ends = np.zeros(len(data) + 1, bool)
    ends[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # In UTF-8, all white space beyond ASCII is two bytes led by C2, or three led by E1 to E3.
    ends[2:-1] &= data[:-2] != 0xC2
    ends[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    ends[1:-1] |= (
        ((data[1:] == ord(",")) | (data[1:] == ord(".")))
        & (data[:-1] >= ord("a"))
        & (data[:-1] <= ord("z"))
    )
    return ends
