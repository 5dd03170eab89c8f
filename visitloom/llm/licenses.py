"""Detect licence statements using a positional inverted index of rare words.

Words are ranked by inverse document frequency (IDF) across the templates, and the index stores the template and
position of each key phrase's rarest word. A document's words are looked up in the index, and each posting votes for a
start position for its template. A template becomes a candidate where all of its postings agree on that position. Its
key phrases are then verified word by word, and the remaining text is aligned.

A match must contain each key phrase's rarest word, so the index has no false negatives. The scan needs no shuffle.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.llm.license_templates import TEMPLATES, Template
from visitloom.llm.ragged import sum_segments
from visitloom.llm.tasks import MEGABYTE, select_id_and_text, apply_text_udf, share
from visitloom.llm.words import ALPHANUMERIC, lookup_word_indices, split_words

_RESULT_SCHEMA = "n_words long, matches array<struct<first_word: long, template: string, label: string, score: double>>"


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.7
) -> DataFrame:
    """Return `doc_id`, `n_words`, all `matches`, their sorted distinct `labels`, and the best `score` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each match has a `template`,
    a `label`, a zero-based `first_word` position, and a `score`: the IDF-weighted fraction of template words matched in
    order. Matches are sorted by position and then by template, and may overlap. A null or empty text has no words, no
    matches and a score of 0. Duplicate rows and null IDs get no special handling. Other columns are ignored, and empty
    input returns no rows.
    """
    index_bc = share(docs.sparkSession, LicenseIndex(templates, min_score))
    scan_result = apply_text_udf(
        lambda texts: index_bc.value.scan(texts), _RESULT_SCHEMA, 2 * MEGABYTE
    )
    scanned = (
        select_id_and_text(docs)
        .select("doc_id", scan_result.alias("scan"))
        .select("doc_id", "scan.*")
    )
    return scanned.withColumns(
        {
            "labels": F.sort_array(F.array_distinct("matches.label")),
            "score": F.coalesce(F.array_max("matches.score"), F.lit(0.0)),
        }
    )


class _Phrase(NamedTuple):
    """The positions of a key phrase's first word, exclusive end and rarest word within its template."""

    first: int
    end: int
    rarest: int


class _EncodedTemplate(NamedTuple):
    """A template encoded as word IDs. Its phrases may shift by up to `slack` words relative to the first phrase."""

    template: Template
    words: list[int]
    phrases: list[_Phrase]
    slack: int


class LicenseIndex:
    """An inverted index of the templates' rare words."""

    def __init__(self, templates: Sequence[Template], min_score: float):
        self._min_score = min_score
        doc_freq = Counter(
            word
            for template in templates
            for word in set(_split_words(template.wording))
        )
        # Assign IDs rarest first. Longer words win ties because they tend to be rarer in ordinary text.
        ranked_words = sorted(
            doc_freq, key=lambda word: (doc_freq[word], -len(word), word)
        )
        self._vocabulary = pa.array(ranked_words, pa.large_binary())
        self._idf = [
            math.log(1 + len(templates) / doc_freq[word]) for word in ranked_words
        ]
        word_to_id = {word: word_id for word_id, word in enumerate(ranked_words)}
        self._entries = [
            _parse_template(template, word_to_id.get) for template in templates
        ]
        self._postings = defaultdict(list)
        for template_id, entry in enumerate(self._entries):
            for phrase in entry.phrases:
                self._postings[entry.words[phrase.rarest]].append((template_id, phrase))

    def scan(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return the word count and matches for each text."""
        vocabulary, codes, bounds = split_words(texts, ALPHANUMERIC)
        word_ids = lookup_word_indices(vocabulary, self._vocabulary)
        is_indexed = np.isin(word_ids, list(self._postings))[codes]
        matches = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(sum_segments(is_indexed, bounds)):
            span = slice(bounds[row], bounds[row + 1])
            matches[row] = sorted(
                self._matches(
                    word_ids[codes[span]].tolist(), np.flatnonzero(is_indexed[span])
                )
            )
        return np.diff(bounds), matches

    def _matches(self, words: list[int], hit_positions: np.ndarray) -> Iterator[tuple]:
        votes = defaultdict(lambda: defaultdict(list))
        for position in hit_positions.tolist():
            for template_id, phrase in self._postings[words[position]]:
                votes[template_id][phrase].append(position - phrase.rarest)
        for template_id, starts in votes.items():
            entry = self._entries[template_id]
            best_scores = {}
            for start in _find_verified_starts(entry, starts, words):
                first_word, score = self._align(entry, words, start)
                best_scores[first_word] = max(score, best_scores.get(first_word, 0))
            for first_word, score in best_scores.items():
                if score >= self._min_score:
                    yield first_word, entry.template.name, entry.template.label, score

    def _align(
        self, entry: _EncodedTemplate, words: list[int], start: int
    ) -> tuple[int, float]:
        """Return the first matched position near `start` and the IDF-weighted fraction of words matched in order."""
        if start >= 0 and words[start : start + len(entry.words)] == entry.words:
            return start, 1.0
        window_start = max(0, start - entry.slack)
        window = words[window_start : start + len(entry.words) + entry.slack]
        blocks = SequenceMatcher(
            None, entry.words, window, autojunk=False
        ).get_matching_blocks()
        matched_idf = sum(
            self._idf[word]
            for block in blocks
            for word in entry.words[block.a : block.a + block.size]
        )
        return window_start + blocks[0].b, matched_idf / sum(
            self._idf[word] for word in entry.words
        )


def _find_verified_starts(
    entry: _EncodedTemplate, votes: dict[_Phrase, list[int]], words: list[int]
) -> Iterator[int]:
    """Yield the first phrase's candidate starts for which every key phrase matches exactly, within `slack` words."""

    def matches_at(phrase: _Phrase, start: int) -> bool:
        expected = entry.words[phrase.first : phrase.end]
        return (
            start + phrase.first >= 0
            and words[start + phrase.first : start + phrase.end] == expected
        )

    def find_nearby(starts: list[int], start: int) -> list[int]:
        return starts[
            bisect_left(starts, start - entry.slack) : bisect_right(
                starts, start + entry.slack
            )
        ]

    first_phrase, *other_phrases = entry.phrases
    for start in votes[first_phrase]:
        nearby = {first_phrase: [start]} | {
            phrase: find_nearby(votes[phrase], start) for phrase in other_phrases
        }
        if all(nearby.values()) and all(
            any(matches_at(phrase, pos) for pos in nearby[phrase]) for phrase in nearby
        ):
            yield start


def _parse_template(
    template: Template, get_word_id: Callable[[bytes], int]
) -> _EncodedTemplate:
    words, phrases = [], []
    for part_index, part in enumerate(re.split(r"[\[\]]", template.wording)):
        word_ids = [get_word_id(word) for word in _split_words(part)]
        if part_index % 2 and word_ids:
            phrases.append(
                _Phrase(
                    len(words),
                    len(words) + len(word_ids),
                    len(words) + word_ids.index(min(word_ids)),
                )
            )
        words += word_ids
    if not phrases:
        raise ValueError(
            f"template {template.name} needs a key phrase in square brackets"
        )
    return _EncodedTemplate(template, words, phrases, slack=len(words) // 4)


def _split_words(text: str) -> list[bytes]:
    return text.encode().translate(ALPHANUMERIC).split()
