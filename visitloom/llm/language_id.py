"""Word-level language identification, aggregated into a prediction for each document."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.llm.coverage import TrigramCoverage, learn_coverage
from visitloom.llm.crf import WordCrf, train_crf
from visitloom.llm.ragged import sum_segments, to_lists
from visitloom.llm.tasks import MEGABYTE, select_id_and_text, apply_text_udf, share
from visitloom.llm.words import ALPHABETIC, TokenizedTexts, split_words
from visitloom.plans.joins import broadcast_if_small
from visitloom.plans.lineage import staged

UNDETERMINED = "und"

_SPANS_TYPE = "array<struct<lang: string, first_word: long, n_words: long>>"
_RESULT_SCHEMA = f"lang_pred string, score double, spans {_SPANS_TYPE}"
_CHUNK_BYTES_TIMES_LANGUAGES = 32 * MEGABYTE


@dataclass(frozen=True)
class LanguageIdentifier:
    """A word-level language classifier. `languages` is empty if there was no usable training data."""

    languages: tuple[str, ...]
    crf: WordCrf | None
    coverage: TrigramCoverage | None

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score` and `spans` for each row, based only on that row's full text.

        Words are runs of letters and non-ASCII characters. `spans` groups consecutive words with the same most likely
        language, using zero-based word positions. The predicted language has the highest expected fraction of the
        document's words, with ties broken by sort order, and `score` is that fraction. Texts that are null or have no
        letters get `und`, a score of 0 and no spans, as do all texts if the model has no languages. Duplicate rows and
        null IDs get no special handling. Other columns are ignored, and empty input returns no rows.
        """
        return (
            select_id_and_text(docs)
            .select("doc_id", self._verdict(docs.sparkSession).alias("of"))
            .select("doc_id", "of.*")
        )

    def keep_identified(
        self,
        docs: DataFrame,
        languages: list[str] | None = None,
        min_score: float = 0.3,
    ) -> DataFrame:
        """Filter to rows whose predicted language is in `languages` (default: any) and scores at least `min_score`.

        All columns are preserved. Language fractions sum to 1 even for gibberish or an unseen language, so a text is
        also rejected if its character trigram coverage is far below that of held-out texts in its predicted languages.

        A model with no languages only rejects texts that contain no letters.
        """
        if not self.languages:
            return docs.filter(_has_letter())
        model_bc = share(docs.sparkSession, self)
        is_allowed = np.array(
            [languages is None or language in languages for language in self.languages]
        )

        def compute_keep_mask(texts: pa.LargeBinaryArray) -> tuple[np.ndarray]:
            words, _, fractions = model_bc.value._weigh(texts)
            is_identified = is_allowed[fractions.argmax(axis=1)] & (
                fractions.max(axis=1) >= min_score
            )
            return (is_identified & model_bc.value.coverage.accepts(words, fractions),)

        return docs.filter(
            _has_letter()
            & apply_text_udf(compute_keep_mask, "is_kept boolean", self._slab_bytes())[
                "is_kept"
            ]
        )

    def _verdict(self, spark: SparkSession) -> Column:
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"),
            F.lit(0.0).alias("score"),
            F.array().cast(_SPANS_TYPE).alias("spans"),
        )
        if not self.languages:
            return undetermined
        model_bc = share(spark, self)
        prediction = apply_text_udf(
            lambda texts: model_bc.value._label(texts),
            _RESULT_SCHEMA,
            self._slab_bytes(),
        )
        return F.when(_has_letter(), prediction).otherwise(undetermined)

    def _slab_bytes(self) -> int:
        return _CHUNK_BYTES_TIMES_LANGUAGES // max(4, len(self.languages))

    def _weigh(
        self, texts: pa.LargeBinaryArray
    ) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Return the words, per-word language posteriors, and per-text expected language fractions."""
        words = split_words(texts, ALPHABETIC)
        posteriors = self.crf.posteriors(words)
        return (
            words,
            posteriors,
            sum_segments(posteriors, words.bounds)
            / np.maximum(np.diff(words.bounds), 1)[:, None],
        )

    def _label(
        self, texts: pa.LargeBinaryArray
    ) -> tuple[pa.Array, np.ndarray, pa.ListArray]:
        (words, posteriors, fractions), languages = self._weigh(texts), pa.array(
            self.languages
        )
        labels = posteriors.argmax(axis=1)
        split_points = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.bounds)
        span_starts = split_points[:-1]
        span_bounds = np.searchsorted(split_points, words.bounds)
        relative_starts = span_starts - np.repeat(
            words.bounds[:-1], np.diff(span_bounds)
        )
        columns = [
            languages.take(labels[span_starts]),
            relative_starts,
            np.diff(split_points),
        ]
        spans = to_lists(
            pa.StructArray.from_arrays(columns, ["lang", "first_word", "n_words"]),
            span_bounds,
        )
        return (
            languages.take(fractions.argmax(axis=1)),
            np.minimum(fractions.max(axis=1), 1),
            spans,
        )


def train_language_identifier(
    docs: DataFrame, sample_rows: int = 4000, excerpt_chars: int = 1000, seed: int = 0
) -> LanguageIdentifier:
    """Train on the `text` and `lang` columns of a sample. Rows with no label or no letters are excluded.

    The sample has at most `sample_rows` rows, roughly balanced across languages. Each contributes an excerpt of at most
    `excerpt_chars` characters from a random offset. Sampling is hash-based, so it is independent of partitioning.
    """
    sample = _sample(docs, sample_rows, excerpt_chars, seed)
    words = split_words(
        sample["text"].cast(pa.large_binary()).combine_chunks(), ALPHABETIC
    )
    if not len(words.codes):
        return LanguageIdentifier((), None, None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    crf = train_crf(words, labels, len(languages), seed=seed)
    return LanguageIdentifier(
        tuple(languages), crf, learn_coverage(words, labels, len(languages))
    )


def _sample(docs: DataFrame, max_rows: int, excerpt_chars: int, seed: int) -> pa.Table:
    docs = docs.select(
        "doc_id", F.col("text").cast("string"), F.col("lang").cast("string")
    )
    docs = docs.filter(F.col("lang").isNotNull() & _has_letter())
    row_hash = F.xxhash64("doc_id", "text", F.lit(seed))
    # Start the excerpt at or after the first letter. Fall back to the first letter if the excerpt has no letters.
    first_letter = F.regexp_instr("text", F.lit(r"\p{L}"))
    num_offsets = F.greatest(F.length("text") - first_letter - excerpt_chars, F.lit(1))
    candidate = F.substring(
        "text", first_letter + F.pmod(F.hash(row_hash), num_offsets), excerpt_chars
    )
    excerpt = F.when(candidate.rlike(r"\p{L}"), candidate).otherwise(
        F.substring("text", first_letter, excerpt_chars)
    )
    with staged(docs.sparkSession, docs.groupBy("lang").count()) as lang_counts:
        # Approximate each row's rank in a random ordering of the rows for its language.
        rank = F.pmod(row_hash, 1 << 40) / (1 << 40) * F.col("count")
        sampled = docs.join(broadcast_if_small(lang_counts), "lang").filter(
            rank <= max_rows / max(1, lang_counts.count())
        )
        distinct = sampled.groupBy("lang", excerpt.alias("excerpt")).agg(
            F.min(rank).alias("turn")
        )
        return (
            distinct.orderBy("turn", "lang", "excerpt")
            .limit(max_rows)
            .selectExpr("lang", "excerpt AS text")
            .toArrow()
        )


def _has_letter() -> Column:
    return F.col("text").cast("string").rlike(r"\p{L}")
