"""Score whole documents with a recurrent language model trained on the same corpus.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The network predicts the most
frequent tokens directly. All others share one probability, divided according to their counts in the full training
corpus, so the model is a distribution over all training tokens plus one unknown token. Counts for a bounded number of
common tokens are broadcast; the long tail stays in a DataFrame and is joined.

Training makes one pass over the documents, split into rounds. In each round, every task trains a local copy of the
weights on its partition, and the copies are then averaged, weighted by the number of tokens processed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitloom.llm.gru import Network, Trainer
from visitloom.llm.ragged import lengths_to_offsets, sum_segments, to_lists
from visitloom.llm.tasks import MEGABYTE, select_id_and_text, share, iter_text_chunks
from visitloom.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    lookup_word_indices,
    split_words,
)
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import materialize, staged

SMOOTHING = 0.5

_END_TOKEN = b""
_MAX_COMMON_TOKEN_LENGTH = 64
_CHUNK_BYTES = 10 * MEGABYTE
_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double, tail array<binary>"


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters.

    `rounds` holds a (number of corpus hash buckets, learning rate) pair per round. `common_tokens` limits how many
    token counts are broadcast and does not affect results.
    """

    vocabulary: int = 4096
    common_tokens: int = 200_000
    hidden: int = 16
    window: int = 16
    rounds: tuple[tuple[int, float], ...] = ((1, 0.04), (3, 0.02), (12, 0.01))
    seed: int = 0


@dataclass(frozen=True)
class _BroadcastModel:
    """The bounded-size part of the model that is broadcast to every task."""

    common: pa.LargeBinaryArray
    common_mass: np.ndarray
    total_mass: float
    vocabulary: int
    hidden: int
    weights: np.ndarray | None = None

    @property
    def rare_mass(self) -> float:
        return self.total_mass - float(self.common_mass[: self.vocabulary].sum())

    def network(self) -> Network:
        return Network(self.vocabulary, self.hidden, self.weights)

    def symbols(self, tokens: TokenizedTexts, rare_id: int) -> np.ndarray:
        indices = lookup_word_indices(tokens.vocabulary, self.common[: self.vocabulary])
        return np.where(indices < 0, np.int32(rare_id), indices).take(tokens.codes)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the `count` of each training `token`, the total token count, and the network."""

    counts: DataFrame
    train_tokens: int
    core: _BroadcastModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` for each row.

        Both scores are log10 probabilities of the full text: `base_score` under the smoothed unigram model and `score`
        under the network. A null or empty text consists of just the end token. Duplicate rows and null IDs get no
        special handling. A model trained on an empty corpus scores every text as 0. Other columns are ignored, and
        empty input returns no rows.
        """
        spark = docs.sparkSession
        model_bc = share(docs.sparkSession, self.core)
        partial = select_id_and_text(docs).mapInArrow(
            lambda batches: _partial_scores(model_bc.value, batches),
            _PARTIAL_SCORES_SCHEMA,
        )
        with staged(
            spark, partial.withColumn("row", F.monotonically_increasing_id())
        ) as partial:
            tail = skew_join(
                partial.select("row", F.explode("tail").alias("token")),
                self.counts,
                "token",
                "left",
            )
            tail_sums = tail.groupBy("row").agg(
                F.count("count").alias("n_tail_known"),
                F.sum(F.log10(F.zeroifnull("count") + SMOOTHING)).alias("tail_mass"),
            )
            return materialize(
                partial.join(tail_sums, "row", "left").selectExpr(
                    "doc_id",
                    "n_tokens",
                    "n_known + zeroifnull(n_tail_known) AS n_known",
                    "base_score + zeroifnull(tail_mass) AS base_score",
                    "score + zeroifnull(tail_mass) AS score",
                )
            )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on each row's full text, treating null as empty. The weights depend on how `docs` is partitioned."""
    docs = select_id_and_text(docs)
    partial_counts = docs.select("text").mapInArrow(
        _count_tokens, "token binary, count long"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    total, distinct = counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
    common = _most_common(counts, max(config.common_tokens, config.vocabulary))

    tokens = common["token"].cast(pa.large_binary()).combine_chunks()
    mass = common["count"].to_numpy() + SMOOTHING
    model = _BroadcastModel(
        tokens,
        mass,
        total + SMOOTHING * (distinct + 1),
        min(config.vocabulary, len(mass)),
        config.hidden,
    )
    network = model.network()
    network.initialise(mass[: model.vocabulary], model.rare_mass, config.seed)
    model = replace(model, weights=network.weights.flat)
    for is_in_round, learning_rate in _iter_rounds(config):
        model = _train_round(
            docs.filter(is_in_round).select("text"), model, config.window, learning_rate
        )
    return LanguageModel(counts, total, model)


def _most_common(counts: DataFrame, limit: int) -> pa.Table:
    """Return the most frequent tokens, excluding overlong ones. A histogram gives a minimum count to prefilter on."""
    candidates = counts.filter(F.length("token") <= _MAX_COMMON_TOKEN_LENGTH)
    histogram = candidates.groupBy(F.floor(8 * F.log2("count"))).agg(
        F.min("count"), F.count("*")
    )
    min_count, num_selected = 0, 0
    for _, bucket_min, bucket_size in sorted(histogram.collect(), reverse=True):
        if num_selected < limit:
            min_count = bucket_min
            num_selected = num_selected + bucket_size
    return (
        candidates.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "token")
        .limit(limit)
        .toArrow()
    )


def _iter_rounds(config: TrainingConfig) -> Iterator[tuple[Column, float]]:
    bucket_counts, learning_rates = zip(*config.rounds)
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(config.seed)), sum(bucket_counts))
    for (start, end), learning_rate in zip(
        pairwise(accumulate(bucket_counts, initial=0)), learning_rates
    ):
        yield bucket.between(start, end - 1), learning_rate


def _train_round(
    texts: DataFrame, model: _BroadcastModel, window: int, learning_rate: float
) -> _BroadcastModel:
    model_bc = share(texts.sparkSession, model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, n_tokens = model_bc.value.network(), 0
        trainer = Trainer(network, window, learning_rate)
        for _, _, tokens in _tokenize_batches(batches):
            trainer.learn(model_bc.value.symbols(tokens, network.rare), tokens.bounds)
            n_tokens += len(tokens.codes)
        if n_tokens:
            flat = network.weights.flat
            yield pa.record_batch(
                {
                    "place": np.arange(len(flat)),
                    "weight": flat,
                    "seen": np.full(len(flat), n_tokens),
                }
            )

    local_weights = texts.mapInArrow(
        train_partition, "place long, weight float, seen long"
    )
    mean = (
        local_weights.groupBy("place")
        .agg(F.expr("sum(double(weight) * seen) / sum(seen) AS weight"))
        .toArrow()
    )
    model_bc.destroy()
    return (
        replace(
            model, weights=mean.sort_by("place")["weight"].to_numpy().astype(np.float32)
        )
        if len(mean)
        else model
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, slice, TokenizedTexts]]:
    """Yield the source batch, row slice and tokens for each chunk of texts."""
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            vocabulary, codes, bounds = split_words(texts, NON_SPACE)
            codes = np.insert(codes, bounds[1:], len(vocabulary))
            vocabulary = pa.concat_arrays(
                [vocabulary, pa.array([_END_TOKEN], vocabulary.type)]
            )
            yield batch, rows, TokenizedTexts(
                vocabulary, codes, bounds + np.arange(len(bounds))
            )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, tokens in _tokenize_batches(batches):
        yield pa.record_batch(
            {
                "token": tokens.vocabulary.cast(pa.binary()),
                "count": np.bincount(tokens.codes),
            }
        )


def _partial_scores(
    model: _BroadcastModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield scores that omit the log smoothed counts of the `tail` tokens, which the caller adds with a join."""
    network = model.network()
    log_masses = np.r_[np.log10(model.common_mass), 0]
    for batch, rows, tokens in _tokenize_batches(batches):
        vocabulary, codes, bounds = tokens
        token_ids = model.symbols(tokens, network.rare)
        indices = lookup_word_indices(vocabulary, model.common).take(codes)
        network_scores = network.log_likelihoods(token_ids, bounds) / math.log(10)
        log_mass = log_masses.take(indices)
        n_tokens = np.diff(bounds)
        n_tail = sum_segments(indices < 0, bounds, np.int64)
        rare_scores = sum_segments(
            (log_mass - math.log10(model.rare_mass)) * (token_ids == network.rare),
            bounds,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"][rows],
                "n_tokens": n_tokens,
                "n_known": n_tokens - n_tail,
                "base_score": sum_segments(log_mass, bounds)
                - n_tokens * math.log10(model.total_mass),
                "score": network_scores + rare_scores,
                "tail": to_lists(
                    vocabulary.take(codes[indices < 0]).cast(pa.binary()),
                    lengths_to_offsets(n_tail),
                ),
            }
        )
