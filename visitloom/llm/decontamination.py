"""Detect and remove documents that contain benchmark text, allowing for changes in case, punctuation or a few edits.

The benchmark's q-gram index is broadcast, so the documents are never shuffled. The benchmark is indexed in blocks of
bounded size, and each additional block costs one more pass over all documents.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.llm.qgrams import PassageIndex, MatchThresholds
from visitloom.llm.tasks import MEGABYTE, select_id_and_text, apply_text_udf, share
from visitloom.llm.words import to_object_array
from visitloom.plans.joins import get_unique_column_name
from visitloom.plans.lineage import materialize

BLOCK_CHARS = 4_000_000

_LEAKS_TYPE = "array<struct<item_id: long, first_char: long, end_char: long, edits: int, is_short: boolean>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, the leaked `item_ids`, `leaks` and `short_matches` for every input row.

    `benchmark` has `item_id` and `text`. A leak is a zero-based span [`first_char`, `end_char`) of the original text
    covered by passages of one item; `edits` is the minimum edit distance among those passages. Leaks are sorted by item
    and position. `short_matches` lists exact matches of short items in the same format, excluding those inside a longer
    word. These may be coincidental, so they do not mark a document as contaminated.

    Documents and items whose text is null or has no letters or digits never match. Duplicate rows and rows with null
    ids are searched as usual, while benchmark items are deduplicated. Other columns are ignored. Empty input returns
    no rows, and an empty benchmark produces no matches.
    """
    with_matches = _with_leaks(
        select_id_and_text(docs), "found", benchmark, thresholds, block_chars
    )
    leaks, short_matches = (
        _distinct_matches("found", is_short) for is_short in (False, True)
    )
    return with_matches.select(
        "doc_id", leaks.alias("leaks"), short_matches.alias("short_matches")
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "array_distinct(leaks.item_id) AS item_ids",
        "leaks",
        "short_matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    block_chars: int = BLOCK_CHARS,
    drop_short_matches: bool = False,
) -> DataFrame:
    """Drop rows with leaks (see `find_leaks`) and, optionally, rows with short matches. All columns are preserved."""
    matches_col = get_unique_column_name("leaks", docs)
    matches = (
        F.col(matches_col)
        if drop_short_matches
        else _distinct_matches(matches_col, is_short=False)
    )
    return (
        _with_leaks(docs, matches_col, benchmark, thresholds, block_chars)
        .filter(F.size(matches) == 0)
        .drop(matches_col)
    )


def _distinct_matches(matches_col: str, is_short: bool) -> Column:
    """Return the sorted, deduplicated matches with the given `is_short` value."""
    filtered = F.filter(matches_col, lambda leak: leak["is_short"] == is_short)
    return F.sort_array(
        F.array_distinct(
            F.transform(filtered, lambda leak: leak.dropFields("is_short"))
        )
    )


def _with_leaks(
    docs: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    thresholds: MatchThresholds,
    block_chars: int,
) -> DataFrame:
    docs = docs.withColumn(output_col, F.array().cast(_LEAKS_TYPE))
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_chars)):
        # Materialize between blocks so that a task never holds more than one index in memory.
        docs = materialize(docs) if block_idx else docs
        docs = docs.withColumn(
            output_col,
            F.concat(
                output_col, _build_leaks_column(docs.sparkSession, items, thresholds)
            ),
        )
    return docs


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple[int, str]]]:
    """Hash-partition the distinct items into blocks of about `block_chars` characters and collect one at a time."""
    items = (
        benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
        .filter("text != ''")
        .distinct()
    )
    num_blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars)
    for block_idx in range(num_blocks):
        if block := items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_idx
        ).collect():
            yield block


def _build_leaks_column(
    spark: SparkSession, items: list[tuple[int, str]], thresholds: MatchThresholds
) -> Column:
    ids, item_texts = zip(*items)
    broadcast_index = share(spark, (ids, PassageIndex(list(item_texts), thresholds)))

    def search_batch(batch: pa.LargeBinaryArray) -> tuple[list[list[dict]]]:
        item_ids, index = broadcast_index.value
        texts = [text.decode(errors="replace") for text in to_object_array(batch)]
        leaks, prev_key = [[] for _ in texts], None
        for text_idx, item_idx, start, end, edits in sorted(index.search(texts)):
            if (
                prev_key == (text_idx, item_idx)
                and start <= (leak := leaks[text_idx][-1])["end_char"]
            ):
                leak.update(
                    end_char=max(end, leak["end_char"]), edits=min(edits, leak["edits"])
                )
            else:
                leak = {
                    "item_id": item_ids[item_idx],
                    "first_char": start,
                    "end_char": end,
                    "edits": edits,
                }
                leaks[text_idx].append(
                    leak | {"is_short": bool(index.is_short[item_idx])}
                )
            prev_key = text_idx, item_idx
        return (leaks,)

    return apply_text_udf(search_batch, f"leaks {_LEAKS_TYPE}", MEGABYTE)["leaks"]
