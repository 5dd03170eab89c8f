"""Tests for benchmark decontamination, using brute-force edit distances as the reference."""

import random
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpora import documents, edge_case_documents, generate_text, table
from tests.support import collect_sorted_rows
from visitloom.llm import qgrams
from visitloom.llm.decontamination import drop_contaminated, find_leaks
from visitloom.llm.qgrams import PassageIndex, MatchThresholds

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = generate_text("question", 14)
ESSAY = generate_text("essay", 120, "cc")


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text."""
    chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    costs = np.zeros_like(positions)
    for char in pattern:
        costs = np.r_[
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (chars != char))
        ]
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs.min()


def min_passage_edit_distance(
    item: str, text: str, tolerance: MatchThresholds
) -> int | None:
    """Return the minimum edit distance over all item passages that match the text within the tolerance, or None."""
    item_chars = np.array(list(item), "U1")
    text_chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    min_length = min(len(item), tolerance.passage_chars)
    costs = np.zeros((len(item) - min_length + 1, len(positions)), int)
    for length in range(1, len(item) + 1):
        costs = costs[: len(item) - length + 1]
        mismatches = text_chars != item_chars[length - 1 :][: len(costs), None]
        costs = np.hstack(
            [costs[:, :1] + 1, np.minimum(costs[:, 1:] + 1, costs[:, :-1] + mismatches)]
        )
        costs = np.minimum.accumulate(costs - positions, axis=1) + positions
        if length >= min_length and costs.min() <= tolerance.edits(length):
            return costs.min()
    return None


def assert_equals_brute_force(
    items: list[str], texts: list[str], tolerance: MatchThresholds
) -> dict:
    actual = {}
    for text_idx, item_idx, _, _, edits in PassageIndex(items, tolerance).search(texts):
        actual[text_idx, item_idx] = min(edits, actual.get((text_idx, item_idx), edits))
    expected = {
        (t, i): min_passage_edit_distance(items[i], texts[t], tolerance)
        for t, i in np.ndindex(len(texts), len(items))
    }
    assert actual == {
        pair: edits for pair, edits in expected.items() if edits is not None
    }
    return actual


@pytest.mark.parametrize(
    "tolerance",
    [MatchThresholds(), MatchThresholds(min_chars=12, edits_per_100_chars=20, q=4)],
)
def test_qgram_filter_and_banded_alignment_have_no_false_negatives(
    monkeypatch, tolerance
):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", 500)
    rng = random.Random(0)
    items = ["".join(rng.choices("abcde", k=rng.randint(24, 100))) for _ in range(8)]
    texts = []
    for item in items * 20:
        # Deliberately corrupt each item with roughly the maximum allowed number of edits.
        for _ in range(tolerance.edits(len(item)) + rng.randint(-1, 3)):
            pos = rng.randrange(len(item))
            item = item[:pos] + rng.choice(["", "x", f"x{item[pos]}"]) + item[pos + 1 :]
        texts.append(
            "".join(rng.choices("abcde", k=rng.choice([0, 30])))
            + item
            + "e" * rng.choice([0, 9])
        )

    matches = assert_equals_brute_force(items, texts, tolerance)
    distances = {
        (t, i): substring_edit_distance(item, text)
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    full_matches = {
        pair: edits
        for pair, edits in distances.items()
        if edits <= tolerance.edits(len(items[pair[1]]))
    }
    assert (
        all(matches[pair] <= edits for pair, edits in full_matches.items())
        and 40 < len(full_matches) < 150
    )
    assert (
        assert_equals_brute_force(items, texts, replace(tolerance, passage_chars=100))
        == full_matches
    )


@pytest.mark.parametrize("length", [50, 60, 100])
def test_finds_exact_substring_at_every_offset(length):
    item = "".join(random.Random(0).choices("abcde", k=300))
    texts = [
        f"{'x' * 20}{item[start : start + length]}{'y' * 20}"
        for start in range(len(item) - length + 1)
    ]
    matches = np.array(list(PassageIndex([item], MatchThresholds()).search(texts)))
    missing_chars = max(0, MatchThresholds().passage_chars - length)
    assert {match[0] for match in matches} == set(range(len(texts)))
    for text_idx in range(len(texts)):
        starts, ends, edits = matches[matches[:, 0] == text_idx, 2:].T
        assert (starts.min(), ends.max(), edits.min()) == (
            20,
            20 + length,
            missing_chars,
        )


@pytest.mark.parametrize("letters", ["ab", "abcde"])
def test_edited_substrings_match_brute_force_at_every_offset(monkeypatch, letters):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", 500)
    rng = random.Random(0)
    item = "".join(rng.choices(letters, k=220))
    texts = []
    for start in range(len(item) - 45):
        # Each text contains a deliberately corrupted substring of the item.
        passage = item[start : start + rng.randint(45, 130)]
        for _ in range(len(passage) // 10 + rng.randint(-1, 4)):
            pos = rng.randrange(len(passage))
            passage = (
                passage[:pos]
                + rng.choice(["", "x", f"x{passage[pos]}"])
                + passage[pos + 1 :]
            )
        texts.append(
            "".join(rng.choices(letters, k=rng.choice([0, 20])))
            + passage
            + "a" * rng.choice([0, 9])
        )
    assert 40 < len(assert_equals_brute_force([item], texts, MatchThresholds())) < 160


def test_finds_passage_with_consecutive_edits_in_the_middle():
    item = "".join(random.Random(0).choices("abcde", k=300))
    # Deliberately corrupt the middle of the passage.
    text = f"{item[25:70]}{'x' * 10}{item[80:125]}"
    assert {
        tuple(match) for match in PassageIndex([item], MatchThresholds()).search([text])
    } == {(0, 0, 0, 100, 10)}


@pytest.mark.parametrize("block_chars", [10_000, 400])
def test_leak_detection_ignores_case_and_punctuation(spark, block_chars):
    uppercase_question = QUESTION.upper().replace(" ", "!!\n")
    rows = [
        (1, f"😀 ... {QUESTION}."),
        (2, uppercase_question),
        (
            3,
            f"{generate_text(3, 30_000)} {ESSAY[300:460]} {generate_text(4, 5)} {QUESTION}",
        ),
        (4, ESSAY[300:360]),
        *[(5, QUESTION[:45]), (6, QUESTION[45:])],
        *edge_case_documents(),
    ]
    docs = documents(spark, rows)
    benchmark = table(
        spark,
        [*[(7, QUESTION)] * 2, (None, ESSAY), (8, None), (9, ""), (10, "one id")],
        BENCHMARK_SCHEMA,
    )
    results = find_leaks(docs, benchmark, block_chars=block_chars).collect()
    contaminated = {row.doc_id: row for row in results if row.contaminated}
    assert len(results) == len(rows)
    assert {doc_id: row.item_ids for doc_id, row in contaminated.items()} == {
        1: [7],
        2: [7],
        3: [None, 7],
        4: [None],
    }
    assert contaminated[1].leaks == [(7, 6, 6 + len(QUESTION), 0)] and contaminated[
        2
    ].leaks == [(7, 0, len(uppercase_question), 0)]

    clean_docs = docs.filter("NOT nvl(doc_id, 0) IN (1, 2, 3, 4)")
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark, block_chars=block_chars)
    ) == collect_sorted_rows(clean_docs)


@pytest.mark.parametrize("block_chars", [10_000, 60])
def test_exact_matches_of_short_items_are_reported_separately(spark, block_chars):
    # The questions and texts are synthetic test data.
    items = [
        (1, "Who wrote Emma?"),
        (2, "水的沸点是多少？"),
        (3, "who wrote"),
        (4, "WHO WROTE"),
        (5, QUESTION),
    ]
    texts = [
        "So: WHO wrote, Emma",
        "请问水的沸点是多少呢",
        "who wrote Emmanuel",
        "who wrute Emma",
        QUESTION,
        "who",
        "wrote",
    ]
    docs = documents(spark, enumerate(texts))
    benchmark = table(spark, items, BENCHMARK_SCHEMA)
    results = find_leaks(docs, benchmark, block_chars=block_chars).collect()
    assert {row.doc_id: row.short_matches for row in results if row.short_matches} == {
        0: [(1, 4, 19, 0), (3, 4, 13, 0), (4, 4, 13, 0)],
        1: [(2, 2, 9, 0)],
        2: [(3, 0, 9, 0), (4, 0, 9, 0)],
    }
    assert [row.doc_id for row in results if row.contaminated] == [4]
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_rows(docs.filter("doc_id != 4"))
    strict_df = drop_contaminated(docs, benchmark, drop_short_matches=True)
    assert collect_sorted_rows(strict_df) == collect_sorted_rows(
        docs.filter("doc_id IN (3, 5, 6)")
    )


def test_empty_inputs_produce_no_leaks(spark):
    assert (
        find_leaks(
            documents(spark, []), table(spark, [(1, QUESTION)], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    for items in ([], [(1, "?")]):
        result_df = find_leaks(
            documents(spark, [(1, "?")]), table(spark, items, BENCHMARK_SCHEMA)
        )
        assert collect_sorted_rows(result_df) == [(1, False, [], [], [])]
