"""Tests for near-duplicate grouping, using brute-force pairwise comparison as the reference."""

import random
from itertools import combinations

import pytest

from tests.llm.corpora import documents, edge_case_documents, run_reference_sql
from tests.support import sort_rows, collect_sorted_rows
from visitloom.llm import block_links, queries
from visitloom.llm.chosen_path import trees_needed
from visitloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from visitloom.plans.components import find_connected_components
from visitloom.plans.lineage import materialize


def brute_force_duplicate_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            (
                doc_id,
                {
                    tuple(words[i : i + shingle_size])
                    for i in range(max(len(words) - shingle_size + 1, bool(words)))
                },
            )
        )
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        if (
            left_set
            and None not in (left_id, right_id)
            and 100 * len(left_set & right_set) >= 80 * len(left_set | right_set)
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return sort_rows(
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    )


def make_word_sequence(prefix: object, start: int, end: int) -> str:
    return " ".join(f"{prefix}w{i}" for i in range(start, end))


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = [
        make_word_sequence(pair, 0, num_words)
        for pair in range(150)
        for num_words in (54, 44 - pair % 2)
    ]
    texts += [
        make_word_sequence("chain", 10 * step, 10 * step + 104)
        for step in reversed(range(9))
    ]
    rows = [
        *enumerate([*texts, "A b", "a\tB ", "a b c", "É", "é", "no id", "one id"]),
        *edge_case_documents(),
    ]
    assert collect_sorted_rows(
        near_duplicate_groups(documents(spark, rows))
    ) == brute_force_duplicate_groups(rows, 5)


def test_tiling_large_groups_preserves_all_links(shuffling_spark):
    rng = random.Random(0)
    texts = [make_word_sequence("copy", 0, 30)] * 150
    for i in range(220):
        words = make_word_sequence("near", 0, 90).split()
        for pos in rng.sample(range(90), rng.randint(1, 4)):
            words[pos] = f"other{rng.randrange(2)}"
        texts.append(" ".join(words))
        texts += [f"{texts[-1]} {make_word_sequence(i, 0, 3)}"] * (i % 10 == 0)
    texts += [
        f"{make_word_sequence('form', 0, 60)} {make_word_sequence(f'own{i}', 0, 12)}"
        for i in range(60)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    config = SimilarityConfig(4, leaf_size=4, depth=2, tile_sets=40)
    expected = brute_force_duplicate_groups(rows, 4)
    assert (
        collect_sorted_rows(
            near_duplicate_groups(documents(shuffling_spark, rows), config)
        )
        == expected
    )
    assert 100 < sum(is_kept for *_, is_kept in expected) < 250


def test_large_group_skips_tiled_comparison_when_pivot_is_an_outlier(
    spark, monkeypatch
):
    remaining_members = []
    monkeypatch.setattr(
        block_links,
        "_viable",
        lambda df, *_: remaining_members.extend(df.collect()) or df.limit(0),
    )
    shingles_expr = "IF(id = 0, sequence(900L, 920L), array_append(sequence(1L, 20L), -id)) AS shingles"
    members_df = spark.range(100).selectExpr(
        "0L AS pivot", "id AS key", "id AS doc_id", "21L AS n_shingles", shingles_expr
    )
    blocks_df = members_df.select("pivot", "key", "n_shingles")
    shingles_df = members_df.drop("pivot")
    assert (
        find_connected_components(
            block_links.find_verified_edges(blocks_df, shingles_df, 80, 20, materialize)
        ).count()
        == 98
    )
    assert [member.key for member in remaining_members if member.is_stray] == [0]


@pytest.mark.parametrize("is_bridged", [False, True])
def test_two_large_groups_use_tiled_comparison_only_if_linkable(
    shuffling_spark, monkeypatch, is_bridged
):
    remaining_members = []
    original_fn = block_links._stray_tiles

    def spy(members_df, *args):
        remaining_members.extend(members_df.collect())
        return original_fn(members_df, *args)

    monkeypatch.setattr(block_links, "_stray_tiles", spy)
    # Even and odd keys form two groups, which block 0 splits into separate tiles. Only sets 2 and 3 can connect them.
    start_expr = f"IF({is_bridged} AND id IN (2, 3), 2 + id % 2 * 3, id % 2 * 7)"
    shingles_expr = (
        f"array_append(sequence({start_expr}, {start_expr} + 39), -1 - id) AS shingles"
    )
    shingles_df = shuffling_spark.range(100).selectExpr(
        "id AS key", "id AS doc_id", shingles_expr
    )
    blocks_df = shingles_df.selectExpr(
        "explode(sequence(0L, key % 2)) AS pivot", "key", "41L AS n_shingles"
    )
    assert (
        find_connected_components(
            block_links.find_verified_edges(blocks_df, shingles_df, 80, 60, materialize)
        ).count()
        == 98 + is_bridged
    )
    assert bool(remaining_members) == is_bridged


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (3, make_word_sequence("a", 0, 50)),
        *[(2, make_word_sequence("a", 0, 49))] * 2,
        (4, None),
        (5, None),
        (None, "x"),
    ]
    docs = documents(spark, rows).select("score", "text", "doc_id", "count")
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        docs.filter("NOT doc_id <=> 3").distinct()
    )


def test_builtin_query_matches_reference_sql(spark, medium_data):
    assert collect_sorted_rows(
        queries.near_duplicates(spark, medium_data)
    ) == run_reference_sql(queries.near_duplicates, medium_data)


def test_tree_count_increases_with_recall_and_depth():
    assert (
        1
        == trees_needed(1.0, 4, 0.9999)
        < trees_needed(0.8, 4, 0.9)
        < trees_needed(0.8, 4, 0.9999)
    )
    assert trees_needed(0.8, 4, 0.9999) < trees_needed(0.8, 8, 0.9999)
    with pytest.raises(ValueError):
        SimilarityConfig(percent=101)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
