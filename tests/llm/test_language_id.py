"""Tests for language identification: forward-backward against brute force, and model accuracy on held-out text."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    documents,
    edge_case_documents,
    generate_text,
    table,
)
from tests.support import collect_sorted_rows
from visitloom.llm import queries
from visitloom.llm.crf import forward_backward
from visitloom.llm.language_id import train_language_identifier

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark):
    """Train a language identifier on a corpus dominated by duplicates of one text."""
    rows = [
        (doc_id, generate_text(doc_id, 300, lang), lang)
        for lang in SYLLABLES
        for doc_id in range(15)
    ]
    rows += [(doc_id, generate_text(0, 20), "aa") for doc_id in range(300)]
    rows += [(1, None, "xx"), (2, "12", "xx"), (3, "abc", None)]
    return train_language_identifier(
        table(spark, rows, LABELLED_SCHEMA), sample_rows=600
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(9, 3))
    transitions = rng.normal(size=(3, 3))
    bounds = np.array([0, 3, 3, 4, 9])
    marginals = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    for positions in (np.arange(*span) for span in pairwise(bounds)):
        paths = [
            np.array(path, int) for path in product(range(3), repeat=len(positions))
        ]
        weights = np.exp(
            [
                emissions[positions, path].sum()
                + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(emissions, np.arange(9), bounds, transitions, count=True)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_detects_language_switches_within_two_words(spark, identifier):
    text = " ".join(
        generate_text("mixed", num_words, lang)
        for lang, num_words in [("aa", 20), ("cc", 60), ("bb", 20)]
    )
    (prediction,) = identifier.identify(documents(spark, [(1, text.upper())])).collect()
    assert identifier.languages == ("aa", "bb", "cc")
    assert (prediction.lang_pred, prediction.score) == (
        "cc",
        pytest.approx(0.6, abs=0.03),
    )
    assert [span.lang for span in prediction.spans] == ["aa", "cc", "bb"]
    assert [span.first_word for span in prediction.spans] == pytest.approx(
        [0, 20, 80], abs=2
    )


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = [*edge_case_documents(), (1, "12 … 😀")]
    predictions = identifier.identify(documents(spark, rows)).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = [row for row in predictions if row.lang_pred == "und"]
    assert {row.doc_id for row in undetermined} == {-1, -2, -3, None, 1}
    assert all(row[2:] == (0, []) for row in undetermined)
    (long_doc,) = (row for row in predictions if row.doc_id == -(2**63))
    assert (
        long_doc.lang_pred == "aa"
        and sum(span.n_words for span in long_doc.spans) == 20_000
    )


def test_filtering_preserves_all_columns(spark, identifier):
    mixed_text = f"{generate_text(1, 30)} {generate_text(1, 20, 'bb')}"
    docs = documents(
        spark,
        enumerate(
            [
                generate_text("new", 30),
                generate_text("new", 30, "bb"),
                mixed_text,
                None,
                "?",
            ]
        ),
    )
    assert collect_sorted_rows(identifier.keep_identified(docs)) == collect_sorted_rows(
        docs.filter("doc_id < 3")
    )
    assert collect_sorted_rows(
        identifier.keep_identified(docs, ["aa"], min_score=0.8)
    ) == collect_sorted_rows(docs.filter("doc_id = 0"))
    assert identifier.identify(documents(spark, [])).collect() == []
    assert collect_sorted_rows(identifier.identify(documents(spark, [(1, None)]))) == [
        (1, "und", 0.0, [])
    ]


def test_handles_empty_training_set(spark):
    empty_model = train_language_identifier(table(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, [(1, "word"), (2, "?")])
    assert collect_sorted_rows(empty_model.identify(docs)) == [
        (1, "und", 0.0, []),
        (2, "und", 0.0, []),
    ]
    assert collect_sorted_rows(empty_model.keep_identified(docs).select("doc_id")) == [
        (1,)
    ]


def test_held_out_accuracy(spark, medium_data):
    held_out = queries.document_languages(spark, medium_data).filter("held_out")
    predictions = held_out.join(
        spark.read.parquet(f"{medium_data}/documents.parquet"), "doc_id"
    ).collect()
    assert (
        len(predictions) > 150
        and np.mean([row.lang_pred == row.lang for row in predictions]) > 0.98
    )
