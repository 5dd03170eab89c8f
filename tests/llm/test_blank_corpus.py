"""Tests for every document query on a corpus of only null and empty texts."""

import pytest

import corpus_pipeline
from tests.llm.corpora import generate_text, table
from tests.support import collect_sorted_rows
from visitloom.llm import queries

BLANK_DOCUMENTS = [(1, None, "aa"), (2, "", "aa"), (3, None, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("blank")
    table(
        spark, BLANK_DOCUMENTS, "doc_id long, text string, lang string"
    ).write.parquet(f"{path}/documents.parquet")
    table(
        spark, [(1, generate_text("quiz", 30))], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        (queries.license_scan, "n_words", 0),
        (queries.benchmark_leaks, "contaminated", False),
        (queries.language_model_scores, "n_tokens", 1),
        (queries.sequence_packing, "length", 1),
        (queries.document_languages, "lang_pred", "und"),
        (queries.pii_surrogates, "n_entities", 0),
        (queries.packed_token_files, "n_tokens", 1),
        (queries.near_duplicates, "kept", True),
    ],
)
def test_returns_one_row_per_document(spark, folder, query, column, expected):
    assert collect_sorted_rows(query(spark, folder).select("doc_id", column)) == [
        (doc_id, expected) for doc_id, *_ in BLANK_DOCUMENTS
    ]


def test_pipeline_drops_all_blank_documents(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
