"""Tests for the corpus pipeline, using a synthetic corpus with one case per stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import SYLLABLES, generate_text, table
from tests.support import sort_rows, collect_sorted_rows
from visitloom.llm.tokenizing import get_tokenizer_path
from visitloom.sources.tables import write_new_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Synthetic address for testing.
EMAIL_ADDRESS = "jo.92@mail.example.com"


@pytest.fixture
def folder(spark, tmp_path) -> str:
    table(
        spark, [(1, generate_text("quiz", 30))], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_applies_only_expected_changes(spark, folder):
    rows = [
        (index, generate_text(index, 80, lang), lang)
        for index, lang in enumerate([*SYLLABLES] * 4)
    ]
    rows += [(20, None, "aa"), (21, "", None), (22, "12 34", "aa")]
    rows += [(30, f"{generate_text(0, 80)} more", "aa"), rows[1]]
    rows += [(40, f"{generate_text(40, 50)} {generate_text('quiz', 30)}", "aa")]
    rows += [
        (50, f"{generate_text(50, 50)} {EMAIL_ADDRESS}, Mrs. Quill", None),
        (None, generate_text("long", 20_000), "aa"),
    ]
    docs_df = table(spark, ((*row, None, None) for row in rows), DOCUMENTS_SCHEMA)

    expected_dtypes = docs_df.dtypes
    remaining_ids = [row[:1] for row in rows]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [(20, 21, 22), (30, 1), (40,), ()]
    ):
        docs_df = write_new_table(stage(spark, docs_df, folder), f"{folder}/{name}")
        for doc_id in dropped_ids:
            remaining_ids.remove((doc_id,))
        assert docs_df.dtypes == expected_dtypes and collect_sorted_rows(
            docs_df.select("doc_id")
        ) == sort_rows(remaining_ids)

    chunks = sorted(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).collect(),
        key=lambda chunk: chunk.start,
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    for doc in docs_df.collect():
        assert (
            EMAIL_ADDRESS not in doc.text
            and "Quill" not in doc.text
            and doc.n_chars == len(doc.text)
        )
        token_ids = np.frombuffer(
            b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc.doc_id), "<u4"
        )
        assert token_ids.tolist() == [
            *tokenizer.encode(doc.text, add_special_tokens=False).ids,
            0,
        ]


@pytest.mark.parametrize("languages", [["aa"], [*SYLLABLES]])
def test_drops_gibberish_and_unknown_languages(spark, languages):
    valid_rows = [
        (generate_text(index, 80, lang), lang)
        for index, lang in enumerate(languages * 25)
    ]
    valid_rows += [
        (generate_text("short", 1), None),
        (
            " ".join(generate_text("mixed", 20, lang) for lang in [*languages, "aa"]),
            None,
        ),
    ]
    # These texts are synthetic. The first is gibberish labeled as a language the model is trained on.
    invalid_rows = [
        ("xkq zzvw qqpj fkdls wpxm vbnq jjkx pfgq mzvx", "aa"),
        ("nopea ruskea kettu hyppää laiskan koiran yli ja juoksee pois", None),
        ("быстрая лиса прыгает через ленивую собаку", None),
    ]
    docs_df = table(
        spark,
        (
            (index, *row, None, None)
            for index, row in enumerate(valid_rows + invalid_rows)
        ),
        DOCUMENTS_SCHEMA,
    )
    assert collect_sorted_rows(
        corpus_pipeline.identify_languages(spark, docs_df, "")
    ) == collect_sorted_rows(docs_df.filter(f"doc_id < {len(valid_rows)}"))


def test_empty_corpus_produces_no_sequences(spark, folder):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
