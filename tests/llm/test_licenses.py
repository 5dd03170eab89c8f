"""Tests for license scanning, using a naive phrase search as the reference."""

import re

import pytest

from tests.llm.corpora import documents, edge_case_documents, generate_text
from tests.support import sort_rows, collect_sorted_rows
from visitloom.llm import queries
from visitloom.llm.license_templates import TEMPLATES, Template
from visitloom.llm.licenses import scan_licenses

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
TEMPLATE_TEXTS = {
    template.name: re.sub(r"[\[\]]", "", template.wording) for template in TEMPLATES
}


def searched(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = {
        pos: label
        for phrase, label in PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    }
    position_range = min(matches, default=None), max(matches, default=None)
    return (
        doc_id,
        len(words),
        len(matches),
        *position_range,
        ",".join(sorted(set(matches.values()))),
    )


def test_finds_all_license_name_occurrences(spark, tmp_path):
    texts = [
        "MIT-License mit mit\nLICENSE",
        "license mit",
        "license",
        "émit license",
        "public license general public",
    ]
    texts += [
        f"{generate_text(1, 30_000)} General  Public License; apache_license",
        TEMPLATE_TEXTS["apache-notice"],
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted_rows(queries.license_scan(spark, str(tmp_path)))
    assert [row[:6] for row in actual] == sort_rows(searched(*row) for row in rows)
    assert all(
        labels == base_labels and score == bool(labels)
        for *_, base_labels, labels, score in actual
    )


def test_each_template_matches_its_own_text_at_correct_offset(spark):
    rows = enumerate(
        f"{generate_text(name, 7)} {text} {generate_text(0, 9)}"
        for name, text in TEMPLATE_TEXTS.items()
    )
    for row in scan_licenses(documents(spark, rows)).collect():
        template = TEMPLATES[row.doc_id]
        assert (7, template.name, template.label, 1.0) in row.matches


def test_fuzzy_match_requires_key_phrases_at_expected_positions(spark):
    grant = TEMPLATE_TEXTS["mit-grant"]
    texts = [
        grant.replace("any person", "anyone at all").replace(
            " and associated documentation files", ""
        ),
        grant.replace("without restriction", "with restriction"),
        grant.replace("to deal", f"{generate_text(1, 40)} to deal"),
        f"Permission is hereby granted, free of charge {generate_text(2, 20)} without restriction",
    ]
    fuzzy_match, *unmatched = collect_sorted_rows(
        scan_licenses(documents(spark, enumerate(texts))).select(
            "doc_id", "labels", "score"
        )
    )
    assert fuzzy_match[1] == ["mit"] and 0.7 < fuzzy_match[2] < 1
    assert unmatched == [(doc_id, [], 0.0) for doc_id in (1, 2, 3)]


def test_handles_empty_input_and_rejects_template_without_key_phrase(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            documents(spark, []), [Template("loose", "loose", "anything goes")]
        )
