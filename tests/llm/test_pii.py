"""Tests for replacing PII with surrogates. All names, numbers, addresses and secrets here are synthetic."""

import ipaddress
import re

import pytest

from tests.llm.corpora import documents, edge_case_documents, generate_text
from tests.support import get_executed_plan, collect_sorted_rows
from visitloom.llm import queries
from visitloom.llm.pii import replace_pii
from visitloom.llm.pii_patterns import GIVEN_NAMES

# Each entry is (entity kind, preceding text, value).
IDENTIFIERS = [
    ("email", "", "Jo.92@mail2.example"),
    ("email", "", "иван@почта"),
    ("phone", "+1 ", "(499) 555-0143"),
    ("phone", "+44 ", "20 7946 0958"),
    ("card", "", "4111 1111 1111 1111"),
    ("iban", "", "GB82 WEST 1234 5698 7654 32"),
    ("ssn", "", "000-12-3456"),
    ("ipv4", "", "192.0.2.44"),
    ("ipv6", "", "2001:db8::8a2e:370:7334"),
    ("mac", "", "00:1A:2B:3C:4D:5E"),
    ("secret", 'token = "', "00c0ffee00c0ffee00"),
    ("secret", "PASSWORD=", "Sword!fish"),
    ("secret", "AKIA", "MADEUP0FOR0TESTS"),
]
FORMATTED_IDENTIFIERS = [
    f"{prefix}{value}{'.com' * (kind == 'email')}"
    for kind, prefix, value in IDENTIFIERS
]
TEXTS = {
    "identifiers": f"😀 {' '.join(FORMATTED_IDENTIFIERS)}.",
    "again": f"{generate_text(1, 20_000)} 499.555.0143 or JO.92@MAIL2.EXAMPLE.COM, 4111111111111111",
    "people": "Mary Smith met Mr. Quill and John F. Brown. Smith told Quill that Mary likes Smithereens.",
    "scripts": "Анна Иванова, Иван Петров, Μαρία Βλάχου, CEO王芳女士",
    "clean": "Version 1.2.3.4.5 of 2024-03-01 costs 1,299.00; a token: expired,1. Mary left at 10:30:00 in New York.",
}


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        [
            *enumerate(TEXTS.values()),
            *edge_case_documents(),
            *[(None, TEXTS["people"])] * 2,
        ],
    )


@pytest.fixture(scope="module")
def replaced(docs) -> list:
    return replace_pii(docs, "key", report_as="report").collect()


@pytest.fixture(scope="module")
def by_name(replaced) -> dict:
    return {
        name: next(row for row in replaced if row.doc_id == doc_id)
        for doc_id, name in enumerate(TEXTS)
    }


def shape(text: str) -> str:
    for pattern, placeholder in [
        ("[0-9]", "9"),
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[а-я]", "я"),
    ]:
        text = re.sub(pattern, placeholder, text)
    return text


def test_identifiers_keep_their_kind_script_and_format(by_name):
    row = by_name["identifiers"]
    assert shape(row.text) == shape(TEXTS["identifiers"])
    for (kind, prefix, value), (start, detected_kind, surrogate) in zip(
        IDENTIFIERS, row.report, strict=True
    ):
        assert detected_kind == kind and value not in row.text
        assert row.text[start - len(prefix) : start + len(value)] == prefix + surrogate

    surrogates = {
        entity.kind: entity.surrogate.replace(" ", "") for entity in row.report
    }
    card = surrogates["card"]
    iban = surrogates["iban"]
    assert (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(card[::-1])
        )
        % 10
        == 0
    )
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert [
        ipaddress.ip_address(surrogates[kind]).version for kind in ("ipv4", "ipv6")
    ] == [4, 6]


def test_surrogates_are_consistent_across_documents_and_formats(by_name):
    def get_normalized_surrogates(name: str) -> set[str]:
        return {
            re.sub(r"\W", "", entity.surrogate.lower())
            for entity in by_name[name].report
        }

    assert len(get_normalized_surrogates("again")) == 3 and get_normalized_surrogates(
        "again"
    ) < get_normalized_surrogates("identifiers")
    assert by_name["again"].text.startswith(generate_text(1, 20_000))


def test_names_keep_their_gender_and_coreference(by_name):
    pattern = r"(\w+) (\w+) met Mr\. (\w+) and (\w+) F\. (\w+)\. \2 told \3 that \1 likes Smithereens\."
    names = re.fullmatch(pattern, by_name["people"].text).groups()
    assert len({*names, "Mary", "Smith", "Quill", "John", "Brown"}) == 10
    assert (
        names[0] in GIVEN_NAMES["Latin", "female"].split()
        and names[3] in GIVEN_NAMES["Latin", "male"].split()
    )


def test_detects_names_outside_surrogate_pools(spark):
    people = [
        "Kevin Smith",
        "Jessica Miller",
        "Jessica Quill",
        "Zorvan Smith",
        "Ula-Zorva T. Nguyen",
        "Kevin John Quill",
    ]
    texts = [f"Invite {person} today." for person in [*people, "Martin Quill"]]
    clean_texts = [
        "The Miller paid. The end.",
        "General Public License",
        "Blown To Smithereens",
    ]
    rows = (
        replace_pii(documents(spark, enumerate(texts + clean_texts)), "key")
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, rows):
        assert set(re.findall(r"\w\w+", text)) & set(re.findall(r"\w+", row.text)) == {
            "Invite",
            "today",
        }
    assert rows[0].text.split()[1] in GIVEN_NAMES["Latin", "male"].split()
    assert rows[1].text.split()[1] in GIVEN_NAMES["Latin", "female"].split()
    assert [row.text for row in rows[len(texts) :]] == clean_texts


def test_names_keep_their_script(by_name):
    anna, ivanova, ivan, petrov, maria, _, wang = (
        entity.surrogate for entity in by_name["scripts"].report
    )
    assert anna in GIVEN_NAMES["Cyrillic", "female"].split() and ivanova.endswith("ова")
    assert ivan in GIVEN_NAMES["Cyrillic", "male"].split() and petrov.endswith("ов")
    assert (
        maria in GIVEN_NAMES["Greek", "female"].split()
        and wang[1:] in GIVEN_NAMES["Han", "female"].split()
    )
    assert by_name["scripts"].text.endswith(f"{wang}女士")


def test_preserves_rows_columns_and_texts_without_pii(docs, replaced, by_name):
    assert len(replaced) == docs.count() and list(replaced[0].asDict()) == docs.columns
    unchanged_rows = [(row.doc_id, row.text) for row in replaced if not row.report]
    assert sorted(unchanged_rows, key=str) == sorted(
        [(4, TEXTS["clean"]), *edge_case_documents()], key=str
    )
    assert [row.text for row in replaced if row.doc_id is None and row.report] == [
        by_name["people"].text
    ] * 2


def test_surrogates_are_determined_by_key(spark, by_name):
    single_doc_df = documents(spark, [(1, TEXTS["identifiers"])])
    assert replace_pii(single_doc_df, "key").first().text == by_name["identifiers"].text
    assert (
        replace_pii(single_doc_df, "other").first().text != by_name["identifiers"].text
    )


def test_surrogates_stay_distinct_when_value_space_is_exhausted(shuffling_spark):
    addresses = [
        f"{a}.{b}.{c}.1"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    surnames = [f"Q{a}{b}" for a in "abcdef" for b in "abcdef"]
    texts = [
        " ".join(addresses),
        ", ".join(f"Dr. {surname}" for surname in surnames),
        *[addresses[0]] * 400,
    ]
    rows = (
        replace_pii(documents(shuffling_spark, enumerate(texts)), "key", "report")
        .orderBy("doc_id")
        .collect()
    )
    for row, originals in zip(rows, (addresses, surnames)):
        assert len({entity.surrogate for entity in row.report} - set(originals)) == len(
            originals
        )
    assert {row.text for row in rows[2:]} == {rows[0].report[0].surrogate}


def test_builtin_query_replaces_all_pii_without_python_udfs(spark, medium_data):
    originals = dict(
        spark.read.parquet(f"{medium_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.pii_surrogates(spark, medium_data)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    for row in result_df.collect():
        pii_values = re.findall(
            r"\d\d@\w+|\d{3}-\d{4}|\d{16}|\d+\.\d+\.\d+\.\d+|AKIA\w+|[0-9a-f]{18}",
            originals[row.doc_id],
        )
        assert not any(value in row.text for value in pii_values)
        assert (
            (row.text != originals[row.doc_id])
            == (row.n_entities > 0)
            == bool(pii_values)
        )


def test_empty_table_returns_no_rows(spark):
    assert collect_sorted_rows(replace_pii(documents(spark, []), "key")) == []
