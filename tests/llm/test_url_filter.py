"""Tests for URL filtering, checked against a brute-force match of every rule against every URL."""

import random
import re

import pytest
from pyspark.errors import PySparkException

from tests.llm.corpora import run_reference_sql, table
from tests.support import get_executed_plan, sort_rows, collect_sorted_rows
from visitloom.llm import queries
from visitloom.llm.url_filter import RULES_SCHEMA, apply_url_rules

PAGES_SCHEMA = "page_id long, url string"


def expected_verdict_row(
    page_id: int | None, url: str | None, rules: list[tuple]
) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
        for suffix, prefix, verdict in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("block", None))
    return page_id, host, path, rule, verdict


@pytest.mark.parametrize(
    ("session", "prefix_bytes"), [("spark", 4), ("shuffling_spark", 1)]
)
def test_applies_longest_matching_rule_despite_hash_prefix_collisions(
    request, session, prefix_bytes
):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "ba", "c", "é"], k=rng.randint(1, 4)))

    def generate_path() -> str:
        return "".join(["/", *rng.choices("1é/", k=4)][: rng.randrange(6)])

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [
        f"https://{convert_case(generate_host())}{generate_path()}{suffix}"
        for convert_case in (str, str.upper)
        for suffix in ["", "?q=/1", "#/1"] * 100
    ]
    urls += [
        None,
        "",
        "a/1",
        "://",
        "x?to=http://a/1",
        "http://a:80/",
        f"http://{'a.' * 5000}c/{'1' * 50_000}",
    ]
    pages = [*enumerate(urls), *[(None, "http://a.c/1")] * 300]
    rules_df = table(
        spark, [*rules, rules[0], (None, "/", "allow"), ("", "", "allow")], RULES_SCHEMA
    )
    verdicts_df = apply_url_rules(
        table(spark, pages, PAGES_SCHEMA), rules_df, "block", prefix_bytes
    )
    assert collect_sorted_rows(verdicts_df) == sort_rows(
        expected_verdict_row(*page, rules) for page in pages
    )


def test_builtin_query_matches_reference_sql_without_python_udfs(spark, medium_data):
    verdicts_df = queries.url_verdicts(spark, medium_data)
    assert collect_sorted_rows(verdicts_df) == run_reference_sql(
        queries.url_verdicts, medium_data
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian|html", get_executed_plan(verdicts_df)
    )


def test_empty_tables_and_unknown_verdicts(spark):
    pages_df = table(spark, [(1, "http://a/")], PAGES_SCHEMA)
    assert collect_sorted_rows(
        apply_url_rules(pages_df, table(spark, [], RULES_SCHEMA))
    ) == [(1, "a", "/", None, "allow")]
    assert collect_sorted_rows(
        apply_url_rules(pages_df, table(spark, [("A", None, "block")], RULES_SCHEMA))
    ) == [(1, "a", "/", "a", "block")]
    assert (
        apply_url_rules(
            table(spark, [], PAGES_SCHEMA),
            table(spark, [("a", "/", "block")], RULES_SCHEMA),
        ).collect()
        == []
    )
    with pytest.raises(PySparkException, match="allow or block"):
        apply_url_rules(
            pages_df, table(spark, [("a", "/", None)], RULES_SCHEMA)
        ).collect()
