"""Tests that approximate queries match the exact results within their documented error bounds."""

import datetime as dt
import math
import random
from bisect import bisect_left, bisect_right

import pytest

from tests.support import (
    make_action,
    fetch_sql_rows,
    collect_sorted_rows,
    write_dataset,
)
from visitloom.operators.queue import TaskBatch
from visitloom.operators.tasks import Task
from visitloom.schemas import RAW_ACTIONS_SCHEMA
from visitloom.sketches import queries
from visitloom.sketches.reach import DailyReachSketches, estimate_category_reach
from visitloom.sources.dataset import ACTIONS

SIMILAR_USERS_SQL = """
    WITH clicks AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS size
        FROM (SELECT DISTINCT user_id, click_product_id FROM actions WHERE user_id + click_product_id IS NOT NULL)
        QUALIFY size >= 10
    )
    SELECT a.user_id, b.user_id, count(*), count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM clicks AS a JOIN clicks AS b USING (click_product_id) WHERE a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id, a.size, b.size HAVING jaccard >= 0.6
"""


@pytest.fixture(params=["large_data", "awkward_data"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_reach(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[2:] == pytest.approx(expected_row[2:], rel=0.03, abs=0)


def test_category_reach(spark, folder):
    exact_sql = """SELECT click_category_id, count(*), count(DISTINCT user_id), count(DISTINCT session)
        FROM actions WHERE click_category_id IS NOT NULL GROUP BY ALL"""
    assert_reach(
        collect_sorted_rows(queries.approx_category_reach(spark, folder)),
        fetch_sql_rows(folder, exact_sql),
    )


def test_task_reach(spark, folder):
    exact_sql = """SELECT task_id, count(valid_date), count(DISTINCT user_id), count(DISTINCT session)
        FROM valid_tasks LEFT JOIN actions ON valid_date BETWEEN start_date AND end_date GROUP BY ALL"""
    assert_reach(
        collect_sorted_rows(queries.approx_task_reach(spark, folder)),
        fetch_sql_rows(folder, exact_sql),
    )


def test_large_sketches_are_bounded_and_unaffected_by_duplicates_or_order(
    spark, tmp_path
):
    day = dt.date(2024, 3, 1)
    columns = (
        f"'{day}' AS date",
        "id AS user_id",
        "string(id) AS session_id",
        "1L AS click_category_id",
    )
    clicks = (
        spark.range(200_000, numPartitions=1)
        .selectExpr(*columns)
        .to(RAW_ACTIONS_SCHEMA)
    )
    reach, reach_with_duplicates = (
        estimate_category_reach(df).first()
        for df in (clicks, clicks.union(clicks).repartition(5))
    )
    assert (
        reach[2:]
        == reach_with_duplicates[2:]
        == pytest.approx((200_000, 200_000), rel=0.03)
    )

    daily_sketches = DailyReachSketches(spark, str(tmp_path / "reach"))
    for _ in range(2):
        daily_sketches.update(clicks)
    assert len(daily_sketches.summaries().first().users) < 132_000
    assert daily_sketches.estimate(TaskBatch((Task(1, day, day),))).first() == reach


def test_session_quantiles(spark, folder):
    exact_sql = "SELECT city, list(visit_length ORDER BY visit_length) FROM profiled_sessions WHERE visit_length >= 0"
    lengths_by_city = dict(fetch_sql_rows(folder, f"{exact_sql} GROUP BY city"))
    actual = collect_sorted_rows(queries.approx_session_quantiles(spark, folder))
    assert {city: session_count for city, session_count, *_ in actual} == {
        city: len(lengths) for city, lengths in lengths_by_city.items()
    }
    for city, session_count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(lengths_by_city[city], estimate) + 1
            max_rank = bisect_right(lengths_by_city[city], estimate)
            tolerance = 0.005 * session_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * session_count
                <= max_rank + tolerance
            )


def test_heavy_keywords(spark, folder):
    exact_counts = dict(
        fetch_sql_rows(
            folder,
            "SELECT keyword, count(*) FROM actions WHERE keyword IS NOT NULL GROUP BY ALL",
        )
    )
    total = sum(exact_counts.values())
    actual = collect_sorted_rows(queries.approx_heavy_keywords(spark, folder))
    assert {
        keyword
        for keyword, searches in exact_counts.items()
        if searches >= 0.005 * total
    } <= {row[0] for row in actual}
    for keyword, searches, total_searches in actual:
        assert total_searches == total and exact_counts[keyword] >= 0.004 * total
        assert abs(searches - exact_counts[keyword]) <= 0.001 * total


def test_sampled_ratios(spark, folder):
    expected = fetch_sql_rows(
        folder,
        "SELECT bucket, session_count, share FROM bucket_counts WHERE scope = 'log'",
    )
    actual = collect_sorted_rows(queries.approx_session_ratios(spark, folder))
    assert actual == collect_sorted_rows(queries.approx_session_ratios(spark, folder))
    for (bucket, sample_size, ratio), (exact_bucket, session_count, exact_ratio) in zip(
        actual, expected, strict=True
    ):
        assert bucket == exact_bucket and abs(
            sample_size - session_count / 10
        ) <= 1.5 * math.sqrt(session_count)
        assert abs(ratio - exact_ratio) <= 2.5 / math.sqrt(sample_size)


def assert_similar_users(spark, folder: str) -> None:
    expected = set(fetch_sql_rows(folder, SIMILAR_USERS_SQL))
    actual = collect_sorted_rows(queries.approx_similar_users(spark, folder))
    false_negatives = expected - set(actual)
    assert expected and len(actual) == len(expected) - len(false_negatives)
    assert len(false_negatives) <= math.ceil(len(expected) / 20) and all(
        jaccard < 1 for *_, jaccard in false_negatives
    )


def test_similar_users(spark, folder):
    assert_similar_users(spark, folder)


def test_similar_users_at_threshold_and_with_many_identical_sets(
    shuffling_spark, tmp_path
):
    rng = random.Random(0)
    product_sets = [range(10)] * 300 + [range(11), range(9)]
    for _ in range(100):
        products = rng.sample(range(100, 10**6), 20)
        product_sets += [products[:16], products[4:]]
    rows = [
        make_action(user_id=user_id, click_product_id=product_id)
        for user_id, product_ids in enumerate(product_sets)
        for product_id in product_ids
    ]
    assert_similar_users(shuffling_spark, write_dataset(tmp_path, {ACTIONS: rows}))
