"""Compare graph and pattern mining with brute-force results, on edge cases missing from the shop dataset."""

import random

import numpy as np
import pytest

from tests.support import (
    make_action,
    make_actions_df,
    fetch_sql_rows,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_dataset,
)
from visitloom.mining import co_clicks, product_graph, queries
from visitloom.mining.accounts import find_linked_accounts
from visitloom.mining.page_value import page_payment_probability
from visitloom.plans.hot_keys import ROWS_PER_TASK_SETTING, SAMPLE_FRACTION_SETTING
from visitloom.sources.dataset import ACTIONS, read_actions
from visitloom.sql import get_query_sql


def make_session_actions(
    session_id: str, column: str, values, **last_action
) -> list[dict]:
    """Build a session with one action per value, one second apart, followed by an optional final action."""
    steps = [{column: value} for value in values] + (
        [last_action] if last_action else []
    )
    return [
        make_action(session_id, f"2024-03-01 10:{n // 60:02}:{n % 60:02}", **step)
        for n, step in enumerate(steps)
    ]


def exact_pagerank(data_dir: str) -> list[tuple]:
    clicked_products_sql = "SELECT DISTINCT click_product_id FROM timed_actions WHERE click_product_id IS NOT NULL"
    product_index = {
        product: position
        for position, (product,) in enumerate(
            fetch_sql_rows(data_dir, clicked_products_sql)
        )
    }
    num_products = len(product_index)
    weights = np.zeros((num_products, num_products))
    for source, target, weight in fetch_sql_rows(data_dir, "FROM product_links"):
        weights[product_index[source], product_index[target]] = weight
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_products
    )
    scores = np.linalg.solve(
        np.eye(num_products) - 0.85 * transition_matrix.T,
        np.full(num_products, 0.15 / num_products),
    )
    return list(
        zip(product_index, weights.sum(axis=0).astype(int).tolist(), scores.tolist())
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_pagerank_converges_to_exact_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    ranks = collect_sorted_rows(queries.product_pagerank(spark, data_dir))
    assert_same_rows(ranks, exact_pagerank(data_dir), tolerance=1e-3)
    assert sum(score for _, _, score in ranks) == pytest.approx(1)


def test_click_distance_follows_long_directed_chain(spark):
    rows = make_session_actions(
        "chain", "click_product_id", range(20, 0, -1)
    ) + make_session_actions("in", "click_product_id", [99, 20])
    actual = collect_sorted_rows(
        product_graph.compute_click_distances(make_actions_df(spark, rows))
    )
    chain_distances = [(product, 20 - product, product + 1) for product in range(1, 20)]
    assert actual == [*chain_distances, (20, 0, None), (99, None, None)]


def test_accounts_are_linked_along_long_shuffled_chain(spark):
    chain = random.Random(0).sample(range(10, 210), 200)
    rows = [
        make_action(f"s{i}", user_id=user)
        for i in range(199)
        for user in chain[i : i + 2]
    ]
    rows += [
        make_action(session_id, user_id=user)
        for session_id in (None, "")
        for user in (1, 2, None, 10)
    ]
    expected = [(1, 1, 1), (2, 2, 1)] + [(user, 10, 200) for user in range(10, 210)]
    assert (
        collect_sorted_rows(find_linked_accounts(make_actions_df(spark, rows)))
        == expected
    )


@pytest.mark.parametrize("wide_sessions", [3, 12])
def test_co_clicks_are_exact_for_large_and_tiled_sessions(
    spark, tmp_path, wide_sessions
):
    rng = random.Random(wide_sessions)
    baskets = [rng.sample(range(60), rng.randint(20, 45)) for _ in range(wide_sessions)]
    baskets += [rng.sample(range(15), rng.randint(1, 6)) for _ in range(40)]
    rows = [
        make_action(f"s{i}", click_product_id=item, click_category_id=item)
        for i, basket in enumerate(baskets)
        for item in basket
    ]
    data_dir = write_dataset(tmp_path, {ACTIONS: rows})
    for analysis, query in [
        (co_clicks.also_clicked, queries.also_clicked_products),
        (co_clicks.category_affinity, queries.category_affinity),
    ]:
        expected = collect_sorted_rows(run_sql(data_dir, get_query_sql(query)))
        assert expected
        assert_same_rows(
            collect_sorted_rows(analysis(read_actions(spark, data_dir), tile_size=8)),
            expected,
        )


@pytest.mark.parametrize("tile_size", [8, 256])
def test_task_count_scales_with_product_pairs_without_changing_result(
    spark, tmp_path, tile_size
):
    session = spark.newSession()
    session.conf.set(SAMPLE_FRACTION_SETTING, "1")
    session.conf.set(ROWS_PER_TASK_SETTING, "200")
    rng = random.Random(0)
    session_ids = [*(f"s{i}" for i in range(40)), "", None]
    rows = [
        make_action(session_id, click_product_id=item)
        for session_id in session_ids
        for item in [*rng.sample(range(60), 15), None]
    ]
    data_dir = write_dataset(tmp_path, {ACTIONS: rows + rows[::3]})
    original_conf = session.conf.getAll

    tracker = spark.sparkContext.statusTracker()
    job_group = f"pairs-{tile_size}"
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    actual = collect_sorted_rows(
        co_clicks.also_clicked(read_actions(session, data_dir), tile_size=tile_size)
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_counts = [
        info.numCompletedTasks
        for stage_id in stage_ids
        if (info := tracker.getStageInfo(stage_id))
    ]

    assert_same_rows(
        actual,
        collect_sorted_rows(
            run_sql(data_dir, get_query_sql(queries.also_clicked_products))
        ),
    )
    # Three stages generate, count and rank the pairs of at least 32 sessions (15 products and 105 pairs each).
    assert sum(count >= 32 * 120 / 200 for count in task_counts) >= 3
    assert all(session.conf.get(key) == value for key, value in original_conf.items())
    assert session.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"


def test_payment_probability_matches_hand_solved_markov_chain(spark):
    rows = [
        *make_session_actions(
            "pays", "page_id", [1, 1, 2], page_id=9, pay_product_ids="5"
        ),
        *make_session_actions("returns", "page_id", [2, 1, 3], pay_product_ids="none"),
        *make_session_actions("circles", "page_id", [3, 4, 3, 4]),
        *make_session_actions(
            "pays at once", "page_id", [], page_id=8, pay_product_ids="5"
        ),
    ]
    actual = page_payment_probability(make_actions_df(spark, rows))
    assert_same_rows(
        collect_sorted_rows(actual),
        [(1, 3, 1 / 3), (2, 2, 2 / 3), (3, 3, 0.0), (4, 2, 0.0)],
        tolerance=1e-3,
    )


@pytest.mark.parametrize("data", ["small_data", "medium_data", "awkward_data"])
def test_payment_probability_matches_fixed_point_iteration(
    shuffling_spark, request, data
):
    data_dir = request.getfixturevalue(data)
    transitions = fetch_sql_rows(
        data_dir,
        """SELECT page_id, lead(page_id) OVER (PARTITION BY session ORDER BY step), paid_at IS NOT NULL
        FROM page_views LEFT JOIN (
            SELECT session, min(valid_time) AS paid_at FROM timed_actions WHERE len(paid_products) > 0 GROUP BY ALL
        ) USING (session) WHERE paid_at IS NULL OR valid_time < paid_at""",
    )
    out_edges = {}
    for page, next_page, has_payment in transitions:
        out_edges.setdefault(page, []).append((next_page, has_payment))
    probabilities = dict.fromkeys(out_edges, 0.0)
    for _ in range(400):
        probabilities = {
            page: sum(
                probabilities.get(target, has_payment) for target, has_payment in edges
            )
            / len(edges)
            for page, edges in out_edges.items()
        }

    expected = [
        (page, len(edges), probabilities[page]) for page, edges in out_edges.items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            queries.page_payment_probability(shuffling_spark, data_dir)
        ),
        expected,
        tolerance=1e-6,
    )
