"""Evaluate models against simple baselines on held-out data and check for target leakage."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_action,
    make_actions_df,
    fetch_sql_rows,
    assert_same_rows,
    collect_sorted_rows,
)
from visitloom.models import queries
from visitloom.models.anomalies import score_session_anomalies
from visitloom.models.churn import predict_churn
from visitloom.models.forecast import forecast_week
from visitloom.models.keyword_category import predict_category
from visitloom.models.purchase import PurchaseModel, get_shopping_sessions
from visitloom.models.segments import segment_users
from visitloom.operators.actions import filter_by_date_range
from visitloom.reports.queries import robot_sessions
from visitloom.sources.dataset import read_actions

LAST_KNOWN_DAY = dt.date(2024, 3, 24)

PAGE_TRANSITIONS_SQL = """
    SELECT min(valid_time) OVER (PARTITION BY session) < '2024-03-18' AS is_training,
        lag(page_id) OVER path AS previous_page, page_id, lead(page_id) OVER path AS next_page
    FROM page_views WINDOW path AS (PARTITION BY session ORDER BY step) QUALIFY next_page IS NOT NULL
"""
LABELLED_SEARCHES_SQL = """
    SELECT search.valid_time < '2024-03-18', keyword, category
    FROM timed_actions AS search ASOF JOIN (
        SELECT session, valid_time, min(click_category_id) AS category FROM timed_actions GROUP BY ALL
        HAVING category IS NOT NULL
    ) AS click ON click.session = search.session AND click.valid_time > search.valid_time
    WHERE keyword IS NOT NULL AND click.valid_time <= search.valid_time + INTERVAL 300 SECONDS
"""


def compute_auc(positive_scores: list[float], negative_scores: list[float]) -> float:
    sorted_negatives = np.sort(negative_scores)
    doubled_ranks = np.searchsorted(
        sorted_negatives, positive_scores, "left"
    ) + np.searchsorted(sorted_negatives, positive_scores, "right")
    return doubled_ranks.mean() / 2 / len(sorted_negatives)


def assert_auc_and_calibration(rows: list[tuple], at_least: float) -> None:
    """Check the score range, minimum AUC and mean calibration. Each row must end with its label and score."""
    labels = np.array([row[-2] for row in rows])
    scores = np.array([row[-1] for row in rows])
    assert 0 <= scores.min() and scores.max() <= 1
    assert compute_auc(scores[labels], scores[~labels]) >= at_least
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.04)


def most_frequent_by_key(pairs) -> dict:
    """Return the most frequent value for each key, breaking ties by the smallest value."""
    ranked = sorted(Counter(pairs).items(), key=lambda item: (item[1], -item[0][1]))
    return dict(pair for pair, _ in ranked)


def test_purchase_model(spark, medium_data, tmp_path):
    predictions = collect_sorted_rows(
        queries.session_purchase_model(spark, medium_data, output=str(tmp_path))
    )
    holdout_sql = """SELECT session, bool_or(len(ordered_products) > 0) FROM actions WHERE session IS NOT NULL GROUP BY ALL
        HAVING min(valid_time) >= '2024-03-18' AND count(click_product_id) > 0"""
    assert [row[:2] for row in predictions] == fetch_sql_rows(medium_data, holdout_sql)
    assert_auc_and_calibration(predictions, at_least=0.67)

    # The saved model must give the same scores when order, payment and page columns are nulled and rows without a search or click are duplicated.
    actions = read_actions(spark, medium_data)
    masked_df = actions.drop("page_id", "order_product_ids", "pay_product_ids").to(
        actions.schema
    )
    with_duplicates = masked_df.union(
        masked_df.filter("search_keyword IS NULL AND click_product_id IS NULL")
    )
    loaded_model = PurchaseModel.load(spark, str(tmp_path))
    rescored_df = loaded_model.score(
        get_shopping_sessions(with_duplicates).filter("start_time >= '2024-03-18'")
    )
    assert collect_sorted_rows(rescored_df.select("session_id", "score")) == [
        (session, score) for session, _, score in predictions
    ]


def test_churn_model(spark, medium_data):
    predictions = collect_sorted_rows(queries.user_churn_model(spark, medium_data))
    labels_sql = """SELECT user_id, DATE '2024-03-24' - max(valid_date) FILTER (valid_date <= '2024-03-24') AS idle,
        count(*) FILTER (valid_date BETWEEN '2024-03-25' AND '2024-03-31') = 0
        FROM actions WHERE user_id IS NOT NULL GROUP BY user_id HAVING idle IS NOT NULL"""
    assert [row[:3] for row in predictions] == fetch_sql_rows(medium_data, labels_sql)
    assert_auc_and_calibration(predictions, at_least=0.78)

    history_df = filter_by_date_range(
        read_actions(spark, medium_data), dt.date.min, LAST_KNOWN_DAY
    )
    history_only_scores = collect_sorted_rows(
        predict_churn(history_df, LAST_KNOWN_DAY).select("user_id", "score")
    )
    assert_same_rows(
        history_only_scores, [(row[0], row[-1]) for row in predictions], tolerance=1e-9
    )


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, medium_data):
    actual = collect_sorted_rows(queries.user_segments(spark, medium_data))
    counts_sql = """SELECT user_id, count(keyword), count(click_product_id), count(*) FILTER (len(ordered_products) > 0),
        count(*) FILTER (len(paid_products) > 0) FROM actions WHERE user_id IS NOT NULL GROUP BY ALL"""
    assert [row[:5] for row in actual] == fetch_sql_rows(medium_data, counts_sql)
    points = np.log1p([row[1:5] for row in actual])
    segments = np.array([row[5] for row in actual])
    assert set(segments) == set(range(6))

    def squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_inertia(seed: int) -> float:
        labels = np.random.default_rng(seed).integers(6, size=len(points))
        for _ in range(50):
            labels = squared_distances(labels).argmin(axis=1)
        return squared_distances(labels).min(axis=1).sum()

    assert (squared_distances(segments).argmin(axis=1) == segments).mean() > 0.95
    assert squared_distances(segments)[range(len(points)), segments].sum() < 1.15 * min(
        map(compute_kmeans_inertia, range(40))
    )


def test_six_distinct_feature_vectors_yield_six_segments(spark):
    rows = [
        make_action(user_id=user, search_keyword="x")
        for user in range(50)
        for _ in range(min(user, 5) + 1)
    ]
    assert (
        segment_users(make_actions_df(spark, rows)).select("segment").distinct().count()
        == 6
    )


@pytest.mark.parametrize(("data", "lift"), [("medium_data", 2), ("awkward_data", 0)])
def test_recommendations(spark, request, data, lift):
    data_dir = request.getfixturevalue(data)
    training_clicks = defaultdict(set)
    holdout_clicks = defaultdict(set)
    for user, product, day in fetch_sql_rows(
        data_dir, "SELECT user_id, click_product_id, valid_date FROM actions"
    ):
        if None not in (user, product, day):
            (training_clicks if day <= LAST_KNOWN_DAY else holdout_clicks)[user].add(
                product
            )
    users_per_product = Counter(
        product for products in training_clicks.values() for product in products
    )
    popular_products = sorted(
        users_per_product, key=lambda product: (-users_per_product[product], product)
    )

    recommendations = defaultdict(list)
    for user, *recommendation in collect_sorted_rows(
        queries.product_recommendations(spark, data_dir)
    ):
        recommendations[user].append(recommendation)
    assert set(recommendations) <= set(training_clicks)
    hits = baseline_hits = 0
    for user, clicked in training_clicks.items():
        unclicked = [product for product in popular_products if product not in clicked]
        ranks, products, scores = (
            map(list, zip(*recommendations[user]))
            if recommendations[user]
            else ([], [], [])
        )
        assert ranks == list(
            range(1, min(10, len(unclicked)) + 1)
        ) and scores == sorted(scores, reverse=True)
        assert len(set(products).intersection(unclicked)) == len(ranks)
        hits += not holdout_clicks[user].isdisjoint(products)
        baseline_hits += not holdout_clicks[user].isdisjoint(unclicked[:10])
    assert hits >= lift * baseline_hits


@pytest.mark.parametrize(("data", "lift"), [("medium_data", 0.98), ("awkward_data", 0)])
def test_next_page_model(spark, request, data, lift):
    data_dir = request.getfixturevalue(data)
    transitions = fetch_sql_rows(data_dir, PAGE_TRANSITIONS_SQL)
    holdout_counts = Counter(
        transition[1:] for transition in transitions if not transition[0]
    )
    predictions = collect_sorted_rows(queries.next_page_model(spark, data_dir))
    assert {row[:2]: row[2] for row in predictions} == Counter(
        trigram[:2] for trigram in holdout_counts.elements()
    )
    assert all(
        predicted is not None and hits == holdout_counts[previous_page, page, predicted]
        for previous_page, page, _, predicted, hits in predictions
    )

    baseline = most_frequent_by_key(
        transition[2:] for transition in transitions if transition[0]
    )
    assert sum(row[-1] for row in predictions) >= lift * sum(
        baseline.get(page) == next_page
        for _, page, next_page in holdout_counts.elements()
    )


@pytest.mark.parametrize(("data", "lift"), [("medium_data", 1.1), ("awkward_data", 0)])
def test_keyword_category_model(spark, request, data, lift):
    data_dir = request.getfixturevalue(data)
    searches = fetch_sql_rows(data_dir, LABELLED_SEARCHES_SQL)
    holdout_counts = Counter(search[1:] for search in searches if not search[0])
    predictions = collect_sorted_rows(queries.keyword_category_model(spark, data_dir))
    assert {row[0]: row[1] for row in predictions} == Counter(
        keyword for keyword, _ in holdout_counts.elements()
    )
    assert all(
        hits == holdout_counts[keyword, predicted]
        for keyword, _, predicted, hits in predictions
    )
    assert {row[2] for row in predictions} <= {
        category for is_training, _, category in searches if is_training
    }

    baseline = most_frequent_by_key(search[1:] for search in searches if search[0])
    assert sum(row[-1] for row in predictions) >= lift * sum(
        baseline.get(keyword) == label for keyword, label in holdout_counts.elements()
    )


def test_predicts_category_for_unseen_keywords(spark):
    training_df = spark.sql(
        "VALUES ('green tea', 1L, 5L), ('running shoes', 2L, 9L) AS t (keyword, category, examples)"
    )
    unseen_df = spark.sql(
        "VALUES (' GREEN  Tea!'), ('greeen'), (repeat('x ', 900) || 'tea'), ('???') AS t (keyword)"
    )
    assert [
        row[1] for row in collect_sorted_rows(predict_category(training_df, unseen_df))
    ] == [1, 2, 1, 1]


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, medium_data):
    predictions = collect_sorted_rows(
        queries.hourly_traffic_forecast(spark, medium_data)
    )
    hourly_counts = dict(
        fetch_sql_rows(
            medium_data,
            "SELECT date_trunc('hour', valid_time), count(*) FROM actions GROUP BY ALL",
        )
    )
    hours = [dt.datetime(2024, 3, 25) + dt.timedelta(hours=hour) for hour in range(168)]
    week = dt.timedelta(days=7)
    assert [row[:3] for row in predictions] == [
        (hour, hourly_counts.get(hour, 0), hourly_counts.get(hour - week, 0))
        for hour in hours
    ]
    actual, last_week, forecast = np.array([row[1:] for row in predictions]).T
    assert (
        forecast.min() >= 0
        and np.abs(forecast - actual).mean() < 0.8 * np.abs(last_week - actual).mean()
    )

    history_df = read_actions(spark, medium_data).filter("action_time < '2024-03-25'")
    assert [
        row[3]
        for row in collect_sorted_rows(forecast_week(history_df, hours[0].date()))
    ] == pytest.approx(forecast)

    spike_df = (
        spark.range(50_000)
        .selectExpr("'2024-03-20 12:00:00' AS action_time")
        .to(history_df.schema)
    )
    assert (
        sum(
            row[3]
            for row in collect_sorted_rows(
                forecast_week(history_df.union(spike_df), hours[0].date())
            )
        )
        < 1.05 * forecast.sum()
    )


def test_forecast_uses_sixth_week_of_history_but_ignores_epoch_timestamps(spark):
    forecast_start = dt.datetime(2024, 3, 25)

    def make_week_actions(weeks_ago: int, actions_per_hour: int) -> list[dict]:
        hours = (
            forecast_start + dt.timedelta(weeks=-weeks_ago, hours=hour)
            for hour in range(168)
        )
        return [make_action(time=str(hour)) for hour in hours] * actions_per_hour

    def run_forecast(rows: list[dict]) -> list[float]:
        return [
            row[3]
            for row in collect_sorted_rows(
                forecast_week(make_actions_df(spark, rows), forecast_start.date())
            )
        ]

    history_rows = [
        row for weeks_ago in range(1, 6) for row in make_week_actions(weeks_ago, 2)
    ]
    clock_reset_rows = [
        make_action(time=f"1970-01-01 {hour}:00:00") for hour in range(24)
    ] * 3
    assert run_forecast(history_rows + clock_reset_rows) == pytest.approx([2] * 168)
    assert min(run_forecast(history_rows + make_week_actions(6, 4))) > 2.05


@pytest.mark.parametrize("open_hours", [range(168), range(12, 168, 24)])
def test_forecast_is_robust_to_one_outlier_week(spark, open_hours):
    forecast_start = dt.datetime(2024, 3, 25)

    def make_week_actions(weeks_ago: int, hours: range) -> list[dict]:
        return [
            make_action(
                time=str(forecast_start + dt.timedelta(weeks=-weeks_ago, hours=hour))
            )
            for hour in hours
        ]

    rows = [
        row
        for weeks_ago in (1, 2, 4, 5)
        for row in make_week_actions(weeks_ago, open_hours) * 2
    ] + make_week_actions(3, range(168)) * 20
    forecast = [
        row[3]
        for row in collect_sorted_rows(
            forecast_week(make_actions_df(spark, rows), forecast_start.date())
        )
    ]
    assert 2 * len(open_hours) <= sum(forecast) < 4 * 168


def test_embeddings_cluster_products_by_category_without_labels(spark, medium_data):
    clicked_products_sql = "SELECT click_product_id, min(click_category_id) FROM timed_actions WHERE click_product_id IS NOT NULL"
    products, categories = zip(
        *fetch_sql_rows(medium_data, f"{clicked_products_sql} GROUP BY ALL")
    )
    embedded_products, vectors = zip(
        *collect_sorted_rows(queries.product_embeddings(spark, medium_data))
    )
    vectors = np.array(vectors)
    categories = np.array(categories)
    assert embedded_products == products and np.linalg.norm(
        vectors, axis=1
    ) == pytest.approx(1, abs=1e-4)

    nearest_neighbors = np.argsort(vectors[::10] @ vectors.T)[:, -2]
    assert (categories[::10] == categories[nearest_neighbors]).mean() > 0.35


def test_anomaly_scores_rank_known_bots_highest(spark, medium_data):
    bot_session_ids = {
        row.session_id for row in robot_sessions(spark, medium_data).collect()
    }
    scores = dict(
        queries.session_anomaly_scores(spark, medium_data)
        .select("session_id", "score")
        .collect()
    )
    assert sorted(scores) == [
        session_id
        for (session_id,) in fetch_sql_rows(
            medium_data, "SELECT session_id FROM sessions"
        )
    ]
    assert (
        compute_auc(
            [scores.pop(session_id) for session_id in bot_session_ids],
            list(scores.values()),
        )
        > 0.99
    )


def test_anomaly_scores_detect_slow_crawler_missed_by_burst_rule(spark, medium_data):
    actions = read_actions(spark, medium_data)
    crawler_rows = [
        make_action(
            "crawler",
            f"2024-03-01 10:{n // 3:02}:{n % 3 * 20:02}",
            page_id=n,
            click_product_id=n % 2 or None,
        )
        for n in range(120)
    ]
    ranked_df = score_session_anomalies(
        actions.union(make_actions_df(spark, crawler_rows))
    ).orderBy(F.desc("score"))
    assert ("crawler", "path") in [
        (row.session_id, row.reason) for row in ranked_df.take(25)
    ]
