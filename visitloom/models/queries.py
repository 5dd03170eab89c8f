"""Entry points that train and apply each model on a dataset folder, splitting by date where applicable."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from visitloom.models import anomalies, embeddings, segments
from visitloom.models.churn import predict_churn
from visitloom.models.forecast import forecast_week
from visitloom.models.keyword_category import evaluate_keyword_categories
from visitloom.models.next_page import evaluate_next_page
from visitloom.models.purchase import score_later_sessions
from visitloom.models.recommendations import recommend_products
from visitloom.operators.actions import filter_by_date_range
from visitloom.plans.lineage import make_unique_path
from visitloom.sources.dataset import read_actions, read_users


def session_purchase_model(
    spark: SparkSession,
    folder: str,
    cutoff: dt.date = dt.date(2024, 3, 18),
    output: str | None = None,
) -> DataFrame:
    """Predict the order probability of each session from `cutoff` on and save the fitted model to `output`."""
    model_path = output or make_unique_path(spark, "purchase-model")
    return score_later_sessions(
        read_actions(spark, folder), read_users(spark, folder), cutoff, model_path
    )


def user_churn_model(
    spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 3, 24)
) -> DataFrame:
    """Predict the probability that each known user is inactive in the week after `as_of`."""
    return predict_churn(read_actions(spark, folder), as_of)


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into six segments by their search, click, order and payment counts."""
    return segments.segment_users(read_actions(spark, folder))


def product_recommendations(
    spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 3, 24)
) -> DataFrame:
    """Recommend ten unclicked products per user, based on clicks dated on or before `as_of`."""
    return recommend_products(
        filter_by_date_range(read_actions(spark, folder), dt.date.min, as_of)
    )


def next_page_model(
    spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2024, 3, 18)
) -> DataFrame:
    """Return the predicted next page and hit count for each two-page context in sessions from `cutoff` on."""
    return evaluate_next_page(read_actions(spark, folder), cutoff)


def keyword_category_model(
    spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2024, 3, 18)
) -> DataFrame:
    """Return the predicted category and hit count for each keyword searched from `cutoff` on."""
    return evaluate_keyword_categories(read_actions(spark, folder), cutoff)


def hourly_traffic_forecast(
    spark: SparkSession, folder: str, first_day: dt.date = dt.date(2024, 3, 25)
) -> DataFrame:
    """Return forecast and actual hourly action counts for the week starting on `first_day`."""
    return forecast_week(read_actions(spark, folder), first_day)


def product_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Train an embedding for each product from click sequences."""
    return embeddings.train_product_embeddings(read_actions(spark, folder))


def session_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each session for anomalies in its action rate, navigation path and mix of action types."""
    return anomalies.score_session_anomalies(read_actions(spark, folder))
