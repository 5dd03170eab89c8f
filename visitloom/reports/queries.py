"""Entry points that run each report on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from visitloom.operators.queue import map_batches, iter_task_batches
from visitloom.operators.tasks import get_task
from visitloom.reports import quality, sales, search, sessions, tasks, users
from visitloom.sources.dataset import read_actions, read_tasks, read_users


def segment_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute session volume, depth and paying sessions for every combination of sex, age band and city."""
    return sessions.build_segment_cube(
        read_actions(spark, folder), read_users(spark, folder)
    )


def session_length_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact daily percentiles of visit length and step count."""
    return sessions.compute_daily_percentiles(read_actions(spark, folder))


def sessionize_by_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's actions by inactivity gap and count the logged sessions that each visit spans."""
    return sessions.visits_by_gap(read_actions(spark, folder))


def peak_concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per hour."""
    return sessions.compute_hourly_peak_concurrency(read_actions(spark, folder))


def robot_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return likely bot sessions, which have at least 30 actions within one minute."""
    return sessions.detect_bot_sessions(read_actions(spark, folder))


def filter_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sessions that pass each filter of each valid task, individually and cumulatively."""
    actions = read_actions(spark, folder)
    profiles = read_users(spark, folder)
    batches = iter_task_batches(read_tasks(spark, folder))
    return map_batches(
        batches, lambda batch: tasks.compute_filter_attrition(actions, profiles, batch)
    )


def task_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the user overlap between the sessions selected by different tasks."""
    return tasks.compute_audience_overlap(
        read_actions(spark, folder),
        read_users(spark, folder),
        read_tasks(spark, folder),
    )


def top_categories(
    spark: SparkSession, folder: str, task_id: int | None = None
) -> DataFrame:
    """Return the top 10 categories in a task's sessions. Defaults to the valid task with the lowest ID."""
    task = get_task(read_tasks(spark, folder), task_id)
    return sales.top_categories(
        read_actions(spark, folder), read_users(spark, folder), task
    )


def top_sessions_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 sessions by click count for each category."""
    return sales.get_top_sessions_per_category(read_actions(spark, folder))


def top_products_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most clicked products in each city."""
    return sales.get_top_products_by_city(
        read_actions(spark, folder), read_users(spark, folder)
    )


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sessions per day that reach each funnel stage: search, click, order and payment."""
    return sales.purchase_funnel(read_actions(spark, folder))


def unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return ordered products that were not paid for within a day."""
    return sales.unpaid_orders(read_actions(spark, folder))


def search_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute payments to the user's last search in the preceding week."""
    return sales.attribute_payments_to_searches(read_actions(spark, folder))


def keyword_click_through(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the click-through rate of each search keyword."""
    return search.compute_keyword_click_through(read_actions(spark, folder))


def keyword_reformulations(spark: SparkSession, folder: str) -> DataFrame:
    """Find the keywords that users search for next, for use as query suggestions."""
    return search.find_keyword_reformulations(read_actions(spark, folder))


def trending_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top 10 keywords by increase over their average in the preceding week."""
    return search.find_trending_keywords(read_actions(spark, folder))


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily, weekly and four-week active users, along with new users."""
    return users.active_users(read_actions(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the retention rate of each weekly cohort in subsequent weeks."""
    return users.compute_cohort_retention(read_actions(spark, folder))


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per user with recency, frequency, streak, payments and favourite category."""
    return users.summarize_user_activity(read_actions(spark, folder))


def action_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the actions that violate each data quality rule."""
    return quality.build_action_quality_report(
        read_actions(spark, folder), read_users(spark, folder)
    )


def session_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return sessions with a missing or ambiguous user, profile, date or time."""
    return quality.audit_session_integrity(
        read_actions(spark, folder), read_users(spark, folder)
    )
