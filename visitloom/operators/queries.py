"""Session analysis queries that run directly on a dataset folder.

Queries that accept a `task_id` default to the valid task with the smallest id.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.functions.buckets import STEP_LENGTH, VISIT_LENGTH
from visitloom.functions.text import comma_joined
from visitloom.operators import actions, profiles, records, selection, sessions, stats
from visitloom.operators.filters import Filters, filter_by_values
from visitloom.operators.tasks import LIST_KEYS, REQUEST_KEYS, get_task, parse_tasks
from visitloom.schemas import PROFILE_FIELDS
from visitloom.sources.dataset import (
    read_actions,
    read_archive,
    read_tasks,
    read_user_changes,
    read_users,
)


def clean_action_text(spark: SparkSession, folder: str) -> DataFrame:
    """Replace empty strings in the log with null, and strip extra commas and invalid entries from id lists."""
    return actions.clean_text(read_actions(spark, folder))


def normalize_action_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each action's parsed date and time, plus a zero-padded time string for export."""
    return actions.normalize_times(read_actions(spark, folder))


def filter_time_window(
    spark: SparkSession,
    folder: str,
    after: dt.datetime | None = dt.datetime(2024, 3, 8, 9, 30),
    before: dt.datetime | None = dt.datetime(2024, 3, 10, 10),
) -> DataFrame:
    """Return the actions strictly between two wall-clock times."""
    return actions.filter_by_time_range(read_actions(spark, folder), after, before)


def actions_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count actions and sessions per clock hour."""
    return actions.count_by_hour(read_actions(spark, folder))


def parse_task_params(spark: SparkSession, folder: str) -> DataFrame:
    """Return each task's validity flag and typed parameters, with lists as comma-separated strings."""
    parsed_df = parse_tasks(read_tasks(spark, folder)).withColumns(
        {name: comma_joined(name) for name in LIST_KEYS}
    )
    return parsed_df.select(
        "task_id", F.col("problem").isNull().alias("valid"), *REQUEST_KEYS
    )


def session_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per session with its user, keywords, clicked categories, times, duration and action count."""
    return sessions.format_interests(
        sessions.aggregate_sessions_with_interests(read_actions(spark, folder))
    )


def session_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct search keywords for each session."""
    return session_rollup(spark, folder).select("session_id", "search_keywords")


def session_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct clicked categories for each session."""
    return session_rollup(spark, folder).select("session_id", "click_category_ids")


def session_visit_length(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's duration in seconds, from its first valid timestamp to its last."""
    return sessions.aggregate_sessions(read_actions(spark, folder)).select(
        "session_id", "visit_length"
    )


def session_step_length(spark: SparkSession, folder: str) -> DataFrame:
    """Count the actions in each session."""
    return sessions.aggregate_sessions(read_actions(spark, folder)).select(
        "session_id", "step_length"
    )


def join_sessions_users(spark: SparkSession, folder: str) -> DataFrame:
    """Join each session to every profile row for its user, adding age, occupation, city and sex."""
    return _load_filtered_sessions(spark, folder, Filters())


def project_session_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's search keywords and clicked categories with its user's profile."""
    interests_df = session_rollup(spark, folder).select(
        "session_id", "user_id", *sessions.INTEREST_COLUMNS
    )
    return sessions.join_profiles(
        interests_df, read_users(spark, folder), read_actions(spark, folder)
    ).drop("user_id")


def filter_age_range(
    spark: SparkSession, folder: str, min_age: int = 18, max_age: int = 45
) -> DataFrame:
    """Return the sessions of users within an inclusive age range."""
    return _load_filtered_sessions(
        spark, folder, Filters(start_age=min_age, end_age=max_age)
    )


def filter_professionals(
    spark: SparkSession, folder: str, values: Sequence[str] = ("teacher", "clerk")
) -> DataFrame:
    """Return the sessions of users whose occupation is in `values`."""
    return _load_filtered_sessions(spark, folder, Filters(professionals=values))


def filter_cities(
    spark: SparkSession, folder: str, values: Sequence[str] = ("Darelmere", "Mozimere")
) -> DataFrame:
    """Return the sessions of users whose city is in `values`."""
    return _load_filtered_sessions(spark, folder, Filters(cities=values))


def filter_sex(
    spark: SparkSession, folder: str, values: Sequence[str] = ("female",)
) -> DataFrame:
    """Return the sessions of users whose sex is in `values`."""
    return _load_filtered_sessions(spark, folder, Filters(sex=values))


def filter_keywords(
    spark: SparkSession, folder: str, values: Sequence[str] = ("desosi", "gibumel")
) -> DataFrame:
    """Return the sessions that searched for any keyword in `values`, with their user profiles."""
    return _load_filtered_sessions(spark, folder, Filters(keywords=values))


def filter_categories(
    spark: SparkSession, folder: str, values: Sequence[str] = ("0", "1", "12")
) -> DataFrame:
    """Return the sessions that clicked any category in `values`, with their user profiles."""
    return _load_filtered_sessions(spark, folder, Filters(category_ids=values))


def filter_equal(
    spark: SparkSession,
    folder: str,
    professional: str | None = "teacher",
    sex: str | None = "female",
    city: str | None = None,
) -> DataFrame:
    """Return the sessions whose profile fields exactly match the given values, without splitting on commas."""
    users_df = filter_by_values(
        read_users(spark, folder), professional=professional, sex=sex, city=city
    )
    selected_df = selection.select_sessions(
        read_actions(spark, folder), users_df, Filters()
    )
    return selected_df.select("session_id", "user_id", "step_length", *PROFILE_FIELDS)


def filter_sessions(
    spark: SparkSession, folder: str, task_id: int | None = None
) -> DataFrame:
    """Return the sessions selected by a task, with their user profiles."""
    return _load_task_selection(spark, folder, task_id).sessions


def filter_with_counters(
    spark: SparkSession, folder: str, task_id: int | None = None
) -> DataFrame:
    """Return the sixteen counters computed alongside a task's selected sessions."""
    return _load_task_selection(spark, folder, task_id).counters


def session_counters(
    spark: SparkSession, folder: str, task_id: int | None = None
) -> DataFrame:
    """Compute a task's sixteen counters without materializing its sessions."""
    task = get_task(read_tasks(spark, folder), task_id)
    return selection.compute_task_counters(
        read_actions(spark, folder), read_users(spark, folder), task
    )


def session_count(
    spark: SparkSession, folder: str, task_id: int | None = None
) -> DataFrame:
    """Count the sessions selected by a task."""
    return session_counters(spark, folder, task_id).select("task_id", "session_count")


def session_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bucket's rounded share of all sessions in the log, including those without a profile."""
    return stats.compute_ratios(_compute_global_counters(spark, folder))


def session_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Count all sessions per visit length bucket and per step length bucket, including empty buckets."""
    return stats.build_histogram(_compute_global_counters(spark, folder))


def visit_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count all sessions per visit length bucket."""
    return stats.build_histogram(
        _compute_global_counters(spark, folder), [VISIT_LENGTH]
    ).select("bucket", "sessions")


def step_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count all sessions per step length bucket."""
    return stats.build_histogram(
        _compute_global_counters(spark, folder), [STEP_LENGTH]
    ).select("bucket", "sessions")


def unpack_kv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the archive's packed key-value records into typed columns."""
    return records.unpack_records(read_archive(spark, folder))


def update_kv_records(
    spark: SparkSession, folder: str, key: str = "city", value: str = "withheld"
) -> DataFrame:
    """Return the archive with `key` set to `value` in every record that contains the key."""
    return records.update_records(read_archive(spark, folder), key, value)


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each profile with its validity period (SCD Type 2)."""
    return profiles.build_profile_history(read_user_changes(spark, folder))


def sessions_profile_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session with its user's city as of the session start."""
    return profiles.get_cities_at_session_start(
        read_actions(spark, folder),
        read_users(spark, folder),
        read_user_changes(spark, folder),
    )


def _load_filtered_sessions(
    spark: SparkSession, folder: str, filters: Filters
) -> DataFrame:
    return selection.select_sessions(
        read_actions(spark, folder), read_users(spark, folder), filters
    )


def _load_task_selection(
    spark: SparkSession, folder: str, task_id: int | None
) -> selection.Selection:
    task = get_task(read_tasks(spark, folder), task_id)
    return selection.select_and_count(
        read_actions(spark, folder), read_users(spark, folder), task
    )


def _compute_global_counters(spark: SparkSession, folder: str) -> DataFrame:
    return stats.counters(
        stats.count_by_bucket(sessions.aggregate_sessions(read_actions(spark, folder)))
    )
