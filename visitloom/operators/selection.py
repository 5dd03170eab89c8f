"""The sessions that one task selects, and their statistics."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitloom.operators import stats
from visitloom.operators.actions import filter_by_date_range
from visitloom.operators.filters import Filters, all_of
from visitloom.operators.sessions import (
    SESSION_SUMMARY_COLUMNS,
    aggregate_sessions,
    join_profiles,
)
from visitloom.operators.tasks import Task
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import materialize


class Selection(NamedTuple):
    """Selected sessions, and the one row of counters that describes exactly these."""

    sessions: DataFrame
    counters: DataFrame


def filter_by_task_range(actions: DataFrame, task: Task) -> DataFrame:
    """The actions from which a task forms its sessions. The range can cut a session short."""
    return filter_by_date_range(actions, task.start_date, task.end_date)


def passes_activity_filters(filters: Filters) -> Column:
    """An aggregate over a session's typed actions. Flags stand in for its keyword and category sets."""
    present = (condition for condition in filters.on_action().values() if condition)
    return F.expr(
        all_of(f"coalesce(bool_or({condition}), false)" for condition in present)
    )


def apply_activity_filters(actions: DataFrame, filters: Filters) -> DataFrame:
    """The sessions that pass the keyword and category filters."""
    return (
        aggregate_sessions(actions, passes_activity_filters(filters).alias("passes"))
        .filter("passes")
        .select(*SESSION_SUMMARY_COLUMNS)
    )


def apply_profile_filters(users: DataFrame, filters: Filters) -> DataFrame:
    """The profile rows that pass the age, occupation, city and sex filters."""
    return users.filter(all_of(filters.on_profile().values()))


def select_sessions(
    actions: DataFrame, users: DataFrame, filters: Filters
) -> DataFrame:
    """One row per session and profile row of its user that together pass every filter."""
    return join_profiles(
        apply_activity_filters(actions, filters),
        apply_profile_filters(users, filters),
        actions,
    )


def select_and_count(actions: DataFrame, users: DataFrame, task: Task) -> Selection:
    """A task's sessions and their counters, from a single pass over the log.

    The sessions are stored first and counted from storage. Unlike accumulators, this cannot count a retried task twice.
    """
    sessions = materialize(
        select_sessions(filter_by_task_range(actions, task), users, task.filters)
    )
    return Selection(
        task.label(sessions),
        task.label(stats.counters(stats.count_by_bucket(sessions))),
    )


def compute_task_counters(
    actions: DataFrame, users: DataFrame, task: Task
) -> DataFrame:
    """One row with the task's id and the sixteen counters of the sessions that it selects."""
    sessions = apply_activity_filters(filter_by_task_range(actions, task), task.filters)
    return task.label(
        stats.counters(
            stats.count_session_profiles_by_bucket(
                sessions, apply_profile_filters(users, task.filters)
            )
        )
    )


def compute_task_statistics(
    actions: DataFrame, users: DataFrame, task: Task
) -> DataFrame:
    """One row with the task's id, the number of sessions that it selects and the share of each bucket."""
    return stats.compute_ratios(compute_task_counters(actions, users, task))


def get_selected_session_ids(
    actions: DataFrame, users: DataFrame, task: Task
) -> DataFrame:
    """The id of each session that the task selects, once however many profile rows pass."""
    in_range = filter_by_task_range(actions, task)
    sessions = apply_activity_filters(in_range, task.filters).select(
        "session_id", "user_id"
    )
    passing_users = (
        apply_profile_filters(users, task.filters).select("user_id").distinct()
    )
    return skew_join(
        sessions, passing_users, "user_id", "left_semi", traffic=in_range
    ).select("session_id")


def get_selected_actions(actions: DataFrame, users: DataFrame, task: Task) -> DataFrame:
    """The unchanged actions, within the task's range, of the sessions that it selects."""
    session_ids = materialize(get_selected_session_ids(actions, users, task))
    return skew_join(
        filter_by_task_range(actions, task), session_ids, "session_id", "left_semi"
    ).select(*actions.columns)
