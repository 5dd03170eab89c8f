"""Rolling actions up to sessions and attaching profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitloom.functions.text import comma_joined
from visitloom.operators.actions import get_session_actions
from visitloom.plans.joins import skew_join
from visitloom.schemas import PROFILE_FIELDS

INTEREST_COLUMNS = ("search_keywords", "click_category_ids")
SESSION_SUMMARY_COLUMNS = ("session_id", "user_id", "visit_length", "step_length")


def aggregate_sessions(
    actions: DataFrame, *extra: Column, per: Sequence[str] = ()
) -> DataFrame:
    """One row per session, or per session and value of the `per` columns.

    A session's user is its smallest `user_id`, its `step_length` the number of its actions, and its `visit_length` the
    seconds from `start_time` to `end_time`, its extreme valid times. `extra` aggregates see the typed actions.
    All aggregates are combined before the shuffle, so a session of any size costs one row per task.
    """
    sessions = (
        get_session_actions(actions)
        .groupBy("session_id", *per)
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("action_time").alias("start_time"),
            F.max("action_time").alias("end_time"),
            F.count("*").alias("step_length"),
            *extra,
        )
    )
    return _with_visit_length(sessions)


def merge_partial_sessions(
    parts: DataFrame, *extra: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Merge rolled-up parts of sessions into what `roll_up` gives for all of their actions at once."""
    sessions = parts.groupBy("session_id", *per).agg(
        F.min("user_id").alias("user_id"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("step_length").alias("step_length"),
        *extra,
    )
    return _with_visit_length(sessions)


def interests() -> list[Column]:
    """The aggregates for a session's distinct search keywords and clicked categories, as sorted arrays."""
    sources = "search_keyword", "click_category_id"
    return [
        F.sort_array(F.collect_set(source)).alias(name)
        for source, name in zip(sources, INTEREST_COLUMNS)
    ]


def aggregate_sessions_with_interests(actions: DataFrame) -> DataFrame:
    """Sessions with their `interests`."""
    sessions = aggregate_sessions(actions, *interests())
    return sessions.select(
        "session_id",
        "user_id",
        *INTEREST_COLUMNS,
        "start_time",
        "end_time",
        "visit_length",
        "step_length",
    )


def format_interests(sessions: DataFrame) -> DataFrame:
    """The same sessions with their keywords and categories as comma lists."""
    return sessions.withColumns({name: comma_joined(name) for name in INTEREST_COLUMNS})


def join_profiles(
    sessions: DataFrame, users: DataFrame, actions: DataFrame
) -> DataFrame:
    """One row per session and profile row of its user. `actions`, the sessions' source, reveals the hot users."""
    joined = skew_join(
        sessions, users.select("user_id", *PROFILE_FIELDS), "user_id", traffic=actions
    )
    return joined.select(*sessions.columns, *PROFILE_FIELDS)


def count_profiles(users: DataFrame, *per: Column | str) -> DataFrame:
    """The number of `profile_rows` of each user, or of each user and value of the `per` columns."""
    return (
        users.filter("user_id IS NOT NULL")
        .groupBy("user_id", *per)
        .agg(F.count("*").alias("profile_rows"))
    )


def _with_visit_length(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn(
        "visit_length", F.expr("CAST(end_time - start_time AS BIGINT)")
    )
