"""User profile history and point-in-time lookups, built from the profile change log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitloom.functions.times import to_seconds
from visitloom.operators.sessions import aggregate_sessions
from visitloom.plans.lineage import materialize
from visitloom.plans.ordering import with_running_extreme, with_lag_columns
from visitloom.schemas import PROFILE_FIELDS

CHANGE_TYPES = ("insert", "update", "delete")

# Sentinel epoch value that sorts before any valid timestamp.
_MIN_EPOCH_SECONDS = -(2**40)


def is_valid_change() -> Column:
    """Check whether a change has a user id and a known change type."""
    return (
        F.col("user_id").isNotNull()
        & F.col("change_type").isNotNull()
        & F.col("change_type").isin(*CHANGE_TYPES)
    )


def get_latest_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest valid change per user and any `extra_keys`, breaking ties by the highest `change_id`."""
    value_cols = [
        name for name in changes.columns if name not in ("user_id", *extra_keys)
    ]
    latest = F.max_by(F.struct(*value_cols), F.struct("changed_at", "change_id")).alias(
        "latest"
    )
    return (
        changes.filter(is_valid_change())
        .groupBy("user_id", *extra_keys)
        .agg(latest)
        .select("user_id", *extra_keys, "latest.*")
    )


def build_profile_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a user's age, occupation, city and sex.

    `valid_to` is the time the profile next changed or was deleted, or null for the current version.
    """
    states = get_latest_changes(changes, "changed_at").select(
        "user_id",
        "changed_at",
        to_seconds(F.col("changed_at")).alias("second"),
        F.when(F.col("change_type") != "delete", F.struct(*PROFILE_FIELDS)).alias(
            "profile"
        ),
    )
    lagged_states = with_lag_columns(
        states, ["user_id"], ["second", "changed_at"], ["profile"], changes
    )
    transitions = materialize(
        lagged_states.filter("NOT (profile <=> profile_back1)").select(*states.columns)
    )

    # Each transition closes the previous version, and a user's last transition also emits the open-ended version.
    periods = with_lag_columns(
        transitions,
        ["user_id"],
        ["second", "changed_at"],
        ["profile", "changed_at"],
        changes,
    )
    closed_version = "struct(changed_at_back1 AS valid_from, changed_at AS valid_to, profile_back1 AS profile)"
    current_version = "struct(changed_at AS valid_from, NULL AS valid_to, IF(is_last, profile, NULL) AS profile)"
    versions = periods.selectExpr(
        "user_id", f"inline(array({closed_version}, {current_version}))"
    )
    return versions.filter("profile IS NOT NULL").select(
        "user_id", "valid_from", "valid_to", "profile.*"
    )


def get_cities_at_session_start(
    actions: DataFrame, users: DataFrame, changes: DataFrame
) -> DataFrame:
    """Look up the user's city as of session start, for each session with a start time.

    `source` is "change" for the latest change at that time, "deleted" for a deleted profile, "snapshot" for the
    initial snapshot that precedes all changes, or "unknown" if there is no match.
    """
    snapshot = (
        users.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.min("city").alias("city"))
        .withColumns({"source": F.lit("snapshot"), "second": F.lit(_MIN_EPOCH_SECONDS)})
    )
    city_changes = get_latest_changes(
        changes.select("user_id", "changed_at", "change_id", "change_type", "city"),
        "changed_at",
    )
    is_delete = F.col("change_type") == "delete"
    city_changes = city_changes.select(
        "user_id",
        F.when(~is_delete, F.col("city")).alias("city"),
        F.when(is_delete, "deleted").otherwise("change").alias("source"),
        to_seconds(F.col("changed_at")).alias("second"),
        F.col("changed_at").alias("time"),
    )
    states = city_changes.unionByName(snapshot, allowMissingColumns=True).select(
        "user_id", "second", "time", F.struct("time", "source", "city").alias("state")
    )
    session_starts = (
        aggregate_sessions(actions)
        .filter("start_time IS NOT NULL")
        .select(
            "session_id",
            "user_id",
            to_seconds(F.col("start_time")).alias("second"),
            F.col("start_time").alias("time"),
        )
    )

    timeline = materialize(session_starts.unionByName(states, allowMissingColumns=True))
    forward_filled = with_running_extreme(
        timeline, ["user_id"], ["second", "time"], F.max, "state", timeline
    )
    return forward_filled.filter("session_id IS NOT NULL").selectExpr(
        "session_id",
        "user_id",
        "time AS start_time",
        "coalesce(state.source, 'unknown') AS source",
        "state.city",
    )
