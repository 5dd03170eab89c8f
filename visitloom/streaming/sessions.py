"""Streaming session aggregates and task counters. Spark's state store holds one fixed-size row per session."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.functions.buckets import SCALES
from visitloom.operators import stats
from visitloom.operators.actions import has_ids
from visitloom.operators.selection import (
    filter_by_task_range,
    passes_activity_filters,
    apply_profile_filters,
)
from visitloom.operators.sessions import count_profiles, aggregate_sessions
from visitloom.operators.tasks import Task
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import Stage, materialize, staging
from visitloom.sources.upserts import KeyedTable, Writer, partition_by_day
from visitloom.streaming.base import UpsertJob

_SESSIONS = KeyedTable(
    "sessions",
    """session_id string, user_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, visit_length bigint,
    step_length bigint, last_page bigint, paid boolean""",
    key=("session_id",),
)
_COUNTERS = KeyedTable(
    "counters",
    "task_id bigint, counter string, sessions bigint",
    key=("task_id", "counter"),
)
_CONTRIBUTIONS = KeyedTable(
    "contributions",
    "session_id string, first_date date, visit_length_bucket int, step_length_bucket int, sessions bigint",
    key=("session_id",),
    part_by=partition_by_day("first_date"),
)


class LiveSessions(UpsertJob):
    """Maintains one record per session, with its last page and payment flag. Sessions have no inactivity timeout."""

    output_mode = "update"
    tables = (_SESSIONS,)

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        page_view_expr = "IF(action_time IS NOT NULL AND page_id IS NOT NULL, (action_time, page_id), NULL)"
        last_page = F.expr(f"max({page_view_expr}).page_id").alias("last_page")
        return aggregate_sessions(
            stream_df, last_page, F.bool_or(has_ids("pay_product_ids")).alias("paid")
        )

    def _apply(self, batch_df: DataFrame, write: Writer) -> None:
        write(_SESSIONS, batch_df)


class LiveTaskCounters(UpsertJob):
    """Maintains a task's sixteen session counters under `<path>/task_id=<id>`.

    New actions can move a session to different buckets or reassign it to another user. Each batch therefore retracts
    its sessions' previous contributions and adds their current ones.
    """

    output_mode = "update"
    tables = (_COUNTERS, _CONTRIBUTIONS)

    def __init__(self, spark: SparkSession, path: str, users: DataFrame, task: Task):
        super().__init__(spark, f"{path}/task_id={task.task_id}")
        self._users, self._task = users, task

    @cached_property
    def _profiles(self) -> DataFrame:
        """Per-user counts of the profiles that pass the task's filters, materialized once on first use."""
        return materialize(
            count_profiles(apply_profile_filters(self._users, self._task.filters))
        )

    def read(self) -> DataFrame:
        has_commits = self._store.last_label() is not None
        return (
            super().read()
            if has_commits
            else self._as_counters(self._store.read(_CONTRIBUTIONS))
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        # A session that passes the keyword and category filters never fails them later, so failing ones need no record.
        date_bounds = F.min("date").alias("first_date"), F.max("date").alias(
            "last_date"
        )
        passes_filters = passes_activity_filters(self._task.filters).alias("passes")
        return aggregate_sessions(
            filter_by_task_range(stream_df, self._task), *date_bounds, passes_filters
        ).filter("passes")

    def _apply(self, batch_df: DataFrame, write: Writer) -> None:
        with staging(self.spark) as stage:
            sessions_df = stage(batch_df)
            weighted_df = skew_join(
                sessions_df, self._profiles, "user_id", "left"
            ).select(
                "*",
                *(scale.bucket() for scale in SCALES),
                F.zeroifnull("profile_rows").alias("sessions"),
            )
            current_df = write(_CONTRIBUTIONS, weighted_df)
            previous_df = self._contributed(sessions_df, stage)
            delta_df = self._as_counters(
                current_df.unionByName(
                    previous_df.withColumn("sessions", -F.col("sessions"))
                )
            )
            grouped = delta_df.unionByName(self._store.read(_COUNTERS)).groupBy(
                "task_id", "counter"
            )
            write(
                _COUNTERS,
                grouped.agg(F.sum("sessions").alias("sessions")),
                replacing=self._store.parts(_COUNTERS),
            )

    def _contributed(self, sessions_df: DataFrame, stage: Stage) -> DataFrame:
        """Read the sessions' previous contributions from their `first_date` partitions.

        If this batch moved a session's `first_date` earlier, its row is still in the partition of a later date.
        """
        if not self._store.parts(_CONTRIBUTIONS):
            return self._store.read(_CONTRIBUTIONS)
        matched_df = stage(
            self._store.read(
                _CONTRIBUTIONS, matching=sessions_df.select("session_id", "first_date")
            )
        )
        unmatched_df = sessions_df.filter("first_date < last_date").join(
            matched_df, "session_id", "left_anti"
        )
        later_dates_df = unmatched_df.selectExpr(
            "session_id", "explode(sequence(first_date + 1, last_date)) AS first_date"
        )
        return matched_df.unionByName(
            self._store.read(_CONTRIBUTIONS, matching=later_dates_df)
        )

    def _as_counters(self, contributions_df: DataFrame) -> DataFrame:
        counters_df = stats.counters(contributions_df).withColumnsRenamed(
            stats.COUNTER_LABELS
        )
        return self._task.label(counters_df.unpivot([], None, "counter", "sessions"))
