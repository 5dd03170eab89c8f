"""Maintain a session table incrementally by merging complete days of actions."""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.operators.actions import (
    filter_by_dates,
    list_distinct_dates,
    cast_validated_dates,
)
from visitloom.operators.sessions import merge_partial_sessions, aggregate_sessions
from visitloom.plans.lineage import Stage, staging
from visitloom.sources.tables import create_local_df
from visitloom.sources.upserts import KeyedTable, UpsertStore, partition_by_bucket

_SESSIONS = KeyedTable(
    "sessions",
    """session_id string, user_id bigint, first_date date, last_date date, start_time timestamp_ntz,
    end_time timestamp_ntz, visit_length bigint, step_length bigint, keyword_count bigint, category_count bigint""",
    key=("session_id",),
    part_by=partition_by_bucket("session_id"),
)
# Each batch is aggregated to one row per session and keyword or category, so a session's set need not fit in a task.
# Later merges read only the first three columns and skip rows with a null interest, which have their own partition.
_INTERESTS = KeyedTable(
    "interests",
    """session_id string, is_keyword boolean, interest string, user_id bigint, first_date date, last_date date,
    start_time timestamp_ntz, end_time timestamp_ntz, step_length bigint""",
    part_by=lambda: F.when(F.col("interest").isNotNull(), _SESSIONS.part_by()),
)
_MERGED_DAYS = KeyedTable("days", "date date")

_log = logging.getLogger(__name__)


class SessionTable:
    """One row per session across all merged days, independent of merge order.

    Sessions and the list of merged days are committed atomically, so no day is double-counted or partially applied.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = UpsertStore(spark, path, [_SESSIONS, _INTERESTS, _MERGED_DAYS])

    def read(self) -> DataFrame:
        return self._store.read(_SESSIONS)

    def merged_days(self) -> list[dt.date]:
        return list_distinct_dates(self._store.read(_MERGED_DAYS))

    def catch_up(self, actions: DataFrame, end: dt.date = dt.date.max) -> list[dt.date]:
        """Merge the log's unmerged days up to `end` inclusive, one at a time and oldest first, and return them."""
        merged_days = self.merged_days()
        days = _get_unmerged_days(
            [day for day in list_distinct_dates(actions) if day <= end], merged_days
        )
        for i, day in enumerate(days):
            self._merge(actions, [day], merged_days + days[:i])
        return days

    def merge(self, actions: DataFrame, days: Sequence[dt.date]) -> None:
        """Merge the given days as a single batch, skipping those already merged."""
        merged_days = self.merged_days()
        if days := _get_unmerged_days(days, merged_days):
            self._merge(actions, days, merged_days)

    def _merge(
        self, actions: DataFrame, days: list[dt.date], merged_days: list[dt.date]
    ) -> None:
        spark = self._store.spark
        batch_df = cast_validated_dates(filter_by_dates(actions, days))
        with staging(spark) as stage, self._store.commit(
            f"through-{days[-1]}"
        ) as write:
            # Scan the batch once, and read only the stored buckets that contain its sessions.
            partial_sessions = write(_INTERESTS, _aggregate_interests(batch_df))
            write(
                _SESSIONS,
                _aggregate_sessions(
                    self._extend(partial_sessions, stage)
                    if merged_days
                    else partial_sessions
                ),
            )
            all_days = create_local_df(
                spark, zip(merged_days + days), _MERGED_DAYS.schema
            )
            write(
                _MERGED_DAYS,
                all_days.coalesce(1),
                replacing=self._store.parts(_MERGED_DAYS),
            )
        _log.info("merged %s to %s", days[0], days[-1])

    def _extend(self, partial_sessions: DataFrame, stage: Stage) -> DataFrame:
        """Merge partial sessions with their stored state, keeping one row per session and interest."""
        existing_sessions = stage(
            self._store.read(
                _SESSIONS, matching=partial_sessions.select("session_id").distinct()
            )
        )
        if not (buckets := _SESSIONS.parts_of(existing_sessions)):
            return partial_sessions
        existing_interests = self._store.read(
            _INTERESTS, matching=existing_sessions.select("session_id"), parts=buckets
        )
        existing_df = existing_sessions.unionByName(
            existing_interests.select("session_id", "is_keyword", "interest"),
            allowMissingColumns=True,
        )
        combined_df = partial_sessions.unionByName(
            existing_df, allowMissingColumns=True
        )
        return merge_partial_sessions(
            combined_df, *_date_range_aggregates(), per=["is_keyword", "interest"]
        )


def _get_unmerged_days(
    days: Sequence[dt.date], merged_days: list[dt.date]
) -> list[dt.date]:
    return sorted(set(days) - set(merged_days))


def _aggregate_interests(actions: DataFrame) -> DataFrame:
    """Aggregate by session and keyword or category. An action with both contributes to both but counts as one step."""
    keyword_flags_sql = """CASE WHEN nullif(search_keyword, '') IS NULL THEN array(false)
        WHEN click_category_id IS NULL THEN array(true) ELSE array(true, false) END"""
    exploded_df = actions.selectExpr(
        "*", f"posexplode({keyword_flags_sql}) AS (copy, is_keyword)"
    )
    exploded_df = exploded_df.withColumn(
        "interest", F.expr("IF(is_keyword, search_keyword, string(click_category_id))")
    )
    date_aggs = F.min("date").alias("first_date"), F.max("date").alias("last_date")
    partial_sessions = aggregate_sessions(
        exploded_df,
        *date_aggs,
        F.count_if(F.col("copy") == 0).alias("steps"),
        per=["is_keyword", "interest"],
    )
    return partial_sessions.withColumn("step_length", F.col("steps"))


def _aggregate_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Aggregate partial sessions into one row per session. The input must have one row per session and interest."""
    return merge_partial_sessions(
        partial_sessions,
        *_date_range_aggregates(),
        F.expr("count(interest) FILTER (WHERE is_keyword) AS keyword_count"),
        F.expr("count(interest) FILTER (WHERE NOT is_keyword) AS category_count"),
    )


def _date_range_aggregates() -> list[Column]:
    return [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
