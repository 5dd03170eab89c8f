"""Enforce the retention period of a stored log by aggregating expired sessions into an archive."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.jobs.stored_log import ACTIONS, StoredLog
from visitloom.operators.actions import (
    get_session_actions,
    parse_actions,
    get_typed_column,
)
from visitloom.operators.sessions import interests, aggregate_sessions
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import staging
from visitloom.sources.folders import Folder
from visitloom.sources.upserts import DEFAULT_PARTITION, KeyedTable

ARCHIVE = KeyedTable(
    "archived_sessions",
    """session_id string, user_id bigint, search_keywords array<string>, click_category_ids array<bigint>,
    last_date date, visit_length bigint, step_length bigint""",
)
DROPPED = KeyedTable("dropped_actions", "date date, actions bigint")

_HAS_NO_SESSION = "nvl(session_id, '') = ''"


def retire_sessions(log: StoredLog, cutoff: dt.date) -> list[Folder]:
    """Archive and delete sessions whose latest valid date is before `cutoff`. Sessions are never partially archived.

    Sessionless actions dated before the cutoff are dropped and counted per date. Sessions and sessionless actions with
    no valid date are retained. Only date partitions with deleted rows are rewritten. Stale files written by this `log`
    instance are deleted; stale folders from earlier runs are returned for their owner to delete.
    """
    candidate_partitions = {
        name
        for name in log.store.parts(ACTIONS)
        if name == DEFAULT_PARTITION or name < cutoff.isoformat()
    }
    with staging(log.spark) as stage:
        last_dates = (
            get_session_actions(log.actions())
            .groupBy("session_id")
            .agg(F.max("date").alias("last_date"))
        )
        expired_sessions = stage(last_dates.filter(F.col("last_date") < cutoff))
        candidate_df = log.actions(candidate_partitions)
        is_dropped = (
            F.expr(_HAS_NO_SESSION) & get_typed_column(candidate_df, "date").isNotNull()
        )
        outcome = (
            F.when(F.col("last_date").isNotNull(), "archived")
            .when(is_dropped, "dropped")
            .otherwise("kept")
        )
        classified_df = stage(
            skew_join(candidate_df, expired_sessions, "session_id", "left").withColumn(
                "outcome", outcome
            )
        )

        if affected_partitions := ACTIONS.parts_of(
            classified_df.filter("outcome != 'kept'")
        ):
            dropped_df = parse_actions(classified_df.filter("outcome = 'dropped'"))
            with log.store.commit(f"retired-before-{cutoff}") as write:
                write(
                    ARCHIVE,
                    aggregate_sessions(
                        classified_df.filter("outcome = 'archived'"),
                        *interests(),
                        per=["last_date"],
                    ),
                )
                write(
                    DROPPED,
                    dropped_df.groupBy("date").agg(F.count("*").alias("actions")),
                )
                write(
                    ACTIONS,
                    classified_df.filter("outcome = 'kept'").filter(
                        ACTIONS.part().isin(affected_partitions)
                    ),
                    replacing=affected_partitions,
                )
    return log.store.free_own()


def retention_totals(log: StoredLog) -> DataFrame:
    """Return totals of all "kept", "archived" and "dropped" actions, by outcome and the session's latest date."""

    def select_session_metrics(sessions: DataFrame, outcome: str) -> DataFrame:
        return sessions.select(
            "last_date", F.lit(outcome), "step_length", F.lit(1), "visit_length"
        )

    def select_sessionless_metrics(counts: DataFrame, outcome: str) -> DataFrame:
        return counts.select("date", F.lit(outcome), "actions", F.lit(0), F.lit(0))

    actions = log.actions()
    metrics = (
        select_session_metrics(
            aggregate_sessions(actions, F.max("date").alias("last_date")), "kept"
        )
        .union(
            select_sessionless_metrics(
                parse_actions(actions.filter(_HAS_NO_SESSION)).withColumn(
                    "actions", F.lit(1)
                ),
                "kept",
            )
        )
        .union(select_session_metrics(log.store.read(ARCHIVE), "archived"))
        .union(select_sessionless_metrics(log.store.read(DROPPED), "dropped"))
        .toDF("last_date", "outcome", "actions", "sessions", "visit_seconds")
    )
    totals = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("actions", "sessions", "visit_seconds")
    )
    return metrics.groupBy("last_date", "outcome").agg(*totals)
