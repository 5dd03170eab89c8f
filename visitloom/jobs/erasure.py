"""Erase closed accounts, and the anonymous actions linked to them, from a stored log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitloom.jobs.stored_log import ACTIONS, PROFILES, StoredLog
from visitloom.operators.profiles import get_latest_changes
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import staging
from visitloom.plans.splits import small_splits
from visitloom.sources.folders import Folder
from visitloom.sources.tables import create_local_df
from visitloom.sources.upserts import KeyedTable

RECEIPTS = KeyedTable(
    "erasure_receipts", "version bigint, table_name string, removed bigint, kept bigint"
)


def erase_closed_accounts(log: StoredLog, changes: DataFrame) -> list[Folder]:
    """Delete the actions and profiles of users whose latest valid change is a delete, and write an audit receipt.

    Anonymous actions that share a session with such a user are also deleted; other users' actions are retained.
    Only date partitions with deleted rows are rewritten. Stale files written by this `log` instance are deleted. Stale
    folders from earlier runs are returned instead: the erasure is not complete until their owner deletes them.
    """
    with staging(log.spark) as stage:
        closed_accounts = stage(
            get_latest_changes(changes)
            .filter("change_type = 'delete'")
            .select("user_id")
        )
        actions = _with_erasure_key(log.actions())
        profiles = log.profiles()
        action_counts = stage(
            _count_actions_by_erasure_status(actions, closed_accounts)
        )

        def get_retained_rows(table: KeyedTable, partitions: set[str]) -> DataFrame:
            df = log.store.read(table, parts=partitions)
            if table is PROFILES:
                return skew_join(
                    df, closed_accounts, "user_id", "left_anti", traffic=profiles
                )
            linked_sessions = action_counts.filter("goes AND NOT is_closed").select(
                "session_id"
            )
            erasure_keys = stage(
                _select_erasure_keys(
                    closed_accounts.unionByName(
                        linked_sessions, allowMissingColumns=True
                    )
                ).distinct()
            )
            return skew_join(
                _with_erasure_key(df),
                erasure_keys,
                "owner",
                "left_anti",
                traffic=actions,
            )

        with log.store.commit("erasure") as write:
            receipts = []
            for table, flagged_df in (
                (ACTIONS, action_counts),
                (PROFILES, _flag_profiles_for_erasure(profiles, closed_accounts)),
            ):
                counts = (
                    flagged_df.groupBy(table.part().alias("part"), "goes")
                    .agg(F.sum("rows").alias("rows"))
                    .collect()
                )
                if affected_partitions := {row.part for row in counts if row.goes}:
                    # Keep splits small: the rows one task reads for a date are sorted by a single task on rewrite.
                    with small_splits(log.spark):
                        write(
                            table,
                            get_retained_rows(table, affected_partitions),
                            replacing=affected_partitions,
                        )
                removed, retained = (
                    sum(row.rows for row in counts if row.goes == is_erased)
                    for is_erased in (True, False)
                )
                receipts.append(
                    (log.store.version() + 1, table.name, removed, retained)
                )
            write(
                RECEIPTS,
                create_local_df(log.spark, receipts, RECEIPTS.schema).coalesce(1),
            )
    return log.store.free_own()


def _with_erasure_key(df: DataFrame) -> DataFrame:
    """Add `owner`, the join key for erasure: the user id, or the prefixed session id for anonymous actions."""
    return df.withColumn(
        "owner",
        F.expr("IF(user_id IS NULL, 'session ' || session_id, string(user_id))"),
    )


def _select_erasure_keys(df: DataFrame) -> DataFrame:
    return _with_erasure_key(df).select("owner")


def _count_actions_by_erasure_status(
    actions: DataFrame, closed_accounts: DataFrame
) -> DataFrame:
    """Count the actions to erase (`goes` is true) and to retain per date, in a single pass.

    Only closed-account and anonymous actions are grouped by session, giving at most two rows per session and date.
    """
    closed_keys = _select_erasure_keys(
        closed_accounts.withColumn("session_id", F.lit(None))
    ).withColumn("is_closed", F.lit(True))
    flagged_df = skew_join(actions, closed_keys, "owner", "left")
    counts = flagged_df.groupBy(
        "date",
        F.expr("is_closed IS NOT NULL AS is_closed"),
        F.expr(
            "IF(is_closed OR user_id IS NULL, nullif(session_id, ''), NULL) AS session_id"
        ),
    ).agg(F.count("*").alias("rows"))
    is_linked = F.col("session_id").isNotNull() & F.bool_or("is_closed").over(
        Window.partitionBy("session_id")
    )
    return counts.withColumn("goes", F.col("is_closed") | is_linked)


def _flag_profiles_for_erasure(
    profiles: DataFrame, closed_accounts: DataFrame
) -> DataFrame:
    flagged_df = skew_join(
        profiles,
        closed_accounts.withColumn("is_closed", F.lit(True)),
        "user_id",
        "left",
    )
    return flagged_df.selectExpr("is_closed IS NOT NULL AS goes", "1 AS rows")
