"""Entry points for running the batch jobs on a dataset folder.

Each job writes under `output`, by default a new folder in the cluster's shared folder, and returns the stored result.
For jobs that take a `task_id`, it defaults to the valid task with the smallest id. For jobs that take a `database`,
it defaults to a new embedded database, which is only accessible from a local Spark session.
"""

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.jobs.action_table import ActionTable
from visitloom.jobs.daily_stat import DailyStatTable
from visitloom.jobs.erasure import erase_closed_accounts
from visitloom.jobs.exports import export_sample, export_task_actions
from visitloom.jobs.feed_table import FeedTable
from visitloom.jobs.profile_table import ProfileTable
from visitloom.jobs.restatement import RestatedCounters
from visitloom.jobs.retention import retention_totals, retire_sessions
from visitloom.jobs.session_table import SessionTable
from visitloom.jobs.stored_log import StoredLog
from visitloom.operators.actions import list_distinct_dates, without_copies
from visitloom.operators.queue import map_batches, iter_task_batches
from visitloom.operators.records import compute_archive_counters, pack_sessions
from visitloom.operators.tasks import get_task
from visitloom.plans.lineage import make_unique_path
from visitloom.plans.splits import small_splits
from visitloom.schemas import RAW_ACTIONS_SCHEMA
from visitloom.sources import dataset
from visitloom.sources.dataset import (
    read_actions,
    read_archive,
    read_feed,
    read_tasks,
    read_user_changes,
    read_users,
)
from visitloom.sources.folders import Folder, check_name
from visitloom.sources.tables import ParquetTable, write_new_table

_log = logging.getLogger(__name__)


def daily_session_stat(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill the table of daily session statistics for every day of the log."""
    table = DailyStatTable(spark, output or make_unique_path(spark, "daily-statistics"))
    table.backfill(read_actions(spark, folder), read_users(spark, folder))
    return table.read()


def archive_aggr_stat(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each valid task's filters to the archive's packed records, and return its counters in packed form."""
    records = read_archive(spark, folder)
    return map_batches(
        iter_task_batches(read_tasks(spark, folder)),
        lambda batch: compute_archive_counters(records, batch),
    )


def load_action_table(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Load the raw log into a typed table, quarantining invalid rows, and return totals by date and outcome.

    Undated rows are keyed by the `delivery` name, which defaults to a UUID derived from the source URI.
    """
    table = ActionTable(spark, output or make_unique_path(spark, "action-table"))
    source_uri = Folder(spark, dataset.table_path(folder, dataset.ACTIONS)).uri()
    table.load(
        read_actions(spark, folder),
        delivery or uuid.uuid5(uuid.NAMESPACE_URL, source_uri).hex,
    )
    return table.totals()


def load_action_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Decode and store each feed message exactly once, and return every message with its outcome."""
    table = FeedTable(spark, output or make_unique_path(spark, "feed-table"))
    table.load(read_feed(spark, folder))
    return table.messages().select("message_id", "outcome", *RAW_ACTIONS_SCHEMA.names)


def merge_profile_changes(
    spark: SparkSession, folder: str, batches: int = 2, output: str | None = None
) -> DataFrame:
    """Store the profiles, merge the change log into them in consecutive batches, and return the result."""
    table = ProfileTable(spark, output or make_unique_path(spark, "profile-table"))
    if not table.exists():
        table.create(read_users(spark, folder))
    changes = read_user_changes(spark, folder)
    min_id, max_id = changes.agg(F.min("change_id"), F.max("change_id")).first()
    if min_id is not None:
        ids_per_batch = (max_id - min_id) // batches + 1
        for start in range(min_id, max_id + 1, ids_per_batch):
            table.merge(
                changes.filter(
                    F.col("change_id").between(
                        start, min(start + ids_per_batch - 1, max_id)
                    )
                )
            )
    return table.read()


def upsert_session_table(
    spark: SparkSession, folder: str, single_days: int = 2, output: str | None = None
) -> DataFrame:
    """Bulk load the log's earlier days into a session table, then upsert the last `single_days` days one at a time."""
    table = SessionTable(spark, output or make_unique_path(spark, "session-table"))
    actions = read_actions(spark, folder)
    days = list_distinct_dates(actions)
    num_bulk_days = max(len(days) - single_days, 0)
    for batch_days in (days[:num_bulk_days], *zip(days[num_bulk_days:])):
        table.merge(actions, batch_days)
    return table.read()


def restate_late_days(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append feed actions to the stored log, and return the published and restated counters for affected dates."""
    counters = RestatedCounters(_get_or_create_stored_log(spark, folder, output))
    counters.add(read_feed(spark, folder))
    return counters.read().filter("restated IS NOT NULL")


def erase_deleted_users(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Erase closed accounts from the stored log and profiles, and return the remaining actions."""
    log = _get_or_create_stored_log(spark, folder, output)
    _warn_about_stale_folders(
        erase_closed_accounts(log, read_user_changes(spark, folder))
    )
    return log.actions()


def retire_old_sessions(
    spark: SparkSession,
    folder: str,
    cutoff: dt.date = dt.date(2024, 3, 4),
    output: str | None = None,
) -> DataFrame:
    """Archive the stored sessions that ended before `cutoff`, and return reconciliation totals by date and outcome."""
    log = _get_or_create_stored_log(spark, folder, output, with_profiles=False)
    _warn_about_stale_folders(retire_sessions(log, cutoff))
    return retention_totals(log)


def pack_kv_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export every session with its profile as a packed record."""
    packed_df = pack_sessions(read_actions(spark, folder), read_users(spark, folder))
    return write_new_table(
        packed_df, output or make_unique_path(spark, "packed-sessions")
    )


def deduplicate_actions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated log to a new table, with a duplicate count for each row."""
    with small_splits(spark):
        return write_new_table(
            without_copies(read_actions(spark, folder)),
            output or make_unique_path(spark, "distinct-actions"),
        )


def session_detail_export(
    spark: SparkSession,
    folder: str,
    task_id: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the raw actions of the sessions that match a task's filters."""
    task = get_task(read_tasks(spark, folder), task_id)
    output = output or make_unique_path(spark, "session-details")
    return export_task_actions(
        read_actions(spark, folder), read_users(spark, folder), task, output
    )


def session_sample_by_hour(
    spark: SparkSession, folder: str, seed: int = 0, output: str | None = None
) -> DataFrame:
    """Randomly sample 10% of each hour's sessions, and store them with their actions."""
    return export_sample(
        read_actions(spark, folder),
        output or make_unique_path(spark, "session-sample"),
        seed=seed,
    )


def _get_or_create_stored_log(
    spark: SparkSession, folder: str, output: str | None, with_profiles: bool = True
) -> StoredLog:
    """Return the log stored in `output`, creating it from the dataset if it does not exist."""
    log = StoredLog(spark, output or make_unique_path(spark, "stored-log"))
    if not log.exists():
        log.create(
            read_actions(spark, folder),
            read_users(spark, folder) if with_profiles else None,
        )
    return log


def _warn_about_stale_folders(folders: list[Folder]) -> None:
    for folder in folders:
        _log.warning(
            "an earlier run wrote %s, which may hold removed rows; it is no longer read",
            folder.path,
        )
