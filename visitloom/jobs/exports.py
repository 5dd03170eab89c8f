"""Export sessions and their actions for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.functions.times import hour_key, to_seconds
from visitloom.operators.selection import get_selected_actions
from visitloom.operators.sessions import aggregate_sessions
from visitloom.operators.tasks import Task
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import materialize
from visitloom.plans.ordering import with_running_total
from visitloom.sources.folders import Folder
from visitloom.sources.tables import TableNotFoundError, write_new_table

_COMPLETE = "_COMPLETE"

# Each hour's sessions are ranked in 256 range buckets of their 64-bit hashes.
_HASH_BUCKET_WIDTH = 2**56


def export_task_actions(
    actions: DataFrame, users: DataFrame, task: Task, path: str
) -> DataFrame:
    """Write the actions of a task's sessions to `<path>/task_id=<id>/run=<n>`.

    Once complete, this run supersedes the task's earlier exports.
    """
    task_folder = _task_folder(actions.sparkSession, path, task.task_id)
    run_folder = task_folder.child(
        f"run={max(_run_numbers(task_folder), default=0) + 1}"
    )
    exported_df = write_new_table(
        get_selected_actions(actions, users, task), run_folder.path
    )
    run_folder.add_marker(_COMPLETE)
    return task.label(exported_df)


def read_task_export(spark: SparkSession, path: str, task_id: int) -> DataFrame:
    """Read the latest completed export run for a task."""
    task_folder = _task_folder(spark, path, task_id)
    for number in sorted(_run_numbers(task_folder), reverse=True):
        if (run_folder := task_folder.child(f"run={number}")).child(_COMPLETE).exists():
            return spark.read.parquet(run_folder.path)
    raise TableNotFoundError(f"task {task_id} has no export in {path}")


def superseded_exports(spark: SparkSession, path: str) -> list[Folder]:
    """Return the folders of runs older than their task's latest completed run."""
    superseded = []
    for task_folder in Folder(spark, path).partitions("task_id").values():
        runs = {
            int(number): run for number, run in task_folder.partitions("run").items()
        }
        latest_completed = max(
            (number for number, run in runs.items() if run.child(_COMPLETE).exists()),
            default=0,
        )
        superseded += [run for number, run in runs.items() if number < latest_completed]
    return superseded


def sample_by_hour(actions: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Return a random sample stratified by start hour: exactly ceil(n / `one_in`) of each hour's n sessions.

    Sessions are ranked by a hash of the seed and session id, so the sample is independent of row order and retries.
    """
    sessions = aggregate_sessions(actions).filter("start_time IS NOT NULL")
    sessions = materialize(
        sessions.select(
            "session_id", hour_key(to_seconds(F.col("start_time"))).alias("date_hour")
        )
    )
    hourly_counts = sessions.groupBy("date_hour").agg(
        F.count("*").alias("hour_sessions")
    )

    hashed_df = sessions.withColumns(
        {"lot": F.xxhash64(F.lit(seed), "session_id"), "pick": F.lit(1)}
    )
    ranked_df = with_running_total(
        hashed_df, ["date_hour"], ["lot", "session_id"], "pick", _HASH_BUCKET_WIDTH
    )
    joined_df = skew_join(
        ranked_df, materialize(hourly_counts), "date_hour", traffic=sessions
    )
    sampled_df = joined_df.filter((F.col("pick") - 1) * one_in < F.col("hour_sessions"))
    return sampled_df.select("date_hour", "pick", "hour_sessions", "session_id")


def export_sample(
    actions: DataFrame, path: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Write an hourly sample to the new table `<path>/sessions`, and all its actions to `<path>/actions`."""
    sampled_sessions = write_new_table(
        sample_by_hour(actions, one_in, seed), f"{path}/sessions"
    )
    sampled_actions = skew_join(
        actions, sampled_sessions.select("session_id"), "session_id", "left_semi"
    )
    write_new_table(sampled_actions.select(*actions.columns), f"{path}/actions")
    return sampled_sessions


def _task_folder(spark: SparkSession, path: str, task_id: int) -> Folder:
    return Folder(spark, path).child(f"task_id={task_id}")


def _run_numbers(task_folder: Folder) -> list[int]:
    return [int(number) for number in task_folder.partitions("run")]
