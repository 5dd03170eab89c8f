"""Entry points for scans, catalog access and SQL access on a dataset folder."""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.operators.actions import (
    filter_by_date_range,
    get_first_rows,
    filter_today_and_yesterday,
)
from visitloom.operators.tasks import get_task
from visitloom.plans.lineage import materialize, create_temp_folder
from visitloom.sources.catalog import publish_actions, scan_published_actions
from visitloom.sources.dataset import (
    ACTIONS,
    USERS,
    read_actions,
    read_tasks,
    read_users,
    register_views,
)


def scan_actions_by_date(
    spark: SparkSession,
    folder: str,
    start: dt.date = dt.date(2024, 2, 21),
    end: dt.date = dt.date(2024, 3, 29),
) -> DataFrame:
    """Read the actions in an inclusive date range."""
    return filter_by_date_range(read_actions(spark, folder), start, end)


def scan_relative_day(
    spark: SparkSession, folder: str, as_of: dt.date | None = dt.date(2024, 3, 1)
) -> DataFrame:
    """Read the actions for `as_of` (today if None) and the previous day."""
    return filter_today_and_yesterday(read_actions(spark, folder), as_of)


def scan_users(spark: SparkSession, folder: str) -> DataFrame:
    """Read the user profiles with a non-null `user_id`, the join key to sessions."""
    return read_users(spark, folder).filter("user_id IS NOT NULL")


def preview_rows(spark: SparkSession, folder: str, count: int = 20) -> DataFrame:
    """Return the first `count` rows of the action log, in an order independent of storage layout."""
    return get_first_rows(read_actions(spark, folder), count)


def task_lookup(
    spark: SparkSession, folder: str, task_id: int | None = None
) -> DataFrame:
    """Return the stored row for a valid task, defaulting to the one with the lowest ID."""
    tasks = read_tasks(spark, folder)
    return tasks.filter(F.col("task_id") == get_task(tasks, task_id).task_id)


def catalog_source(
    spark: SparkSession,
    folder: str,
    start: dt.date = dt.date(2024, 2, 27),
    end: dt.date = dt.date(2024, 3, 4),
    name: str | None = None,
) -> DataFrame:
    """Publish the action log as a new catalog table and read a date range from it.

    If `name` is given, the table is kept. Otherwise it gets a generated name and is dropped after the scan.
    """
    if name is not None:
        publish_actions(read_actions(spark, folder), name)
        return scan_published_actions(spark, name, start, end)
    name = f"{ACTIONS}_{uuid.uuid4().hex}"
    publish_actions(
        read_actions(spark, folder),
        name,
        create_temp_folder(spark).child("actions").path,
    )
    try:
        return materialize(scan_published_actions(spark, name, start, end))
    finally:
        spark.sql(f"DROP TABLE {name}")
