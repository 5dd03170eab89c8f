"""Entry points that run each streaming job over the files currently in a dataset folder.

Each job stores its tables and checkpoint under `output`, which defaults to a new folder in the cluster's shared
storage. Rerunning with the same `output` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from visitloom.operators.tasks import get_task
from visitloom.plans.lineage import make_unique_path
from visitloom.sources.dataset import (
    ACTIONS,
    FEED,
    SCHEMAS,
    get_validated_path,
    read_tasks,
    read_users,
)
from visitloom.streaming.base import StreamJob, stream_files
from visitloom.streaming.blocklist import ClickBlocklist
from visitloom.streaming.ingest import FeedIngest
from visitloom.streaming.payments import OrderPaymentMatches
from visitloom.streaming.sessions import LiveSessions, LiveTaskCounters
from visitloom.streaming.traffic import CategoryTrend, HourlyCityTraffic


def stream_feed_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest each feed message once, and count rejected, missing-timestamp, late and on-time messages per date."""
    return _process_available_files(
        FeedIngest(spark, output or make_unique_path(spark, "feed-ingest")),
        folder,
        FEED,
    )


def stream_session_rollup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain one up-to-date record per session."""
    return _process_available_files(
        LiveSessions(spark, output or make_unique_path(spark, "live-sessions")), folder
    )


def stream_session_aggr_stat(
    spark: SparkSession,
    folder: str,
    task_id: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain a task's sixteen session counters, defaulting to the valid task with the lowest ID."""
    task = get_task(read_tasks(spark, folder), task_id)
    output = output or make_unique_path(spark, "live-counters")
    return _process_available_files(
        LiveTaskCounters(spark, output, read_users(spark, folder), task), folder
    )


def stream_hourly_city_traffic(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly traffic totals per city."""
    output = output or make_unique_path(spark, "city-traffic")
    return _process_available_files(
        HourlyCityTraffic(spark, output, read_users(spark, folder)), folder
    )


def stream_category_trend(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain the top three categories by clicks over one-hour windows that slide every 15 minutes."""
    return _process_available_files(
        CategoryTrend(spark, output or make_unique_path(spark, "category-trend")),
        folder,
    )


def stream_click_blocklist(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain a blocklist of accounts that click one product at least twenty times in a day."""
    return _process_available_files(
        ClickBlocklist(spark, output or make_unique_path(spark, "blocklist")), folder
    )


def stream_order_payment_match(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Match payments to orders for the same session and product placed in the preceding 30 minutes."""
    return _process_available_files(
        OrderPaymentMatches(
            spark, output or make_unique_path(spark, "payment-matches")
        ),
        folder,
    )


def _process_available_files(
    job: StreamJob, folder: str, table: str = ACTIONS
) -> DataFrame:
    return job.catch_up(
        stream_files(
            job.spark, get_validated_path(job.spark, folder, table), SCHEMAS[table]
        )
    )
