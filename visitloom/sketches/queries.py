"""Entry points for running approximate queries on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from visitloom.operators.queue import map_batches, iter_task_batches
from visitloom.plans.lineage import make_unique_path
from visitloom.sketches import previews, reach
from visitloom.sketches.similar_users import find_similar_users
from visitloom.sources.dataset import read_actions, read_tasks, read_users


def approx_category_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct users and sessions that clicked each category."""
    return reach.estimate_category_reach(read_actions(spark, folder))


def approx_task_reach(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches to `output` and estimate each valid task's reach using only those sketches."""
    daily_sketches = reach.DailyReachSketches(
        spark, output or make_unique_path(spark, "daily-reach")
    )
    daily_sketches.update(read_actions(spark, folder))
    return map_batches(
        iter_task_batches(read_tasks(spark, folder)), daily_sketches.estimate
    )


def approx_session_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail percentiles of visit length per city."""
    return previews.estimate_visit_length_quantiles(
        read_actions(spark, folder), read_users(spark, folder)
    )


def approx_heavy_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keywords that account for at least 0.5% of all searches, with their counts."""
    return previews.find_frequent_keywords(read_actions(spark, folder))


def approx_session_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate bucket ratios from a 10% sample of sessions."""
    return previews.estimate_session_ratios(read_actions(spark, folder))


def approx_similar_users(
    spark: SparkSession, folder: str, hashes_per_band: int = 5
) -> DataFrame:
    """Find pairs of users who clicked nearly the same products, which suggests bot activity."""
    return find_similar_users(
        read_actions(spark, folder), hashes_per_band=hashes_per_band
    )
