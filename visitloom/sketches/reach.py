"""Approximate distinct user and session counts using theta sketches.

A theta sketch keeps the 16,384 smallest hashes of its values, in at most 128 KB. It is exact up to that cardinality,
has a standard error of 0.8% above it, and is unaffected by input order or duplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.operators.actions import filter_valid_dates, parse_actions
from visitloom.operators.queue import TaskBatch
from visitloom.sources.upserts import KeyedTable, UpsertStore

_LG_NOM_ENTRIES = 14

_DAILY_SKETCHES = KeyedTable(
    "summaries",
    "date date, actions bigint, users binary, sessions binary",
    key=("date",),
)


def estimate_category_reach(actions: DataFrame) -> DataFrame:
    """Return the exact click count and approximate distinct user and session counts for each category."""
    return (
        parse_actions(actions.filter("click_category_id IS NOT NULL"))
        .groupBy(F.col("click_category_id").alias("category_id"))
        .agg(
            F.count("*").alias("click_count"),
            F.theta_sketch_estimate(_build_theta_sketch("user_id")).alias("users"),
            F.theta_sketch_estimate(_build_theta_sketch("session_id")).alias(
                "sessions"
            ),
        )
    )


class DailyReachSketches:
    """Persisted daily sketches for estimating reach over any date range without rescanning the action log."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = UpsertStore(spark, path, [_DAILY_SKETCHES])

    def update(self, actions: DataFrame) -> None:
        """Upsert the sketches for each date. `actions` must hold complete days, as existing sketches are replaced."""
        by_date = filter_valid_dates(parse_actions(actions)).groupBy("date")
        sketches = _build_theta_sketch("user_id").alias("users"), _build_theta_sketch(
            "session_id"
        ).alias("sessions")
        with self._store.commit("update") as write:
            write(
                _DAILY_SKETCHES, by_date.agg(F.count("*").alias("actions"), *sketches)
            )

    def summaries(self) -> DataFrame:
        return self._store.read(_DAILY_SKETCHES)

    def estimate(self, batch: TaskBatch) -> DataFrame:
        """Return the exact action count and approximate user and session counts for each task's date range."""
        task_sketches = batch.for_every_task(
            self.summaries().withColumn("tasks", batch.covering_date())
        )
        unions = {
            name: F.theta_union_agg(name, _LG_NOM_ENTRIES)
            for name in ("users", "sessions")
        }
        distinct_counts = (
            F.theta_sketch_estimate(union).alias(name) for name, union in unions.items()
        )
        return task_sketches.groupBy("task_id").agg(
            F.zeroifnull(F.sum("actions")).alias("actions"), *distinct_counts
        )


def _build_theta_sketch(column: str) -> Column:
    return F.theta_sketch_agg(column, _LG_NOM_ENTRIES)
