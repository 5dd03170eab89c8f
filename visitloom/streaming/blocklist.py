"""A live blocklist of accounts that click one product excessively in a day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.functions.times import day_of, from_seconds
from visitloom.operators.actions import filter_valid_times, parse_actions
from visitloom.plans.lineage import staged
from visitloom.sources.upserts import (
    KeyedTable,
    Writer,
    partition_by_bucket,
    partition_by_day,
)
from visitloom.streaming.base import UpsertJob

_BLOCKLIST = KeyedTable(
    "blocklist",
    "user_id bigint, blocked_at timestamp_ntz, breaches bigint, worst_clicks bigint",
    key=("user_id",),
    part_by=partition_by_bucket("user_id"),
)
_CLICK_COUNTS = KeyedTable(
    "tallies",
    "date date, user_id bigint, product_id bigint, clicks bigint, new_clicks bigint, earliest array<bigint>",
    key=("date", "user_id", "product_id"),
    part_by=partition_by_day("date"),
)


class ClickBlocklist(UpsertJob):
    """Blocks users with at least `limit` clicks on one product in one day, as of the click that reached the limit.

    A late-arriving click can move `blocked_at` earlier, so each count keeps the times of its `limit` earliest clicks.
    """

    tables = (_BLOCKLIST, _CLICK_COUNTS)

    def __init__(self, spark: SparkSession, path: str, limit: int = 20):
        super().__init__(spark, path)
        self._limit = limit

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        clicks_df = filter_valid_times(
            parse_actions(
                stream_df.filter("user_id IS NOT NULL AND click_product_id IS NOT NULL")
            )
        )
        product_id = F.col("click_product_id").alias("product_id")
        return clicks_df.select(
            day_of(F.col("second")).alias("date"), "user_id", product_id, "second"
        )

    def _apply(self, batch_df: DataFrame, write: Writer) -> None:
        with staged(
            self.spark, batch_df.groupBy(*_CLICK_COUNTS.key, "second").count()
        ) as per_second_df:
            click_counts_df = write(_CLICK_COUNTS, self._updated_tallies(per_second_df))

        breaches_df = click_counts_df.filter(F.col("clicks") >= self._limit).select(
            "user_id",
            from_seconds(F.array_max("earliest")).alias("blocked_at"),
            (F.col("clicks") - F.col("new_clicks") < self._limit)
            .cast("bigint")
            .alias("breaches"),
            F.col("clicks").alias("worst_clicks"),
        )
        existing_df = self._store.read(
            _BLOCKLIST, matching=breaches_df.select("user_id").distinct()
        )
        merged_df = (
            breaches_df.unionByName(existing_df)
            .groupBy("user_id")
            .agg(
                F.min("blocked_at").alias("blocked_at"),
                F.sum("breaches").alias("breaches"),
                F.max("worst_clicks").alias("worst_clicks"),
            )
        )
        write(_BLOCKLIST, merged_df)

    def _updated_tallies(self, per_second_df: DataFrame) -> DataFrame:
        """Return updated counts for the batch's keys, merging each stored row with at most one row per second."""
        incoming_df = per_second_df.selectExpr(
            *_CLICK_COUNTS.key,
            "count AS clicks",
            "count AS new_clicks",
            f"array_repeat(second, int(least(count, {self._limit:d}))) AS earliest",
        )
        existing_df = self._store.read(
            _CLICK_COUNTS, matching=incoming_df.select(*_CLICK_COUNTS.key)
        ).withColumn("new_clicks", F.lit(0))
        return (
            incoming_df.unionByName(existing_df)
            .groupBy(*_CLICK_COUNTS.key)
            .agg(
                F.sum("clicks").alias("clicks"),
                F.sum("new_clicks").alias("new_clicks"),
                F.slice(
                    F.sort_array(F.flatten(F.collect_list("earliest"))), 1, self._limit
                ).alias("earliest"),
            )
        )
