"""Streaming traffic totals per city and category rankings."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.functions.times import HOUR, floor_to, from_seconds
from visitloom.operators.actions import has_ids, filter_valid_times, parse_actions
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import materialize, staged
from visitloom.plans.ranking import top_k_per_group
from visitloom.sources.upserts import KeyedTable, Writer, partition_by_day
from visitloom.streaming.base import UpsertJob

_TRAFFIC = KeyedTable(
    "traffic",
    "hour_start timestamp_ntz, city string, actions bigint, searches bigint, product_clicks bigint, payments bigint",
    key=("hour_start", "city"),
    part_by=partition_by_day("hour_start"),
)
_RANKINGS = KeyedTable(
    "rankings",
    "window_start timestamp_ntz, rank int, category_id bigint, click_count bigint",
    key=("window_start", "rank"),
    part_by=partition_by_day("window_start"),
)


class HourlyCityTraffic(UpsertJob):
    """Counts actions, searches, clicks and payments per clock hour and city, using `min(city)` for each user."""

    tables = (_TRAFFIC,)

    def __init__(self, spark: SparkSession, path: str, users: DataFrame):
        super().__init__(spark, path)
        self._users = users

    @cached_property
    def _cities(self) -> DataFrame:
        """The user-to-city lookup table, materialized once on first use."""
        return materialize(
            self._users.filter("city != ''")
            .groupBy("user_id")
            .agg(F.min("city").alias("city"))
        )

    def _apply(self, batch_df: DataFrame, write: Writer) -> None:
        agg_exprs = {
            "actions": F.count("*"),
            "searches": F.count("search_keyword"),
            "product_clicks": F.count("click_product_id"),
            "payments": F.count_if(has_ids("pay_product_ids")),
        }
        per_user_df = (
            filter_valid_times(parse_actions(batch_df))
            .groupBy(floor_to(F.col("second"), HOUR).alias("hour_start"), "user_id")
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
            .withColumns(
                {"hour_start": from_seconds(F.col("hour_start")), "is_new": F.lit(True)}
            )
        )
        with staged(self.spark, per_user_df) as per_user_df:
            existing_df = self._store.read(
                _TRAFFIC, matching=per_user_df.select("hour_start").distinct()
            )
            totals_df = (
                skew_join(per_user_df, self._cities, "user_id", "left")
                .unionByName(existing_df, allowMissingColumns=True)
                .groupBy(*_TRAFFIC.key)
                .agg(
                    *(F.sum(name).alias(name) for name in agg_exprs),
                    F.bool_or("is_new").alias("changed")
                )
            )
            write(_TRAFFIC, totals_df.filter("changed"))


class CategoryTrend(UpsertJob):
    """Maintains the top `k` categories by clicks in each sliding window."""

    output_mode = "update"
    tables = (_RANKINGS,)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        k: int = 3,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, path)
        self._k = k
        self._window = F.window("action_time", length, slide)

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        clicks_df = parse_actions(stream_df.filter("click_category_id IS NOT NULL"))
        click_counts_df = clicks_df.groupBy(self._window, "click_category_id").count()
        return click_counts_df.selectExpr(
            "window.start AS window_start",
            "click_category_id AS category_id",
            "count AS click_count",
        )

    def _apply(self, batch_df: DataFrame, write: Writer) -> None:
        # Counts never decrease, so only a window's previous top k and its updated categories need to be ranked.
        with staged(self.spark, batch_df) as updates_df:
            existing_df = self._store.read(
                _RANKINGS, matching=updates_df.select("window_start").distinct()
            )
            candidates_df = (
                existing_df.drop("rank")
                .unionByName(updates_df)
                .groupBy("window_start", "category_id")
                .agg(F.max("click_count").alias("click_count"))
            )
            top_k_df = top_k_per_group(
                candidates_df,
                ["window_start"],
                [F.desc("click_count"), "category_id"],
                self._k,
            )
            write(_RANKINGS, top_k_df)
