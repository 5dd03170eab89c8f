"""Streaming join of payments to their orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.functions.times import MINUTE, day_of, from_seconds
from visitloom.operators.actions import get_session_actions, filter_valid_times
from visitloom.plans.lineage import staging
from visitloom.sources.upserts import KeyedTable, Writer, partition_by_day
from visitloom.streaming.base import UpsertJob

_MATCHES = KeyedTable(
    "matches",
    "session_id string, product_id bigint, order_time timestamp_ntz, pay_time timestamp_ntz, wait_seconds bigint",
)
_ITEMS = KeyedTable(
    "items",
    "date date, session_id string, product_id bigint, second bigint, is_order boolean",
    part_by=partition_by_day("date"),
)


class OrderPaymentMatches(UpsertJob):
    """Joins each order to every payment for the same session and product made 0 to `max_wait_seconds` later.

    Either side may arrive first and arbitrarily late, so all items are retained in a table from which each batch
    reads only nearby date partitions. A match is appended by the batch in which its second side arrives.
    """

    tables = (_MATCHES, _ITEMS)

    def __init__(
        self, spark: SparkSession, path: str, max_wait_seconds: int = 30 * MINUTE
    ):
        super().__init__(spark, path)
        self._within = max_wait_seconds

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        unpivot_expr = "stack(2, true, order_product_ids, false, pay_product_ids) AS (is_order, ids)"
        return (
            filter_valid_times(
                get_session_actions(
                    stream_df.filter(
                        "order_product_ids IS NOT NULL OR pay_product_ids IS NOT NULL"
                    )
                )
            )
            .selectExpr("session_id", "second", unpivot_expr)
            .withColumns(
                {"date": day_of(F.col("second")), "product_id": F.explode("ids")}
            )
            .drop("ids")
        )

    def _apply(self, batch_df: DataFrame, write: Writer) -> None:
        with staging(self.spark) as stage:
            incoming_df = stage(batch_df.distinct())
            join_keys_df = incoming_df.select("session_id", "product_id").distinct()
            existing_df = stage(
                self._store.read(
                    _ITEMS, matching=join_keys_df, parts=self._days_around(incoming_df)
                )
            )
            new_df = write(
                _ITEMS, incoming_df.join(existing_df, existing_df.columns, "left_anti")
            )
            write(
                _MATCHES,
                self._match(new_df, new_df.unionByName(existing_df)).unionByName(
                    self._match(existing_df, new_df)
                ),
            )

    def _days_around(self, items_df: DataFrame) -> set[str]:
        """Return the date partitions that may contain a match for the given items."""
        date_range = F.sequence(
            *(
                day_of(F.col("second") + offset)
                for offset in (-self._within, self._within)
            )
        )
        return _ITEMS.parts_of(items_df.select(F.explode(date_range).alias("date")))

    def _match(self, order_side_df: DataFrame, payment_side_df: DataFrame) -> DataFrame:
        """Range join orders to payments, using time buckets to avoid a join explosion in very long sessions."""
        time_bucket = F.floor(F.col("second") / (self._within + 1))
        orders_df = order_side_df.filter("is_order").select(
            "session_id",
            "product_id",
            F.explode(F.array(time_bucket, time_bucket + 1)).alias("period"),
            "second",
        )
        payments_df = payment_side_df.filter("NOT is_order").select(
            "session_id",
            "product_id",
            time_bucket.alias("period"),
            F.col("second").alias("paid_at"),
        )
        return (
            orders_df.join(payments_df, ["session_id", "product_id", "period"])
            .withColumn("wait_seconds", F.col("paid_at") - F.col("second"))
            .filter(F.col("wait_seconds").between(0, self._within))
            .withColumns(
                {
                    "order_time": from_seconds(F.col("second")),
                    "pay_time": from_seconds(F.col("paid_at")),
                }
            )
        )
