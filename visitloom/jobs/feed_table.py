"""Ingest feed messages with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType

from visitloom.functions.times import HOUR
from visitloom.operators.feed import LOADED, decode_messages, deduplicate_messages
from visitloom.plans.lineage import staged
from visitloom.schemas import FEED_SCHEMA, RAW_ACTIONS_SCHEMA, build_schema
from visitloom.sources.tables import ParquetTable

FEED_ACTIONS = build_schema(
    FEED_SCHEMA[:2], RAW_ACTIONS_SCHEMA, date=DateType(), action_time=TimestampNTZType()
)
QUARANTINED_MESSAGES = build_schema(
    FEED_ACTIONS, body=StringType(), outcome=StringType()
)


class FeedTable:
    """Decoded actions in `<path>/actions`, partitioned by date, and rejected messages in `<path>/quarantine`.

    Loads are idempotent: messages are deduplicated against the stored message ids, so neither redelivery (however
    late) nor retrying an interrupted load creates duplicates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._actions = ParquetTable(spark, f"{path}/actions", partition_by=["date"])
        self._quarantine = ParquetTable(spark, f"{path}/quarantine")

    def actions(self) -> DataFrame:
        return self._actions.read_written(FEED_ACTIONS)

    def quarantine(self) -> DataFrame:
        return self._quarantine.read_written(QUARANTINED_MESSAGES)

    def messages(self) -> DataFrame:
        """Return every stored message with its decoded columns and `outcome`."""
        return (
            self.actions()
            .withColumn("outcome", F.lit(LOADED))
            .unionByName(self.quarantine().drop("body"))
        )

    def load(self, messages: DataFrame) -> None:
        is_loaded = F.col("outcome") == LOADED
        decoded_df = decode_messages(self._unseen(messages)).withColumn(
            "body", F.when(~is_loaded, F.col("body"))
        )
        with staged(self._actions.spark, decoded_df) as staged_df:
            self._actions.append(
                staged_df.filter(is_loaded).select(*FEED_ACTIONS.names)
            )
            self._quarantine.append(
                staged_df.filter(~is_loaded).select(*QUARANTINED_MESSAGES.names)
            )

    def timeliness(self, late_after_seconds: int = HOUR) -> DataFrame:
        """Count messages and sessions by date and arrival status: "rejected", "untimed", "late" or "on_time"."""
        is_loaded = F.col("outcome") == LOADED
        delay = F.col("received_at") - F.col("action_time")
        arrivals = self.messages().select(
            F.when(is_loaded, F.col("date")).alias("date"),
            F.when(is_loaded, F.col("session_id")).alias("session_id"),
            F.when(~is_loaded, "rejected")
            .when(delay.isNull(), "untimed")
            .when(delay > F.lit(late_after_seconds).cast("interval second"), "late")
            .otherwise("on_time")
            .alias("outcome"),
        )
        return arrivals.groupBy("date", "outcome").agg(
            F.count("*").alias("messages"),
            F.count_distinct("session_id").alias("sessions"),
        )

    def _unseen(self, messages: DataFrame) -> DataFrame:
        if not self._actions.exists():
            return deduplicate_messages(messages)
        # Ids are queue offsets, so Parquet min/max statistics skip the files of all but the latest loads.
        min_id, max_id = messages.agg(F.min("message_id"), F.max("message_id")).first()
        existing_df = self.messages().filter(
            F.col("message_id").between(min_id, max_id)
        )
        return deduplicate_messages(messages).join(
            existing_df, "message_id", "left_anti"
        )
