"""Streaming ingestion of the action feed."""

from pyspark.sql import DataFrame, SparkSession

from visitloom.jobs.feed_table import FeedTable
from visitloom.streaming.base import StreamJob


class FeedIngest(StreamJob):
    """Loads each micro-batch into a `FeedTable`, which deduplicates redelivered messages and replayed batches."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = FeedTable(spark, path)

    def read(self) -> DataFrame:
        return self.table.timeliness()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.load(batch_df)
