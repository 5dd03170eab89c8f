"""File source and base classes for streaming jobs that write each micro-batch exactly once.

Reset device clocks and events arriving days late are normal in this log, and must not cause data loss. The jobs
therefore set no watermark; late rows update the stored results instead.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from visitloom.sources.folders import Folder
from visitloom.sources.upserts import KeyedTable, UpsertStore, Writer


def stream_files(
    spark: SparkSession, path: str, schema: StructType, max_batch_bytes: int = 2**37
) -> DataFrame:
    """Stream existing and new Parquet files at `path` in micro-batches of bounded size."""
    if Folder(spark, path).is_file():
        # The file source treats a plain path as a directory, so a single file must be passed as a glob pattern.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


class StreamJob(ABC):
    """A streaming job that stores its results and checkpoint under `path` and resumes from there on restart."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with `trigger_interval`, e.g. "1 minute". If omitted, process available input and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self._prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._store_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, as Spark may replay the last batch after a restart."""


class UpsertJob(StreamJob):
    """A job that applies each micro-batch to its `tables` in one commit. The first table holds the result."""

    tables: tuple[KeyedTable, ...]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._store = UpsertStore(spark, path, self.tables)

    def read(self) -> DataFrame:
        return self._store.read(self.tables[0])

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_label = f"batch-{batch_id}"
        if self._store.last_label() == commit_label:
            # This batch is already committed, but Spark's state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with self._store.commit(commit_label) as write:
            self._apply(batch_df, write)

    @abstractmethod
    def _apply(self, batch_df: DataFrame, write: Writer) -> None:
        """Write the rows changed by the micro-batch. Reads see the previous snapshot until this method returns."""
