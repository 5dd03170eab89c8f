"""Load raw actions into a typed, date-partitioned table, quarantining invalid rows."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from visitloom.operators.actions import parse_actions
from visitloom.operators.feed import LOADED, get_load_outcome
from visitloom.plans.splits import small_splits
from visitloom.schemas import (
    RAW_ACTIONS_SCHEMA,
    TYPED_ACTIONS_SCHEMA,
    check_schema,
    build_schema,
)
from visitloom.sources.folders import Folder
from visitloom.sources.tables import ParquetTable, create_local_df
from visitloom.sources.upserts import KeyedTable, UpsertStore

_STORED_SCHEMA = build_schema(
    TYPED_ACTIONS_SCHEMA,
    rejected=RAW_ACTIONS_SCHEMA,
    outcome=StringType(),
    load=StringType(),
)

# Maps each date, and each delivery's undated rows, to the id of its current load.
_CURRENT_LOADS = KeyedTable(
    "current_loads", "filed_under string, load string", key=("filed_under",)
)
_UNDATED_PREFIX = "undated-"


class ActionTable:
    """Actions under `<path>/actions`, partitioned by outcome and date. Valid rows are typed; rejected rows stay raw.

    Each load writes to its own directory, then atomically becomes the current load for its dates. Readers see either
    the old or the new rows of a date (both valid and rejected), never a mix.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._rows = Folder(spark, path).child("actions")
        self._store = UpsertStore(spark, path, [_CURRENT_LOADS])

    def exists(self) -> bool:
        return self._store.last_label() is not None

    def actions(self) -> DataFrame:
        return (
            self._current_rows()
            .filter(F.col("outcome") == LOADED)
            .select(*TYPED_ACTIONS_SCHEMA.names)
        )

    def quarantine(self) -> DataFrame:
        return (
            self._current_rows()
            .filter(F.col("outcome") != LOADED)
            .select("rejected.*", "outcome")
        )

    def load(self, raw_df: DataFrame, delivery: str = "default") -> None:
        """Load a delivery of complete days in a single pass, overwriting the existing rows for those dates.

        Rows without a valid date are keyed by the `delivery` name instead, and are overwritten only by the undated
        rows of a later delivery with the same name.
        """
        check_schema(raw_df.schema, RAW_ACTIONS_SCHEMA, "the delivery")
        load_id = uuid.uuid4().hex
        folder = self._rows.child(f"load={load_id}")
        typed_df = parse_actions(
            raw_df.select(
                *RAW_ACTIONS_SCHEMA.names,
                F.struct(*RAW_ACTIONS_SCHEMA.names).alias("rejected"),
            )
        )
        classified_df = typed_df.withColumn("outcome", get_load_outcome(typed_df))
        classified_df = classified_df.withColumn(
            "rejected", F.when(F.col("outcome") != LOADED, F.col("rejected"))
        )

        with self._store.commit(delivery) as write:
            # The log is in arrival order, so each task writes only a few date partitions and no shuffle is needed.
            with small_splits(raw_df.sparkSession):
                classified_df.write.partitionBy("outcome", "date").parquet(folder.path)
            outcome_folders = folder.partitions("outcome")
            written_keys = (
                {f"{_UNDATED_PREFIX}{delivery}"}
                if outcome_folders.pop("bad_date", None)
                else set()
            )
            written_keys.update(
                day
                for partition in outcome_folders.values()
                for day in partition.partitions("date")
            )
            updates_df = create_local_df(
                folder.spark,
                ((key, load_id) for key in written_keys),
                _CURRENT_LOADS.schema,
            )
            write(_CURRENT_LOADS, updates_df.coalesce(1))

    def totals(self) -> DataFrame:
        """Return summary statistics of the current rows by date and outcome."""
        return (
            self._current_rows()
            .groupBy("date", "outcome")
            .agg(
                F.count("*").alias("row_count"),
                F.count("action_time").alias("timed_rows"),
                F.count_distinct("session_id").alias("sessions"),
                F.max("action_time").alias("last_time"),
                F.sum(F.size("order_product_ids")).alias("ordered_items"),
                F.sum(F.size("pay_product_ids")).alias("paid_items"),
            )
        )

    def superseded(self) -> list[Folder]:
        """Return the folders of loads with no current rows. This includes any load still in progress."""
        current_load_ids = {
            load_id for _, load_id in self._store.read(_CURRENT_LOADS).collect()
        }
        return [
            folder
            for load_id, folder in self._rows.partitions("load").items()
            if load_id not in current_load_ids
        ]

    def _current_rows(self) -> DataFrame:
        """Read the current rows, filtering on literal load ids so Spark can prune all other partitions."""
        current_partitions = [
            load_id if key.startswith(_UNDATED_PREFIX) else f"{load_id}/{key}"
            for key, load_id in self._store.read(_CURRENT_LOADS).collect()
        ]
        stored_df = ParquetTable(self._rows.spark, self._rows.path).read_written(
            _STORED_SCHEMA
        )
        return stored_df.filter(
            F.concat_ws("/", "load", "date").isin(current_partitions)
        )
