"""Restate daily counters, with an audit trail, when late-arriving actions are added to a stored log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.jobs.daily_stat import daily_counters
from visitloom.jobs.stored_log import ACTIONS, StoredLog
from visitloom.operators import stats
from visitloom.operators.actions import list_distinct_dates
from visitloom.operators.feed import LOADED, decode_messages, deduplicate_messages
from visitloom.plans.lineage import staging
from visitloom.sources.upserts import KeyedTable

COUNTERS = KeyedTable(
    "daily_counters", "date date, counter string, published bigint, restated bigint"
)
REVISIONS = KeyedTable(
    "revisions",
    "version bigint, date date, counter string, old_value bigint, new_value bigint",
)
QUARANTINE = KeyedTable(
    "feed_quarantine",
    "message_id bigint, received_at timestamp_ntz, body string, outcome string",
)

_SEEN_MESSAGES = KeyedTable("seen_messages", "message_id bigint")


class RestatedCounters:
    """The sixteen counters for each date, with their original `published` value and latest `restated` value, if any.

    Each batch of messages updates the log, counters, revision history and processed message ids in one atomic commit.
    """

    def __init__(self, log: StoredLog):
        self._log, self._store = log, log.store

    def read(self) -> DataFrame:
        return self._store.read(COUNTERS)

    def publish(self) -> None:
        """Publish the initial counters for every stored date. No-op if already published."""
        if not self._store.parts(COUNTERS):
            published_df = self._counters(self._log.actions(), "published").withColumn(
                "restated", F.lit(None)
            )
            with self._store.commit("published") as write:
                write(COUNTERS, published_df)

    def add(self, messages: DataFrame) -> None:
        """Append the actions from new messages, quarantine invalid messages, and restate the affected dates."""
        self.publish()
        with staging(self._log.spark) as stage:
            decoded_df = stage(decode_messages(self._unseen(messages)))
            if decoded_df.isEmpty():
                return
            with self._store.commit("restated") as write:
                write(_SEEN_MESSAGES, decoded_df.sortWithinPartitions("message_id"))
                write(QUARANTINE, decoded_df.filter(F.col("outcome") != LOADED))
                new_actions = write(
                    ACTIONS, decoded_df.filter(F.col("outcome") == LOADED)
                )

                new_counters = self._counters(
                    self._log.actions(ACTIONS.parts_of(new_actions)).unionByName(
                        new_actions
                    ),
                    "new_value",
                )
                joined_df = stage(
                    self.read().join(new_counters, ["date", "counter"], "full")
                )
                restated_df = joined_df.withColumn(
                    "restated", F.coalesce("new_value", "restated")
                )
                write(COUNTERS, restated_df, replacing=self._store.parts(COUNTERS))
                comparison_df = joined_df.withColumn(
                    "old_value", F.coalesce("restated", "published")
                )
                changed_df = comparison_df.filter(
                    "new_value IS NOT NULL AND NOT new_value <=> old_value"
                )
                write(
                    REVISIONS,
                    changed_df.withColumn("version", F.lit(self._store.version() + 1)),
                )

    def _unseen(self, messages: DataFrame) -> DataFrame:
        # Ids are queue offsets, so Parquet min/max statistics skip the files of all but the latest batches.
        min_id, max_id = messages.agg(F.min("message_id"), F.max("message_id")).first()
        existing_df = self._store.read(_SEEN_MESSAGES).filter(
            F.col("message_id").between(min_id, max_id)
        )
        return deduplicate_messages(messages).join(
            existing_df, "message_id", "left_anti"
        )

    def _counters(self, actions: DataFrame, value_col: str) -> DataFrame:
        counters = daily_counters(
            actions, self._log.profiles(), list_distinct_dates(actions)
        )
        return counters.withColumnsRenamed(stats.COUNTER_LABELS).unpivot(
            "date", None, "counter", value_col
        )
