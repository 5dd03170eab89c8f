"""Maintain a profile table from CDC batches of inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.operators.profiles import get_latest_changes, is_valid_change
from visitloom.plans.joins import skew_join
from visitloom.schemas import USER_CHANGES_SCHEMA, USERS_SCHEMA
from visitloom.sources.upserts import KeyedTable, UpsertStore

_ORIGINALS = KeyedTable("originals", USERS_SCHEMA)
_EDITS = KeyedTable("edits", USER_CHANGES_SCHEMA, key=("user_id",))
_QUARANTINE = KeyedTable("quarantine", USER_CHANGES_SCHEMA, key=("change_id",))


class ProfileTable:
    """An initial profile snapshot, merged on read with the latest change for each user.

    Deletes are stored as tombstones, so a late-arriving older change can neither overwrite a newer one nor restore a
    deleted user. The result is the same however batches are ordered, split or replayed, and a merge writes only the
    keys in its batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = UpsertStore(spark, path, [_ORIGINALS, _EDITS, _QUARANTINE])

    def exists(self) -> bool:
        return self._store.last_label() is not None

    def create(self, users: DataFrame) -> None:
        """Write the initial profile snapshot."""
        if self.exists():
            raise ValueError("the profile table exists already")
        with self._store.commit("create") as write:
            write(_ORIGINALS, users)

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of changes atomically, quarantining invalid ones."""
        if not self.exists():
            raise ValueError(
                "the profile table must be created before changes are merged"
            )
        latest_changes = get_latest_changes(changes)
        existing_changes = self._store.read(
            _EDITS, matching=latest_changes.select("user_id")
        )
        with self._store.commit("merge") as write:
            write(
                _EDITS, get_latest_changes(latest_changes.unionByName(existing_changes))
            )
            write(_QUARANTINE, changes.filter(~is_valid_change()).distinct())

    def read(self) -> DataFrame:
        """Return the current profiles. Users with no changes keep all their snapshot rows."""
        changes = self._store.read(_EDITS)
        unchanged_df = skew_join(
            self._store.read(_ORIGINALS),
            changes.select("user_id"),
            "user_id",
            "left_anti",
        )
        return unchanged_df.unionByName(
            changes.filter(F.col("change_type") != "delete").select(*USERS_SCHEMA.names)
        )

    def quarantine(self) -> DataFrame:
        return self._store.read(_QUARANTINE)
