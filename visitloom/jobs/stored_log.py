"""The date-partitioned raw action log shared by the restatement, erasure and retention jobs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.functions.times import parse_date
from visitloom.schemas import RAW_ACTIONS_SCHEMA, USERS_SCHEMA, check_schema
from visitloom.sources.tables import TableNotFoundError
from visitloom.sources.upserts import KeyedTable, UpsertStore

ACTIONS = KeyedTable(
    "actions", RAW_ACTIONS_SCHEMA, part_by=lambda: parse_date(F.col("date"))
)
PROFILES = KeyedTable("profiles", USERS_SCHEMA)


class StoredLog:
    """Unmodified raw actions, partitioned by parsed date, together with user profiles.

    A job updates the affected date partitions and its own tables in one atomic commit to `store`. It can therefore be
    interrupted at any point and safely rerun, and the files of all other partitions are left untouched.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.store = UpsertStore(spark, path)

    def exists(self) -> bool:
        return self.store.version() > 0

    def create(self, actions: DataFrame, users: DataFrame | None = None) -> None:
        """Initialize the log with the raw actions and, optionally, the profiles."""
        if self.exists():
            raise ValueError(f"a log is stored in {self.path} already")
        check_schema(actions.schema, RAW_ACTIONS_SCHEMA, "the log")
        with self.store.commit("create") as write:
            write(ACTIONS, actions)
            if users is not None:
                write(PROFILES, users)

    def actions(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all actions, or only `partitions`: date strings, or `DEFAULT_PARTITION` for rows with no valid date."""
        if not self.exists():
            raise TableNotFoundError(f"no log is stored in {self.path}")
        return self.store.read(ACTIONS, parts=partitions)

    def profiles(self) -> DataFrame:
        return self.store.read(PROFILES)
