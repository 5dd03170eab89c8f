"""Readers for dataset folders, which store each input table as a `<table name>.parquet` file or folder."""

from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from visitloom import schemas
from visitloom.sources.folders import Folder

ACTIONS = "user_visit_action"
USERS = "user_info"
TASKS = "analysis_task"
FEED = "action_feed"
USER_CHANGES = "user_info_change"
ARCHIVE = "session_archive"

SCHEMAS = {
    ACTIONS: schemas.RAW_ACTIONS_SCHEMA,
    USERS: schemas.USERS_SCHEMA,
    TASKS: schemas.TASKS_SCHEMA,
    FEED: schemas.FEED_SCHEMA,
    USER_CHANGES: schemas.USER_CHANGES_SCHEMA,
    ARCHIVE: schemas.ARCHIVE_SCHEMA,
}


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a dataset table with its declared schema, failing on missing columns or type mismatches."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        get_validated_path(spark, folder, table)
    )


def get_validated_path(spark: SparkSession, folder: str, table: str) -> str:
    """Return the table's path after validating its schema, if it has any files."""
    stored = Folder(spark, table_path(folder, table))
    if stored.exists():
        _validate_schema(stored, table, stored.modified())
    return stored.path


@lru_cache(maxsize=256)
def _validate_schema(stored: Folder, table: str, version: int) -> None:
    """Validate the stored schema. Cached per table `version` because reading a Parquet footer triggers a Spark job."""
    try:
        actual_schema = stored.spark.read.parquet(stored.path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    else:
        schemas.check_schema(actual_schema, SCHEMAS[table], stored.path)


def read_actions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ACTIONS)


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, USERS)


def read_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TASKS)


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED)


def read_user_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, USER_CHANGES)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ARCHIVE)


def register_views(spark: SparkSession, folder: str, *tables: str) -> None:
    """Register the given dataset tables as temporary views."""
    for table in tables:
        read_table(spark, folder, table).createOrReplaceTempView(table)
