"""Resolve command-line arguments into a SparkSession, tables and DataFrames."""

import json
from argparse import Namespace
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from visitloom.jobs.action_table import ActionTable
from visitloom.jobs.profile_table import ProfileTable
from visitloom.operators.tasks import Task, find_task
from visitloom.session import build_session
from visitloom.sources import dataset
from visitloom.sources.database import Database, DatabaseTable
from visitloom.sources.tables import (
    CatalogTable,
    ParquetTable,
    Table,
    TableNotFoundError,
)

# Maps each CLI option to its input table name.
INPUT_OPTIONS = {
    "actions": dataset.ACTIONS,
    "users": dataset.USERS,
    "tasks": dataset.TASKS,
    "feed": dataset.FEED,
    "changes": dataset.USER_CHANGES,
}


class UsageError(ValueError):
    """Raised when command-line options are missing, invalid or incompatible."""


class Inputs:
    """Provides a command's inputs. The SparkSession is created lazily."""

    def __init__(self, args: Namespace):
        self._args = args

    @cached_property
    def spark(self) -> SparkSession:
        catalog_conf = (
            {"spark.sql.catalogImplementation": "hive"} if self._args.hive else {}
        )
        return build_session(
            self._args.master,
            {"spark.app.name": f"visitloom {self._args.command}"} | catalog_conf,
        )

    def table(self, location: str) -> Table:
        """Resolve `catalog:NAME`, `db:NAME`, `db:NAME:COLUMN` (JDBC read partitioned by COLUMN) or a Parquet path."""
        scheme, _, name = location.partition(":")
        if scheme == "catalog":
            return CatalogTable(self.spark, name)
        if scheme == "db":
            name, _, partition_column = name.partition(":")
            return DatabaseTable(
                self.spark, self._database(), name, partition_column or None
            )
        return ParquetTable(self.spark, location)

    def location(self, option: str) -> str:
        """Return an input table's location from its CLI option, falling back to the dataset folder."""
        if explicit_location := getattr(self._args, option):
            return explicit_location
        if self._args.data is None:
            raise UsageError(f"give --{option} or --data")
        return dataset.table_path(self._args.data, INPUT_OPTIONS[option])

    def read(self, option: str) -> DataFrame:
        """Read an input table and validate it against its declared schema."""
        location = self.location(option)
        if location.startswith("kept:"):
            return self._read_kept(option, location.removeprefix("kept:"))
        table = self.table(location)
        if option == "tasks":
            return table.read_tasks()
        schema = dataset.SCHEMAS[INPUT_OPTIONS[option]]
        table = table.with_columns(schema.names)
        return table.read_actions() if option == "actions" else table.read(schema)

    def task(self) -> Task:
        if self._args.task_id is None:
            raise UsageError("give --task-id")
        return find_task(self.read("tasks"), self._args.task_id)

    def _read_kept(self, option: str, path: str) -> DataFrame:
        """Read the current snapshot of a table maintained by `load-actions` or `merge-profiles`."""
        if (
            option == "actions"
            and (action_table := ActionTable(self.spark, path)).exists()
        ):
            return action_table.actions()
        if (
            option == "users"
            and (profile_table := ProfileTable(self.spark, path)).exists()
        ):
            return profile_table.read()
        raise TableNotFoundError(f"no table of {option} is kept in {path}")

    def _database(self) -> Database:
        if self._args.database is None:
            raise UsageError("a db: location needs --database")
        options = json.loads(Path(self._args.database).read_text(encoding="utf-8"))
        if "url" not in options:
            raise UsageError(f"{self._args.database} has no url")
        return Database(
            options.pop("url"), {name: str(value) for name, value in options.items()}
        )
