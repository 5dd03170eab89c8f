"""Table abstractions that let callers run jobs against files, the catalog or a database."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitloom.plans.splits import small_splits
from visitloom.schemas import (
    RAW_ACTIONS_SCHEMA,
    TASKS_SCHEMA,
    TYPED_ACTIONS_SCHEMA,
    SchemaMismatchError,
    check_schema,
    build_schema,
)
from visitloom.sources.folders import Folder


class TableNotFoundError(LookupError):
    """Raised when no table exists at the given location."""


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation. Unlike a parallelized list, it needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return create_local_df(spark, [], schema)


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and read it back, failing if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Table(ABC):
    """A table that can be read and appended to."""

    spark: SparkSession

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append `df`, creating the table if it does not exist."""

    @abstractmethod
    def _scan(self) -> DataFrame:
        """Read all rows, assuming the table exists."""

    def read_as_stored(self) -> DataFrame:
        """Read all rows using the table's stored schema."""
        self._require()
        return self._scan()

    def read(self, schema: StructType) -> DataFrame:
        """Read the columns in `schema`, failing on a missing table, missing columns or type mismatches."""
        df = self.read_as_stored()
        check_schema(df.schema, schema, str(self))
        return df.select(*schema.names)

    def read_actions(self) -> DataFrame:
        """Read the twelve action log columns, each of which may be stored raw or typed."""
        parsed_types = {
            field.name: field.dataType.simpleString() for field in TYPED_ACTIONS_SCHEMA
        }
        typed_columns = (
            name
            for name, dtype in self.read_as_stored().dtypes
            if parsed_types.get(name) == dtype
        )
        return self.read(
            build_schema(
                RAW_ACTIONS_SCHEMA,
                **{name: TYPED_ACTIONS_SCHEMA[name].dataType for name in typed_columns},
            )
        )

    def read_tasks(self) -> DataFrame:
        """Read a task table and cast its columns to the declared types.

        If `task_id` and `task_param` are present, columns are resolved by name and the rest are optional. Otherwise
        they are resolved by position.
        """
        df = self.read_as_stored()
        stored_columns = [name.lower() for name in df.columns]
        if not {"task_id", "task_param"} <= set(stored_columns):
            if len(stored_columns) != len(TASKS_SCHEMA):
                raise SchemaMismatchError(
                    f"{self} needs task_id and task_param, or else {len(TASKS_SCHEMA)} columns"
                )
            df, stored_columns = df.toDF(*TASKS_SCHEMA.names), TASKS_SCHEMA.names
        columns = (
            F.col(field.name) if field.name in stored_columns else F.lit(None)
            for field in TASKS_SCHEMA
        )
        return df.select(
            *(
                column.cast(field.dataType).alias(field.name)
                for column, field in zip(columns, TASKS_SCHEMA)
            )
        )

    def with_columns(self, names: Sequence[str]) -> "Table":
        """Return the table to use for reads and appends with the given column names. A no-op by default."""
        return self

    def read_written(self, schema: StructType) -> DataFrame:
        """Read a job's existing output, or return an empty DataFrame if the table does not exist yet."""
        return (
            self.read(schema) if self.exists() else create_empty_df(self.spark, schema)
        )

    def _require(self) -> None:
        if not self.exists():
            raise TableNotFoundError(f"{self} does not exist")


@dataclass(frozen=True)
class ParquetTable(Table):
    """A Parquet file or folder, optionally partitioned."""

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()

    def __str__(self) -> str:
        return f"Parquet table {self.path}"

    def exists(self) -> bool:
        return Folder(self.spark, self.path).exists()

    def append(self, df: DataFrame) -> None:
        with small_splits(df.sparkSession):
            df.write.partitionBy(*self.partition_by).parquet(self.path, mode="append")

    def read_written(self, schema: StructType) -> DataFrame:
        # An empty partitioned write creates a folder with no data files, so the schema cannot be inferred.
        if not self.exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def _scan(self) -> DataFrame:
        return self.spark.read.parquet(self.path)


@dataclass(frozen=True)
class CatalogTable(Table):
    """A table or view registered in the metastore, or in the session catalog if there is no metastore.

    `path` and `partition_by` only apply when the table is created.
    """

    spark: SparkSession
    name: str
    path: str | None = None
    partition_by: Sequence[str] = ()

    def __str__(self) -> str:
        return f"catalog table {self.name}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def append(self, df: DataFrame) -> None:
        if self.exists():
            with small_splits(df.sparkSession):
                df.select(*self._scan().columns).write.insertInto(self.name)
        else:
            self.create(df)

    def create(self, df: DataFrame) -> None:
        """Save `df` as a new table, failing if the table already exists."""
        options = {"path": self.path} if self.path else {}
        with small_splits(df.sparkSession):
            df.write.partitionBy(*self.partition_by).saveAsTable(
                self.name, format="parquet", **options
            )

    def _scan(self) -> DataFrame:
        return self.spark.table(self.name)
