"""Publish the raw action log as a catalog table that analysts can query by name."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from visitloom.functions.times import parse_date
from visitloom.schemas import RAW_ACTIONS_SCHEMA, build_schema
from visitloom.sources.tables import CatalogTable

PUBLISHED_ACTIONS = build_schema(RAW_ACTIONS_SCHEMA, valid_date=DateType())


def publish_actions(
    actions: DataFrame, table_name: str, path: str | None = None
) -> None:
    """Write all raw actions, unchanged, to a new catalog table.

    The table is partitioned by a derived `valid_date` column rather than the raw date, because partition paths cannot
    distinguish '' from null.
    """
    table = CatalogTable(
        actions.sparkSession, table_name, path, partition_by=["valid_date"]
    )
    table.create(actions.withColumn("valid_date", parse_date(F.col("date"))))


def scan_published_actions(
    spark: SparkSession, table_name: str, start: dt.date, end: dt.date
) -> DataFrame:
    """Read the raw actions in an inclusive date range, using partition pruning."""
    actions = CatalogTable(spark, table_name).read(PUBLISHED_ACTIONS)
    return actions.filter(F.col("valid_date").between(start, end)).drop("valid_date")
