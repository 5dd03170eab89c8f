"""Compute daily session statistics and store them in a table keyed by date."""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from visitloom.operators import stats
from visitloom.operators.actions import (
    filter_by_date_range,
    filter_by_dates,
    list_distinct_dates,
    cast_validated_dates,
)
from visitloom.operators.sessions import aggregate_sessions
from visitloom.schemas import build_schema
from visitloom.sources.tables import create_local_df
from visitloom.sources.upserts import KeyedTable, UpsertStore

_DATE_SCHEMA = build_schema(date=DateType())
_DAILY_STATS = KeyedTable(
    "daily_session_stat", build_schema(_DATE_SCHEMA, stats.RATIOS_SCHEMA), key=("date",)
)

_log = logging.getLogger(__name__)


def daily_statistics(
    actions: DataFrame, users: DataFrame, days: Sequence[dt.date]
) -> DataFrame:
    """Return one row of statistics for each date in `days`."""
    return stats.compute_ratios(daily_counters(actions, users, days))


def daily_counters(
    actions: DataFrame, users: DataFrame, days: Sequence[dt.date]
) -> DataFrame:
    """Return one row of counters for each date in `days`. Sessions are aggregated per date and are not filtered."""
    sessions = aggregate_sessions(
        cast_validated_dates(filter_by_dates(actions, days)), per=["date"]
    )
    bucket_counts = stats.count_session_profiles_by_bucket(sessions, users, "date")
    date_spine = create_local_df(actions.sparkSession, zip(days), _DATE_SCHEMA)
    return stats.counters(
        bucket_counts.unionByName(date_spine, allowMissingColumns=True), "date"
    )


class DailyStatTable:
    """Daily session statistics, upserted by date."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = UpsertStore(spark, path, [_DAILY_STATS])

    def read(self) -> DataFrame:
        return self._store.read(_DAILY_STATS)

    def run_nightly(
        self, actions: DataFrame, users: DataFrame, as_of: dt.date | None = None
    ) -> list[dt.date]:
        """Compute statistics for the day before `as_of`, which defaults to today."""
        yesterday = (as_of or dt.date.today()) - dt.timedelta(days=1)
        return self.backfill(actions, users, yesterday, yesterday, recompute=True)

    def backfill(
        self,
        actions: DataFrame,
        users: DataFrame,
        start: dt.date = dt.date.min,
        end: dt.date = dt.date.max,
        recompute: bool = False,
        days_per_pass: int = 92,
    ) -> list[dt.date]:
        """Compute statistics for the log's dates from `start` to `end` inclusive, and return the dates processed.

        Dates already stored are skipped unless `recompute` is set, so an interrupted backfill resumes on rerun.
        """
        stored_days = set() if recompute else set(list_distinct_dates(self.read()))
        days = [
            day
            for day in list_distinct_dates(filter_by_date_range(actions, start, end))
            if day not in stored_days
        ]
        for offset in range(0, len(days), days_per_pass):
            batch_days = days[offset : offset + days_per_pass]
            with self._store.commit(f"through-{batch_days[-1]}") as write:
                write(_DAILY_STATS, daily_statistics(actions, users, batch_days))
            _log.info(
                "stored the statistics of %s to %s", batch_days[0], batch_days[-1]
            )
        return days
