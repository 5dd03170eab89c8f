"""Forecast hourly action counts for the next week."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitloom.functions.times import HOUR, from_seconds, day_start_seconds
from visitloom.operators.actions import (
    prefilter_by_time_range,
    filter_valid_times,
    parse_actions,
)
from visitloom.plans.lineage import materialize

_HOURS_PER_WEEK = 168
_SPARSE_WEEK_THRESHOLD = 1 / 3
# Weight of each week relative to the previous one.
_RECENCY_FACTOR = 1.5


def forecast_week(actions: DataFrame, start_date: dt.date) -> DataFrame:
    """Return the actual, previous-week and forecast action counts for each of the 168 hours from `start_date`.

    The forecast uses all weeks before `start_date`, weighted by recency, except for sparse weeks caused by clock
    resets.
    """
    start_seconds = day_start_seconds(start_date)
    end_time = dt.datetime.combine(start_date + dt.timedelta(days=6), dt.time.max)
    hour = F.floor((F.col("second") - start_seconds) / HOUR).alias("hour")
    hourly_counts = (
        filter_valid_times(
            parse_actions(prefilter_by_time_range(actions, None, end_time))
        )
        .groupBy(hour)
        .count()
    )
    hourly_counts = materialize(
        hourly_counts.withColumn("week", F.floor(F.col("hour") / _HOURS_PER_WEEK))
    )
    hourly_series = (
        _select_weeks(hourly_counts)
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1))))
        .withColumn("hour", F.col("week") * _HOURS_PER_WEEK + F.col("slot"))
        .join(hourly_counts, ["week", "hour"], "left")
        .withColumn("actions", F.zeroifnull("count"))
    )
    return (
        _with_forecast(hourly_series)
        .withColumn(
            "last_week",
            F.lag("actions").over(Window.partitionBy("slot").orderBy("week")),
        )
        .filter("week = 0")
        .select(
            from_seconds(start_seconds + F.col("hour") * HOUR).alias("hour_start"),
            F.col("actions").alias("actual"),
            "last_week",
            "forecast",
        )
    )


def _select_weeks(hourly_counts: DataFrame) -> DataFrame:
    """Return the training weeks, flagged `is_history`, and always include the forecast week and the week before it.

    A week is sparse if it has under a third of the typical number of non-empty hours, regardless of their volume. The
    typical number is the recency-weighted median, so a shop with short opening hours keeps its history.
    """
    past_weeks = (
        hourly_counts.filter("week < 0")
        .groupBy("week")
        .agg(F.count("*").alias("filled"))
    )
    latest_week = past_weeks.agg(F.max("week")).scalar()
    weighted = past_weeks.withColumn(
        "weight",
        F.floor(1e6 * F.pow(F.lit(_RECENCY_FACTOR), F.col("week") - latest_week)),
    )
    median_active_hours = weighted.agg(
        F.percentile("filled", 0.5, F.col("weight"))
    ).scalar()
    training_weeks = past_weeks.filter(
        F.col("filled") >= _SPARSE_WEEK_THRESHOLD * median_active_hours
    )
    report_weeks = hourly_counts.sparkSession.range(-1, 1, numPartitions=1).selectExpr(
        "id", "false"
    )
    weeks = training_weeks.selectExpr("week", "true AS is_history").union(report_weeks)
    return weeks.groupBy("week").agg(F.bool_or("is_history").alias("is_history"))


def _with_forecast(hourly_series: DataFrame) -> DataFrame:
    """Add a `forecast` column: recent level x weekday factor x hour-of-day factor.

    The seasonality is clipped to the historical range for the same hour of the week. The input has one row per hour,
    regardless of log size. Spikes are capped so that bot traffic does not inflate the level.
    """
    hour_window = Window.partitionBy(F.col("slot") % 24)
    weekday_window = Window.partitionBy(F.expr("slot DIV 24"))
    week_window = Window.partitionBy("week")
    slot_window = Window.partitionBy("slot")
    global_window = Window.partitionBy()

    historical_count = F.when(F.col("is_history"), F.col("actions"))
    outlier_cap = 3 * F.median("known").over(hour_window) + 5
    recency_weight = F.when(
        F.col("known").isNotNull(), F.pow(F.lit(_RECENCY_FACTOR), "week")
    )
    level = F.try_divide(
        F.sum(recency_weight * F.col("known")).over(global_window),
        F.sum(recency_weight).over(global_window),
    )
    seasonality = F.col("day_factor") * F.median(
        F.try_divide("relative", "day_factor")
    ).over(hour_window)
    clipped_seasonality = F.least(
        F.greatest("pattern", F.min("relative").over(slot_window)),
        F.max("relative").over(slot_window),
    )
    return (
        hourly_series.coalesce(1)
        .withColumn("known", historical_count)
        .withColumn(
            "known",
            F.when(F.col("known") > outlier_cap, outlier_cap).otherwise(F.col("known")),
        )
        .withColumns(
            {
                "level": level,
                "relative": F.try_divide("known", F.avg("known").over(week_window)),
            }
        )
        .withColumn("day_factor", F.avg("relative").over(weekday_window))
        .withColumn("pattern", seasonality)
        .withColumn(
            "forecast", F.coalesce(F.col("level") * clipped_seasonality, F.lit(0.0))
        )
    )
