"""Reports on session length, timing and action rate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitloom.functions.times import HOUR, MINUTE, floor_to, from_seconds, to_seconds
from visitloom.operators.actions import (
    has_ids,
    get_session_actions,
    filter_valid_times,
    parse_actions,
    with_epoch_seconds,
)
from visitloom.operators.sessions import count_profiles, aggregate_sessions
from visitloom.plans.hot_keys import SALT_COLUMN, split_hot_keys
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import materialize
from visitloom.plans.ordering import with_running_total


def build_segment_cube(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute session volume, depth and payment metrics for all eight grouping sets of sex, 10-year age band and city.

    `rolled_up` is the grouping ID bitmask: 4 if sex is rolled up, 2 for age band and 1 for city. A session counts once
    per profile row of its user. Sessions are pre-aggregated by user, so the join and cube run on user-level rows.
    """
    per_user = (
        aggregate_sessions(actions, F.bool_or(has_ids("pay_product_ids")).alias("paid"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("sessions"),
            F.count("visit_length").alias("timed_sessions"),
            F.count_if("paid").alias("paying_sessions"),
            F.sum(F.col("visit_length").cast("double")).alias("seconds"),
            F.sum("step_length").alias("steps"),
        )
    )
    age_band = F.expr("IF(age >= 0, age - age % 10, NULL)").alias("age_band")

    def weighted_sum(column: str) -> Column:
        return F.sum(F.col(column) * F.col("profile_rows"))

    cube = (
        per_user.join(count_profiles(users, "sex", age_band, "city"), "user_id")
        .cube("sex", "age_band", "city")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            weighted_sum("sessions").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            F.try_divide(weighted_sum("seconds"), weighted_sum("timed_sessions")).alias(
                "mean_visit_length"
            ),
            (weighted_sum("steps") / weighted_sum("sessions")).alias(
                "mean_step_length"
            ),
            weighted_sum("paying_sessions").alias("paying_sessions"),
        )
    )
    return cube.select(
        "rolled_up", *(name for name in cube.columns if name != "rolled_up")
    )


def compute_daily_percentiles(
    actions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of session length and step count per start date.

    They are derived from a histogram, whose size depends on the range of values rather than the number of sessions.
    """
    histogram = (
        aggregate_sessions(actions)
        .filter("start_time IS NOT NULL")
        .selectExpr(
            "CAST(start_time AS DATE) AS start_date",
            "stack(2, 'length', visit_length, 'steps', step_length) AS (measure, value)",
        )
        .groupBy("start_date", "measure", "value")
        .count()
    )
    daily_window = Window.partitionBy("start_date", "measure")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(daily_window.orderBy("value")),
            "sessions": F.sum("count").over(daily_window),
        }
    )
    percentile_cols = (
        F.expr(
            f"min(value) FILTER (WHERE measure = '{measure}' AND up_to * 100 >= sessions * {percentile:d})"
        ).alias(f"{measure}_p{percentile}")
        for measure in ("length", "steps")
        for percentile in percentiles
    )
    return cumulative.groupBy("start_date", "sessions").agg(*percentile_cols)


def visits_by_gap(actions: DataFrame, gap: int = 30 * MINUTE) -> DataFrame:
    """Sessionize each user's actions, starting a new visit after more than `gap` seconds of inactivity.

    Actions within a time bucket of `gap` + 1 seconds always belong to the same visit. The window therefore processes
    only one row per user and bucket, regardless of how many actions the bucket contains.
    """
    session_buckets = materialize(
        filter_valid_times(parse_actions(actions.filter("user_id IS NOT NULL")))
        .groupBy(
            "user_id", floor_to(F.col("second"), gap + 1).alias("period"), "session_id"
        )
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            F.count("*").alias("steps"),
        )
    )
    user_buckets = session_buckets.groupBy("user_id", "period").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    user_window = Window.partitionBy("user_id").orderBy("period")
    is_new_visit = F.when(
        F.col("first") - F.lag("last").over(user_window) <= gap, 0
    ).otherwise(1)
    visit_numbers = user_buckets.withColumn("opens", is_new_visit).select(
        "user_id", "period", F.sum("opens").over(user_window).alias("visit_no")
    )
    return (
        skew_join(session_buckets, visit_numbers, "user_id", also_on=["period"])
        .groupBy("user_id", "visit_no")
        .agg(
            from_seconds(F.min("first")).alias("start_time"),
            from_seconds(F.max("last")).alias("end_time"),
            F.sum("steps").alias("step_length"),
            F.count_distinct("session_id").alias("logged_sessions"),
        )
    )


def compute_hourly_peak_concurrency(actions: DataFrame) -> DataFrame:
    """Compute peak session concurrency and the first second it occurs, for each hour in which a session starts.

    Session starts and ends become +1 and -1 deltas, summed per second. Their running total is the number of open
    sessions. A zero delta at the start of the hour lets concurrency carried over from earlier hours count as the peak.
    """
    intervals = (
        aggregate_sessions(actions)
        .filter("start_time IS NOT NULL")
        .select(to_seconds(F.col("start_time")).alias("start"), "visit_length")
        .withColumn("hour", floor_to(F.col("start"), HOUR))
    )
    deltas = intervals.selectExpr(
        "stack(3, start, 1, start + visit_length + 1, -1, hour, 0) AS (second, step)"
    )
    net_deltas = deltas.groupBy("second").agg(
        F.sum("step").alias("open"), F.count_if(F.col("step") == 1).alias("started")
    )
    concurrency = with_running_total(net_deltas, [], ["second"], "open", width=HOUR)
    return (
        concurrency.groupBy(
            from_seconds(floor_to(F.col("second"), HOUR)).alias("hour_start")
        )
        .agg(
            F.sum("started").alias("started"),
            F.max("open").alias("peak"),
            from_seconds(F.max_by("second", F.struct("open", -F.col("second")))).alias(
                "peak_time"
            ),
        )
        .filter("started > 0")
    )


def detect_bot_sessions(
    actions: DataFrame, window_seconds: int = MINUTE, min_actions: int = 30
) -> DataFrame:
    """Return sessions with at least `min_actions` actions in a sliding window of `window_seconds`.

    Each row includes the peak action count and the end time of the earliest window that reaches it.
    """
    slice_width = 10 * window_seconds

    def with_burst_count(df: DataFrame, *keys: str) -> DataFrame:
        sliding_window = (
            Window.partitionBy(*keys)
            .orderBy("second")
            .rangeBetween(1 - window_seconds, Window.currentRow)
        )
        return df.withColumn(
            "burst",
            F.when(F.col("second").isNotNull(), F.sum("actions").over(sliding_window)),
        )

    def count_per_second(df: DataFrame, *keys: str) -> DataFrame:
        agg_exprs = F.count("*").alias("actions"), F.min("user_id").alias("user_id")
        return df.groupBy("session_id", *keys, "second").agg(*agg_exprs)

    def aggregate_peaks(bursts: DataFrame, *keys: str) -> DataFrame:
        return bursts.groupBy("session_id", *keys).agg(
            F.min("user_id").alias("user_id"),
            F.sum("actions").alias("step_length"),
            F.max("burst").alias("peak_actions"),
            from_seconds(F.max_by("second", F.struct("burst", -F.col("second")))).alias(
                "peak_time"
            ),
        )

    def process_regular_keys(regular_df: DataFrame) -> DataFrame:
        return aggregate_peaks(
            with_burst_count(
                count_per_second(regular_df, SALT_COLUMN), "session_id", SALT_COLUMN
            ),
            SALT_COLUMN,
        )

    def process_hot_keys(hot_df: DataFrame) -> DataFrame:
        """Process hot sessions in overlapping time slices, so each slice has the preceding seconds its windows need."""
        own_slice, last_slice = (
            F.floor((F.col("second") + offset) / slice_width)
            for offset in (0, window_seconds - 1)
        )
        overlapping = count_per_second(hot_df).withColumn(
            "slice", F.explode_outer(F.sequence(own_slice, last_slice))
        )
        return aggregate_peaks(
            with_burst_count(overlapping, "session_id", "slice").filter(
                own_slice.eqNullSafe(F.col("slice"))
            )
        )

    events = with_epoch_seconds(get_session_actions(actions)).select(
        "session_id", "second", "user_id"
    )
    sessions = split_hot_keys(
        events, "session_id", actions, process_regular_keys, process_hot_keys
    )
    return sessions.filter(F.col("peak_actions") >= min_actions)
