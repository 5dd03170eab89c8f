"""User activity and retention reports. Per-user windows run over one row per active day or week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitloom.operators.actions import filter_valid_dates, has_ids, parse_actions
from visitloom.plans.lineage import materialize

# Trailing window length in days for each metric, including the report date.
ACTIVITY_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 28}


def active_users(actions: DataFrame) -> DataFrame:
    """Count daily, trailing 7-day and trailing 28-day active users, plus new users, for each date with activity.

    For any report date, a user is counted only through their most recent active day, so distinct counts become sums.
    Active days are pre-aggregated by how long they remain the most recent, then exploded into report dates.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS.values())
    user_window = Window.partitionBy("user_id").orderBy("date")
    activity_counts = (
        _get_user_actions(actions)
        .select("user_id", "date")
        .distinct()
        .select(
            "date",
            F.least(
                F.datediff(F.lead("date").over(user_window), "date"),
                F.lit(max_window_days),
            ).alias("latest_for"),
            F.lag("date").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("date", "latest_for")
        .agg(F.count("*").alias("users"), F.count_if("is_first").alias("newcomers"))
    )
    return (
        activity_counts.withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.col("latest_for") - 1))
        )
        .groupBy(F.date_add("date", "days_ago").alias("date"))
        .agg(
            *(
                F.expr(f"sum(IF(days_ago < {days}, users, 0)) AS {name}")
                for name, days in ACTIVITY_WINDOW_DAYS.items()
            ),
            F.expr("sum(IF(days_ago = 0, newcomers, 0)) AS new_users"),
        )
        .filter("daily_users > 0")
    )


def compute_cohort_retention(actions: DataFrame) -> DataFrame:
    """Compute retention by week offset, with users cohorted by their first active week. Weeks start on Monday."""
    user_weeks = (
        _get_user_actions(actions)
        .select("user_id", F.trunc("date", "week").alias("week"))
        .distinct()
    )
    cohort_counts = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) DIV 7)").alias("week_offset"),
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
    )
    return cohort_counts.selectExpr(
        "cohort_week",
        "week_offset",
        "cohort_users",
        "active_users",
        "active_users / cohort_users AS retention",
    )


def summarize_user_activity(actions: DataFrame) -> DataFrame:
    """Summarize each user's sessions, active days, longest streak, idle days, payments and most-clicked category.

    Idle days are measured up to the end of the log.
    """
    # Grouping sets count each user's actions by date, by session and by category in a single scan.
    counts = materialize(
        _get_user_actions(actions)
        .withColumn("is_payment", has_ids("pay_product_ids"))
        .groupingSets(
            [
                ["user_id", "date"],
                ["user_id", "session_id"],
                ["user_id", "click_category_id"],
            ],
            *("user_id", "date", "session_id", "click_category_id"),
        )
        .agg(F.count("*").alias("actions"), F.count_if("is_payment").alias("payments"))
        .withColumn("is_session", F.col("session_id").isNotNull())
        .drop("session_id")
    )
    daily_counts = counts.filter("date IS NOT NULL")
    streak_key = F.date_sub(
        "date", F.row_number().over(Window.partitionBy("user_id").orderBy("date"))
    )
    activity_stats = (
        daily_counts.withColumn("streak", streak_key)
        .groupBy("user_id", "streak")
        .agg(
            F.count("*").alias("days"),
            F.max("date").alias("last_date"),
            F.sum("payments").alias("payments"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
            F.max("last_date").alias("last_date"),
            F.sum("payments").alias("payments"),
        )
    )
    category_rank = F.expr(
        "IF(click_category_id IS NOT NULL, struct(-actions, click_category_id), NULL)"
    )
    browsing_stats = counts.groupBy("user_id").agg(
        F.count_if("is_session").alias("sessions"),
        F.min_by("click_category_id", category_rank).alias("favourite_category"),
    )
    days_idle = (
        F.datediff(daily_counts.agg(F.max("date")).scalar(), "last_date")
        .cast("bigint")
        .alias("days_idle")
    )
    return activity_stats.join(browsing_stats, "user_id").select(
        "user_id",
        "sessions",
        "active_days",
        "longest_streak",
        days_idle,
        "payments",
        "favourite_category",
    )


def _get_user_actions(actions: DataFrame) -> DataFrame:
    return filter_valid_dates(parse_actions(actions.filter("user_id IS NOT NULL")))
