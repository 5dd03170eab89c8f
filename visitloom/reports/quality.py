"""Data quality reports for the action log."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitloom.functions.text import id_list, null_if_empty
from visitloom.functions.times import parse_date, parse_time
from visitloom.operators.actions import get_session_actions, without_copies
from visitloom.operators.sessions import count_profiles
from visitloom.plans.joins import skew_join
from visitloom.schemas import ID_LIST_COLUMNS

RULES = (
    "bad_date",
    "bad_time",
    "date_mismatch",
    "no_session",
    "no_user",
    "unknown_user",
    "bad_list",
    "mixed_payload",
    "repeat",
)

# Payload columns for searches, clicks, orders and payments. An action should populate at most one group.
PAYLOAD_GROUPS = (
    ("search_keyword",),
    ("click_category_id", "click_product_id"),
    ("order_category_ids", "order_product_ids"),
    ("pay_category_ids", "pay_product_ids"),
)

SESSION_PROBLEMS = {
    "no_user": "users = 0",
    "many_users": "users > 1",
    "no_profile": "users > 0 AND profile_rows = 0",
    "many_profiles": "profile_rows > 1",
    "no_date": "dates = 0",
    "many_dates": "dates > 1",
    "no_time": "NOT has_time",
}


def build_action_quality_report(raw_actions: DataFrame, users: DataFrame) -> DataFrame:
    """Count the raw actions that violate each rule in `RULES`. An action may violate multiple rules."""
    deduplicated = without_copies(raw_actions).withColumns(
        {
            "date": parse_date(F.col("date")),
            "action_time": parse_time(F.col("action_time")),
        }
    )
    row_rules = _build_row_rules()
    per_user = deduplicated.groupBy("user_id").agg(
        F.sum("copies").alias("total_rows"),
        F.sum(F.col("copies") - 1).alias("repeat"),
        *(
            F.sum(F.when(is_violated, F.col("copies"))).alias(rule)
            for rule, is_violated in row_rules.items()
        ),
    )
    totals = (
        per_user.join(count_profiles(users), "user_id", "left")
        .withColumn(
            "unknown_user",
            F.expr("IF(user_id IS NOT NULL AND profile_rows IS NULL, total_rows, 0)"),
        )
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in ("total_rows", *RULES))
        )
    )
    per_rule = totals.unpivot("total_rows", list(RULES), "rule", "failing_rows")
    return per_rule.select("rule", "failing_rows", "total_rows")


def audit_session_integrity(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Return sessions that the statistics would drop, double-count, truncate or attribute to one of several users."""
    sessions = (
        get_session_actions(actions)
        .groupBy("session_id", "user_id", "date")
        .agg(F.bool_or(F.col("action_time").isNotNull()).alias("has_time"))
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.count_distinct("user_id").alias("users"),
            F.size(F.collect_set("date")).cast("bigint").alias("dates"),
            F.bool_or("has_time").alias("has_time"),
        )
    )
    with_profile_counts = skew_join(
        sessions, count_profiles(users), "user_id", "left", actions
    ).fillna({"profile_rows": 0})
    problems = F.concat_ws(
        ",",
        *(
            F.when(F.expr(condition), name)
            for name, condition in SESSION_PROBLEMS.items()
        ),
    )
    audited = with_profile_counts.select(
        "session_id",
        "user_id",
        "users",
        "dates",
        "profile_rows",
        problems.alias("problems"),
    )
    return audited.filter("problems != ''")


def _build_row_rules() -> dict[str, Column]:
    """Return the violation condition for each row-level rule. Expects parsed `date` and `action_time` columns."""
    malformed_list_checks = (
        F.array_size(F.split(null_if_empty(name), ",")) != F.array_size(id_list(name))
        for name in ID_LIST_COLUMNS
    )
    payload_flags = (
        (F.concat_ws("", *group) != "").cast("int") for group in PAYLOAD_GROUPS
    )
    return {
        "bad_date": F.col("date").isNull(),
        "bad_time": F.col("action_time").isNull(),
        "date_mismatch": F.col("date") != F.col("action_time").cast("date"),
        "no_session": null_if_empty("session_id").isNull(),
        "no_user": F.col("user_id").isNull(),
        "bad_list": reduce(operator.or_, malformed_list_checks),
        "mixed_payload": reduce(operator.add, payload_flags) > 1,
    }
