"""Reports on clicks, orders and payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitloom.functions.times import DAY, HOUR, WEEK, day_of, floor_to, from_seconds
from visitloom.operators.actions import (
    has_ids,
    get_session_actions,
    filter_valid_times,
    parse_actions,
)
from visitloom.operators.selection import get_selected_actions
from visitloom.operators.tasks import Task
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import materialize
from visitloom.plans.ordering import with_running_extreme, with_following_min
from visitloom.plans.ranking import top_k_overall, top_k_per_group

FUNNEL_STAGES = ("searched", "clicked", "ordered", "paid")


def top_categories(
    actions: DataFrame, users: DataFrame, task: Task, k: int = 10
) -> DataFrame:
    """Return the top `k` categories in a task's sessions, ranked by click, then order, then payment action count."""
    count_cols = ("click_count", "order_count", "pay_count")
    category_arrays = F.array(
        F.array("click_category_id"),
        F.array_distinct("order_category_ids"),
        F.array_distinct("pay_category_ids"),
    )
    totals = (
        parse_actions(get_selected_actions(actions, users, task))
        .select(F.posexplode(category_arrays).alias("kind", "ids"))
        .select("kind", F.explode("ids").alias("category_id"))
        .filter("category_id IS NOT NULL")
        .groupBy("category_id")
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(name)
                for kind, name in enumerate(count_cols)
            )
        )
    )
    return top_k_overall(totals, [*map(F.desc, count_cols), "category_id"], k)


def get_top_sessions_per_category(actions: DataFrame, k: int = 10) -> DataFrame:
    """Return each category's top `k` sessions by click count, with the category's total clicks across all sessions."""
    clicks = (
        actions.filter("session_id != '' AND click_category_id IS NOT NULL")
        .groupBy(F.col("click_category_id").alias("category_id"), "session_id")
        .agg(F.count("*").alias("click_count"))
    )
    totals = clicks.groupBy("category_id").agg(
        F.sum("click_count").alias("category_clicks")
    )
    top_sessions = top_k_per_group(
        clicks, ["category_id"], [F.desc("click_count"), "session_id"], k
    )
    return top_sessions.select("category_id", "rank", "session_id", "click_count").join(
        totals, "category_id"
    )


def get_top_products_by_city(
    actions: DataFrame, users: DataFrame, k: int = 3
) -> DataFrame:
    """Return each city's top `k` products by clicks. A click counts once per distinct city in its user's profiles."""
    clicks = actions.filter("user_id IS NOT NULL AND click_product_id IS NOT NULL")
    per_user = clicks.groupBy(
        "user_id", F.col("click_product_id").alias("product_id")
    ).count()
    user_cities = users.filter("city != ''").select("user_id", "city").distinct()
    per_city = materialize(
        skew_join(per_user, user_cities, "user_id", traffic=actions)
        .groupBy("city", "product_id")
        .agg(F.sum("count").alias("click_count"), F.count("*").alias("users"))
    )
    totals = per_city.groupBy("city").agg(F.sum("click_count").alias("city_clicks"))
    top_products = top_k_per_group(
        per_city, ["city"], [F.desc("click_count"), "product_id"], k
    ).join(totals, "city")
    share = (F.col("click_count") / F.col("city_clicks")).alias("share")
    return top_products.select(
        "city", "rank", "product_id", "click_count", "users", share
    )


def purchase_funnel(actions: DataFrame) -> DataFrame:
    """Count the sessions per start date that reach each funnel stage in order: search, click, order and payment.

    A session's progress is its number of completed stages. Each hour of a session is reduced to a small transition
    table that maps starting progress to ending progress, and these tables are applied in chronological order.
    """
    num_stages = len(FUNNEL_STAGES)
    stage_conditions = (
        F.col("search_keyword").isNotNull(),
        F.col("click_product_id").isNotNull(),
        has_ids("order_product_ids"),
        has_ids("pay_product_ids"),
    )
    stages = F.array_remove(
        F.array(
            *(
                F.when(condition, stage).otherwise(-1)
                for stage, condition in enumerate(stage_conditions)
            )
        ),
        -1,
    )
    # Events are encoded to sort by second, then stage, so an hour has at most 14,400 distinct values.
    events = F.sort_array(F.collect_set(F.col("second") * num_stages + F.col("stage")))
    hourly_events = (
        filter_valid_times(get_session_actions(actions))
        .withColumn("stage", F.explode_outer(stages))
        .groupBy("session_id", floor_to(F.col("second"), HOUR).alias("hour"))
        .agg(F.min("second").alias("start"), events.alias("events"))
    )

    def advance_funnel(progress: Column, event: Column) -> Column:
        return progress + (F.pmod(event, num_stages) == progress).cast("int")

    transitions = F.transform(
        F.sequence(F.lit(0), F.lit(num_stages)),
        lambda initial: F.aggregate("events", initial, advance_funnel),
    )
    transition_tables = F.sort_array(
        F.collect_list(F.struct("hour", transitions.alias("after")))
    )
    sessions = hourly_events.groupBy("session_id").agg(
        day_of(F.min("start")).alias("start_date"), transition_tables.alias("tables")
    )
    progress = F.aggregate("tables", F.lit(0), lambda acc, table: table["after"][acc])

    daily_counts = (
        sessions.withColumn("progress", progress)
        .groupBy("start_date")
        .agg(
            F.count("*").alias("sessions"),
            *(
                F.count_if(F.col("progress") > stage).alias(name)
                for stage, name in enumerate(FUNNEL_STAGES)
            ),
        )
    )
    return daily_counts.withColumn("conversion", F.try_divide("paid", "searched"))


def unpaid_orders(actions: DataFrame, grace: int = DAY) -> DataFrame:
    """Return ordered products that the user did not pay for within `grace` seconds, with any late payment time."""
    purchase_actions = actions.filter(
        "user_id IS NOT NULL AND (order_product_ids IS NOT NULL OR pay_product_ids IS NOT NULL)"
    )
    product_events = (
        filter_valid_times(parse_actions(purchase_actions))
        .selectExpr(
            "user_id",
            "second",
            "stack(2, true, order_product_ids, false, pay_product_ids) AS (is_order, ids)",
        )
        .selectExpr("user_id", "explode(ids) AS product_id", "second", "is_order")
        .withColumn("paid_at", F.expr("IF(is_order, NULL, second)"))
    )
    return (
        with_following_min(
            product_events,
            ["user_id", "product_id"],
            "second",
            "paid_at",
            purchase_actions,
        )
        .filter(f"is_order AND (paid_at IS NULL OR paid_at - second > {grace:d})")
        .select(
            "user_id",
            from_seconds(F.col("second")).alias("order_time"),
            "product_id",
            from_seconds(F.col("paid_at")).alias("late_payment_time"),
        )
        .distinct()
    )


def attribute_payments_to_searches(
    actions: DataFrame, lookback: int = WEEK
) -> DataFrame:
    """Aggregate payments by the keyword of the user's last search within `lookback` seconds, or null if there is none.

    Ties between searches in the same second go to the keyword that sorts first.
    """
    relevant_actions = actions.filter(
        "user_id IS NOT NULL AND (search_keyword != '' OR pay_product_ids IS NOT NULL)"
    )
    events = filter_valid_times(parse_actions(relevant_actions)).selectExpr(
        "user_id",
        "second",
        "size(pay_product_ids) AS items",
        "IF(search_keyword IS NULL, NULL, struct(-second AS countdown, search_keyword AS keyword)) AS search",
    )
    payments = with_running_extreme(
        events, ["user_id"], ["second"], F.min, "search", relevant_actions
    ).filter("items > 0")
    attributed_keyword = F.when(
        F.col("second") + F.col("search.countdown") <= lookback, F.col("search.keyword")
    )
    return payments.groupBy(attributed_keyword.alias("keyword")).agg(
        F.sum("copies").alias("payments"),
        F.sum(F.col("copies") * F.col("items")).alias("paid_items"),
        F.count_distinct("user_id").alias("buyers"),
    )
