"""Seeded generators of synthetic users and actions for tests.

Random values are hashes of the seed and the row key, so the output does not depend on partitioning or retries.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitloom.functions.times import HOUR, from_seconds, day_start_seconds
from visitloom.plans.hot_keys import get_shuffle_partitions
from visitloom.schemas import RAW_ACTIONS_SCHEMA

# Cardinality of each generated attribute.
NUM_PAGES = 10
NUM_KEYWORDS = 10
NUM_CATEGORIES = 100
NUM_PRODUCTS = 100
NUM_AGES = 60
NUM_OCCUPATIONS = 100
NUM_CITIES = 100
MAX_STEPS = 21


def generate_users(user_ids_df: DataFrame, seed: int = 0) -> DataFrame:
    """Generate a synthetic profile for each row's `user_id`."""

    def random_int(attribute: str, cardinality: int) -> Column:
        return _seeded_random_int(seed, attribute, cardinality, "user_id")

    return user_ids_df.select(
        "user_id",
        F.concat(F.lit("user"), "user_id").alias("username"),
        F.concat(F.lit("name"), "user_id").alias("name"),
        random_int("age", NUM_AGES).cast("int").alias("age"),
        F.concat(
            F.lit("professional"), random_int("professional", NUM_OCCUPATIONS)
        ).alias("professional"),
        F.concat(F.lit("city"), random_int("city", NUM_CITIES)).alias("city"),
        F.when(random_int("sex", 2) == 0, "male").otherwise("female").alias("sex"),
    )


def generate_actions(
    user_ids_df: DataFrame, day: dt.date, sessions_per_user: int = 10, seed: int = 0
) -> DataFrame:
    """Generate one day of synthetic raw actions for each row's `user_id`.

    Each session falls within one clock hour, and each action is a search, a click, an order or a payment with equal
    probability.
    """
    if sessions_per_user < 1:
        raise ValueError("sessions_per_user must be at least 1")
    # Repartition before exploding: the row count grows about 100x, so the input has too few partitions.
    repartitioned_df = user_ids_df.select("user_id").repartition(
        get_shuffle_partitions(user_ids_df.sparkSession), F.xxhash64("user_id")
    )
    visits_df = repartitioned_df.withColumn(
        "visit", F.explode(F.sequence(F.lit(1), F.lit(sessions_per_user)))
    )
    sessions_df = visits_df.withColumn(
        "session_id", F.md5(F.concat_ws("/", F.lit(seed), "user_id", "visit"))
    )
    steps_df = sessions_df.withColumn(
        "step",
        F.explode(
            F.sequence(
                F.lit(0), _seeded_random_int(seed, "steps", MAX_STEPS, "session_id")
            )
        ),
    )

    def random_int(attribute: str, cardinality: int) -> Column:
        return _seeded_random_int(seed, attribute, cardinality, "session_id", "step")

    epoch_seconds = (
        day_start_seconds(day)
        + _seeded_random_int(seed, "hour", 24, "session_id") * HOUR
        + random_int("second", HOUR)
    )
    is_search, is_click, is_order, is_payment = (
        random_int("kind", 4) == action_type for action_type in range(4)
    )
    category_id = random_int("category", NUM_CATEGORIES)
    product_id = random_int("product", NUM_PRODUCTS)
    columns = {
        "date": F.lit(day.isoformat()),
        "page_id": random_int("page", NUM_PAGES),
        "action_time": from_seconds(epoch_seconds).cast("string"),
        "search_keyword": F.when(
            is_search, F.concat(F.lit("keyword"), random_int("keyword", NUM_KEYWORDS))
        ),
        "click_category_id": F.when(is_click, category_id),
        "click_product_id": F.when(is_click, product_id),
        "order_category_ids": F.when(is_order, category_id.cast("string")),
        "order_product_ids": F.when(is_order, product_id.cast("string")),
        "pay_category_ids": F.when(is_payment, category_id.cast("string")),
        "pay_product_ids": F.when(is_payment, product_id.cast("string")),
    }
    return steps_df.withColumns(columns).select(*RAW_ACTIONS_SCHEMA.names)


def _seeded_random_int(
    seed: int, attribute: str, cardinality: int, *key_columns: str
) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(attribute), *key_columns), cardinality)
