"""Level-wise (Apriori-style) mining of frequent product itemsets and category sequences."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitloom.functions.text import comma_joined
from visitloom.functions.times import DAY, floor_to
from visitloom.operators.actions import parse_actions
from visitloom.operators.trails import steps
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import materialize
from visitloom.plans.pairs import generate_basket_pairs


def mine_frequent_order_itemsets(
    actions: DataFrame, min_baskets: int = 3, support_divisor: int = 2000
) -> DataFrame:
    """Return frequent product pairs and triples, with their lift.

    An itemset must occur in at least `min_baskets` orders and at least `1 / support_divisor` of all orders.
    """
    baskets = materialize(
        parse_actions(actions.filter("order_product_ids IS NOT NULL"))
        .groupBy(F.sort_array(F.array_distinct("order_product_ids")).alias("items"))
        .agg(F.count("*").alias("copies"))
        .withColumn("basket", F.unhex(F.md5(comma_joined("items"))))
    )
    total_orders = (
        baskets.filter("size(items) > 0").agg(F.sum("copies")).first()[0] or 1
    )
    min_support = max(min_baskets, -(-total_orders // support_divisor))

    def find_frequent(occurrences: DataFrame, *columns: str) -> DataFrame:
        return (
            occurrences.groupBy(*columns)
            .agg(F.sum("copies").alias("baskets"))
            .filter(F.col("baskets") >= min_support)
        )

    def filter_frequent_pairs(occurrences: DataFrame) -> DataFrame:
        return skew_join(
            occurrences,
            pairs.drop("baskets"),
            "item_a",
            "left_semi",
            also_on=["item_b"],
        )

    basket_items = baskets.select(
        "basket",
        "copies",
        F.size("items").alias("size"),
        F.explode("items").alias("item"),
    )
    frequent_items = materialize(find_frequent(basket_items, "item"))
    basket_items = skew_join(
        basket_items.filter("size > 1"),
        frequent_items.select("item"),
        "item",
        "left_semi",
    )
    pair_occurrences = generate_basket_pairs(basket_items, ["basket", "copies"])
    pairs = materialize(find_frequent(pair_occurrences, "item_a", "item_b"))

    # Generate candidate triples by combining frequent pairs in the same basket that share their smaller item.
    extensions = filter_frequent_pairs(pair_occurrences).withColumnsRenamed(
        {"item_a": "smallest", "item_b": "item"}
    )
    triple_occurrences = filter_frequent_pairs(
        generate_basket_pairs(materialize(extensions), ["basket", "copies", "smallest"])
    )
    triples = find_frequent(triple_occurrences, "smallest", "item_a", "item_b")

    itemsets = pairs.selectExpr(
        "array(item_a, item_b) AS items", "baskets"
    ).unionByName(
        triples.selectExpr("array(smallest, item_a, item_b) AS items", "baskets")
    )
    return (
        itemsets.withColumn("item", F.explode("items"))
        .join(
            frequent_items.select(
                "item", (F.col("baskets") / total_orders).alias("share")
            ),
            "item",
        )
        .groupBy(
            comma_joined("items").alias("products"),
            F.size("items").alias("size"),
            "baskets",
        )
        .agg((F.col("baskets") / total_orders / F.product("share")).alias("lift"))
    )


def mine_frequent_category_sequences(
    actions: DataFrame,
    max_length: int = 4,
    min_sessions: int = 5,
    support_divisor: int = 200,
) -> DataFrame:
    """Return frequent sequences of two or more category clicks, with strictly increasing times and gaps allowed.

    A session supports an extended sequence if it clicks the appended category after first completing the prefix. A
    session's clicks are never collected into one row: each row holds the distinct seconds for one category and day.
    """
    if max_length < 2:
        raise ValueError("max_length must be at least 2")
    clicks = materialize(
        steps(actions, "click_category_id")
        .withColumnRenamed("click_category_id", "category")
        .groupBy("session_id", "category", floor_to(F.col("second"), DAY).alias("day"))
        .agg(
            F.collect_set("second").alias("seconds"),
            F.max("second").alias("last_second"),
        )
        .withColumn(
            "is_last_day",
            F.col("day")
            == F.max("day").over(Window.partitionBy("session_id", "category")),
        )
    )
    total_sessions = clicks.select("session_id").distinct().count()

    def find_frequent(occurrences: DataFrame, column: str) -> DataFrame:
        counts = (
            occurrences.filter("is_last_day")
            .groupBy(column)
            .agg(F.count("*").alias("sessions"))
        )
        return materialize(
            counts.filter(
                F.col("sessions")
                >= max(min_sessions, -(-total_sessions // support_divisor))
            )
        )

    clicks = skew_join(
        clicks,
        find_frequent(clicks, "category").select("category"),
        "category",
        "left_semi",
    )
    matches = clicks.withColumns(
        {"sequence": F.array("category"), "completed_at": F.array_min("seconds")}
    )
    levels = []
    while len(levels) < max_length - 1 and not (levels and levels[-1].isEmpty()):
        prefixes = matches.groupBy("session_id", "sequence").agg(
            F.min("completed_at").alias("completed_at")
        )
        candidates = (
            skew_join(clicks, materialize(prefixes), "session_id", traffic=actions)
            .filter("last_second > completed_at")
            .withColumn("sequence", F.array_append("sequence", F.col("category")))
        )
        levels.append(find_frequent(candidates, "sequence"))
        next_click = F.expr(
            "array_min(filter(seconds, second -> second > completed_at))"
        )
        matches = candidates.join(levels[-1], "sequence", "left_semi").withColumn(
            "completed_at", next_click
        )

    return reduce(DataFrame.unionByName, levels).select(
        comma_joined("sequence").alias("categories"),
        F.size("sequence").alias("length"),
        "sessions",
    )
