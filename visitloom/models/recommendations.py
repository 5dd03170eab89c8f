"""Product recommendations based on category affinity and product popularity.

A user is modelled as choosing a product group (the `shelf` column), then a product in proportion to its user count.
Each category is a group, weighted by how many of its products the user clicked. A global group has a fixed weight.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import materialize
from visitloom.plans.ordering import with_running_total
from visitloom.plans.ranking import top_k_per_group

_GLOBAL_GROUP = "shop"
_GLOBAL_WEIGHT = 10
# Added to each group's click total to avoid overestimating the only product in a low-traffic category.
_GROUP_SMOOTHING = 10


def recommend_products(actions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` unclicked products for each user with at least one click.

    If a user clicked n products in a group, its top n + k contain the k best unclicked ones. Limiting candidates to
    those gives the top k scores of the whole catalogue, at a cost proportional to the number of clicks.
    """
    clicks = materialize(
        actions.filter("user_id IS NOT NULL AND click_product_id IS NOT NULL")
        .groupBy("user_id", F.col("click_product_id").alias("product_id"))
        .agg(F.min("click_category_id").alias("category"))
    )
    ranked_products = materialize(_rank_products_by_popularity(clicks))

    affinities = (
        skew_join(clicks, ranked_products, "product_id")
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("clicked"))
    )
    candidate_ranks = affinities.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.col("clicked") + k))
    )
    category_score = F.when(
        F.col("shelf") != _GLOBAL_GROUP, F.col("clicked") * F.col("shelf_share")
    ).otherwise(0)
    candidates = skew_join(
        candidate_ranks, ranked_products, "shelf", also_on=["place"]
    ).select(
        "user_id",
        "product_id",
        (category_score + _GLOBAL_WEIGHT * F.col("shop_share")).alias("score"),
    )

    unclicked = (
        candidates.unionByName(clicks.drop("category"), allowMissingColumns=True)
        .groupBy("user_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.col("score").isNull()).alias("is_clicked"),
        )
        .filter("NOT is_clicked")
    )
    recommendations = top_k_per_group(
        unclicked, ["user_id"], [F.desc("score"), "product_id"], k
    )
    return recommendations.select("user_id", "rank", "product_id", "score")


def _rank_products_by_popularity(clicks: DataFrame) -> DataFrame:
    """Return each product's popularity rank and click share, globally and within its category if it has one."""
    products = clicks.groupBy("product_id").agg(
        F.count("*").alias("users"), F.min("category").alias("category")
    )
    product_groups = materialize(
        products.withColumn(
            "shelf",
            F.explode(F.array(F.col("category").cast("string"), F.lit(_GLOBAL_GROUP))),
        )
        .filter("shelf IS NOT NULL")
        .drop("category")
    )
    # Break ties by hash so that the many long-tail products with equal user counts can also be ranked in buckets.
    sort_key = F.pmod(F.hash("product_id"), 1024) / 1024 - F.col("users")
    ranked = product_groups.withColumns({"unpopularity": sort_key, "place": F.lit(1)})
    ranked = with_running_total(
        ranked, ["shelf"], ["unpopularity", "product_id"], "place", width=1 / 16
    )
    totals = product_groups.groupBy("shelf").agg(F.sum("users").alias("shelf_users"))
    return skew_join(ranked, totals, "shelf", traffic=product_groups).select(
        "product_id",
        "shelf",
        "place",
        (F.col("users") / (F.col("shelf_users") + _GROUP_SMOOTHING)).alias(
            "shelf_share"
        ),
        (F.col("users") / totals.agg(F.max("shelf_users")).scalar()).alias(
            "shop_share"
        ),
    )
