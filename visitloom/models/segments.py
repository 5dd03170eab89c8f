"""User segmentation by search, click, order and payment counts."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.operators.actions import has_ids, parse_actions
from visitloom.plans.lineage import materialize


def segment_users(
    actions: DataFrame, num_segments: int = 6, num_restarts: int = 3
) -> DataFrame:
    """Return each user's four activity counts and `segment`, assigned by k-means on the log1p-transformed counts.

    Users with identical counts are fitted as one weighted point, which leaves far fewer points than users.
    The restart with the lowest sum of squared errors is selected.
    """
    counts = {
        "searches": F.count("search_keyword"),
        "product_clicks": F.count("click_product_id"),
        "order_actions": F.count_if(has_ids("order_product_ids")),
        "payments": F.count_if(has_ids("pay_product_ids")),
    }
    users = materialize(
        parse_actions(actions.filter("user_id IS NOT NULL"))
        .groupBy("user_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))

    feature_vector = array_to_vector(F.array(*map(F.log1p, counts)))
    weighted_points = materialize(users.groupBy(*counts).count()).withColumn(
        "features", feature_vector
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            initSteps=4,
            tol=0.01,
            seed=seed,
        )
        return kmeans.fit(weighted_points)

    with ThreadPoolExecutor(num_restarts) as pool:
        futures = [
            pool.submit(inheritable_thread_target(users.sparkSession)(fit_kmeans), seed)
            for seed in range(num_restarts)
        ]
    best_model = min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(users.withColumn("features", feature_vector)).drop(
        "features"
    )
