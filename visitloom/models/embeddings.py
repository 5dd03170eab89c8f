"""Product embeddings, trained by factorising the adjacency matrix of consecutively clicked products."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitloom.mining.product_graph import build_click_edges, to_undirected
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import enable_checkpoints, materialize

_INDEX_BUCKETS = 256
_EDGES_PER_BLOCK = 2_000_000


def train_product_embeddings(
    actions: DataFrame, dimensions: int = 32, iterations: int = 6, seed: int = 0
) -> DataFrame:
    """Train a unit-length `embedding` for each clicked product, so that dot products give cosine similarity.

    Products get similar vectors when they are clicked immediately before or after the same products. Implicit-feedback
    ALS runs on the aggregated edges, so its cost depends on the catalogue size rather than the number of clicks.
    """
    edges = materialize(to_undirected(build_click_edges(actions)))
    # ALS needs 32-bit ids. Assign them within hash buckets to avoid a single-partition window.
    bucket = F.pmod(F.hash("source"), _INDEX_BUCKETS)
    als_id = (
        F.row_number().over(Window.partitionBy(bucket).orderBy("source"))
        * _INDEX_BUCKETS
        + bucket
    )
    id_mapping = materialize(
        edges.filter("source = target").select("source", als_id.alias("id"))
    )

    indexed_edges = skew_join(edges, id_mapping.toDF("source", "user"), "source")
    indexed_edges = skew_join(
        indexed_edges, id_mapping.toDF("target", "item"), "target", traffic=edges
    )
    ratings = materialize(
        indexed_edges.selectExpr(
            "user", "item", "log2(1 + greatest(weight, 1)) AS rating"
        )
    )

    edge_count = edges.count()
    if edge_count == 0:
        return id_mapping.selectExpr(
            "source AS product_id", "CAST(NULL AS ARRAY<FLOAT>) AS embedding"
        )
    enable_checkpoints(actions.sparkSession)
    als = ALS(
        rank=dimensions,
        maxIter=iterations,
        implicitPrefs=True,
        alpha=20.0,
        regParam=0.1,
        seed=seed,
    )
    factors = (
        als.setNumBlocks(max(4, edge_count // _EDGES_PER_BLOCK))
        .fit(ratings)
        .itemFactors
    )

    l2_norm = F.expr(
        "sqrt(aggregate(features, 0D, (total, x) -> total + double(x) * x))"
    )
    unit_vector = F.expr(
        "transform(features, x -> float(nvl(try_divide(x, length), 0)))"
    )
    vectors = factors.withColumn("length", l2_norm).join(id_mapping, "id")
    return vectors.select(
        F.col("source").alias("product_id"), unit_vector.alias("embedding")
    )
