"""Logistic regression on SQL feature expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label_col: str
) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts the boolean column `label_col`.

    As in Laplace smoothing, one all-zero example per class acts as a prior. The fit therefore succeeds even when the
    training set is empty or contains a single class.
    """
    observed = examples.select(
        _assemble_features(features).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        _assemble_features(["0"] * len(features)), F.expr("double(id)")
    )
    return LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=50, tol=1e-5
    ).fit(observed.union(prior))


def with_score(
    model: LogisticRegressionModel, df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add `score`, the predicted probability of the positive class."""
    scored = model.transform(df.withColumn("features", _assemble_features(features)))
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("score")
    )


def _assemble_features(features: Sequence[str]) -> Column:
    return array_to_vector(
        F.expr(f"CAST(array({', '.join(features)}) AS ARRAY<DOUBLE>)")
    )
