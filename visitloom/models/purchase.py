"""Predict a session's order probability from its searches and clicks and the user's profile and history."""

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.functions.times import day_start_seconds, to_seconds
from visitloom.models.logistic import fit_logistic, with_score
from visitloom.operators.actions import has_ids
from visitloom.operators.sessions import aggregate_sessions
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import materialize

# To avoid target leakage, no feature uses the session's own orders, payments, pages or row count.
FEATURES = (
    "ln(1 + searches)",
    "ln(1 + clicks)",
    "pow(ln(1 + clicks), 2)",
    "nvl(surplus_orders / (past_sessions + 10), 0)",
    "nvl(ln(age / 30), 0)",
    "nvl(female - 0.5, 0)",
)


def get_shopping_sessions(actions: DataFrame) -> DataFrame:
    """Return search and click counts and the `ordered` label for sessions with a start time and a product click."""
    sessions = aggregate_sessions(
        actions,
        F.count("search_keyword").alias("searches"),
        F.count("click_product_id").alias("clicks"),
        F.bool_or(has_ids("order_product_ids")).alias("ordered"),
    )
    shopping_sessions = sessions.filter("start_time IS NOT NULL AND clicks > 0")
    return shopping_sessions.select(
        "session_id", "user_id", "start_time", "searches", "clicks", "ordered"
    )


@dataclass(frozen=True)
class PurchaseModel:
    """A fitted logistic regression and a snapshot of the user features at training time."""

    regression: LogisticRegressionModel
    known_users: DataFrame

    @classmethod
    def fit(cls, sessions: DataFrame, users: DataFrame) -> "PurchaseModel":
        """Fit on `get_shopping_sessions` output. `surplus_orders` is a user's orders in excess of the overall rate."""
        order_rate = sessions.agg(F.avg(F.col("ordered").cast("int"))).first()[0] or 0.0
        residual = F.col("ordered").cast("int") - order_rate
        user_history = sessions.groupBy("user_id").agg(
            F.count("*").alias("past_sessions"), F.sum(residual).alias("surplus_orders")
        )
        profiles = users.groupBy("user_id").agg(
            F.expr("avg(age) FILTER (WHERE age BETWEEN 1 AND 110) AS age"),
            F.expr("avg(int(sex = 'female')) AS female"),
        )
        known_users = materialize(
            user_history.join(profiles, "user_id", "full").filter("user_id IS NOT NULL")
        )

        # Leave-one-out encoding: exclude each example from its user's history, as sessions scored later are not in it.
        examples = skew_join(sessions, known_users, "user_id", "left").withColumns(
            {
                "past_sessions": F.col("past_sessions") - 1,
                "surplus_orders": F.col("surplus_orders") - residual,
            }
        )
        return cls(fit_logistic(examples, FEATURES, "ordered"), known_users)

    def score(self, sessions: DataFrame) -> DataFrame:
        """Add `score`, the predicted order probability, to `get_shopping_sessions` output."""
        enriched = skew_join(sessions, self.known_users, "user_id", "left")
        return with_score(self.regression, enriched, FEATURES).select(
            *sessions.columns, "score"
        )

    def save(self, path: str) -> None:
        self.regression.save(f"{path}/regression")
        self.known_users.write.parquet(f"{path}/known_users")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PurchaseModel":
        return cls(
            LogisticRegressionModel.load(f"{path}/regression"),
            spark.read.parquet(f"{path}/known_users"),
        )


def score_later_sessions(
    actions: DataFrame, users: DataFrame, cutoff: dt.date, model_path: str
) -> DataFrame:
    """Fit on sessions that start before `cutoff`, save the model to `model_path`, and score the remaining sessions."""
    sessions = materialize(get_shopping_sessions(actions))
    is_training = to_seconds(F.col("start_time")) < day_start_seconds(cutoff)
    model = PurchaseModel.fit(sessions.filter(is_training), users)
    model.save(model_path)
    return model.score(sessions.filter(~is_training)).select(
        "session_id", "ordered", "score"
    )
