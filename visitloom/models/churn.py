"""Churn prediction: the probability that a known user is inactive over the coming days."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.models.logistic import fit_logistic, with_score
from visitloom.operators.actions import filter_valid_dates, parse_actions
from visitloom.plans.lineage import materialize

FEATURES = (
    "ln(1 + days_idle)",
    "ln(1 + days_in_week)",
    "ln(1 + days_in_month)",
    "ln(1 + actions_in_month)",
)


def predict_churn(actions: DataFrame, as_of: dt.date, horizon: int = 7) -> DataFrame:
    """Return the churn probability and actual outcome for each user seen by `as_of`.

    Churn means no actions in the next `horizon` days. The model is trained on a snapshot from one horizon earlier,
    whose labels are known by `as_of`. Later actions affect only the `churned` label.
    """
    training_cutoff = as_of - dt.timedelta(days=horizon)
    user_features = materialize(
        filter_valid_dates(parse_actions(actions.filter("user_id IS NOT NULL")))
        .groupBy("user_id", "date")
        .count()
        .withColumn("as_of", F.explode(F.lit([training_cutoff, as_of])))
        .withColumn("days_ago", F.datediff("as_of", "date").cast("bigint"))
        .groupBy("user_id", "as_of")
        .agg(
            F.expr("min(days_ago) FILTER (WHERE days_ago >= 0) AS days_idle"),
            F.expr("count_if(days_ago BETWEEN 0 AND 6) AS days_in_week"),
            F.expr("count_if(days_ago BETWEEN 0 AND 27) AS days_in_month"),
            F.expr("sum(IF(days_ago BETWEEN 0 AND 27, count, 0)) AS actions_in_month"),
            F.expr(f"count_if(-days_ago BETWEEN 1 AND {horizon:d}) = 0 AS churned"),
        )
        .filter("days_idle IS NOT NULL")
    )
    model = fit_logistic(
        user_features.filter(F.col("as_of") == training_cutoff), FEATURES, "churned"
    )
    scored = with_score(model, user_features.filter(F.col("as_of") == as_of), FEATURES)
    return scored.select("user_id", "days_idle", "churned", "score")
