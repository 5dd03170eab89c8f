"""Predict a visitor's next page from the last two with a smoothed second-order Markov model."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitloom.functions.times import day_start_seconds
from visitloom.operators.trails import steps, with_previous_steps
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import materialize

# Total pseudo-count given to a page's first-order distribution when smoothing the second-order transition counts.
_BACKOFF_TRANSITIONS = 20


def evaluate_next_page(actions: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on sessions whose first view is before `cutoff` and return cases and hits per context for the rest."""
    transitions = materialize(_count_transitions(actions, day_start_seconds(cutoff)))
    holdout = transitions.filter("NOT is_training")
    predictions = predict_next_page(transitions.filter("is_training"), holdout)
    return (
        predictions.groupBy("previous_page", "page_id", "predicted_page")
        .agg(
            F.sum("moves").alias("cases"),
            F.expr("sum(IF(next_page = predicted_page, moves, 0)) AS hits"),
        )
        .select("previous_page", "page_id", "cases", "predicted_page", "hits")
    )


def predict_next_page(training: DataFrame, contexts: DataFrame) -> DataFrame:
    """Add `predicted_page` to each (`previous_page`, `page_id`) context, using the transition counts in `training`.

    An unseen context backs off to its page's most frequent successor, and an unseen page to the most frequent overall.
    """
    successors = training.groupBy("page_id", "next_page").agg(
        F.sum("moves").alias("moves")
    )
    prior = (
        _BACKOFF_TRANSITIONS
        * F.col("moves")
        / F.sum("moves").over(Window.partitionBy("page_id"))
    )
    successors = successors.select("page_id", "next_page", prior.alias("prior"))

    def select_top_candidate(score_expr: str) -> Column:
        return F.expr(f"min(struct(-({score_expr}) AS weakness, next_page))")

    by_page = successors.groupBy("page_id").agg(
        select_top_candidate("prior").alias("by_page")
    )
    context = F.struct("previous_page", "page_id")
    by_context = (
        training.join(successors, ["page_id", "next_page"])
        .groupBy(context.alias("context"))
        .agg(select_top_candidate("moves + prior").alias("by_context"))
    )
    fallback = (
        training.groupBy("next_page")
        .agg(F.sum("moves").alias("moves"))
        .agg(select_top_candidate("moves")["next_page"])
        .scalar()
    )

    joined = (
        contexts.withColumn("context", context)
        .join(by_context, "context", "left")
        .join(by_page, "page_id", "left")
    )
    predicted_page = F.coalesce(F.least("by_context", "by_page")["next_page"], fallback)
    return joined.select(*contexts.columns, predicted_page.alias("predicted_page"))


def _count_transitions(actions: DataFrame, cutoff_seconds: int) -> DataFrame:
    views = steps(actions, "page_id").withColumn(
        "is_early", F.col("second") < cutoff_seconds
    )
    sessions_spanning_cutoff = materialize(
        views.groupBy("session_id")
        .agg((F.min("is_early") != F.max("is_early")).alias("straddles"))
        .filter("straddles")
    )
    views = skew_join(
        views, sessions_spanning_cutoff, "session_id", "left", traffic=actions
    )
    views = views.withColumn("is_training", F.coalesce("straddles", "is_early")).drop(
        "straddles", "is_early"
    )
    return (
        with_previous_steps(actions, "page_id", depth=2, among=views)
        .filter("page_id_back1 IS NOT NULL")
        .groupBy("is_training", "page_id_back2", "page_id_back1", "page_id")
        .agg(F.sum("copies"))
        .toDF("is_training", "previous_page", "page_id", "next_page", "moves")
    )
