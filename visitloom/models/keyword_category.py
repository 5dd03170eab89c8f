"""Predict the product category of a search keyword with a decision list.

Each keyword feature (raw text, normalized text, words and character trigrams) maps to one rule: its most frequent
category in the training data. The highest-confidence rule among a keyword's features gives the prediction.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.functions.times import MINUTE, day_start_seconds
from visitloom.operators.actions import get_session_actions, filter_valid_times
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import materialize
from visitloom.plans.ordering import with_following_min

# Feature type -> (SQL expression over `keyword` or its normalized form `folded`, confidence weight of its rules).
_FEATURE_SPECS = {
    "text": ("array(keyword)", 1.0),
    "spelling": ("array(folded)", 1.0),
    "word": ("split(folded, ' ')", 0.9),
    "trigram": (
        "regexp_extract_all(concat(' ', folded, ' '), '(?s)(?=(...))', 1)",
        0.6,
    ),
}


def label_searches(actions: DataFrame, max_gap_seconds: int = 5 * MINUTE) -> DataFrame:
    """Label searches with the `category` of the next click within `max_gap_seconds`, weighted by `examples`."""
    searches_and_clicks = actions.filter(
        "search_keyword != '' OR click_category_id IS NOT NULL"
    )
    events = filter_valid_times(get_session_actions(searches_and_clicks)).selectExpr(
        "session_id",
        "second",
        "search_keyword AS keyword",
        "IF(click_category_id IS NULL, NULL, struct(second, click_category_id AS category)) AS click",
    )
    searches = with_following_min(
        events, ["session_id"], "second", "click", actions, strict=True
    ).filter("keyword IS NOT NULL")
    labeled = searches.filter(
        F.col("click.second") - F.col("second") <= max_gap_seconds
    )
    return labeled.selectExpr(
        "second", "keyword", "click.category", "copies AS examples"
    )


def evaluate_keyword_categories(actions: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on searches before `cutoff` and return the example count, prediction and hits per keyword for the rest."""
    is_training = (F.col("second") < day_start_seconds(cutoff)).alias("is_training")
    counts = label_searches(actions).groupBy(is_training, "keyword", "category")
    counts = materialize(counts.agg(F.sum("examples").alias("examples")))
    holdout = counts.filter("NOT is_training")
    return (
        holdout.join(predict_category(counts.filter("is_training"), holdout), "keyword")
        .groupBy("keyword", "predicted_category")
        .agg(
            F.sum("examples").alias("examples"),
            F.expr("sum(IF(category = predicted_category, examples, 0)) AS hits"),
        )
        .select("keyword", "examples", "predicted_category", "hits")
    )


def predict_category(training: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return a `predicted_category` per distinct `keyword`, using the most frequent category if no feature matches."""
    most_frequent_category = F.expr("min_by(category, (-examples, category))")
    rules = materialize(
        _extract_features(training)
        .groupBy("clue", "trust", "category")
        .agg(F.sum("examples").alias("examples"))
        .groupBy("clue")
        .agg(
            most_frequent_category.alias("category"),
            F.expr("max(trust * examples) / (sum(examples) + 1) AS reliability"),
        )
    )
    fallback = (
        training.groupBy("category")
        .agg(F.sum("examples").alias("examples"))
        .agg(most_frequent_category)
        .scalar()
    )
    return (
        skew_join(
            _extract_features(keywords.select("keyword").distinct()),
            rules,
            "clue",
            "left",
        )
        .groupBy("keyword")
        .agg(
            F.expr(
                "min_by(category, (-reliability, category)) FILTER (WHERE category IS NOT NULL) AS category"
            )
        )
        .select("keyword", F.coalesce("category", fallback).alias("predicted_category"))
    )


def _extract_features(df: DataFrame) -> DataFrame:
    feature_structs = ", ".join(
        f"('{kind}', array_distinct({expr}), {weight}D)"
        for kind, (expr, weight) in _FEATURE_SPECS.items()
    )
    return (
        df.withColumn(
            "folded", F.trim(F.regexp_replace(F.lower("keyword"), r"(?U)\W+", " "))
        )
        .selectExpr("*", f"inline(array({feature_structs})) AS (kind, texts, trust)")
        .withColumn("text", F.explode("texts"))
        .select(*df.columns, F.xxhash64("kind", "text").alias("clue"), "trust")
    )
