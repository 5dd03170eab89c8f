"""Session anomaly scoring, using all sessions in the log as the baseline."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitloom.operators.actions import has_ids
from visitloom.operators.sessions import aggregate_sessions
from visitloom.operators.trails import with_previous_steps
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import materialize

ANOMALY_COMPONENTS = ("pace", "path", "mix")


def score_session_anomalies(actions: DataFrame) -> DataFrame:
    """Return each session's three anomaly components, their combined `score`, and the dominant one as `reason`.

    `pace` measures the time between page views and is negative for short intervals. `path` measures the rarity of page
    transitions. `mix` measures deviations in the rates of searches, clicks, orders and payments. All are in standard
    errors, so short sessions do not score high by chance, while long, consistently anomalous ones do score high.
    """
    sessions = (
        _score_action_mix(actions)
        .join(_score_pace_and_path(actions), "session_id", "left")
        .fillna(0.0, list(ANOMALY_COMPONENTS))
    )
    reason = F.greatest(
        *(
            F.struct(F.abs(component).alias("size"), F.lit(component).alias("name"))
            for component in ANOMALY_COMPONENTS
        )
    )
    score = _l2_norm([F.col(component) for component in ANOMALY_COMPONENTS])
    return sessions.select(
        "session_id",
        "user_id",
        "step_length",
        *ANOMALY_COMPONENTS,
        score.alias("score"),
        reason["name"].alias("reason")
    )


def _score_pace_and_path(actions: DataFrame) -> DataFrame:
    transitions = materialize(
        with_previous_steps(actions, "page_id")
        .filter("page_id_back1 IS NOT NULL")
        .selectExpr(
            "session_id",
            "page_id_back1",
            "page_id",
            "copies",
            "ln(1 + second - second_back1) AS pace",
        )
    )
    transition_stats = transitions.groupBy("page_id_back1", "page_id").agg(
        F.sum("copies").alias("copies")
    )
    surprisal = F.log(
        F.sum("copies").over(Window.partitionBy("page_id_back1")) / F.col("copies")
    )
    transition_stats = materialize(
        transition_stats.withColumn("path", surprisal).drop("copies")
    )
    transitions = skew_join(
        transitions, transition_stats, "page_id", also_on=["page_id_back1"]
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("copies")) / F.sum("copies")

    components = {name: F.col(name) for name in ("pace", "path")}
    moments = transitions.agg(
        *(
            F.array(weighted_mean(value), weighted_mean(value**2)).alias(name)
            for name, value in components.items()
        )
    ).first()
    return transitions.groupBy("session_id").agg(
        *(
            _z_score(weighted_mean(value), F.sum("copies"), *moments[name]).alias(name)
            for name, value in components.items()
        )
    )


def _score_action_mix(actions: DataFrame) -> DataFrame:
    action_counts = {
        "searches": F.count("search_keyword"),
        "clicks": F.count("click_product_id"),
        "orders": F.count_if(has_ids("order_product_ids")),
        "payments": F.count_if(has_ids("pay_product_ids")),
    }
    sessions = aggregate_sessions(
        actions, *(count.alias(name) for name, count in action_counts.items())
    )
    sessions = materialize(
        sessions.select("session_id", "user_id", "step_length", *action_counts)
    )
    step_count = F.col("step_length")
    rates = sessions.agg(
        *((F.sum(name) / F.sum(step_count)).alias(name) for name in action_counts)
    ).first()
    z_scores = [
        _z_score(F.col(name) / step_count, step_count, rates[name], rates[name])
        for name in action_counts
    ]
    return sessions.withColumn("mix", _l2_norm(z_scores))


def _z_score(
    sample_mean: Column,
    sample_size: Column,
    mean: float | None,
    mean_square: float | None,
) -> Column:
    """Return the z-score of a sample mean against the population mean, or 0 if there is no variance."""
    variance = 0.0 if mean is None else mean_square - mean**2
    return (
        (sample_mean - mean) * F.sqrt(sample_size / variance)
        if variance > 1e-12
        else F.lit(0.0)
    )


def _l2_norm(components: list[Column]) -> Column:
    return F.sqrt(reduce(operator.add, (component**2 for component in components)))
