"""The probability that a visitor on a page eventually pays, modelled as an absorbing Markov chain over pages."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitloom.operators.actions import has_ids, get_session_actions, filter_valid_times
from visitloom.operators.trails import steps, with_previous_steps
from visitloom.plans.joins import skew_join
from visitloom.plans.lineage import Stage, materialize, staging

_CHECKPOINT_INTERVAL = 8


def page_payment_probability(actions: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Return each page's transition count (`moves`) and the probability that a random walk from it ends in a payment.

    The walk follows observed transitions until a payment or an exit. The probability is within the relative
    `tolerance` of its limit, and exactly 0 if no payment is reachable.
    """
    with staging(actions.sparkSession) as stage:
        transitions = stage(_count_transitions(actions))
        pages = transitions.groupBy("page_id").agg(F.sum("moves").alias("moves"))
        return materialize(
            pages.join(
                _solve_pay_probabilities(transitions, tolerance, stage), "page_id"
            )
        )


def _count_transitions(actions: DataFrame) -> DataFrame:
    """Count the transitions (`moves`) from `page_id` to `next_page`, and those that end in a payment (`paid`).

    A null `next_page` marks the end of a path. A session's path is truncated just before its first payment.
    """
    payments = filter_valid_times(
        get_session_actions(actions).filter(has_ids("pay_product_ids"))
    )
    first_payments = payments.groupBy("session_id").agg(
        F.min("second").alias("paid_at")
    )
    paths = (
        skew_join(
            steps(actions, "page_id"),
            first_payments,
            "session_id",
            "left",
            traffic=actions,
        )
        .filter("paid_at IS NULL OR second < paid_at")
        .withColumn("pays", F.col("paid_at").isNotNull())
        .drop("paid_at")
    )
    incoming_and_terminal = "stack(2, page_id_back1, page_id, copies, false, page_id, NULL, bigint(is_last), pays)"
    return (
        with_previous_steps(actions, "page_id", among=paths)
        .selectExpr(f"{incoming_and_terminal} AS (page_id, next_page, moves, pays)")
        .filter("page_id IS NOT NULL AND moves > 0")
        .groupBy("page_id", "next_page")
        .agg(F.sum("moves").alias("moves"), F.count_if("pays").alias("paid"))
    )


def _solve_pay_probabilities(
    transitions: DataFrame, tolerance: float, stage: Stage
) -> DataFrame:
    """Iterate the absorption probabilities until the remaining error is within `tolerance`.

    For each page, the state holds the probability of payment so far (`paid`), of payment in the `latest` and `previous`
    steps, and of not yet being absorbed (`going`). Bounds on the ratio `latest / previous` across all pages also hold
    for every later step, so two geometric series bound the remaining payment probability.
    """
    # Drop self-loops: they do not affect the result and only slow convergence.
    outgoing = transitions.filter("NOT (next_page <=> page_id)")
    total = F.sum("moves").over(Window.partitionBy("page_id"))
    transition_probs = outgoing.withColumns(
        {"share": F.col("moves") / total, "pays": F.col("paid") / total}
    )
    transition_probs = stage(transition_probs.drop("moves", "paid"))

    state = transition_probs.selectExpr(
        "page_id", "0D AS paid", "0D AS latest", "0D AS previous", "1D AS going"
    ).distinct()
    for step in count(1):
        next_page_state = state.withColumnRenamed("page_id", "next_page").hint(
            "shuffle_hash"
        )
        direct_pay_flags = {
            "paid": True,
            "latest": step == 1,
            "previous": step == 2,
            "going": False,
        }
        agg_exprs = (
            f"sum({flag:d} * pays + share * nvl({name}, 0)) AS {name}"
            for name, flag in direct_pay_flags.items()
        )
        state = (
            transition_probs.join(next_page_state, "next_page", "left")
            .groupBy("page_id")
            .agg(*map(F.expr, agg_exprs))
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            state = stage(state)
            if (pay_probs := _extrapolate_if_converged(state, tolerance)) is not None:
                return pay_probs


def _extrapolate_if_converged(state: DataFrame, tolerance: float) -> DataFrame | None:
    ratio = F.expr("IF(previous = 0 AND latest > 0, 1, try_divide(latest, previous))")
    is_newly_reached = F.expr("latest > 0 AND latest = paid")
    min_ratio, max_ratio, any_newly_reached = state.agg(
        F.min(ratio), F.max(ratio), F.bool_or(is_newly_reached)
    ).first()
    min_ratio = min_ratio or 0.0
    max_ratio = max_ratio or 0.0
    if any_newly_reached or min_ratio >= 1:
        return None
    lower_bound = F.col("latest") * (min_ratio / (1 - min_ratio))
    upper_bound = (
        F.least("going", F.col("latest") * (max_ratio / (1 - max_ratio)))
        if max_ratio < 1
        else F.col("going")
    )
    if not state.filter(
        (F.col("paid") > 0) & (upper_bound - lower_bound > tolerance * F.col("paid"))
    ).isEmpty():
        return None
    return state.select(
        "page_id",
        F.least(F.col("paid") + lower_bound, F.lit(1.0)).alias("pay_probability"),
    )
