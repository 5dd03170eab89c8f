"""Decode the raw JSON messages of the action feed."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

from visitloom.functions.strict_json import parse_object
from visitloom.functions.text import null_if_empty
from visitloom.operators.actions import get_typed_column
from visitloom.schemas import RAW_ACTIONS_SCHEMA, build_schema

LOADED = "loaded"

_TEXT_FIELDS = [
    field.name for field in RAW_ACTIONS_SCHEMA if isinstance(field.dataType, StringType)
]


def get_load_outcome(actions: DataFrame) -> Column:
    """Return each action's rejection reason ("bad_date" or "no_session"), or "loaded" if it is valid."""
    return (
        F.when(get_typed_column(actions, "date").isNull(), "bad_date")
        .when(null_if_empty("session_id").isNull(), "no_session")
        .otherwise(LOADED)
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages by `message_id`."""
    return messages.groupBy("message_id").agg(
        F.min("received_at").alias("received_at"), F.min("body").alias("body")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each `body` into the twelve action columns, with typed date and time, and add the message's `outcome`.

    A body is "malformed", with all action columns null, unless it is a single JSON object in which every action field
    is missing, null or of the expected type.
    """
    # StringType would coerce any JSON value to a string; VariantType preserves the original type for validation.
    schema = build_schema(
        RAW_ACTIONS_SCHEMA, **dict.fromkeys(_TEXT_FIELDS, VariantType())
    )
    parsed = messages.withColumn("_sent", parse_object(F.col("body"), schema))
    type_checks = (
        F.expr(f"nvl(schema_of_variant(_sent.{name}), 'VOID') IN ('STRING', 'VOID')")
        for name in _TEXT_FIELDS
    )
    validated = parsed.withColumn(
        "_action",
        F.when(
            reduce(operator.and_, type_checks), F.col("_sent").cast(RAW_ACTIONS_SCHEMA)
        ),
    )

    actions = validated.select(
        *messages.columns, F.col("_action").isNull().alias("_malformed"), "_action.*"
    )
    actions = actions.withColumns(
        {name: get_typed_column(actions, name) for name in ("date", "action_time")}
    )
    outcome = F.when(F.col("_malformed"), "malformed").otherwise(
        get_load_outcome(actions)
    )
    return actions.withColumn("outcome", outcome).drop("_malformed")
