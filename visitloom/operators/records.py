"""Operations on packed key-value session records, the interchange format of the session archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.functions.packed import DEFAULT_FORMAT, RecordFormat
from visitloom.functions.text import parse_integer
from visitloom.operators import stats
from visitloom.operators.filters import all_of
from visitloom.operators.queue import TaskBatch
from visitloom.operators.sessions import (
    format_interests,
    aggregate_sessions_with_interests,
    join_profiles,
)

# Maps column names to record keys, in field order.
RECORD_KEYS = {
    "session_id": "sessionid",
    "search_keywords": "searchKeywords",
    "click_category_ids": "clickCategoryIds",
    "visit_length": "visitLength",
    "step_length": "stepLength",
    "age": "age",
    "professional": "professional",
    "city": "city",
    "sex": "sex",
}
_NUMBER_TYPES = {"visit_length": "bigint", "step_length": "bigint", "age": "int"}


def pack_sessions(
    actions_df: DataFrame, users_df: DataFrame, fmt: RecordFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Serialize each session-profile pair into a `packed` record."""
    sessions_df = format_interests(aggregate_sessions_with_interests(actions_df)).drop(
        "start_time", "end_time"
    )
    packed = fmt.pack({key: F.col(column) for column, key in RECORD_KEYS.items()})
    return join_profiles(sessions_df, users_df, actions_df).select(
        "session_id", packed.alias("packed")
    )


def unpack_records(
    records_df: DataFrame, fmt: RecordFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Replace `packed` with one typed column per field. Missing fields and invalid numbers become null."""
    split_df = records_df.withColumn("_pieces", fmt.split(F.col("packed")))
    fields_df = split_df.withColumns(
        {column: fmt.get(F.col("_pieces"), key) for column, key in RECORD_KEYS.items()}
    )
    numeric_columns = {
        column: parse_integer(F.col(column)).cast(dtype)
        for column, dtype in _NUMBER_TYPES.items()
    }
    return fields_df.withColumns(numeric_columns).drop("packed", "_pieces")


def update_records(
    records_df: DataFrame, key: str, value: str, fmt: RecordFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Set `key` to `value` in every record that contains the key, and flag modified records in `changed`."""
    updated_df = records_df.withColumn(
        "_updated", fmt.replace(F.col("packed"), key, value)
    )
    is_changed = ~F.col("_updated").eqNullSafe(F.col("packed"))
    return updated_df.withColumns(
        {"packed": F.col("_updated"), "changed": is_changed}
    ).drop("_updated")


def compute_archive_counters(records_df: DataFrame, batch: TaskBatch) -> DataFrame:
    """Compute each task's sixteen counters over the records that pass its filters, in packed format.

    Records have no date, so task date ranges are ignored.
    """
    filter_mask = batch.mask(lambda task: all_of(task.filters.on_record().values()))
    sessions_df = unpack_records(records_df.filter("packed != ''")).withColumn(
        "tasks", filter_mask
    )
    counters_df = stats.counters(
        batch.for_every_task(stats.count_by_bucket(sessions_df, "tasks")), "task_id"
    )
    packed = DEFAULT_FORMAT.pack(
        {label: F.col(column) for column, label in stats.COUNTER_LABELS.items()}
    )
    return counters_df.select(
        "task_id",
        "session_count",
        F.rtrim(packed, F.lit(DEFAULT_FORMAT.delimiter)).alias("counters"),
    )
