"""Declared schemas of the input tables. Every column is nullable."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Merge the `bases` schemas with `columns`, overriding fields of the same name and appending new ones."""
    types = {field.name: field.dataType for base in bases for field in base} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def check_schema(actual: StructType, expected: StructType, table: str) -> None:
    """Raise `SchemaMismatchError` listing any expected columns that are missing or have the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"{table} does not match its declared schema: {'; '.join(mismatches)}"
        )


ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)

RAW_ACTIONS_SCHEMA = build_schema(
    date=StringType(),
    user_id=LongType(),
    session_id=StringType(),
    page_id=LongType(),
    action_time=StringType(),
    search_keyword=StringType(),
    click_category_id=LongType(),
    click_product_id=LongType(),
    **dict.fromkeys(ID_LIST_COLUMNS, StringType()),
)

TYPED_ACTIONS_SCHEMA = build_schema(
    RAW_ACTIONS_SCHEMA,
    date=DateType(),
    action_time=TimestampNTZType(),
    **dict.fromkeys(ID_LIST_COLUMNS, ArrayType(LongType())),
)

USERS_SCHEMA = build_schema(
    user_id=LongType(),
    username=StringType(),
    name=StringType(),
    age=IntegerType(),
    professional=StringType(),
    city=StringType(),
    sex=StringType(),
)

PROFILE_FIELDS = ("age", "professional", "city", "sex")

USER_CHANGES_SCHEMA = build_schema(
    build_schema(
        change_id=LongType(), changed_at=TimestampNTZType(), change_type=StringType()
    ),
    USERS_SCHEMA,
)

TASKS_SCHEMA = build_schema(
    task_id=LongType(),
    task_name=StringType(),
    create_time=StringType(),
    start_time=StringType(),
    finish_time=StringType(),
    task_type=StringType(),
    task_status=StringType(),
    task_param=StringType(),
)

FEED_SCHEMA = build_schema(
    message_id=LongType(), received_at=TimestampNTZType(), body=StringType()
)

ARCHIVE_SCHEMA = build_schema(record_id=LongType(), packed=StringType())
