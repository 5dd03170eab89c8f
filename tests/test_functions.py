"""Tests for column expressions, checked against values computed by hand or in plain Python."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tests.awkward_data import BAD_DATES, BAD_TIMES
from tests.support import make_df
from visitloom.functions import text, times
from visitloom.functions.buckets import STEP_LENGTH, VISIT_LENGTH, rounded_share
from visitloom.functions.packed import DEFAULT_FORMAT, RecordFormat
from visitloom.functions.strict_json import parse_object
from visitloom.schemas import build_schema


def apply_column_function(spark, function, values, data_type=StringType()) -> list:
    df = make_df(
        spark, ({"value": value} for value in values), build_schema(value=data_type)
    )
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


def test_parse_date_is_strict(spark):
    valid_dates = ["2024-02-29", "0001-01-01", "9999-12-31"]
    assert apply_column_function(spark, times.parse_date, valid_dates) == [
        dt.date.fromisoformat(day) for day in valid_dates
    ]
    assert set(apply_column_function(spark, times.parse_date, BAD_DATES)) == {None}


def test_parse_time_is_strict_but_allows_unpadded_hour(spark):
    valid_times = ["2024-03-01 7:05:09", "2024-03-01 07:05:09"]
    assert (
        apply_column_function(spark, times.parse_time, valid_times)
        == [dt.datetime(2024, 3, 1, 7, 5, 9)] * 2
    )
    assert set(apply_column_function(spark, times.parse_time, BAD_TIMES)) == {None}


def test_time_arithmetic_ignores_session_time_zone(spark):
    # The first timestamp falls in a daylight saving gap in the test session's time zone.
    timestamps = ["2024-03-10 2:30:00", "1969-12-31 23:59:59"]

    def to_epoch_seconds(column):
        return times.to_seconds(times.parse_time(column))

    assert apply_column_function(spark, to_epoch_seconds, timestamps) == [
        times.day_start_seconds(dt.date(2024, 3, 10)) + 9000,
        -1,
    ]
    assert apply_column_function(
        spark, lambda column: times.hour_key(to_epoch_seconds(column)), timestamps
    ) == ["2024-03-10_02", "1969-12-31_23"]
    assert apply_column_function(
        spark, lambda column: times.day_of(to_epoch_seconds(column)), timestamps
    )[1] == dt.date(1969, 12, 31)


def test_id_list_keeps_only_ascii_digit_tokens(spark):
    id_lists = [
        "3,007,3",
        ",1,,2,",
        "1 ,x2,-3,4.0,٥,6\n",
        "9" * 18 + "," + "9" * 19,
        "",
        None,
    ]
    assert apply_column_function(spark, text.id_list, id_lists) == [
        [3, 7, 3],
        [1, 2],
        [],
        [10**18 - 1],
        [],
        [],
    ]


def test_parse_integer_accepts_optional_minus_and_up_to_nine_digits(spark):
    texts = ["-007", "999999999", "1000000000", "+1", " 1", "1.0", "", None]
    assert (
        apply_column_function(spark, text.parse_integer, texts)
        == [-7, 999_999_999] + [None] * 6
    )


def test_json_must_be_exactly_one_object(spark):
    texts = [
        ' {"n": 1}\n',
        '{"n": 1} x',
        '{"n": 1},{"n": 2}',
        '{"n": 1}]}',
        '[{"n": 1}]',
        '{"n": "1"}',
        "{'n': 1}",
        "",
    ]
    assert (
        apply_column_function(
            spark,
            lambda column: parse_object(column, build_schema(n=LongType())),
            texts,
        )
        == [(1,)] + [None] * 7
    )


def test_json_cannot_escape_parsing_envelope(spark):
    suffixes = ["", ",null]} junk", ',null],"x":[1', '],"values":[{"n": 2}']
    texts = ["{'n': 1, 'list': [']']}" + suffix for suffix in suffixes]
    parsed = apply_column_function(
        spark,
        lambda column: parse_object(
            column, build_schema(n=LongType()), single_quotes=True
        ),
        texts,
    )
    assert parsed == [(1,), None, None, None]


@pytest.mark.parametrize(
    ("scale", "edges"),
    [
        (
            VISIT_LENGTH,
            [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801],
        ),
        (STEP_LENGTH, [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]),
    ],
)
def test_bucket_bounds_are_inclusive(spark, scale, edges):
    values_df = make_df(
        spark,
        ({"value": value} for value in [None, -1, 0, *edges]),
        build_schema(value=LongType()),
    )
    buckets = [
        bucket
        for (bucket,) in values_df.toDF(scale.measure).select(scale.bucket()).collect()
    ]
    assert buckets == [None] * 3 + [index // 2 for index in range(len(edges))]


def test_shares_round_half_up_on_exact_binary_value(spark):
    fractions_df = spark.range(401).selectExpr(
        "explode(sequence(0, id)) AS part", "id AS whole"
    )
    rounded_df = fractions_df.withColumn("share", rounded_share("part", "whole"))
    shares = {
        (numerator, denominator): share
        for numerator, denominator, share in rounded_df.collect()
    }
    assert shares.pop((0, 0)) is None
    assert [
        shares[fraction] for fraction in [(3, 40), (1, 8), (23, 40), (29, 200)]
    ] == [0.07, 0.13, 0.57, 0.14]
    for (numerator, denominator), share in shares.items():
        assert share == float(
            Decimal(numerator / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_get_returns_first_value_for_key(spark):
    def get_fields(column):
        return F.array(
            *(
                DEFAULT_FORMAT.get(DEFAULT_FORMAT.split(column), key)
                for key in ("a", "b", "c", "z", ".")
            )
        )

    assert apply_column_function(spark, get_fields, ["a=1|b=|a=2|c=x=y|z|"]) == [
        ["1", "", "x=y", None, None]
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(records=st.lists(st.text("ab=|\n$", max_size=12), min_size=30, max_size=60))
def test_replace_updates_only_first_value_for_key(spark, records):
    def reference_replace(record: str) -> str:
        fields = record.split("|")
        first_match = next(
            (index for index, field in enumerate(fields) if field.startswith("a=")),
            None,
        )
        return "|".join(
            "a=1$1\\" if index == first_match else field
            for index, field in enumerate(fields)
        )

    actual = apply_column_function(
        spark, lambda column: DEFAULT_FORMAT.replace(column, "a", "1$1\\"), records
    )
    assert actual == list(map(reference_replace, records))


def test_record_format_supports_custom_separators(spark):
    record_format = RecordFormat(delimiter="^", separator="-")

    def round_trip(column):
        record = record_format.replace(
            record_format.pack({"a": F.lit(1), "b": column}), "a", "x|y"
        )
        return F.array(record, record_format.get(record_format.split(record), "b"))

    assert apply_column_function(spark, round_trip, ["-2", None]) == [
        ["a-x|y^b--2^", "-2"],
        ["a-x|y^", None],
    ]


@pytest.mark.parametrize(("key", "value"), [("a|b", "x"), ("a=", "x"), ("a", "x|y")])
def test_replace_rejects_fields_containing_separators(spark, key, value):
    with pytest.raises(ValueError):
        DEFAULT_FORMAT.replace(F.col("value"), key, value)
