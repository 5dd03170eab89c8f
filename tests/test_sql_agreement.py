"""Tests that every query runs on edge-case input and exactly matches its reference SQL, if it has any."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from visitloom.registry import discover_queries
from visitloom.sql import get_query_sql

QUERIES = discover_queries()

# Maps each dataset fixture to the SparkSession fixture used to read it.
SPARK_FIXTURE_BY_DATASET = {
    "small_data": "spark",
    "awkward_data": "shuffling_spark",
    "empty_data": "separate_spark",
}


@pytest.fixture(scope="module")
def separate_spark(spark) -> SparkSession:
    """Return a separate SparkSession to avoid temp view name collisions between datasets."""
    return spark.newSession()


@pytest.fixture(scope="module")
def outcomes(request) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected test cases, run concurrently because small jobs leave most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for name, data in ((case["name"], case["data"]) for case in cases):
        spark = request.getfixturevalue(SPARK_FIXTURE_BY_DATASET[data])
        folder = request.getfixturevalue(data)
        futures[name, data] = pool.submit(_run_query_and_sql, name, spark, folder)
    yield futures
    pool.shutdown(cancel_futures=True)


def _run_query_and_sql(
    name: str, spark: SparkSession, folder: str
) -> tuple[pa.Table, pa.Table | None]:
    reference_sql = get_query_sql(QUERIES[name])
    return QUERIES[name](spark, folder).toArrow(), (
        run_sql(folder, reference_sql) if reference_sql else None
    )


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", SPARK_FIXTURE_BY_DATASET)
def test_query(outcomes, name, data):
    actual, expected = outcomes[name, data].result()
    assert (
        actual.num_rows > 0 or data != "awkward_data"
    ), "the awkward data should give every query something to find"
    if expected is not None:
        assert (actual.schema.names, actual.schema.types) == (
            expected.schema.names,
            expected.schema.types,
        )
        assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
