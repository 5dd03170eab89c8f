"""Limit the input split size for jobs whose tasks buffer all of their input."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# Full action rows are about 15 times larger in memory than in Parquet.
_MAX_SPLIT_BYTES = 32 << 20


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap input splits at 32 MB for jobs run within the context, keeping the session's limit if it is lower.

    Partitioned writes need this because each task sorts all of its rows by output partition before writing.
    """
    original_setting = spark.conf.get(_SPLIT_SETTING)
    original_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    spark.conf.set(_SPLIT_SETTING, min(original_bytes, _MAX_SPLIT_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SETTING, original_setting)
