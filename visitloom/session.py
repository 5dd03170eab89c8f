"""SparkSession setup with defaults tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default, set and sketch aggregates fall back to sort-based aggregation after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # The streaming jobs never drop late rows, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # With a shared class loader, generated code is compiled once instead of per session on both driver and executor.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column operation triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Arguments override spark-submit settings, which override `DEFAULTS`."""
    overrides = dict(settings or {}) | ({"spark.master": master} if master else {})
    # Settings from spark-submit and spark-defaults.conf can only be read after the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(overrides.items())))
    spark_conf = SparkConf()
    missing_defaults = {
        name: value for name, value in DEFAULTS.items() if not spark_conf.contains(name)
    }
    return SparkSession.builder.config(map=missing_defaults | overrides).getOrCreate()
