"""Temporary storage on the cluster's shared file system, and lineage truncation that tolerates executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from visitloom.plans.hot_keys import get_shuffle_partitions
from visitloom.sources.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

Stage = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Falls back to a temp directory only in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="visitloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory, if unset, so MLlib's iterative algorithms can truncate their lineage."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/visitloom-{purpose}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession) -> Folder:
    """Create a temporary folder under the checkpoint directory that is kept until the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).make_temporary_child(
        "visitloom-step"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the checkpoint directory and read them back. The files are kept until the application exits.

    Unlike a checkpoint, a Parquet table gives Spark accurate size statistics for join planning.
    """
    return _materialize_in_folder(create_temp_folder(rows.sparkSession), rows)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `materialize` whose files are deleted on context exit. Useful for loops and long jobs."""
    with Folder(spark, get_checkpoint_dir(spark)).scoped_child(
        "visitloom-step"
    ) as folder:
        yield lambda rows: _materialize_in_folder(folder, rows)


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a single DataFrame and delete its files on context exit."""
    with staging(spark) as stage:
        yield stage(rows)


def reduce_partitions(rows: DataFrame) -> DataFrame:
    """Repartition narrow rows to 1/16 of the shuffle partition count to avoid writing many small files."""
    return rows.repartition(-(-get_shuffle_partitions(rows.sparkSession) // 16))


def _materialize_in_folder(folder: Folder, rows: DataFrame) -> DataFrame:
    path = folder.child(f"rows-{uuid.uuid4().hex}").path
    rows.write.parquet(path, compression="zstd")
    return folder.spark.read.schema(rows.schema).parquet(path)
