"""Tests that the number of Spark tasks scales with the input while task size stays bounded."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    make_action,
    make_actions_df,
    get_executed_plan,
    collect_sorted_rows,
    write_dataset,
)
from visitloom.jobs.action_table import ActionTable
from visitloom.operators.actions import without_copies
from visitloom.reports.sessions import detect_bot_sessions
from visitloom.sources.catalog import publish_actions
from visitloom.sources.dataset import ACTIONS, read_actions


@pytest.fixture
def sized_spark(spark):
    """Return a SparkSession that samples all rows and targets ten rows per task."""
    session = spark.newSession()
    session.conf.set("spark.visitloom.hotKeys.sampleFraction", "1")
    session.conf.set("spark.visitloom.rowsPerTask", "10")
    return session


def make_skewed_sessions(num_sessions: int, kiosk_rows: int = 0) -> list[dict]:
    """Build sessions that view pages 0, 1, 0, 1, 0 one second apart, plus a hot session of duplicate page 7 views."""
    regular_rows = [
        make_action(f"s{session_index}", f"2024-03-01 10:00:0{step}", page_id=step % 2)
        for session_index in range(num_sessions)
        for step in range(5)
    ]
    return regular_rows + [make_action("kiosk", page_id=7)] * kiosk_rows


def session_shuffles(df) -> list[tuple[int, bool]]:
    """Return (partition count, whether that count is fixed) for each shuffle whose keys include session_id."""
    exchanges = re.findall(
        r"Exchange hashpartitioning\(.*session_id.*, (\d+)\), (\w+)",
        get_executed_plan(df),
    )
    return [
        (int(num_partitions), origin == "REPARTITION_BY_NUM")
        for num_partitions, origin in exchanges
    ]


@pytest.mark.parametrize("sessions", [40, 80])
def test_bot_detection_uses_one_shuffle_that_scales_with_input(sized_spark, sessions):
    bots_df = detect_bot_sessions(
        make_actions_df(sized_spark, make_skewed_sessions(sessions)), min_actions=5
    )
    assert session_shuffles(bots_df) == [(sessions // 2, True)]
    assert [row[1:4] for row in collect_sorted_rows(bots_df)] == [(1, 5, 5)] * sessions


def test_shuffle_partitions_scale_with_skewed_input(sized_spark):
    bots_df = detect_bot_sessions(
        make_actions_df(sized_spark, make_skewed_sessions(40, kiosk_rows=100))
    )
    assert (30, True) in session_shuffles(bots_df)
    assert [row[:4] for row in collect_sorted_rows(bots_df)] == [("kiosk", 1, 100, 100)]


@pytest.fixture
def bulky_log(sized_spark, tmp_path):
    """Return a log of ten single-row files with a 16 MB open cost, so Spark would pack eight into one partition."""
    sized_spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    sized_spark.conf.set("spark.sql.files.openCostInBytes", "16m")
    sized_spark.conf.set("spark.sql.files.minPartitionNum", "1")
    return read_actions(
        sized_spark,
        write_dataset(tmp_path / "data", {ACTIONS: make_skewed_sessions(2)}, files=10),
    )


def rows_per_file(folder) -> list[int]:
    return [pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet")]


def test_publish_sorts_small_partitions_and_restores_split_size(
    sized_spark, bulky_log, tmp_path
):
    publish_actions(bulky_log, "published_in_pieces", str(tmp_path / "published"))
    assert rows_per_file(tmp_path / "published") == [2] * 5
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        publish_actions(bulky_log, "published_in_pieces", str(tmp_path / "again"))
    assert sized_spark.conf.get("spark.sql.files.maxPartitionBytes") == "128m"


def test_deduplication_keeps_each_session_in_one_partition(sized_spark):
    deduplicated_df = without_copies(
        make_actions_df(sized_spark, make_skewed_sessions(40) * 2)
    )
    assert session_shuffles(deduplicated_df) == [(40, True)]
    partition_assignments = collect_sorted_rows(
        deduplicated_df.select("session_id", F.spark_partition_id(), "copies")
    )
    assert [copies for *_, copies in partition_assignments] == [2] * 200 and len(
        set(partition_assignments)
    ) == 40


def test_duplicates_with_hot_or_missing_session_ids_are_counted_across_files(
    sized_spark, tmp_path
):
    rows = (
        make_skewed_sessions(1, kiosk_rows=100)
        + [make_action(None)] * 30
        + [make_action("")] * 3
    )
    deduplicated_df = without_copies(
        read_actions(sized_spark, write_dataset(tmp_path, {ACTIONS: rows}, files=3))
    )
    assert collect_sorted_rows(deduplicated_df.select("session_id", "copies")) == [
        ("", 3),
        ("kiosk", 100),
        *[("s0", 1)] * 5,
        (None, 30),
    ]


def test_load_sorts_small_partitions(sized_spark, bulky_log, tmp_path):
    table = ActionTable(sized_spark, str(tmp_path / "log"))
    table.load(bulky_log)
    assert rows_per_file(tmp_path / "log" / "actions") == [2] * 5
    assert [row[1:5] for row in collect_sorted_rows(table.totals())] == [
        ("loaded", 10, 10, 2)
    ]
