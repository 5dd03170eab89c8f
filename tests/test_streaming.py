"""Tests that streaming results do not depend on micro-batch boundaries, restarts or replayed batches."""

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    make_action,
    add_file,
    collect_sorted_rows,
    run_sql,
    task,
    write_dataset,
)
from visitloom.operators.tasks import TaskError
from visitloom.registry import discover_queries
from visitloom.schemas import RAW_ACTIONS_SCHEMA
from visitloom.sources.dataset import ACTIONS, FEED, TASKS, USERS, table_path
from visitloom.sql import get_query_sql
from visitloom.streaming import queries
from visitloom.streaming.base import stream_files
from visitloom.streaming.sessions import LiveSessions

STREAMING_QUERIES = [
    query
    for query in discover_queries().values()
    if query.__module__ == queries.__name__
]


@pytest.mark.parametrize("query", STREAMING_QUERIES)
def test_stream_resumes_without_data_loss_or_duplicates(spark, tmp_path, query):
    tables = generate_edge_case_tables(seed=2)
    folder = write_dataset(
        tmp_path / "data", {name: tables[name] for name in (USERS, TASKS)}
    )
    output = tmp_path / "output"

    for batch_index in range(3):
        for name in (ACTIONS, FEED):
            add_file(folder, name, tables[name][batch_index::3])
        result = collect_sorted_rows(query(spark, folder, output=str(output)))
        if batch_index == 1:
            # Simulate a crash after the batch is written but before Spark commits it to the checkpoint.
            commit_files = [
                *output.glob("**/checkpoint/commits/1"),
                *output.glob("**/checkpoint/commits/.1.crc"),
            ]
            assert commit_files
            for commit_file in commit_files:
                commit_file.unlink()

    assert result == collect_sorted_rows(run_sql(folder, get_query_sql(query))) != []


def test_counters_update_when_session_bucket_or_user_changes(spark, tmp_path):
    folder = write_dataset(
        tmp_path / "data", {USERS: [{"user_id": 5}] * 2, TASKS: [task(1)]}
    )

    def ingest_and_get_counters(*new_actions: dict) -> dict[str, int]:
        add_file(folder, ACTIONS, new_actions)
        counter_rows = queries.stream_session_aggr_stat(
            spark, folder, output=str(tmp_path / "output")
        ).collect()
        assert len(counter_rows) == 16
        return {row.counter: row.sessions for row in counter_rows if row.sessions}

    assert ingest_and_get_counters(make_action(user_id=5)) == {
        "session_count": 2,
        "1_3": 2,
    }
    earlier_action = make_action(time="2024-03-01 9:59:00", user_id=5)
    assert ingest_and_get_counters(earlier_action, earlier_action, earlier_action) == {
        "session_count": 2,
        "30s_60s": 2,
        "4_6": 2,
    }
    assert ingest_and_get_counters(make_action(user_id=4)) == {}


@pytest.mark.parametrize(
    ("order_time", "pay_time"),
    [
        ("2024-03-01 23:45:00", "2024-03-02 0:15:00"),
        ("0001-01-01 0:00:00", "0001-01-01 0:30:00"),
        ("9999-12-31 23:29:59", "9999-12-31 23:59:59"),
    ],
)
def test_payment_arriving_before_order_is_matched_at_date_boundaries(
    spark, tmp_path, order_time, pay_time
):
    for action in (
        make_action(time=pay_time, pay_product_ids="7"),
        make_action(time=order_time, order_product_ids="7,8"),
    ):
        add_file(tmp_path, ACTIONS, [action])
        matches = queries.stream_order_payment_match(
            spark, str(tmp_path), output=str(tmp_path / "output")
        )
    assert collect_sorted_rows(matches.select("product_id", "wait_seconds")) == [
        (7, 1800)
    ]


def test_invalid_task_does_not_start_stream(spark, awkward_data, tmp_path):
    with pytest.raises(TaskError):
        queries.stream_session_aggr_stat(
            spark, awkward_data, task_id=1, output=str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_running_stream_ingests_new_files_in_bounded_batches(spark, tmp_path):
    folder = write_dataset(
        tmp_path / "data", {ACTIONS: [make_action("a"), make_action("b")]}, files=2
    )
    job = LiveSessions(spark, str(tmp_path / "output"))
    streaming_query = job.start(
        stream_files(
            spark, table_path(folder, ACTIONS), RAW_ACTIONS_SCHEMA, max_batch_bytes=1
        ),
        "1 second",
    )
    try:
        streaming_query.processAllAvailable()
        assert streaming_query.lastProgress["batchId"] >= 1

        add_file(tmp_path / "upload", ACTIONS, [make_action("a", "1970-01-01 0:00:00")])
        (staged_file,) = (tmp_path / "upload").glob("*/*")
        staged_file.rename(f"{table_path(folder, ACTIONS)}/late.parquet")
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert collect_sorted_rows(job.read().select("session_id", "step_length")) == [
        ("a", 2),
        ("b", 1),
    ]
