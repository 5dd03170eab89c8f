"""Tests for batch job output under reruns, failures and out-of-order input."""

import datetime as dt
import math
import shutil
from collections import Counter
from dataclasses import replace

import pytest

from tests.support import (
    make_action,
    make_actions_df,
    fetch_sql_rows,
    inject_failure,
    collect_sorted_rows,
    run_sql,
    make_users_df,
    write_dataset,
)
from visitloom.jobs import queries
from visitloom.jobs.action_table import ActionTable
from visitloom.jobs.daily_stat import DailyStatTable
from visitloom.jobs.exports import (
    export_sample,
    export_task_actions,
    read_task_export,
    sample_by_hour,
    superseded_exports,
)
from visitloom.jobs.feed_table import FeedTable
from visitloom.jobs.profile_table import ProfileTable
from visitloom.jobs.session_table import SessionTable
from visitloom.operators.actions import list_distinct_dates
from visitloom.operators.tasks import Task
from visitloom.schemas import RAW_ACTIONS_SCHEMA, SchemaMismatchError
from visitloom.sources.dataset import (
    ACTIONS,
    read_actions,
    read_feed,
    read_tasks,
    read_user_changes,
    read_users,
)
from visitloom.sources.folders import Folder
from visitloom.sources.tables import ParquetTable
from visitloom.sql import get_query_sql


@pytest.fixture
def actions(spark, awkward_data):
    return read_actions(spark, awkward_data)


@pytest.fixture
def users(spark, awkward_data):
    return read_users(spark, awkward_data)


@pytest.fixture
def expected(awkward_data):
    return lambda query: collect_sorted_rows(
        run_sql(awkward_data, get_query_sql(query))
    )


def test_interrupted_backfill_resumes_without_gaps_or_duplicates(
    spark, actions, users, expected, tmp_path, monkeypatch
):
    table = DailyStatTable(spark, str(tmp_path / "daily"))
    inject_failure(monkeypatch, Folder, "add_marker", at_call=2)
    with pytest.raises(InterruptedError):
        table.backfill(actions, users, days_per_pass=5)
    assert table.backfill(actions, users) == list_distinct_dates(actions)[5:]
    assert table.backfill(actions, users) == []
    assert collect_sorted_rows(table.read()) == expected(queries.daily_session_stat)


def test_nightly_run_overwrites_only_previous_day(spark, tmp_path):
    table = DailyStatTable(spark, str(tmp_path / "daily"))
    users_df = make_users_df(spark, [{"user_id": 1}])
    rows = [
        make_action(date="2024-02-29"),
        make_action(date="2024-03-01"),
        make_action(None, date="2024-03-02"),
    ]
    table.backfill(make_actions_df(spark, rows), users_df)

    with_late_rows = make_actions_df(
        spark, rows + [row | {"session_id": "late"} for row in rows]
    )
    assert table.run_nightly(with_late_rows, users_df, as_of=dt.date(2024, 3, 1)) == [
        dt.date(2024, 2, 29)
    ]
    assert [row[1] for row in collect_sorted_rows(table.read())] == [2, 1, 0]


def test_repeated_or_interrupted_action_load_creates_no_duplicates(
    spark, actions, expected, tmp_path, monkeypatch
):
    table = ActionTable(spark, str(tmp_path))
    for _ in range(2):
        table.load(actions)
    inject_failure(monkeypatch, Folder, "add_marker", at_call=1)
    with pytest.raises(InterruptedError):
        table.load(actions.limit(50))
    assert collect_sorted_rows(table.totals()) == expected(queries.load_action_table)
    assert table.quarantine().drop("outcome").exceptAll(actions).count() == 0


def test_reloading_a_day_overwrites_loaded_and_quarantined_rows(spark, tmp_path):
    table = ActionTable(spark, str(tmp_path))
    initial = [
        make_action(None, date="2024-03-01"),
        make_action(date="2024-03-02"),
        make_action(date="2024-03-03"),
        make_action(date="?"),
    ]
    table.load(make_actions_df(spark, initial), delivery="monday")
    corrected = [
        make_action(date="2024-03-01"),
        make_action(None, date="2024-03-02"),
        make_action(date="??"),
    ]
    table.load(make_actions_df(spark, corrected), delivery="tuesday")
    assert list_distinct_dates(table.actions()) == [
        dt.date(2024, 3, 1),
        dt.date(2024, 3, 3),
    ]
    assert collect_sorted_rows(table.quarantine().select("date")) == [
        ("2024-03-02",),
        ("?",),
        ("??",),
    ]


def test_new_delivery_keeps_earlier_undated_rows_in_quarantine(spark, tmp_path):
    monday_dir = write_dataset(
        tmp_path / "monday",
        {ACTIONS: [make_action(), make_action(date="?"), make_action(date=None)]},
    )
    tuesday_dir = write_dataset(
        tmp_path / "tuesday",
        {ACTIONS: [make_action(date="2024-03-02"), make_action(date="??")]},
    )
    for data_dir in (monday_dir, tuesday_dir, tuesday_dir):
        totals = queries.load_action_table(
            spark, data_dir, output=str(tmp_path / "log")
        )
    assert [row[1:3] for row in collect_sorted_rows(totals)] == [
        ("loaded", 1),
        ("loaded", 1),
        ("bad_date", 3),
    ]
    assert len(ActionTable(spark, str(tmp_path / "log")).superseded()) == 1


def test_action_load_rejects_schema_mismatch(spark, actions, tmp_path):
    with pytest.raises(SchemaMismatchError, match="page_id"):
        ActionTable(spark, str(tmp_path)).load(actions.drop("page_id"))
    assert not list(tmp_path.iterdir())


def test_overlapping_and_interrupted_feed_loads_store_messages_exactly_once(
    spark, awkward_data, expected, tmp_path, monkeypatch
):
    table = FeedTable(spark, str(tmp_path))
    feed = read_feed(spark, awkward_data)
    inject_failure(monkeypatch, ParquetTable, "append", at_call=2)
    with pytest.raises(InterruptedError):
        table.load(feed.filter("message_id > 100"))
    for messages in (feed.filter("message_id < 160"), feed, feed, feed.limit(0)):
        table.load(messages)
    stored_df = table.messages().select(
        "message_id", "outcome", *RAW_ACTIONS_SCHEMA.names
    )
    assert collect_sorted_rows(stored_df) == expected(queries.load_action_feed)
    assert table.quarantine().select(*feed.columns).exceptAll(feed).count() == 0


def test_profile_merge_is_idempotent_and_order_independent(
    spark, awkward_data, users, expected, tmp_path
):
    table = ProfileTable(spark, str(tmp_path))
    changes = read_user_changes(spark, awkward_data)
    table.create(users)
    for batch_filter in (
        "month(changed_at) = 3",
        "month(changed_at) != 3",
        "change_id < 80",
    ):
        table.merge(changes.filter(batch_filter))
    assert collect_sorted_rows(table.read()) == expected(queries.merge_profile_changes)
    invalid_filter = "user_id IS NULL OR coalesce(change_type, '') NOT IN ('insert', 'update', 'delete')"
    assert collect_sorted_rows(table.quarantine()) == collect_sorted_rows(
        changes.filter(invalid_filter).distinct()
    )


def test_interrupted_merge_leaves_profiles_unchanged(
    spark, awkward_data, users, tmp_path, monkeypatch
):
    table = ProfileTable(spark, str(tmp_path))
    table.create(users)
    inject_failure(monkeypatch, Folder, "add_marker", at_call=1)
    with pytest.raises(InterruptedError):
        table.merge(read_user_changes(spark, awkward_data))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(users)
    with pytest.raises(ValueError):
        table.create(users)


def test_session_upsert_is_idempotent_order_independent_and_resumable(
    spark, actions, expected, tmp_path, monkeypatch
):
    table = SessionTable(spark, str(tmp_path))
    days = list_distinct_dates(actions)
    peak_day_index = days.index(dt.date(2024, 2, 19))
    skipped_days = days[peak_day_index : peak_day_index + 2]
    table.merge(actions, days[peak_day_index + 2 :: 2])
    table.merge(actions, [day for day in days if day not in skipped_days])

    inject_failure(monkeypatch, Folder, "add_marker", at_call=2)
    with pytest.raises(InterruptedError):
        table.catch_up(actions)
    assert table.catch_up(actions) == skipped_days[1:]
    table.merge(actions, days)
    assert table.merged_days() == days
    assert collect_sorted_rows(table.read()) == expected(queries.upsert_session_table)


def test_export_is_superseded_only_by_completed_export_of_same_task(
    spark, actions, users, tmp_path, monkeypatch
):
    march_task = Task(1, dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    row_counts = {}
    for task in (
        march_task,
        replace(march_task, task_id=2),
        replace(march_task, end_date=dt.date(2024, 3, 9)),
    ):
        row_counts[task.task_id] = export_task_actions(
            actions, users, task, str(tmp_path)
        ).count()
    inject_failure(monkeypatch, Folder, "add_marker", at_call=1)
    with pytest.raises(InterruptedError):
        export_task_actions(actions, users, march_task, str(tmp_path))
    assert {
        task_id: read_task_export(spark, str(tmp_path), task_id).count()
        for task_id in (1, 2)
    } == row_counts
    assert 0 < row_counts[1] < row_counts[2]
    assert [folder.path for folder in superseded_exports(spark, str(tmp_path))] == [
        f"{tmp_path}/task_id=1/run=1"
    ]


def test_sample_exports_ten_percent_of_hourly_sessions_with_their_actions(
    shuffling_spark, awkward_data, tmp_path
):
    actions = read_actions(shuffling_spark, awkward_data)
    hour_by_session = dict(
        fetch_sql_rows(
            awkward_data,
            "SELECT session_id, strftime(start_time, '%Y-%m-%d_%H') FROM sessions",
        )
    )
    sessions_per_hour = Counter(hour for hour in hour_by_session.values() if hour)

    sampled_rows = collect_sorted_rows(export_sample(actions, str(tmp_path)))
    expected_ranks = sorted(
        (hour, i + 1, size)
        for hour, size in sessions_per_hour.items()
        for i in range(math.ceil(size / 10))
    )
    assert [row[:3] for row in sampled_rows] == expected_ranks
    session_ids = {
        session_id
        for hour, _, _, session_id in sampled_rows
        if hour_by_session[session_id] == hour
    }
    assert len(session_ids) == len(sampled_rows)
    exported_actions = shuffling_spark.read.parquet(str(tmp_path / "actions"))
    assert collect_sorted_rows(exported_actions) == collect_sorted_rows(
        actions.filter(actions.session_id.isin(session_ids))
    )


def test_sample_depends_on_seed_but_not_row_order_or_session_size(spark):
    rows = [make_action(str(i)) for i in range(2001) for _ in range(1 + 4 * (i % 2))]
    sampled_rows = collect_sorted_rows(
        sample_by_hour(make_actions_df(spark, rows), seed=1)
    )
    assert [row[1] for row in sampled_rows] == list(range(1, 202))
    assert 75 < sum(int(row[3]) % 2 for row in sampled_rows) < 125
    assert sampled_rows == collect_sorted_rows(
        sample_by_hour(make_actions_df(spark, reversed(rows)), seed=1)
    )
    assert sampled_rows != collect_sorted_rows(
        sample_by_hour(make_actions_df(spark, rows), seed=2)
    )
