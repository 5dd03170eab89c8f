"""Tests that erasure, retention and restatement modify only affected data, recover from failures and are idempotent."""

import datetime as dt
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_action,
    make_actions_df,
    make_df,
    inject_failure,
    recorded_scans,
    collect_sorted_rows,
    make_users_df,
)
from tests.worked_examples import BASE_TIME, change, march, action_on_day
from visitloom.jobs.erasure import RECEIPTS, erase_closed_accounts
from visitloom.jobs.restatement import QUARANTINE, REVISIONS, RestatedCounters
from visitloom.jobs.retention import ARCHIVE, retention_totals, retire_sessions
from visitloom.jobs.stored_log import StoredLog
from visitloom.plans.hot_keys import SAMPLE_FRACTION_SETTING
from visitloom.schemas import FEED_SCHEMA, USER_CHANGES_SCHEMA
from visitloom.sources.folders import Folder


@pytest.fixture
def log(spark, tmp_path) -> StoredLog:
    actions = [
        *(
            action_on_day(1, "shared", user_id=user_id, search_keyword="tea")
            for user_id in (7, None, 1)
        ),
        make_action("shared", None, user_id=None),
        *[action_on_day(2, "", user_id=None)] * 2,
        action_on_day(2, "", user_id=7),
        *(action_on_day(3, "long"), action_on_day(9, "long")),
        make_action("dateless", None),
    ]
    stored_log = StoredLog(spark, str(tmp_path))
    stored_log.create(
        make_actions_df(spark, actions),
        make_users_df(spark, [{"user_id": user_id} for user_id in (1, 7, 7)]),
    )
    return stored_log


@pytest.fixture
def closing(spark):
    """Return change events that delete user 7, and delete then reinsert user 1."""
    return make_df(
        spark,
        [change(1, 0, "delete", 7), change(3, 0, "insert"), change(2, 0, "delete")],
        USER_CHANGES_SCHEMA,
    )


def values_in_files(log: StoredLog, table: str, column: str) -> set:
    files = Path(log.path).glob(f"data/*/{table}/*/*.parquet")
    return {
        value
        for file in files
        for value in pq.ParquetFile(file).read([column])[column].to_pylist()
    }


def test_erasure_purges_user_data_and_skips_unaffected_partitions(
    log, closing, monkeypatch
):
    unaffected_files = log.actions(["2024-03-03"]).inputFiles()
    inject_failure(monkeypatch, Folder, "add_marker", at_call=1)
    with pytest.raises(InterruptedError):
        erase_closed_accounts(log, closing)
    for _ in range(2):
        assert erase_closed_accounts(log, closing) == []

    expected_actions = [
        ("", None),
        ("", None),
        ("dateless", 1),
        ("long", 1),
        ("long", 1),
        ("shared", 1),
    ]
    assert (
        collect_sorted_rows(log.actions().select("session_id", "user_id"))
        == expected_actions
    )
    assert values_in_files(log, "actions", "user_id") == {1, None}
    assert values_in_files(log, "profiles", "user_id") == {1}
    assert log.actions(["2024-03-03"]).inputFiles() == unaffected_files
    expected_receipts = [
        (2, "actions", 4, 6),
        (2, "profiles", 2, 1),
        (3, "actions", 0, 6),
        (3, "profiles", 0, 1),
    ]
    assert collect_sorted_rows(log.store.read(RECEIPTS)) == expected_receipts


@pytest.mark.parametrize(("broadcasts", "passes"), [("10m", 2), ("-1", 3)])
def test_erasure_scans_log_twice_and_samples_at_most_once(
    spark, tmp_path, broadcasts, passes
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcasts)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    spark.conf.set(SAMPLE_FRACTION_SETTING, "1")
    rows_to_erase = [
        *(
            action_on_day(1, session_id, user_id=7)
            for session_id in ("shared", "shared", "", None)
        ),
        *[action_on_day(2, "shared", user_id=None)] * 20,
        make_action("shared", None, user_id=None, date="soon"),
    ]
    rows_to_keep = [
        *[action_on_day(1, "shared", user_id=1)] * 20,
        *(
            action_on_day(1, session_id, user_id=None)
            for session_id in ("", None, "7", "Shared", "shared ")
        ),
        action_on_day(3, "7", user_id=-7),
    ]
    log = StoredLog(spark, str(tmp_path))
    log.create(
        make_actions_df(spark, rows_to_erase + rows_to_keep),
        make_users_df(spark, [{"user_id": user_id} for user_id in (7, 7, None)]),
    )
    with recorded_scans(spark) as scans:
        erase_closed_accounts(
            log,
            make_df(
                spark,
                [change(1, 0, "delete", 7), change(2, 0, "delete", 8)],
                USER_CHANGES_SCHEMA,
            ),
        )

    assert collect_sorted_rows(log.actions()) == collect_sorted_rows(
        make_actions_df(spark, rows_to_keep)
    )
    assert collect_sorted_rows(log.store.read(RECEIPTS)) == [
        (2, "actions", 25, 26),
        (2, "profiles", 2, 1),
    ]
    assert sum("/actions/part=" in scan.description for scan in scans) == passes


def test_files_from_previous_run_are_reported_but_not_deleted(spark, log, closing):
    stale_folders = erase_closed_accounts(StoredLog(spark, log.path), closing)
    expected_partitions = {
        "actions/part=2024-03-01",
        "actions/part=2024-03-02",
        "actions/part=rest",
        "profiles/part=rest",
    }
    assert {
        "/".join(folder.path.split("/")[-2:]) for folder in stale_folders
    } == expected_partitions
    assert all(folder.exists() for folder in stale_folders)


def test_incremental_retention_keeps_sessions_intact_and_reconciles_row_counts(
    log, monkeypatch
):
    retire_sessions(log, march(2))
    inject_failure(monkeypatch, Folder, "add_marker", at_call=1)
    with pytest.raises(InterruptedError):
        retire_sessions(log, march(9))
    for _ in range(2):
        assert retire_sessions(log, march(9)) == []

    assert collect_sorted_rows(retention_totals(log)) == [
        (march(1), "archived", 4, 1, 0),
        (march(2), "dropped", 3, 0, 0),
        (march(9), "kept", 2, 1, dt.timedelta(days=6).total_seconds()),
        (None, "kept", 1, 1, 0),
    ]
    assert collect_sorted_rows(log.store.read(ARCHIVE)) == [
        ("shared", 1, ["tea"], [], march(1), 0, 4)
    ]
    assert values_in_files(log, "actions", "session_id") == {"long", "dateless"}


def test_late_actions_restate_counters_once_and_record_revisions(
    spark, log, monkeypatch
):
    bodies = [
        json.dumps(action_on_day(3, "late")),
        json.dumps(action_on_day(3, "later")),
        json.dumps(action_on_day(4, "new")),
        "{",
    ]
    feed = make_df(
        spark,
        [
            {"message_id": message_id, "received_at": BASE_TIME, "body": body}
            for message_id, body in enumerate(bodies)
        ],
        FEED_SCHEMA,
    )
    counters = RestatedCounters(log)
    counters.add(feed.filter("message_id = 0"))
    inject_failure(monkeypatch, Folder, "add_marker", at_call=1)
    with pytest.raises(InterruptedError):
        counters.add(feed)
    for _ in range(2):
        counters.add(feed.union(feed))

    totals = (
        counters.read()
        .filter("counter = 'session_count' AND date >= '2024-03-03'")
        .drop("counter")
    )
    assert collect_sorted_rows(totals) == [
        (march(3), 1, 3),
        (march(4), None, 1),
        (march(9), 1, None),
    ]
    revisions = (
        log.store.read(REVISIONS)
        .filter("date = '2024-03-03'")
        .select("counter", "old_value", "new_value")
    )
    assert collect_sorted_rows(revisions) == [
        ("1_3", 1, 2),
        ("1_3", 2, 3),
        ("session_count", 1, 2),
        ("session_count", 2, 3),
    ]
    assert log.actions().count() == 13 and collect_sorted_rows(
        log.store.read(QUARANTINE)
    ) == [(3, BASE_TIME, "{", "malformed")]
