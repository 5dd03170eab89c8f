"""Check scan counts, pruning and predicate pushdown for the main queries on both raw and typed tables."""

import datetime as dt
import re

import pytest

from tests.support import get_executed_plan, recorded_scans, collect_sorted_rows
from visitloom.jobs.action_table import ActionTable
from visitloom.operators.actions import filter_by_time_range
from visitloom.operators.queue import compute_batch_statistics, iter_task_batches
from visitloom.operators.selection import compute_task_statistics
from visitloom.operators.tasks import Task, get_task
from visitloom.registry import discover_queries
from visitloom.reports import sales, sessions
from visitloom.sources.dataset import read_actions, read_tasks, read_users

MARCH_TASK = Task(1, dt.date(2024, 3, 1), dt.date(2024, 3, 31))


@pytest.fixture(scope="module")
def verbose_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.fixture(scope="module")
def typed_actions(verbose_spark, awkward_data, tmp_path_factory):
    table = ActionTable(verbose_spark, str(tmp_path_factory.mktemp("typed")))
    table.load(read_actions(verbose_spark, awkward_data))
    return table.actions()


def action_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "session_id" in line
    ]


def test_task_statistics_scans_four_columns_once_with_date_pushdown(
    verbose_spark, awkward_data
):
    actions = read_actions(verbose_spark, awkward_data)
    users = read_users(verbose_spark, awkward_data)
    plan = get_executed_plan(compute_task_statistics(actions, users, MARCH_TASK))
    (scan,) = action_scans(plan)
    assert (
        "GreaterThanOrEqual(date,2024-03-01), LessThanOrEqual(date,2024-03-31)" in scan
    )
    assert (
        "struct<date:string,user_id:bigint,session_id:string,action_time:string>"
        in scan
    )
    assert not re.search(
        "Python|SortAggregate|ObjectHashAggregate|NestedLoop|Cartesian", plan
    )


def test_task_batch_shares_one_scan(verbose_spark, awkward_data):
    actions, users, tasks = (
        read(verbose_spark, awkward_data)
        for read in (read_actions, read_users, read_tasks)
    )
    (batch,) = iter_task_batches(tasks)
    plan = get_executed_plan(compute_batch_statistics(actions, users, batch))
    assert len(action_scans(plan)) == 1
    assert not re.search("Python|NestedLoop|Cartesian", plan)


def test_typed_table_uses_partition_pruning_and_skips_parsing(
    verbose_spark, awkward_data, typed_actions
):
    raw_actions = read_actions(verbose_spark, awkward_data)
    users = read_users(verbose_spark, awkward_data)
    task = get_task(read_tasks(verbose_spark, awkward_data), None)
    statistics = compute_task_statistics(typed_actions, users, task)
    assert collect_sorted_rows(statistics) == collect_sorted_rows(
        compute_task_statistics(raw_actions, users, task)
    )

    plan = get_executed_plan(statistics)
    assert (
        re.search(r"PartitionFilters: \[[^]]*>= 2024-02-20", plan)
        and "try_cast" not in plan
    )


@pytest.mark.parametrize(
    "report", [sales.purchase_funnel, sales.unpaid_orders, sessions.visits_by_gap]
)
def test_reports_accept_typed_table(verbose_spark, awkward_data, typed_actions, report):
    valid_filter = (
        "session_id != '' AND date > '0001' AND date = string(try_cast(date AS DATE))"
    )
    assert collect_sorted_rows(report(typed_actions)) == collect_sorted_rows(
        report(read_actions(verbose_spark, awkward_data).filter(valid_filter))
    )


@pytest.mark.parametrize("is_typed", [False, True])
def test_time_range_filter_is_pushed_down(
    verbose_spark, awkward_data, typed_actions, is_typed
):
    actions = typed_actions if is_typed else read_actions(verbose_spark, awkward_data)
    (scan,) = action_scans(
        get_executed_plan(
            filter_by_time_range(
                actions, dt.datetime(2024, 3, 1, 9), dt.datetime(2024, 3, 2, 10)
            )
        )
    )
    assert (
        "GreaterThanOrEqual(action_time,2024-03-01" in scan
        and "LessThanOrEqual(action_time,2024-03-02" in scan
    )


@pytest.mark.parametrize(
    ("name", "most_scans", "most_columns"),
    [
        ("page_payment_probability", 3, 3),
        ("next_page_model", 3, 3),
        ("top_categories", 4, 5),
        ("load_action_table", 1, 12),
        ("upsert_session_table", 4, 6),
        ("approx_heavy_keywords", 1, 1),
    ],
)
def test_large_data_plans_stay_within_scan_and_column_limits(
    shuffling_spark, awkward_data, name, most_scans, most_columns
):
    with recorded_scans(shuffling_spark) as scans:
        discover_queries()[name](shuffling_spark, awkward_data).collect()
    columns_per_scan = [
        scan.columns for scan in scans if "user_visit_action" in scan.description
    ]
    assert (
        0 < len(columns_per_scan) <= most_scans
        and max(map(len, columns_per_scan)) <= most_columns
    ), columns_per_scan
