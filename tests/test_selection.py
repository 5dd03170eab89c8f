"""Tests for tasks, filters and session statistics on a small, hand-verifiable action log."""

import datetime as dt

import pytest

from tests.support import (
    make_action,
    make_actions_df,
    collect_sorted_rows,
    task,
    make_tasks_df,
    make_users_df,
)
from visitloom.operators.actions import (
    clean_text,
    filter_by_time_range,
    filter_today_and_yesterday,
)
from visitloom.operators.filters import Filters
from visitloom.operators.queue import (
    compute_batch_statistics,
    map_batches,
    iter_task_batches,
)
from visitloom.operators.records import pack_sessions, unpack_records, update_records
from visitloom.operators.selection import (
    filter_by_task_range,
    select_and_count,
    select_sessions,
    compute_task_statistics,
)
from visitloom.operators.sessions import (
    format_interests,
    aggregate_sessions_with_interests,
    join_profiles,
)
from visitloom.operators.tasks import Task, TaskError, get_task, find_task
from visitloom.sources.dataset import read_actions, read_archive, read_tasks, read_users

FIRST_TWO_DAYS = (dt.date(2024, 1, 1), dt.date(2024, 1, 2))


@pytest.fixture(scope="module")
def actions(spark):
    return make_actions_df(
        spark,
        [
            make_action("a", "2024-01-01 9:59:58", search_keyword="fish hotpot"),
            make_action("a", "2024-01-01 9:59:59", search_keyword="hotpot"),
            make_action("a", "2024-01-01 10:00:00", click_category_id=12),
            make_action("a", "2024-01-01 10:00:01", click_category_id=1, user_id=4),
            make_action(
                "b",
                "2024-01-01 12:00:00",
                user_id=2,
                search_keyword="",
                order_category_ids="1",
            ),
            make_action("c", "2024-01-02 23:59:00", user_id=2, click_category_id=0),
            make_action("c", "2024-01-02 23:59:30", user_id=2, click_category_id=0),
            make_action("c", "2024-01-03 0:00:01", user_id=2, search_keyword="cake"),
            make_action("d", "2024-01-01 8:00:00", user_id=99, search_keyword="cake"),
            make_action(
                "e", "junk", date="2024-01-02", user_id=3, search_keyword="tea,rice"
            ),
            make_action(None, "2024-01-02 8:00:00", click_category_id=5),
        ],
    )


@pytest.fixture(scope="module")
def users(spark):
    profiles = [
        (1, 10, "p1", "city1", "male"),
        (2, 50, "p2", "city10", "female"),
        (3, None, "p1,p3", None, "female"),
    ]
    return make_users_df(
        spark,
        (
            dict(zip(("user_id", "age", "professional", "city", "sex"), row))
            for row in profiles
        ),
    )


def test_date_range_truncates_sessions(actions, users):
    def collect_session_metrics(last_day: int):
        in_range_df = filter_by_task_range(
            actions, Task(1, dt.date(2024, 1, 1), dt.date(2024, 1, last_day))
        )
        return collect_sorted_rows(
            select_sessions(in_range_df, users, Filters()).select(
                "session_id", "visit_length", "step_length"
            )
        )

    assert collect_session_metrics(2) == [
        ("a", 3, 4),
        ("b", 0, 1),
        ("c", 30, 2),
        ("e", None, 1),
    ]
    assert collect_session_metrics(3)[2] == ("c", 61, 3)


@pytest.mark.parametrize(
    ("filters", "selected"),
    [
        (Filters(start_age=10, end_age=50), "abc"),
        (Filters(start_age=40), "abce"),
        (Filters(start_age=50, end_age=10), ""),
        (Filters(professionals=["p3"]), "e"),
        (Filters(professionals=["p1,p3"]), ""),
        (Filters(cities=["city1", "City10"]), "a"),
        (Filters(sex=["male", "female"]), "abce"),
        (Filters(keywords=["hotpot", "rice"]), "ae"),
        (Filters(keywords=["cake", "') OR true --"]), ""),
        (Filters(category_ids=["1"]), "a"),
        (Filters(category_ids=["0", "012"]), "c"),
        (Filters(keywords=["hotpot"], category_ids=["12"]), "a"),
    ],
)
def test_filters(actions, users, filters, selected):
    sessions = select_sessions(
        filter_by_task_range(actions, Task(1, *FIRST_TWO_DAYS)), users, filters
    )
    assert "".join(row[0] for row in collect_sorted_rows(sessions)) == selected


def test_null_visit_length_is_counted_but_not_bucketed(actions, users):
    length_ratios = [0.25, 0, 0, 0.25, 0, 0, 0, 0, 0]
    step_ratios = [0.75, 0.25, 0, 0, 0, 0]
    assert collect_sorted_rows(
        compute_task_statistics(actions, users, Task(7, *FIRST_TWO_DAYS))
    ) == [(7, 4, *length_ratios, *step_ratios)]


def test_empty_selection_has_null_ratios(actions, users):
    assert collect_sorted_rows(
        compute_task_statistics(actions, users, Task(7, *reversed(FIRST_TWO_DAYS)))
    ) == [(7, 0, *[None] * 15)]


def test_recomputing_sessions_does_not_inflate_counters(actions, users):
    selection = select_and_count(actions, users.union(users), Task(7, *FIRST_TWO_DAYS))
    assert selection.sessions.count() == selection.sessions.count() == 8
    assert selection.counters.select(
        "session_count", "visit_length_1s_3s", "step_length_1_3"
    ).first() == (8, 2, 6)


def test_parses_task_params_into_typed_task(spark):
    params_json = """{'startDate': ['2024-01-01'], 'endDate': ['2024-01-02'], 'startAge': [10], 'sex': [''],
        'cities': [',a, b,,a', 'ignored'], 'keywords': [], 'targetPageFlow': ['3,4'], 'note': 1}"""
    parsed_task = find_task(
        make_tasks_df(spark, [{"task_id": 5, "task_param": params_json}]), 5
    )
    assert parsed_task == Task(
        5, *FIRST_TWO_DAYS, Filters(start_age=10, cities=("a", " b", "a")), ("3", "4")
    )


@pytest.mark.parametrize(
    ("task_id", "message"),
    [
        (1, "endDate is missing"),
        (2, "startAge is not an integer"),
        (3, "not a JSON object"),
        (4, "no task 4"),
    ]
    + [(None, "no valid task")],
)
def test_invalid_task_raises_descriptive_error(spark, task_id, message):
    tasks = [
        task(1, end="2024-02-30"),
        task(2, startAge=1.5),
        {"task_id": 3, "task_param": '{"sex": "male"}'},
    ]
    with pytest.raises(TaskError, match=message):
        get_task(make_tasks_df(spark, tasks), task_id)


def test_full_batch_matches_single_task_statistics(spark, actions, users):
    task_rows = [
        task(age, "2024-01-01", f"2024-01-0{1 + age % 3}", startAge=age, endAge=99)
        for age in range(65)
    ]
    batches = list(iter_task_batches(make_tasks_df(spark, task_rows)))
    assert [len(batch.tasks) for batch in batches] == [63, 2]

    batch_results = collect_sorted_rows(
        map_batches(
            batches, lambda batch: compute_batch_statistics(actions, users, batch)
        )
    )
    assert [row[0] for row in batch_results] == list(range(65))
    for single_task in (batches[0].tasks[index] for index in (0, 1, 2, 50, 62)):
        assert collect_sorted_rows(
            compute_task_statistics(actions, users, single_task)
        ) == [batch_results[single_task.task_id]]


def test_batch_size_does_not_change_statistics(spark, awkward_data):
    actions_df, users_df, tasks_df = (
        read(spark, awkward_data) for read in (read_actions, read_users, read_tasks)
    )

    def collect_statistics(batch_size: int):
        return collect_sorted_rows(
            map_batches(
                iter_task_batches(tasks_df, batch_size),
                lambda batch: compute_batch_statistics(actions_df, users_df, batch),
            )
        )

    assert collect_statistics(4) == collect_statistics(63)


def test_empty_queue_has_no_statistics(spark, actions, users):
    batches = iter_task_batches(make_tasks_df(spark, []))
    assert (
        map_batches(
            batches, lambda batch: compute_batch_statistics(actions, users, batch)
        ).count()
        == 0
    )


def test_session_pack_unpack_round_trip(actions, users):
    unpacked_df = unpack_records(pack_sessions(actions, users).select("packed"))
    expected_df = join_profiles(
        format_interests(aggregate_sessions_with_interests(actions)), users, actions
    )
    assert collect_sorted_rows(unpacked_df) == collect_sorted_rows(
        expected_df.select(*unpacked_df.columns)
    )


def test_clean_text_and_update_records_are_idempotent(spark, awkward_data):
    cleaned_df = clean_text(read_actions(spark, awkward_data))
    assert collect_sorted_rows(clean_text(cleaned_df)) == collect_sorted_rows(
        cleaned_df
    )
    updated_df = update_records(read_archive(spark, awkward_data), "city", "withheld")
    assert update_records(updated_df, "city", "withheld").filter("changed").count() == 0


def test_clean_text_can_return_lists_as_arrays(spark):
    cleaned_df = clean_text(
        make_actions_df(spark, [make_action(pay_product_ids=",6000000001,x,02")]),
        lists_as_arrays=True,
    )
    assert cleaned_df.select("pay_product_ids", "order_product_ids").first() == (
        [6_000_000_001, 2],
        [],
    )


def test_time_range_bounds_are_optional(actions):
    cutoff = dt.datetime(2024, 1, 1, 10)
    time_ranges = [(cutoff, None), (None, cutoff), (None, None)]
    assert [
        filter_by_time_range(actions, *bounds).count() for bounds in time_ranges
    ] == [6, 3, 10]


def test_relative_days_default_to_current_date(spark):
    days = [
        (dt.date.today() - dt.timedelta(days=days_ago)).isoformat()
        for days_ago in range(3)
    ]
    result_df = filter_today_and_yesterday(
        make_actions_df(spark, (make_action(date=day) for day in days))
    )
    assert collect_sorted_rows(result_df.select("relative_day", "date")) == [
        ("today", days[0]),
        ("yesterday", days[1]),
    ]
