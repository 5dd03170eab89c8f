"""Tests that session table merges count each step and interest once and scan each increment's rollup once."""

import pytest

from tests.support import (
    make_action,
    make_actions_df,
    recorded_scans,
    collect_sorted_rows,
)
from tests.worked_examples import march, action_on_day
from visitloom.jobs.session_table import SessionTable

ROWS = [
    *[action_on_day(1, "long", search_keyword="5", click_category_id=5)] * 2,
    action_on_day(1, "long", search_keyword="5", click_category_id=6),
    action_on_day(1, "long", search_keyword="", user_id=None),
    action_on_day(2, "long", search_keyword="tea", click_category_id=6),
    action_on_day(2, "long", search_keyword="", click_category_id=7),
    action_on_day(3, "long", search_keyword="tea"),
    action_on_day(3, "long", search_keyword="Tea", click_category_id=5),
    *(
        make_action("idle", None, date=f"2024-03-0{day}", user_id=None)
        for day in (1, 3)
    ),
    action_on_day(4, "new", click_category_id=5),
    *(action_on_day(2, session_id, search_keyword="tea") for session_id in ("", None)),
]


@pytest.mark.parametrize("increments", [[[1, 2, 3, 4]], [[3], [1], [2], [4]]])
def test_incremental_merges_do_not_double_count_steps_or_interests(
    shuffling_spark, tmp_path, increments
):
    table = SessionTable(shuffling_spark, str(tmp_path))
    for days in increments:
        table.merge(
            make_actions_df(shuffling_spark, ROWS), [march(day) for day in days]
        )
    assert collect_sorted_rows(table.read().drop("start_time", "end_time")) == [
        ("idle", None, march(1), march(3), None, 2, 0, 0),
        ("long", 1, march(1), march(3), 2 * 24 * 3600, 8, 3, 3),
        ("new", 1, march(4), march(4), 0, 1, 0, 1),
    ]


def test_merge_avoids_redundant_scans(shuffling_spark, tmp_path):
    table = SessionTable(shuffling_spark, str(tmp_path))
    actions = make_actions_df(shuffling_spark, ROWS)
    with recorded_scans(shuffling_spark) as initial_scans:
        table.merge(actions, [march(1), march(2)])
    with recorded_scans(shuffling_spark) as incremental_scans:
        table.merge(actions, [march(3)])
    assert len(initial_scans) == 1 and len(incremental_scans) <= 9
    assert sum("/days/part=" in scan.description for scan in incremental_scans) == 1
