"""Generate a small dataset dense in edge cases. All data, including corrupted text, is synthetic.

Values are drawn from small pools, so ties, duplicates and exact boundary gaps are common. The data is skewed: one
session holds about a third of the actions, and one action is heavily duplicated.
"""

import datetime as dt
import json
import random

from tests.support import task
from visitloom.sources.dataset import ACTIONS, ARCHIVE, FEED, TASKS, USER_CHANGES, USERS

USER_IDS = [*range(1, 25), 0, -3, 2**40]
PRODUCTS = [*range(14), 6_000_000_001, 10**18 - 1]
CATEGORIES = [0, 1, 2, 12, 7]
PAGES = [0, 1, 2, 3]

# Gaps between actions, in seconds, on both sides of every threshold and bucket boundary.
ACTION_GAPS = [
    0,
    0,
    0,
    1,
    1,
    2,
    3,
    4,
    7,
    30,
    31,
    59,
    60,
    299,
    300,
    301,
    899,
    900,
    1800,
    1801,
]
LONG_ACTION_GAPS = [3600, 86_400, 86_401, 604_800, 604_801]
START_TIMES = [
    dt.datetime(2024, 2, 19, 9, 59, 58),
    dt.datetime(2024, 2, 28, 23, 59, 30),
    dt.datetime(2024, 2, 29, 23, 45),
    dt.datetime(2024, 3, 3, 12, 14, 59),
    dt.datetime(2024, 3, 8, 9, 30),
    dt.datetime(2024, 3, 10, 1, 59, 59),
    dt.datetime(2024, 3, 10, 2, 30),
    dt.datetime(2024, 3, 10, 10),
    dt.datetime(2024, 3, 17, 23, 59, 59),
    dt.datetime(2024, 3, 24, 23, 50),
    dt.datetime(2024, 3, 27, 7),
    dt.datetime(1969, 12, 31, 23, 59, 20),
]

BAD_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-3-01",
    "2024-03-01 ",
    "2024-03-01\n",
    "0000-01-01",
    "+2024-03-01",
    "2024",
]
BAD_TIMES = [
    *(
        None,
        "",
        "junk",
        "2024-03-01",
        "2024-03-01 24:00:00",
        "2024-03-01 23:59:60",
        "2024-03-01 7:5:09",
    ),
    *(
        "2024-03-01T07:05:09",
        "2024-03-01 07:05:09.5",
        "2024-03-01 07:05:9Z",
        "2024-03-01 07:05:09\n",
    ),
    *(
        "2023-02-29 07:05:09",
        "2024-03-01  7:05:09",
        "2024-03-01 007:05:09",
        "2024-03-01 07:05:9 ",
    ),
]
KEYWORDS = [
    *(
        "desosi",
        "desosi",
        "Desosi",
        " desosi ",
        "desosi gefel",
        "gibumel",
        "gibumel",
        "x,gibumel",
        "a|b=c",
        " ",
    ),
    *(
        "",
        "\ttab",
        "line\nbreak",
        "it's",
        "${env:HOME}",
        "é",
        "é",
        "É",
        "～",
        "\U0001f600",
        "穗缎苔",
    ),
]
INVALID_IDS = ["", "", " 3", "3\n", "-1", "1.0", "null", "٣", "1" * 19]
CITIES = [
    "Darelmere",
    "Darelmere",
    "Mozimere",
    "Darelmere East",
    "darelmere",
    "Oslo,Mozimere",
    "Oslo ",
    "",
    None,
]
OCCUPATIONS = [
    "teacher",
    "teacher",
    "clerk",
    "teacher,clerk",
    "music teacher",
    "Teacher",
    "",
    None,
]
SEXES = ["female", "female", "male", "male", "Female", "male,female", "", None]
AGES = [-11, -1, 0, 9, 10, 18, 18, 30, 45, 46, 999, None]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    actions = _actions(rng)
    return {
        ACTIONS: actions,
        USERS: _with_duplicates(
            rng,
            [_generate_profile(rng, rng.choice([*USER_IDS, None])) for _ in range(40)],
        ),
        TASKS: _build_tasks(),
        FEED: _generate_feed(rng, actions),
        USER_CHANGES: _generate_changes(rng),
        ARCHIVE: [
            {"record_id": record_id, "packed": _generate_record(rng)}
            for record_id in range(300)
        ],
    }


def _actions(rng: random.Random) -> list[dict]:
    rows = _generate_session(
        rng,
        "endless",
        USER_IDS[0],
        START_TIMES[0],
        600,
        ACTION_GAPS * 8 + LONG_ACTION_GAPS[:3],
    )
    rows += _generate_session(
        rng,
        "robot",
        USER_IDS[1],
        START_TIMES[3] - dt.timedelta(seconds=40),
        90,
        [0, 1, 2],
    )
    for i in range(170):
        session_id = rng.choice([f"s{i}"] * 20 + [None, "", " ", "\U0001f600", "～"])
        user_id = rng.choice([*USER_IDS, None, 77] + [USER_IDS[0]] * 10)
        start = rng.choice(START_TIMES) + dt.timedelta(
            seconds=rng.choice(ACTION_GAPS + LONG_ACTION_GAPS)
        )
        rows += _generate_session(
            rng,
            session_id,
            user_id,
            start,
            rng.choice([1, 1, 2, 2, 3, 4, 6, 7, 10, 12]),
            ACTION_GAPS,
        )
    duplicate_row = rows[5] | {
        "page_id": 1,
        "click_product_id": 3,
        "click_category_id": 1,
        "search_keyword": "desosi",
    }
    return _with_duplicates(rng, rows + [duplicate_row] * 70)


def _generate_session(
    rng, session_id, user_id, event_time: dt.datetime, num_actions: int, gaps: list[int]
) -> list[dict]:
    rows = []
    for _ in range(num_actions):
        hour = rng.choice([f"{event_time.hour}", f"{event_time.hour:02}"])
        row = {
            "date": _maybe_inject_edge_case(
                rng, event_time.date().isoformat(), [*BAD_DATES, "2024-03-05"]
            ),
            "user_id": (
                rng.choice([None, *USER_IDS]) if rng.random() < 0.012 else user_id
            ),
            "session_id": session_id,
            "page_id": _maybe_inject_edge_case(rng, rng.choice(PAGES), [None]),
            "action_time": _maybe_inject_edge_case(
                rng, f"{event_time:%Y-%m-%d} {hour}:{event_time:%M:%S}", BAD_TIMES
            ),
        }
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
            row |= _generate_payload(rng)
        rows.append(row)
        event_time += dt.timedelta(seconds=rng.choice(gaps))
    return rows


def _generate_payload(rng: random.Random) -> dict:
    action_type = rng.choice(
        ["search", "search", "click", "click", "click", "order", "pay"]
    )
    if action_type == "search":
        return {"search_keyword": rng.choice(KEYWORDS)}
    if action_type == "click":
        category, product = (
            _maybe_inject_edge_case(rng, rng.choice(ids), [None])
            for ids in (CATEGORIES, PRODUCTS)
        )
        return {"click_category_id": category, "click_product_id": product}
    return {
        f"{action_type}_category_ids": _generate_id_list(rng, CATEGORIES),
        f"{action_type}_product_ids": _generate_id_list(rng, PRODUCTS[-7:]),
    }


def _generate_id_list(rng: random.Random, ids: list[int]) -> str:
    return ",".join(
        _maybe_inject_edge_case(rng, str(rng.choice(ids)), [*INVALID_IDS, "0012"], 0.2)
        for _ in range(rng.randint(0, 5))
    )


def _generate_profile(rng: random.Random, user_id: int | None) -> dict:
    return {
        "user_id": user_id,
        "username": rng.choice(["u", "", None]),
        "name": rng.choice(["n ", "名" * 600, None]),
        "age": rng.choice(AGES),
        "professional": rng.choice(OCCUPATIONS),
        "city": rng.choice(CITIES),
        "sex": rng.choice(SEXES),
    }


def _build_tasks() -> list[dict]:
    dates = '"startDate": ["2024-02-19"], "endDate": ["2024-03-31"]'
    edge_case_params = [
        *(
            None,
            "",
            "{}",
            "null",
            f"[{{{dates}}}]",
            f"{{{dates}",
            f"{{{dates}}} x",
            f'{{{dates}, "sex": "male"}}',
        ),
        f'{{{dates}, "cities": ["Mozimere", "Darelmere"], "sex": [null, "male"], "keywords": [], "note": 1}}',
        f'{{{dates}, "professionals": null, "categoryIds": [12], "targetPageFlow": [2]}}'.replace(
            '"', "'"
        ),
    ]
    return [
        task(1, end="2024-02-30"),
        task(
            2,
            "2024-02-20",
            "2024-03-24",
            sex="male,female",
            keywords="desosi,gibumel",
            categoryIds="0,12",
        ),
        task(3, "2024-02-29", "2024-02-29", targetPageFlow="1,1,1,1"),
        task(4, "1969-12-31", "2024-03-17", targetPageFlow="0,1,,02,1,3", startAge=40),
        task(
            5,
            startAge="-5",
            endAge="18",
            cities=",Mozimere,,Oslo ",
            targetPageFlow="0,x",
        ),
        task(6, "2024-03-20", "2024-02-24", targetPageFlow="0,1"),
        task(7, startAge="50", endAge="10", targetPageFlow="1,0,1"),
        task(
            8, keywords="it's,${env:HOME},line\nbreak,é", professionals="teacher, clerk"
        ),
        task(9, categoryIds="012, 1,x"),
        task(10, startAge="ten"),
        task(11, "2024-02-19", "2024-02-19", targetPageFlow="1,1,1", sex=","),
        *(
            {"task_id": 20 + i, "task_param": task_param}
            for i, task_param in enumerate(edge_case_params)
        ),
    ]


def _generate_feed(rng: random.Random, actions: list[dict]) -> list[dict]:
    prefix = (
        '{"date": "2024-04-01", "session_id": "f", "action_time": "2024-04-01 9:00:00"'
    )
    bodies = [json.dumps(row, ensure_ascii=rng.random() < 0.5) for row in actions[:150]]
    bodies += [
        None,
        "",
        "null",
        "[]",
        "{}",
        "7",
        prefix,
        f"[{prefix}}}]",
        f"{prefix}}} x",
        f"{prefix}}}{prefix}}}",
    ]
    bodies += [
        f"{prefix}}}".replace('"', "'"),
        f' \n{prefix}, "extra": {{"user_id": "x"}}, "User_Id": []}} ',
    ]
    mistyped_fields = [
        '"user_id": "1"',
        '"user_id": 1.5',
        f'"page_id": {2**63}',
        '"page_id": true',
        '"user_id": ""',
    ]
    mistyped_fields += [
        '"search_keyword": 5',
        '"pay_product_ids": [1]',
        '"search_keyword": {}',
        '"search_keyword": false',
    ]
    bodies += [f"{prefix}, {field}}}" for field in mistyped_fields]
    received_times = [rng.choice(START_TIMES) for _ in bodies]

    hour_boundary = dt.datetime(2024, 4, 1, 10)
    bodies += [f"{prefix}}}"] * 2
    received_times += [hour_boundary, hour_boundary + dt.timedelta(microseconds=1)]
    messages = [
        {"message_id": i, "received_at": received_times[i], "body": body}
        for i, body in enumerate(bodies)
    ]
    return _with_duplicates(rng, messages + [messages[0]] * 60)


def _generate_changes(rng: random.Random) -> list[dict]:
    profiles = [_generate_profile(rng, None) for _ in range(3)] + [{}]
    changes = [
        rng.choice(profiles)
        | {
            "change_id": change_id,
            "changed_at": rng.choice(START_TIMES)
            + dt.timedelta(seconds=rng.choice([-0.5, 0, 0, 0.5, 1, 3600])),
            "change_type": _maybe_inject_edge_case(
                rng,
                rng.choice(["insert", "update", "update", "delete"]),
                ["UPDATE", "", None],
            ),
            "user_id": rng.choice([*USER_IDS[:12], None] + [USER_IDS[0]] * 6),
        }
        for change_id in range(160)
    ]
    return _with_duplicates(rng, changes)


def _generate_record(rng: random.Random) -> str | None:
    numbers = [
        "0",
        "1",
        "3",
        "4",
        "18",
        "30",
        "31",
        "60",
        "1801",
        "-2",
        "007",
        "",
        "x",
        "+4",
        "1234567890",
        "5\n",
    ]
    value_pools = {
        "sessionid": ["a", "b=c", ""],
        "searchKeywords": KEYWORDS,
        "clickCategoryIds": ["0,1", "012", "12", "", "x"],
        "visitLength": numbers,
        "stepLength": numbers,
        "age": numbers,
        "professional": OCCUPATIONS[:-1],
        "city": [*CITIES[:-1], "withheld"],
        "sex": SEXES[:-1],
    }
    fields = [
        f"{key}={rng.choice(pool)}"
        for key, pool in value_pools.items()
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    fields += rng.sample(["city", "City=x", "homecity=x", "", "=", "note=x\ncity=y"], 2)
    rng.shuffle(fields)
    return _maybe_inject_edge_case(
        rng, "|".join(fields) + rng.choice(["|", ""]), [None, "", "|"]
    )


def _maybe_inject_edge_case(
    rng: random.Random, value: object, edge_cases: list, probability: float = 0.06
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else value


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 12)
    rng.shuffle(rows)
    return rows
