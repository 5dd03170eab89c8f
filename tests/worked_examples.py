"""Small test inputs with hand-computed expected results, covering ties, boundary values, duplicates and nulls."""

import datetime as dt
import math
from collections.abc import Callable

from tests.support import make_action, task
from visitloom.sources.dataset import ACTIONS, ARCHIVE, TASKS, USER_CHANGES, USERS

Example = tuple[dict[str, list[dict]], list[tuple]]

# Example builders, keyed by query name.
EXAMPLES: dict[str, Callable[[], Example]] = {}

BASE_TIME = dt.datetime(2024, 3, 1, 10)
DAY, WEEK = 86_400, 604_800


def example(build: Callable[[], Example]) -> Callable[[], Example]:
    EXAMPLES[build.__name__] = build
    return build


def time(second: int) -> dt.datetime:
    return BASE_TIME + dt.timedelta(seconds=second)


def march(day: int) -> dt.date:
    return dt.date(2024, 3, day)


def at(session: str | None, second: int = 0, **columns) -> dict:
    """Build an action timestamped `second` seconds after `BASE_TIME`."""
    return make_action(session, str(time(second)), **columns)


def action_on_day(day: int, session: str | None = "s", **columns) -> dict:
    return at(session, (day - 1) * DAY, **columns)


def untimed(session: str, **columns) -> dict:
    return at(session, action_time="soon", **columns)


def make_session_actions(
    session: str, column: str, values: list, every: int = 1
) -> list[dict]:
    return [
        at(session, step * every, **{column: value})
        for step, value in enumerate(values)
    ]


def make_sessions(column: str, sessions: list[list]) -> list[dict]:
    return [
        action
        for index, values in enumerate(sessions)
        for action in make_session_actions(f"s{index}", column, values)
    ]


def change(
    change_id: int, second: int, kind: str, user_id: int | None = 1, **profile
) -> dict:
    return {
        "change_id": change_id,
        "changed_at": time(second),
        "change_type": kind,
        "user_id": user_id,
    } | profile


@example
def segment_cube() -> Example:
    actions = [
        at("a"),
        at("a", 10, pay_product_ids="5"),
        untimed("b", pay_product_ids="x"),
        at("c", user_id=9),
    ]
    users = [
        {"user_id": 1, "sex": "female", "age": 39},
        {"user_id": 1, "sex": "female", "age": -1},
    ]
    band_metrics = (2, 1, 10.0, 1.5, 1)
    total_metrics = (4, 1, 10.0, 1.5, 2)
    return {ACTIONS: actions, USERS: users}, [
        *(
            (grouping_id, "female", band, None, *band_metrics)
            for grouping_id in (0, 1)
            for band in (30, None)
        ),
        *(
            (grouping_id, None, band, None, *band_metrics)
            for grouping_id in (4, 5)
            for band in (30, None)
        ),
        *(
            (grouping_id, "female", None, None, *total_metrics)
            for grouping_id in (2, 3)
        ),
        *((grouping_id, None, None, None, *total_metrics) for grouping_id in (6, 7)),
    ]


@example
def session_length_percentiles() -> Example:
    lengths = [0, 1, 2, 3, 4, 9, 9, 9, 20, 50]
    actions = [
        at(f"s{index}", second)
        for index, length in enumerate(lengths)
        for second in (0, length)
    ]
    return {ACTIONS: [*actions, untimed("s0"), untimed("never")]}, [
        (march(1), 10, 4, 20, 50, 2, 2, 3)
    ]


@example
def sessionize_by_gap() -> Example:
    actions = [
        at("a"),
        at("a"),
        at("b", 1800),
        at("", 3601),
        at("a", 5, user_id=None),
        untimed("a"),
    ]
    return {ACTIONS: actions}, [
        (1, 1, time(0), time(1800), 3, 2),
        (1, 2, time(3601), time(3601), 1, 0),
    ]


@example
def peak_concurrent_sessions() -> Example:
    actions = [
        at("a"),
        at("a", 3600),
        at("b", 10),
        at("b", 20),
        at("c", 20),
        at("c", 3605),
        at("d", 4000),
    ]
    return {ACTIONS: [*actions, untimed("e")]}, [
        (time(0), 3, 3, time(20)),
        (time(3600), 1, 2, time(3600)),
    ]


@example
def robot_sessions() -> Example:
    bot_actions = (
        [at("robot")] * 29
        + [at("robot", 59), untimed("robot")]
        + [at("robot", 500)] * 30
    )
    return {ACTIONS: [*bot_actions, *[at("slow")] * 29, at("slow", 60)]}, [
        ("robot", 1, 61, 30, time(59))
    ]


@example
def filter_attrition() -> Example:
    actions = [
        at("a", search_keyword="tea,cup"),
        at("b", user_id=2),
        at("c", user_id=3),
    ]
    users = [{"user_id": 1, "age": 30, "city": "Rome"}] * 2 + [
        {"user_id": 2, "city": "Bern,Oslo"}
    ]
    tasks = [
        task(1, startAge="30", endAge="30", cities="Oslo", keywords="cup"),
        task(2, start="never"),
    ]
    return {ACTIONS: actions, USERS: users, TASKS: tasks}, [
        (1, 1, "age", True, 3, 2, 2),
        (1, 2, "professionals", False, 3, 3, 2),
        (1, 3, "cities", True, 3, 1, 0),
        (1, 4, "sex", False, 3, 3, 0),
        (1, 5, "keywords", True, 3, 2, 0),
        (1, 6, "categories", False, 3, 3, 0),
    ]


@example
def task_audience_overlap() -> Example:
    actions = [
        action_on_day(1, "a"),
        action_on_day(2, "a", user_id=2),
        action_on_day(2, "b", user_id=3),
        action_on_day(2, "c", user_id=3),
    ]
    users = [{"user_id": user} for user in (1, 2, 3, 3)]
    tasks = [task(1), task(2, start="2024-03-02"), task(3, start="2024-03-09")]
    return {ACTIONS: actions, USERS: users, TASKS: tasks}, [(1, 2, 2, 2, 1, 1 / 3)]


@example
def top_categories() -> Example:
    clicks = [at("a", click_category_id=category) for category in (9, 9, 5, 6)]
    other_actions = [
        at("a", order_category_ids="6,6,x"),
        at("a", pay_category_ids="2,0"),
    ]
    other_actions.append(at("b", user_id=7, click_category_id=1))
    tables = {
        ACTIONS: clicks + other_actions,
        USERS: [{"user_id": 1}] * 2,
        TASKS: [task(1)],
    }
    return tables, [
        (1, 9, 2, 0, 0),
        (2, 6, 1, 1, 0),
        (3, 5, 1, 0, 0),
        (4, 0, 0, 0, 1),
        (5, 2, 0, 0, 1),
    ]


@example
def top_sessions_per_category() -> Example:
    actions = [
        at(session, click_category_id=0) for session in [*"abcdefghijZzz", "", None]
    ]
    return {ACTIONS: actions}, [
        (0, rank, name, 1 + (name == "z"), 13)
        for rank, name in enumerate("zZabcdefgh", 1)
    ]


@example
def top_products_by_city() -> Example:
    clicks = [(1, 9), (2, 9), (1, 9), (1, 4), (1, 3), (1, 2), (3, 1)]
    user_cities = [(1, "Oslo"), (1, "Oslo"), (2, "Oslo"), (2, "oslo"), (3, "")]
    users = [{"user_id": user, "city": city} for user, city in user_cities]
    return {
        ACTIONS: [
            at("s", user_id=user, click_product_id=product) for user, product in clicks
        ],
        USERS: users,
    }, [
        ("Oslo", 1, 9, 3, 2, 0.5),
        ("Oslo", 2, 2, 1, 1, 1 / 6),
        ("Oslo", 3, 3, 1, 1, 1 / 6),
        ("oslo", 1, 9, 1, 1, 1.0),
    ]


@example
def purchase_funnel() -> Example:
    actions = [
        at(
            "at once",
            search_keyword="k",
            click_product_id=0,
            order_product_ids="1",
            pay_product_ids="1",
        ),
        *(
            at("backwards", 0, click_product_id=1),
            at("backwards", 1, search_keyword="k"),
        ),
        *(
            at("unpaid", 0, search_keyword="k", click_product_id=1),
            at("unpaid", 1, pay_product_ids="1"),
        ),
        at("unpaid", DAY, order_product_ids="1"),
        action_on_day(2, "idle", search_keyword=""),
    ]
    return {ACTIONS: actions}, [
        (march(1), 3, 3, 2, 2, 1, 1 / 3),
        (march(2), 1, 0, 0, 0, 0, None),
    ]


@example
def unpaid_orders() -> Example:
    payments = [
        at("b", second, pay_product_ids=product)
        for second, product in zip((0, DAY, DAY + 1, -1), "1234")
    ]
    actions = [
        *[at("a", order_product_ids="1,2,3,4,4")] * 2,
        *payments,
        at("a", 5, user_id=2, pay_product_ids="4"),
    ]
    return {ACTIONS: actions}, [(1, time(0), 3, time(DAY + 1)), (1, time(0), 4, None)]


@example
def search_attribution() -> Example:
    searches = [
        at("a", -5, search_keyword="Apple"),
        at("a", search_keyword="tea"),
        at(None, search_keyword="Tea"),
    ]
    payments = [
        at("b", second, pay_product_ids="1,1") for second in (0, WEEK, WEEK, WEEK + 1)
    ]
    return {ACTIONS: searches + payments}, [("Tea", 3, 6, 1), (None, 1, 2, 1)]


@example
def page_flow_conversion() -> Example:
    actions = [
        *make_session_actions("a", "page_id", [1, 1, 1, 2]),
        *make_session_actions("b", "page_id", [1, 1]),
        action_on_day(2, "b", page_id=2),
    ]
    tasks = [
        task(1, end="2024-03-01", targetPageFlow="1,1,2,7,8"),
        task(2, targetPageFlow="1,x"),
        task(3),
    ]
    return {ACTIONS: actions, TASKS: tasks}, [
        (1, 1, 1, 5, None),
        (1, 2, 1, 3, 0.6),
        (1, 3, 2, 1, 1 / 3),
        (1, 4, 7, 0, 0.0),
        (1, 5, 8, 0, None),
    ]


@example
def page_transitions() -> Example:
    actions = [
        *make_session_actions("a", "page_id", [2, 1, 1, 1], every=0),
        at("b", page_id=1),
        untimed("b", page_id=5),
        at("b", 3),
    ]
    return {ACTIONS: actions}, [
        (None, 1, 2, 2, 1.0),
        (1, 1, 2, 1, 0.5),
        (1, 2, 1, 1, 0.25),
        (1, None, 1, 1, 0.25),
        (2, None, 1, 1, 1.0),
    ]


@example
def page_engagement() -> Example:
    actions = [
        *(at("a", second, page_id=1) for second in (0, 0, 3, 7)),
        at("a", 100, page_id=2),
        at("b", page_id=1),
    ]
    return {ACTIONS: actions}, [
        (1, 5, 2, 1, 1, 0.5, 25.0, 3.5),
        (2, 1, 0, 1, 0, None, None, None),
    ]


@example
def top_page_paths() -> Example:
    paths = {"a": [1, 1, 1, 1], "b": [7, 8, 9, 2], "c": [7, 8, 9, 0], "d": [1, 1]}
    actions = [
        view
        for session, pages in paths.items()
        for view in make_session_actions(session, "page_id", pages)
    ]
    return {ACTIONS: actions}, [
        (1, 7, 8, 9, 2, 2),
        (2, 1, 1, 1, 1, 2),
        (3, 8, 9, 0, 1, 1),
        (4, 8, 9, 2, 1, 1),
    ]


@example
def keyword_click_through() -> Example:
    actions = [
        *[at("a", search_keyword=" TÉ ")] * 2,
        at("a", 5, search_keyword="cup", click_product_id=0),
        at("b", search_keyword="té", click_product_id=1),
        at("b", 9, search_keyword="  "),
    ]
    return {ACTIONS: actions}, [("cup", 1, 0, 1, 0.0), ("té", 3, 2, 2, 2 / 3)]


@example
def keyword_reformulations() -> Example:
    actions = [
        *make_session_actions(
            "a", "search_keyword", ["tea", "tea cup", "tea", "tea cup"], every=300
        ),
        *make_session_actions(
            "b", "search_keyword", ["tea cup", "tea", "tea"], every=0
        ),
        *make_session_actions("c", "search_keyword", ["tea cup", "tea"], every=301),
    ]
    return {ACTIONS: actions}, [("tea", "tea cup", 2, 3, True)]


@example
def trending_keywords() -> Example:
    searches = [(1, session, "tea") for session in "abcdefgg"]
    searches += [(8, "a", "tea"), (9, "a", "tea"), (9, "a", "b"), (9, "a", "B")]
    return {
        ACTIONS: [
            action_on_day(day, session, search_keyword=keyword)
            for day, session, keyword in searches
        ]
    }, [
        (march(1), 1, "tea", 7, 0, 49),
        (march(9), 1, "B", 1, 0, 7),
        (march(9), 2, "b", 1, 0, 7),
        (march(9), 3, "tea", 1, 1, 6),
    ]


@example
def active_users() -> Example:
    visits = [(1, 1), (1, 1), (7, 2), (8, 2), (28, 3), (29, 3), (30, None)]
    return {
        ACTIONS: [action_on_day(day, None, user_id=user) for day, user in visits]
    }, [
        (march(1), 1, 1, 1, 1),
        (march(7), 1, 2, 2, 1),
        (march(8), 1, 1, 2, 0),
        (march(28), 1, 1, 3, 1),
        (march(29), 1, 1, 2, 0),
    ]


@example
def cohort_retention() -> Example:
    visits = [(4, 1), (10, 2), (18, 1), (24, 1), (11, 3)]
    actions = [action_on_day(day, user_id=user) for day, user in visits]
    return {ACTIONS: actions}, [
        (march(4), 0, 2, 2, 1.0),
        (march(4), 2, 2, 1, 0.5),
        (march(11), 0, 1, 1, 1.0),
    ]


@example
def user_activity_summary() -> Example:
    actions = [
        *(
            action_on_day(1, click_category_id=8),
            action_on_day(3, "", click_category_id=3),
            action_on_day(4, "t"),
        ),
        *[action_on_day(5, pay_product_ids="1,2")] * 2,
        action_on_day(9, None, user_id=2, pay_product_ids="x"),
        action_on_day(20, user_id=None),
    ]
    return {ACTIONS: actions}, [(1, 2, 4, 3, 4, 2, 3), (2, 0, 1, 1, 0, 0, None)]


@example
def action_quality_report() -> Example:
    actions = [
        *[at("", user_id=None)] * 3,
        at("a", date="2024-02-30", order_product_ids="1,"),
        at("a", date="2024-03-02", search_keyword="", click_product_id=0),
        untimed("a", user_id=7, search_keyword="k", pay_category_ids="4"),
    ]
    failures = dict.fromkeys(
        [
            "bad_date",
            "bad_time",
            "date_mismatch",
            "unknown_user",
            "bad_list",
            "mixed_payload",
        ],
        1,
    )
    failures |= {"no_session": 3, "no_user": 3, "repeat": 2}
    return {ACTIONS: actions, USERS: [{"user_id": 1}] * 2}, [
        (rule, count, 6) for rule, count in failures.items()
    ]


@example
def session_integrity_audit() -> Example:
    actions = [
        at("fine"),
        action_on_day(1, "shared", user_id=2),
        action_on_day(2, "shared", user_id=3),
        at("guest", user_id=3),
    ]
    actions.append(make_action("blank", None, user_id=None))
    return {ACTIONS: actions, USERS: [{"user_id": user} for user in (1, 2, 2)]}, [
        ("blank", None, 0, 0, 0, "no_user,no_date,no_time"),
        ("guest", 3, 1, 1, 0, "no_profile"),
        ("shared", 2, 2, 2, 2, "many_users,many_profiles,many_dates"),
    ]


@example
def category_affinity() -> Example:
    baskets = [[1, 2, 3, 3]] * 4 + [[1, 2], [1], [4], [None]]
    actions = make_sessions("click_category_id", baskets)
    return {ACTIONS: actions}, [(1, 2, 5, 6, 5, 7 / 6)]


@example
def also_clicked_products() -> Example:
    baskets = [
        [0, product, product] for product in (1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 6, 6, 7)
    ]
    actions = make_sessions("click_product_id", baskets)
    two_session_metrics = (2, 2 / math.sqrt(28))
    three_session_metrics = (3, 3 / math.sqrt(42))
    return {ACTIONS: actions}, [
        *((0, 1, 6, *three_session_metrics), (6, 1, 0, *three_session_metrics)),
        *((0, product + 1, product, *two_session_metrics) for product in (1, 2, 3, 4)),
        *((product, 1, 0, *two_session_metrics) for product in (1, 2, 3, 4, 5)),
    ]


@example
def frequent_order_itemsets() -> Example:
    actions = [
        at("s", order_product_ids=ids)
        for ids in ["10,9,2,2"] * 3 + ["2,7"] * 2 + ["x,"]
    ]
    return {ACTIONS: actions}, [
        ("2,9", 2, 3, 1.0),
        ("2,10", 2, 3, 1.0),
        ("9,10", 2, 3, 5 / 3),
        ("2,9,10", 3, 3, 5 / 3),
    ]


@example
def frequent_category_sequences() -> Example:
    actions = [
        click
        for session in "abcd"
        for click in make_session_actions(session, "click_category_id", [1, 2, 1, 3])
    ]
    actions += [
        *make_session_actions("e", "click_category_id", [1, 9, 2, 1]),
        at("e", 0, click_category_id=3),
    ]
    return {ACTIONS: actions}, [
        ("1,1", 2, 5),
        ("1,2", 2, 5),
        ("2,1", 2, 5),
        ("1,2,1", 3, 5),
    ]


@example
def profile_history() -> Example:
    changes = [
        *(change(2, 0, "update", city="Oslo"), change(1, 0, "insert", city="Rome")),
        *[change(3, 10, "update", city="Oslo", name="other")] * 2,
        *(
            change(9, 20, "delete"),
            change(5, 30, "insert", city="Oslo"),
            change(6, 40, "update"),
        ),
        *(change(7, 50, "Delete"), change(8, 50, "insert", user_id=None)),
    ]
    return {USER_CHANGES: changes}, [
        (1, time(0), time(20), None, None, "Oslo", None),
        (1, time(30), time(40), None, None, "Oslo", None),
        (1, time(40), None, None, None, None, None),
    ]


@example
def sessions_profile_as_of() -> Example:
    actions = [at("before", 9), at("before", 30), at("at", 10), at("gone", 20)]
    actions += [at("guest", user_id=None), untimed("no")]
    changes = [
        change(2, 10, "update", city="Oslo"),
        change(1, 10, "update", city="Rome"),
        change(3, 20, "delete"),
    ]
    users = [{"user_id": 1, "city": city} for city in ("bern", "Zug", None)]
    return {ACTIONS: actions, USERS: users, USER_CHANGES: changes}, [
        ("at", 1, time(10), "change", "Oslo"),
        ("before", 1, time(9), "snapshot", "Zug"),
        ("gone", 1, time(20), "deleted", None),
        ("guest", None, time(0), "unknown", None),
    ]


@example
def archive_aggr_stat() -> Example:
    packed = ["age=30|visitLength=30|stepLength=60|age=99|"] * 2
    packed += ["age=18|visitLength=0|stepLength=61", "age=x", "", None]
    records = [
        {"record_id": record_id, "packed": record}
        for record_id, record in enumerate(packed)
    ]
    counters = (
        "session_count=3|1s_3s=0|4s_6s=0|7s_9s=0|10s_30s=2|30s_60s=0|1m_3m=0|3m_10m=0|10m_30m=0|30m=0"
        "|1_3=0|4_6=0|7_9=0|10_30=0|30_60=2|60=1"
    )
    return {ARCHIVE: records, TASKS: [task(1, startAge="18", endAge="30")]}, [
        (1, 3, counters)
    ]


@example
def stream_category_trend() -> Example:
    actions = [
        *make_session_actions("", "click_category_id", [9, 9, 3, 2, 1], every=0),
        at("s", 3600, click_category_id=3),
    ]
    ranked_categories = [(1, 9, 2), (2, 1, 1), (3, 2, 1)]
    return {ACTIONS: actions}, [
        *(
            (time(start), *row)
            for start in (-2700, -1800, -900, 0)
            for row in ranked_categories
        ),
        *((time(start), 1, 3, 1) for start in (900, 1800, 2700, 3600)),
    ]


@example
def stream_click_blocklist() -> Example:
    blocked = [
        *reversed(make_session_actions("a", "click_product_id", [5] * 22)),
        *[action_on_day(2, click_product_id=5)] * 20,
    ]
    allowed = [
        *[at("b", user_id=2, click_product_id=5)] * 19,
        action_on_day(2, user_id=2, click_product_id=5),
    ]
    return {
        ACTIONS: blocked + allowed + [at("c", user_id=None, click_product_id=5)] * 20
    }, [(1, time(19), 2, 22)]


@example
def stream_hourly_city_traffic() -> Example:
    actions = [
        *[at("a", search_keyword="k")] * 2,
        at("a", 3599, search_keyword="", click_product_id=0),
        *(
            at("a", 3600, pay_product_ids="1"),
            at("b", user_id=None, pay_product_ids="x"),
            untimed("a"),
        ),
    ]
    users = [{"user_id": 1, "city": city} for city in ("", "bern", "Zug", "Zug")]
    return {ACTIONS: actions, USERS: users}, [
        (time(0), "Zug", 3, 2, 1, 0),
        (time(0), None, 1, 0, 0, 0),
        (time(3600), "Zug", 1, 0, 0, 1),
    ]
