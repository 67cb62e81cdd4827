"""A small synthetic test dataset of edge cases: ties, boundary values, duplicates and malformed text.

Values are sampled from short lists to force collisions. The data is also skewed: one session and one user each
account for a third of their respective logs.
"""

from __future__ import annotations

from datetime import UTC, datetime
from random import Random

from shoptrail.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, epoch_seconds
from tests.rows import make_action, make_click_record

# Just before the time boundaries in the jobs' default parameters, and before New York's daylight saving time gap.
_BASE_TIMESTAMPS = [
    epoch_seconds(timestamp)
    for timestamp in (
        "2024-02-26 23:59:55",
        "2024-02-29 12:00:00",
        "2024-03-03 23:59:50",
        "2024-03-04 11:59:56",
        "2024-03-07 23:59:58",
        "2024-03-09 23:30:00",
        "2024-03-10 01:59:59",
    )
]
_GAP_SECONDS = [0, 0, 0, 1, 1, 5, 9, 10, 11, 60, 1_800, 1_801, 3_600]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:60",
    "2024-03-01T10:00:00",
]
_INVALID_TIMESTAMPS += [
    "2024-03-01 10:00:00\n",
    " 2024-03-01 10:00:00",
    "2024-3-1 10:00:00",
    "2024-03-01 10:00:00.0",
]
_KEYWORDS = [None] * 8 + [
    "",
    " \t",
    "Phone",
    " phone ",
    "red\r\n SHOES",
    "red shoes",
    "ÉCLAIR",
    "a,b",
    "\xa0x",
]
_ID_LISTS = [None] * 12 + [
    "",
    ",",
    "1",
    "1,2",
    "2,1,",
    "1,1,3",
    " 2,3",
    "02,10",
    "1,2,3,10",
    "3,10,9000000000",
]
_USER_IDS = [None, 1, 1, 2, 3, 4, 5, 6, 7, 99, 9_000_000_000]

_LOCATIONS = [
    "North Alpha",
    "North Beta",
    "South Alpha",
    "north Alpha",
    "North:Al pha",
    "North Al:pha",
    "Øst Фядэ",
]
_CLICK_USER_IDS = ["1", "2", "3", "7", "07", "g1", "listed", "a:b", "a", "9000000000"]
_AD_IDS = ["1", "1", "2", "10", "12", "b:1", 'q"\\📦']
_ARRIVAL_DELAYS_MS = [
    0,
    0,
    1,
    -1,
    4_000,
    4_001,
    600_000,
    600_001,
    -600_000,
    -600_001,
    HOUR_MS,
    HOUR_MS + 1,
    DAY_MS,
]
_MALFORMED_LINES = [
    None,
    "",
    "1 a b c",
    "1 a  b c d",
    " 1 a b c d",
    "1\ta\tb\tc\td",
    "x a b c d",
    "-1 a b c d",
]
_MALFORMED_LINES += ["12345678901234 a b c d", "١٢٣ a b c d", "1 a b c "]


def _generate_actions(rng: Random) -> list[dict]:
    rows = []
    session_lengths = {"hot": 300, None: 15} | {
        f"{rng.choice('sS')}_{n}": rng.randint(1, 9) for n in range(110)
    }
    for session_id, length in session_lengths.items():
        ts = rng.choice(_BASE_TIMESTAMPS)
        user_id = rng.choice(_USER_IDS)
        page_id = 0
        for _ in range(length):
            ts += rng.choice(_GAP_SECONDS)
            page_id = page_id % 8 + 1 if rng.random() < 0.7 else rng.choice([1, 2, 10])
            user_id = (
                1
                if session_id == "hot"
                else user_id if rng.random() < 0.98 else rng.choice(_USER_IDS)
            )
            action_time = f"{datetime.fromtimestamp(ts, UTC):%Y-%m-%d %H:%M:%S}"
            row = make_action(
                session_id,
                action_time if rng.random() < 0.93 else rng.choice(_INVALID_TIMESTAMPS),
                page_id,
                user_id,
                action_date=f"{datetime.fromtimestamp(ts + rng.choice([0] * 9 + [172_800]), UTC):%Y-%m-%d}",
                search_keyword=rng.choice(_KEYWORDS),
                click_category_id=rng.choice([-1] * 12 + [*range(1, 14)]),
                click_product_id=rng.choice([-1, -1, -1, 1, 2, 3, 10, 9_000_000_000]),
                city_id=rng.randint(1, 5),
                **{
                    f"{action_type}_{entity}_ids": rng.choice(_ID_LISTS)
                    for action_type in ("order", "pay")
                    for entity in ("category", "product")
                },
            )
            rows += [row] * rng.choice([1] * 15 + [2, 3, 7])
    rng.shuffle(rows)
    return rows


def _generate_click_records(rng: Random) -> list[tuple]:
    records = []

    def add_click(ts: int, delay_ms: float, user_id: str, ads_id: str) -> None:
        line = f"{ts} {rng.choice(_LOCATIONS)} {user_id} {ads_id}{rng.choice(['', '', ' ', ' extra piece'])}"
        records.append((ts + delay_ms, line))

    for _ in range(350):
        ts = (
            rng.choice(_BASE_TIMESTAMPS) * 1_000
            + rng.choice([-1, 1]) * rng.choice(_GAP_SECONDS) * 1_000
        )
        add_click(
            ts + rng.choice([0, 0, 1, -1]),
            rng.choice([*_ARRIVAL_DELAYS_MS, 600_000.5]),
            rng.choice(_CLICK_USER_IDS),
            rng.choice(_AD_IDS),
        )
    # Bursts around the daily click threshold: within one day, across midnight, and over exactly 24 hours.
    bursts = [
        ("ninety-nine", 99, 1, 700),
        ("hundred", 100, 1, 700),
        ("2", 101, 3, 150),
        ("1", 450, 1, 450),
    ]
    bursts += [
        ("listed", 105, 1, 10),
        ("dodger", 110, 2, 200),
        ("patient", 101, 1, DAY_MS // 100),
    ]
    for user_id, click_count, base_index, gap_ms in bursts:
        for i in range(click_count):
            add_click(
                _BASE_TIMESTAMPS[base_index] * 1_000 + i * gap_ms,
                rng.choice([0, 0, 5_000, MINUTE_MS]),
                user_id,
                "5",
            )
    records += [
        (arrival_ms + DAY_MS // 2, line)
        for arrival_ms, line in rng.sample(records[:350], 20)
        if arrival_ms < _BASE_TIMESTAMPS[4] * 1_000
    ]
    records += [
        (_BASE_TIMESTAMPS[-1] * 1_000, "0001709000000 North Alpha 3 1"),
        (_BASE_TIMESTAMPS[-1] * 1_000, "1709000000 North Alpha 3 1"),
    ]
    records += [
        (_BASE_TIMESTAMPS[-1] * 1_000 + 2 * DAY_MS, line) for line in _MALFORMED_LINES
    ]
    records.sort(key=lambda record: record[0])
    rows = [
        make_click_record(offset, arrival_ms, line, shard=offset % 2)
        for offset, (arrival_ms, line) in enumerate(records)
    ]
    rng.shuffle(rows)
    return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate all input tables. The rows of both logs are in random order."""
    rng = Random(seed)
    profiles = [
        (1, 25, "cook", "F"),
        (1, 25, "cook", "F"),
        (2, 30, "Cook", "M"),
        (2, 49, None, "m"),
        (3, 20, "", None),
    ]
    profiles += [
        (4, 50, "pilot", "X"),
        (5, None, "pilot", "F"),
        (6, -1, "cook", "F"),
        (7, 21, "cook", "M"),
    ]
    profiles += [(8, 124, "cook", "M"), (9_000_000_000, 124, "nurse", "F")]
    task_params = [
        '{"startDate":"2024-02-26", "endDate":"2024-03-10", "startAge":"20", "endAge":50, "targetPageFlow":"1,2,3"}',
        "{'startAge': -2, 'endAge': '0', 'targetPageFlow': '1,2,1,2, 3,4'}",
        '{"startDate": "", "endDate": null, "startAge": 122, "targetPageFlow": "1,1,02"}',
        '{"endAge": 99999999999, "targetPageFlow": "7,8,1"}',
        '{"startAge": 40, "endAge": 30, "targetPageFlow": ""}',
        '{"targetPageFlow": 12}',
        '{"startAge": 20.5}',
        '{"startAge": true}',
        '{"startDate": 20240301}',
        '{"startDate": "2024-03-01"} x',
        "[]",
        None,
    ]
    return {
        "user_visit_action": _generate_actions(rng),
        "ads_log": _generate_click_records(rng),
        "user_info": [
            (user_id, f"u{user_id}", None, age, job, gender)
            for user_id, age, job, gender in profiles
        ],
        "product_info": [
            (1, "Kettle", "house"),
            (1, "Jug", "House"),
            (2, None, None),
            (3, 'A "b", c', ""),
            (3, None, "x"),
        ],
        "city_info": [
            (1, "Alpha", "North"),
            (2, "Øst", "North"),
            (3, "Alpha", "South"),
            (4, "Alpha", "North"),
        ],
        "ad_blacklist": [("listed",), ("7",), ("03",), ("never-clicks",)],
        "report_tasks": [
            (f"task-{i}", params_json) for i, params_json in enumerate(task_params)
        ],
        "service_requests": [
            (1, "{'buyer':{'name':'a'}}"),
            (2, "[1,[null]]"),
            (3, "{'cut':"),
            (4, None),
        ],
    }
