"""Small course tables with edge cases: skewed keys, duplicates, ties, nulls and extreme values.

All names, addresses and deliberately malformed strings are synthetic test data.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tablewright.course.tables import SCHEMAS
from tests.support import create_arrow_table

TPCH_SCHEMAS = {
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_regionkey int",
    "customer": "c_custkey bigint, c_nationkey int",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
}

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
NAN, INFINITY = float("nan"), float("inf")

# The first two fall in the DST gap and the DST overlap of the test session's time zone.
BASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 1, 31, 23, 30),
    datetime(2024, 3, 31, 23, 0),
    datetime(2024, 4, 15),
]
DELAYS = [
    timedelta(minutes=minutes, microseconds=microseconds)
    for minutes in (0, 0, 15, 30, 60, 90, 1440, 2880)
    for microseconds in (0, 0, 1, -1)
]
NAMES = [
    "",
    " ",
    "Ana \xa0\tQuo ",
    "\xa0Ёж",
    "e\u0301mile 🦉",
    'Say "hi"\\',
    "a\nb",
    "x" * 40_000,
]
EMAILS = [
    "",
    "A@Example.test ",
    " a@example.test",
    "a@b@c",
    "@",
    "É@x.test",
    "é@x.test",
    "none",
]
ZONES = [
    "Europe/Berlin",
    "America/New_York",
    "Asia/Kathmandu",
    "asia/tokyo",
    "+03:00",
    "",
    "EST",
]
REMARKS = [
    "",
    " ",
    "\\N",
    '"',
    '""',
    "a,b",
    "a\r\nb",
    "a\nb",
    "\r",
    "end\\",
    "#x",
    " ё ",
    "null",
]
TYPED_VALUES = (
    "7| +7 |-0|007|2147483648|-2147483648|1e2|3,5|.5|5.|NaN|2.675|-0.005|9999999999.994|"
    "9999999999.995|４２|\t7|7\n|2024-02-29|2023-02-29|2024-2-9|0000-01-01|YES|f|No|1||"
).split("|") + ["9" * 50]
SQL_TEXTS = [
    "",
    " ;; ",
    "SELECT *\r\nFROM pets2 WHERE id IN (1, 2,3.5);",
    "select 'it''s' -- 'why\n, 'a''b', \"Ёж\" from practice.pets",
    "DELETE\tFROM a.b_1 \n",
    "delete from pets where 1=1; insert INTO t1 values (100%)",
    "xfrom a join\nb, _into c, from from d",
    "select 'unclosed",
]
DETAILS = [
    "",
    "{}",
    "[]",
    "null",
    '"{}"',
    '{"plan":{"node":"sc',
    '{"cached":true} x',
    '{"cached":true}{"cached":false}',
    '{"cached":true},5]',
    "{'cached':true}",
    ' {"plan":{"node":"sc\\u0061n","workers":4},"relations":["a",1],"cached":null} ',
    '{"plan":{"node":5,"workers":"4"},"relations":[null],"cached":"true"}',
    '{"plan":{"workers":2.0,"node":"a","node":null},"relations":"[1]","Cached":true}',
    '{"plan":{"workers":2147483648},"relations":{"0":"a"},"cached":true,"cached":false}',
    '{"plan":"{}","relations":[],"settings":"{\\"a\\":1}"}',
    '{"settings":{"a.b":"x \\"y\\" -1","A":1,"A":-2.5,"n":null,"":""}}',
    '{"settings":{"o":{"z": [1, true],"a":"2"}}}',
    '{"settings":{"old":1},"s\\u0065ttings":{"ё":false}}',
    '{"settings":{"old":1},"settings":[{"a":1}]}',
]
ROSTER_LINES = [
    None,
    "",
    " ",
    "login,full_name,cohort,enrolled_on,credits,is_active",
    'ana,"Quo, ""Ana""",DA,2024-02-29,+7,TRUE',
    '"b\\",""," x ",,"-2147483648","false"',
    'c,"""",,,,',
    'c,"two\nlines",,,,',
    '"",N,DA,2024-01-01,1,true',
    "d,N,DA,2023-02-29,1,true",
    "d,N,DA,2024-1-1,1,true",
    "d,N,DA,2024-01-01,2147483648,true",
    "d,N,DA,2024-01-01, 1,true",
    "d,N,DA,2024-01-01,1,yes",
    "d,N,DA,2024-01-01,1,true\n",
    "e,N,DA,2024-01-01,1",
    "e,N,DA,2024-01-01,1,true,",
    'e,"N,DA,2024-01-01,1,true',
    'e,N"o,DA,2024-01-01,1,true',
    'e,"N"o,DA,2024-01-01,1,true',
]


class _RandomValueGenerator(Random):
    def maybe(self, *values):
        """Return one of the values at random, or None 12% of the time."""
        return None if self.random() < 0.12 else self.choice(values)

    def key(self, max_key: int):
        """Return a nullable key, skewed so that more than a third of the rows have key 1."""
        return 1 if self.random() < 0.4 else self.maybe(*range(2, max_key + 1))

    def time(self) -> datetime:
        return self.choice(BASE_TIMESTAMPS) + self.choice(DELAYS)

    def points(self):
        return self.maybe(0, 59, 60, 60, 60, 84, 85, 100, 101, -7, INT_MAX, INT_MIN)

    def status(self):
        return self.maybe(
            "graded", "graded", "graded", "draft", "appealed", "GRADED", "void "
        )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = _RandomValueGenerator(seed)
    log = [_statement(rng, 5_000_000_000 + i) for i in range(400)]
    log += rng.choices(log, k=40) + [log[0]] * 200
    changes = [_generate_grade_change(rng, i) for i in range(150)]
    changes += rng.choices(changes, k=30)
    chain = rng.sample(range(100, 140), 40)
    edges = [(rng.randrange(1, 60), rng.key(70), "view") for _ in range(70)]
    edges += [(a, b, None) for a, b in zip(chain, chain[1:])] + [
        (90, 90, None),
        (91, None, None),
    ]
    addresses = [*range(-20, 300, 7), 2**63 - 1, -(2**63)]
    prices = [1.005, 2.675, -0.125, 1e9, NAN, INFINITY]
    order_dates = [
        datetime(year, 1, 1) + delay for year in (1995, 2002) for delay in DELAYS[:4]
    ]
    tables = {
        "learners": [_generate_learner(rng, i) for i in range(1, 41)],
        "exercises": [_generate_exercise(rng, i) for i in range(1, 7)],
        "gradebook": [_generate_grade(rng, i) for i in range(1, 301)],
        "grade_changes": changes,
        "roster_lines": [(n, "a.csv", line) for n, line in enumerate(ROSTER_LINES * 2)],
        "script_files": [_generate_script(rng, i) for i in range(150)],
        "db_sessions": [_generate_session(rng, i, addresses) for i in range(1, 121)],
        "statement_log": log,
        "timeout_changes": [
            (n, rng.key(8), rng.time(), rng.maybe(0, 1, 1, 100, INT_MAX))
            for n in range(120)
        ],
        "net_blocks": [
            (
                n,
                rng.maybe("lab"),
                rng.maybe(1, 1, *addresses),
                rng.maybe(1, 1, *addresses),
            )
            for n in range(60)
        ]
        + [(60, "all", -(2**63), 2**63 - 1), (61, "one", 1, 1), (62, "one", 1, 1)],
        "object_deps": edges,
        "region": [(1, "NORTH"), (2, "SOUTH")],
        "nation": [(1, 1), (2, 2), (3, 9)],
        "customer": [(n, rng.key(4)) for n in range(1, 9)],
        "orders": [
            (n, rng.key(10), rng.maybe(*prices), rng.maybe(*order_dates))
            for n in range(80)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write every table to `data_dir` as Parquet. Tables missing from `tables` are empty."""
    for name, schema in (SCHEMAS | TPCH_SCHEMAS).items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _generate_learner(rng: _RandomValueGenerator, learner_id: int) -> tuple:
    mentor_map = {30: 30, 31: 32, 32: 31, 33: 31, 34: 99, 35: 34}
    mentor_id = (
        learner_id + 1
        if learner_id < 20
        else mentor_map.get(learner_id, rng.maybe(1, 36))
    )
    return (
        learner_id,
        rng.choice(["", "ana", "Ana", "a_very_long_login_name_🦉", f"ёж{learner_id}"]),
        rng.maybe(*NAMES),
        rng.maybe(*EMAILS),
        rng.maybe("DA", "da", "", "ИС"),
        None if learner_id == 20 else mentor_id,
        rng.maybe(*ZONES),
        rng.maybe(date(2024, 1, 1), date(2024, 3, 10)),
        rng.maybe(True, True, False),
        rng.maybe([], ["sql", None, "sql"], ["a\tb"]),
        rng.maybe({"kind": None, "ram_gb": 8}, {"kind": "laptop", "ram_gb": None}),
    )


def _generate_exercise(rng: _RandomValueGenerator, exercise_id: int) -> tuple:
    course = ("analytics", "basics")[exercise_id % 2]
    topic = rng.maybe("joins", "")
    difficulty = rng.maybe(1, 5)
    return (
        exercise_id,
        course,
        topic,
        "Title",
        difficulty,
        rng.time(),
        rng.maybe(rng.time()),
    )


def _generate_grade(rng: _RandomValueGenerator, grade_id: int) -> tuple:
    return (
        grade_id,
        rng.key(45),
        rng.key(8),
        rng.points(),
        rng.maybe(0, 5, -70, INT_MAX),
        rng.maybe(0, 1, 3, -1),
        rng.maybe(*map(Decimal, ("0.00", "0.25", "1.00", "99.99", "-1.00"))),
        rng.status(),
        rng.maybe(True, False),
        rng.maybe(rng.time()),
        rng.maybe([], [None], [0], [10, None, 3, 3, 10], [None, 2, 0, 10, 1, 7]),
        rng.maybe(*TYPED_VALUES),
        rng.maybe(*REMARKS),
    )


def _generate_grade_change(rng: _RandomValueGenerator, change_id: int) -> tuple:
    grade_id = rng.maybe(1, 1, 1, 1, 1, 1, *range(290, 312))
    op = rng.maybe("upsert", "upsert", "upsert", "delete", "UPSERT")
    values = rng.key(45), rng.key(8), rng.points(), rng.status()
    return change_id, grade_id, op, *values, rng.time(), rng.time()


def _generate_script(rng: _RandomValueGenerator, file_id: int) -> tuple:
    path = rng.choice(
        [
            "answers/task_01.sql",
            "answers/task-01.sql",
            "answers/task_🦉\n.sql",
            "A.SQL",
            "a.sql\n",
        ]
    )
    return file_id, rng.key(45), rng.key(8), path, rng.maybe(*SQL_TEXTS), rng.time()


def _generate_session(
    rng: _RandomValueGenerator, session_id: int, addresses: list[int]
) -> tuple:
    opened_at = rng.time()
    address = 1 if rng.random() < 0.4 else rng.maybe(*addresses)
    closed_at = rng.maybe(opened_at + rng.choice(DELAYS))
    return (
        session_id,
        rng.key(45),
        rng.maybe("desk", "Desk ", ""),
        address,
        opened_at,
        closed_at,
    )


def _statement(rng: _RandomValueGenerator, statement_id: int) -> tuple:
    started_at = rng.time()
    return (
        statement_id,
        rng.key(130),
        rng.key(25),
        rng.key(8),
        started_at,
        started_at + timedelta(days=rng.choice([0, 0, 1, 200])),
        rng.maybe("SELECT", "SELECT", "INSERT", "DELETE", "BEGIN", "select", ""),
        rng.maybe(*SQL_TEXTS),
        rng.maybe(None, None, None, "57014", "40P01", "22012"),
        rng.maybe(-1, 0, 1000, 9999, 100_000, 600_000_000, rng.randrange(200_000)),
        rng.maybe(0, 1, 1, 2**40),
        rng.maybe(0, 5, INT_MAX, INT_MIN),
        rng.maybe(0, 0, 1, -1),
        rng.maybe(0.1, 2.5, 700.0, NAN, INFINITY, -INFINITY),
        rng.maybe(0, 1, 5, INT_MIN),
        rng.maybe(*DETAILS),
    )
