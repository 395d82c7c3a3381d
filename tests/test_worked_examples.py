"""Job tests with small inputs and hand-computed expected results. All accounts are fictional."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tablewright.course import (
    activity,
    administration,
    coursework,
    histories,
    routines,
    summaries,
)
from tablewright.course.tables import open_database
from tablewright.storage.store import TableStore
from tests.awkward import write_tables
from tests.support import assert_rows


def make_timestamp(hour: int, day: int = 1) -> datetime:
    return datetime(2024, 5, day, hour)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *args, **tables: job(
        spark, write_tables(tmp_path, tables), *args
    )


def test_merges_overlapping_nested_and_adjacent_sessions(run, either_layout):
    hours = [
        (1, 6),
        (2, 3),
        (2, 3),
        (5, 7),
        (7, 8),
        (9, 10),
        (10, 10),
        (12, 11),
        (13, 14),
    ]
    sessions = rows(
        "session_id learner_id opened_at closed_at",
        *[
            (n, 1, make_timestamp(start_hour), make_timestamp(end_hour))
            for n, (start_hour, end_hour) in enumerate(hours)
        ],
        (20, 1, make_timestamp(8), None),
        (21, 2, make_timestamp(8), make_timestamp(9)),
        (22, None, make_timestamp(8), make_timestamp(9)),
    )
    expected = [
        (1, make_timestamp(1), make_timestamp(8), 5, 3),
        (1, make_timestamp(9), make_timestamp(10), 1, 1),
        (1, make_timestamp(13), make_timestamp(14), 1, 1),
        (2, make_timestamp(8), make_timestamp(9), 1, 1),
    ]
    assert_rows(run(activity.connected_periods, db_sessions=sessions), expected)


def test_classifies_all_four_transaction_outcomes(run, either_layout):
    script = "COMMIT BEGIN INSERT COMMIT BEGIN! BEGIN BEGIN ROLLBACK BEGIN UPDATE! COMMIT BEGIN SET"
    log_rows = rows(
        "statement_id session_id started_at command_tag error_code",
        *[
            (n, 1, make_timestamp(n), tag.rstrip("!"), "22012" if "!" in tag else None)
            for n, tag in enumerate(script.split())
        ],
    )
    expected = [
        (1, 1, make_timestamp(1), 3, 0, "committed"),
        (1, 5, make_timestamp(5), 3, 0, "rolled_back"),
        (1, 8, make_timestamp(8), 3, 1, "aborted"),
        (1, 11, make_timestamp(11), 2, 0, "open"),
    ]
    assert_rows(
        run(histories.transactions, statement_log=log_rows + log_rows[:4]), expected
    )


def test_funnel_counts_only_steps_completed_in_order(run):
    result_df = run(
        activity.exercise_funnel,
        statement_log=rows(
            "statement_id learner_id exercise_id started_at error_code",
            *[
                (n, n, 7, make_timestamp(5), "22012" if n == 1 else None)
                for n in (1, 2, 3, 4)
            ],
        ),
        script_files=rows(
            "file_id learner_id exercise_id pushed_at",
            *[
                (n, n, 7, make_timestamp(hour))
                for n, hour in ((1, 6), (2, 4), (3, 6), (4, 5))
            ],
        ),
        gradebook=rows(
            "grade_id learner_id exercise_id status graded_at",
            *[(n, n, 7, "graded", make_timestamp(5)) for n in (1, 2, 3, 4)],
        ),
    )
    assert_rows(result_df, [(7, 4, 3, 2, 1)])


def test_peak_connections_handles_adjacent_sessions_and_days_without_events(
    run, either_layout
):
    sessions = rows(
        "session_id opened_at closed_at",
        *[
            (1, make_timestamp(1), make_timestamp(0, day=3)),
            (2, make_timestamp(2), make_timestamp(3)),
            (3, make_timestamp(3), make_timestamp(4)),
            (4, make_timestamp(2), None),
        ],
    )
    expected = [
        (date(2024, 5, 1), 2, make_timestamp(2)),
        (date(2024, 5, 2), 1, make_timestamp(0, day=2)),
    ]
    assert_rows(run(activity.peak_connections, db_sessions=sessions), expected)


def test_query_fingerprint_ignores_literals_and_formatting(run):
    log_rows = rows(
        "statement_id learner_id duration_us sql_text",
        *[(1, 1, 10, "SELECT a1 FROM t WHERE n IN (1, 2.5);")] * 2,
        (2, 2, 20, "select  a1\nfrom t where n in ('it''s') -- again"),
        (3, 2, 40, None),
    )
    expected = [("select a1 from t where n in (?)", 2, 2, 30)]
    assert_rows(run(summaries.statement_shapes, statement_log=log_rows), expected)


def test_final_mark_stays_within_range_of_input_points(run):
    cases = [
        (points, Decimal(weight) / 100)
        for points in (30, 60, 97)
        for weight in range(1, 300)
    ]
    grades = rows(
        "learner_id points weight", *[(n, *case) for n, case in enumerate(cases)]
    )
    marks = run(routines.final_marks, gradebook=grades).orderBy("learner_id").collect()
    assert [row.final_mark for row in marks] == [points for points, _ in cases]


def test_grading_functions_persist_across_sessions(spark, run, tmp_path):
    tables = {
        "exercises": rows("exercise_id course", (1, "basics")),
        "gradebook": rows("learner_id exercise_id points", (5, 1, 70), (6, 1, 59)),
    }
    for job in (routines.standings, routines.hand_in_credit):
        run(job, f"{tmp_path}/out", **tables)
    database = open_database(spark, "grading", f"{tmp_path}/out").in_new_session()
    sql = """
        SELECT *, late_credit(TIMESTAMP_NTZ '2024-01-03', TIMESTAMP_NTZ '2024-01-01')
        FROM course_standings('basics', 60)
    """
    assert_rows(database.sql(sql), [(5, 1, 70, 80)])
    assert sorted(database.routines()) == ["course_standings", "late_credit"]


def test_grade_sheet_counts_best_score_once_per_exercise(run):
    result_df = run(
        coursework.grade_sheet,
        learners=rows("learner_id login", (1, "a"), (2, "b")),
        exercises=rows(
            "exercise_id course", (1, "basics"), (2, "basics"), (3, "Basics")
        ),
        gradebook=rows(
            "learner_id status exercise_id points",
            *[
                (1, "graded", *score)
                for score in ((1, 80), (1, 80), (1, 101), (2, 0), (3, 5), (9, 50))
            ],
            (2, "draft", 1, 90),
        ),
    )
    scores_df = result_df.select(
        "learner_id", "basics", "tuning", "other_courses", "total_points"
    )
    assert_rows(scores_df, [(1, 80, None, 5, 85), (2, None, None, None, None)])


def test_account_merge_is_transitive_and_idempotent(spark, run, tmp_path):
    tables = {
        "learners": rows(
            "learner_id login email mentor_id",
            *[
                (1, "ana", " ", 3),
                (2, " ANA", "a@x.test", None),
                (3, "bo", "A@x.test ", None),
            ],
            *[(4, "a@x.test", "", 2), (5, "ё", None, 99), (6, "Ё", None, None)],
        ),
        "gradebook": rows("grade_id learner_id", (1, 3), (2, 1), (3, 99), (4, None)),
        "statement_log": rows("statement_id learner_id", (1, 2), (1, 2)),
    }
    unmerged_accounts = [
        (4, "a@x.test", 1, 1, 0, 0),
        (5, "ё", 99, 1, 0, 0),
        (6, "Ё", None, 1, 0, 0),
    ]
    for account_count in (3, 1):
        result_df = run(administration.merge_accounts, f"{tmp_path}/out", **tables)
        assert_rows(result_df, [(1, "ana", 1, account_count, 2, 2), *unmerged_accounts])
    grades_df = (
        TableStore(spark, tmp_path / "out")
        .read("gradebook")
        .select("grade_id", "learner_id")
    )
    assert_rows(grades_df, [(1, 1), (2, 1), (3, 99), (4, None)])
