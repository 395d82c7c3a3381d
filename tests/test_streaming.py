"""Tests that sink output is unaffected by batch boundaries, replays, crashes and restarts."""

from datetime import datetime, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tablewright.course import streams
from tablewright.course.tables import SCHEMAS
from tablewright.plans.queries import query_store
from tablewright.storage.journal import Journal
from tablewright.storage.store import TableStore
from tablewright.streaming import change_feed
from tests.awkward import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows,
    create_dataframe,
)

STREAMING_JOBS = [
    pytest.param(
        streams.ingest_log, streams.INGEST_LOG_SQL, "statement_log", id="ingest"
    ),
    pytest.param(
        streams.error_windows, streams.ERROR_WINDOWS_SQL, "statement_log", id="windows"
    ),
    pytest.param(
        streams.work_spells, streams.WORK_SPELLS_SQL, "statement_log", id="spells"
    ),
    pytest.param(
        streams.current_grades, streams.CURRENT_GRADES_SQL, "grade_changes", id="grades"
    ),
]


@pytest.mark.parametrize(("job", "sql", "feed"), STREAMING_JOBS)
def test_exactly_once_output_with_crashes_before_and_after_commit(
    spark, awkward_dir, tmp_path, monkeypatch, job, sql, feed
):
    tables = generate_edge_case_tables()
    rows = Random(5).sample(tables[feed], len(tables[feed]))
    gradebook = create_arrow_table(SCHEMAS["gradebook"], tables["gradebook"])
    pq.write_table(gradebook, tmp_path / "gradebook.parquet")
    landing_dir = tmp_path / f"{feed}.parquet"
    landing_dir.mkdir()
    original_commit = Journal.commit

    def run_job():
        return job(spark, str(tmp_path), str(tmp_path / "out"), live=True)

    def crash_before_commit(journal, record):
        raise OSError("simulated crash")

    def crash_after_commit(journal, record):
        original_commit(journal, record)
        raise OSError("simulated crash")

    for batch_index, failing_commit in enumerate(
        [None, crash_before_commit, crash_after_commit]
    ):
        pq.write_table(
            create_arrow_table(SCHEMAS[feed], rows[batch_index::3]),
            landing_dir / f"{batch_index}.parquet",
        )
        if failing_commit:
            with monkeypatch.context() as patch:
                patch.setattr(Journal, "commit", failing_commit)
                with pytest.raises(StreamingQueryException, match="simulated crash"):
                    run_job()
        result_df = run_job()
    assert_matches_sql(result_df, sql, awkward_dir)


def test_late_statement_merges_sessions_across_midnight(spark, store):
    timestamps = [
        datetime(2024, 1, 1),
        datetime(2024, 5, 1, 23, 45),
        datetime(2024, 5, 2, 0, 45),
    ]
    timestamps.append(datetime(2024, 5, 2, 0, 15))
    rows = [
        {"statement_id": n, "learner_id": 1, "started_at": ts}
        for n, ts in enumerate(timestamps)
    ]
    sink = streams.work_session_sink(store)
    sink(create_dataframe(spark, SCHEMAS["statement_log"], rows[:3]), 0)
    assert store.read("work_spells").count() == 3
    january_files = store.read("work_spells", [timestamps[0].date()]).inputFiles()

    sink(create_dataframe(spark, SCHEMAS["statement_log"], rows[2:]), 1)
    sessions_df = store.read("work_spells").select("first_at", "last_at", "statements")
    assert_rows(
        sessions_df,
        [(timestamps[0], timestamps[0], 1), (timestamps[1], timestamps[2], 3)],
    )
    assert (
        store.read("work_spells", [timestamps[0].date()]).inputFiles() == january_files
    )


@pytest.mark.parametrize("fold_share", [0, 1000], ids=["folded", "pending"])
def test_stale_change_does_not_overwrite_newer_change(
    spark, store, monkeypatch, fold_share
):
    monkeypatch.setattr(change_feed, "FOLD_SHARE", fold_share)
    feed = streams.grade_feed(store)
    feed.start_from(
        create_dataframe(
            spark, SCHEMAS["gradebook"], [{"grade_id": n} for n in (1, 2, 3)]
        )
    )

    def apply_and_verify_changes(day: int, *changes: tuple) -> None:
        columns = ("change_id", "grade_id", "op", "points")
        rows = [
            dict(zip(columns, row), changed_at=datetime(2024, 1, day))
            for row in changes
        ]
        feed(create_dataframe(spark, SCHEMAS["grade_changes"], rows), 0)
        assert_rows(feed.read().select("grade_id", "points"), [(2, 90), (3, None)])
        sql = "SELECT grade_id, points FROM current_grades"
        assert_rows(
            query_store(TableStore(spark, store.location), sql), [(2, 90), (3, None)]
        )

    newer_changes = [
        (1, 1, "delete", None),
        (2, 2, "upsert", 90),
        (3, 3, "erase", None),
    ]
    apply_and_verify_changes(9, *newer_changes)
    apply_and_verify_changes(5, (4, 1, "upsert", 10), (5, 2, "delete", None))
    apply_and_verify_changes(9, *newer_changes)
    assert_rows(store.read("current_grades_quarantine").select("change_id"), [(3,)])


def test_statement_arriving_months_late_does_not_rewrite_later_partitions(spark, store):
    def process_batch(first_id: int, *timestamps: datetime) -> None:
        indexed_timestamps = enumerate(timestamps, first_id)
        rows = [
            {"statement_id": n, "learner_id": 1, "started_at": ts}
            for n, ts in indexed_timestamps
        ]
        streams.work_session_sink(store)(
            create_dataframe(spark, SCHEMAS["statement_log"], rows), 0
        )

    long_session_timestamps = [
        datetime(2024, 1, 1) + timedelta(minutes=30 * n) for n in range(193)
    ]
    later_timestamps = [
        datetime(2024, 1, 6),
        datetime(2024, 3, 1),
        datetime(2024, 5, 1),
    ]
    process_batch(0, *long_session_timestamps, *later_timestamps)
    previous_state = store.state("work_spells")
    process_batch(1000, datetime(2024, 1, 1, 0, 10))
    assert store.changed_days("work_spells", previous_state) == {
        long_session_timestamps[-1].date()
    }
    sessions_df = store.read("work_spells").select("first_at", "statements")
    assert_rows(
        sessions_df,
        [(long_session_timestamps[0], 194), *[(ts, 1) for ts in later_timestamps]],
    )


@pytest.mark.parametrize("order", ["HABH", "ABHA", "BHAB"])
def test_submissions_match_first_grade_regardless_of_arrival_order(spark, store, order):
    start = datetime(2024, 3, 9, 23)
    week = timedelta(weeks=1)
    microsecond = timedelta(microseconds=1)
    submissions = [
        (1, 1, 1, start),
        (2, 1, 1, start - microsecond),
        (3, 2, 1, start),
        (4, None, 1, start),
    ]
    grade_batches = {
        "A": [
            (11, 1, 1, start + week),
            (12, 2, 1, start + microsecond),
            (13, None, 1, start),
        ],
        "B": [
            (10, 1, 1, start + week),
            (14, 2, 1, start),
            (15, 2, 1, start - microsecond),
        ],
    }
    matcher = streams.grading_matcher(store)
    join_key_schema = "learner_id long, exercise_id long"
    for batch in order:
        if batch == "H":
            schema = f"file_id long, {join_key_schema}, pushed_at timestamp_ntz"
            matcher.take_requests(create_dataframe(spark, schema, submissions), 0)
        else:
            schema = f"grade_id long, {join_key_schema}, graded_at timestamp_ntz"
            matcher.take_answers(
                create_dataframe(
                    spark, schema, [*grade_batches[batch], (9, 1, 1, None)]
                ),
                0,
            )
    result_df = store.read("grading_waits").select("file_id", "grade_id", "wait_us")
    assert_rows(
        result_df,
        [(1, 10, week // microsecond), (2, None, None), (3, 14, 0), (4, None, None)],
    )
