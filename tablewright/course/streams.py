"""Streaming jobs that maintain tables from statements, submissions, grades and grade changes.

By default a job backfills its table by replaying the stored feed in several batches, restarting
the stream after each. With ``live=True`` the source directory is used as the landing directory
and nothing is copied. Each call then ingests the files added since the last call with the same
``output_dir``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.course.maintenance import changed_values, is_valid_change
from tablewright.course.tables import SCHEMAS, load, open_store
from tablewright.operators.slicing import highest, row_count, total
from tablewright.sources.parquet import table_path
from tablewright.storage.store import TableStore
from tablewright.streaming.change_feed import ChangeFeedSink
from tablewright.streaming.events import (
    DAY,
    IngestSink,
    SlidingWindowSink,
    SessionWindowSink,
)
from tablewright.streaming.landing import (
    ReplayFeed,
    Sink,
    backfill,
    process_available_files,
)
from tablewright.streaming.matching import FirstResponseSink, EventColumns

ARRIVAL_TIME_COLUMNS = {
    "statement_log": "logged_at",
    "grade_changes": "received_at",
    "script_files": "pushed_at",
    "gradebook": "graded_at",
}


def log_sink(store: TableStore) -> IngestSink:
    """Create a statement sink that quarantines rows with a null session or negative duration."""
    is_invalid = F.col("session_id").isNull() | (F.col("duration_us") < 0)
    return IngestSink(
        store, "statements", key="statement_id", time="started_at", is_bad=is_invalid
    )


def ingest_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Ingest each statement exactly once and return all rows with their ``destination``."""
    store = open_store(spark, data_dir, output_dir)
    _run_streams(
        store, "statements", data_dir, live, statement_log=(log_sink(store), [])
    )
    valid_df = store.read("statements").withColumn("destination", F.lit("main"))
    quarantined_df = store.read("statements_quarantine").withColumn(
        "destination", F.lit("quarantine")
    )
    return valid_df.unionByName(quarantined_df).select(
        "statement_id", "session_id", "started_at", "duration_us", "destination"
    )


INGEST_LOG_SQL = """
SELECT DISTINCT statement_id, session_id, started_at, duration_us,
       if(session_id IS NULL OR duration_us < 0, 'quarantine', 'main') AS destination
FROM statement_log
"""


def error_window_sink(store: TableStore) -> SlidingWindowSink:
    """Create a sink that aggregates statements over one-hour windows sliding every 15 minutes."""
    return SlidingWindowSink(
        store,
        "error_windows",
        key="statement_id",
        time="started_at",
        length=timedelta(hours=1),
        slide=timedelta(minutes=15),
        totals={
            "statements": row_count(),
            "failed": total(_failure_flag()),
            "max_us": highest(F.col("duration_us")),
        },
    )


def error_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Compute the statement error rate over sliding one-hour windows."""
    store = open_store(spark, data_dir, output_dir)
    columns = ["statement_id", "started_at", "logged_at", "error_code", "duration_us"]
    sink = error_window_sink(store)
    _run_streams(store, sink.table, data_dir, live, statement_log=(sink, columns))
    error_rate = (F.col("failed") / F.col("statements")).alias("error_rate")
    return store.read("error_windows").select(
        "window_start", "window_end", "statements", "failed", error_rate, "max_us"
    )


ERROR_WINDOWS_SQL = """
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS statements,
       count(error_code) AS failed, failed / statements AS error_rate, max(duration_us) AS max_us
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, started_at)
                    - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM (SELECT DISTINCT * FROM statement_log))
GROUP BY window_start
"""


def work_session_sink(store: TableStore) -> SessionWindowSink:
    """Create a sink that sessionizes learner activity; a gap over 30 minutes ends a session."""
    return SessionWindowSink(
        store,
        "work_spells",
        key="statement_id",
        time="started_at",
        group_by=["learner_id"],
        max_gap=timedelta(minutes=30),
        sums={"statements": F.lit(1), "failed": _failure_flag()},
    )


def work_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Return each learner's work sessions, which late-arriving statements can extend or merge."""
    store = open_store(spark, data_dir, output_dir)
    columns = ["statement_id", "learner_id", "started_at", "logged_at", "error_code"]
    sink = work_session_sink(store)
    _run_streams(store, sink.table, data_dir, live, statement_log=(sink, columns))
    return store.read("work_spells").drop("last_date")


WORK_SPELLS_SQL = """
WITH gaps AS (
    SELECT *, started_at > lag(started_at) OVER (PARTITION BY learner_id ORDER BY started_at)
                           + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM statement_log WHERE learner_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY learner_id ORDER BY started_at) AS n
    FROM gaps
)
SELECT learner_id, min(started_at) AS first_at, max(started_at) AS last_at,
       count(*) AS statements, count(error_code) AS failed
FROM numbered
GROUP BY learner_id, n
"""


def grade_feed(store: TableStore) -> ChangeFeedSink:
    """Create a change data capture (CDC) sink that applies the latest change to each grade."""
    return ChangeFeedSink(
        store,
        "current_grades",
        change_schema=StructType.fromDDL(SCHEMAS["grade_changes"]),
        key="grade_id",
        time="changed_at",
        change_id="change_id",
        values=changed_values(),
        is_delete=F.col("op") == "delete",
        is_valid=is_valid_change(),
    )


def current_grades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Return the gradebook with all changes applied, regardless of arrival order."""
    sink = grade_feed(open_store(spark, data_dir, output_dir))
    sink.start_from(load(spark, data_dir, "gradebook"))
    _run_streams(sink.store, sink.table, data_dir, live, grade_changes=(sink, []))
    return sink.read()


CURRENT_GRADES_SQL = """
WITH latest AS (
    SELECT * FROM grade_changes WHERE grade_id IS NOT NULL AND op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY grade_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT grade_id, learner_id, exercise_id, points, status, graded_at
FROM gradebook ANTI JOIN latest USING (grade_id)
UNION ALL
SELECT grade_id, learner_id, exercise_id, points, status, changed_at FROM latest WHERE op = 'upsert'
"""


def grading_matcher(store: TableStore) -> FirstResponseSink:
    """Create a sink that matches each submission to the first grade within the following week."""
    return FirstResponseSink(
        store,
        "grading_waits",
        keys=["learner_id", "exercise_id"],
        request=EventColumns("file_id", "pushed_at"),
        answer=EventColumns("grade_id", "graded_at"),
        max_wait=timedelta(weeks=1),
    )


def grading_waits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Return each submission's grading latency, or null if it was not graded within a week."""
    matcher = grading_matcher(open_store(spark, data_dir, output_dir))
    submission_input = matcher.take_requests, [*matcher.request, *matcher.keys]
    grade_input = matcher.take_answers, [*matcher.answer, *matcher.keys]
    _run_streams(
        matcher.store,
        matcher.table,
        data_dir,
        live,
        gradebook=grade_input,
        script_files=submission_input,
    )
    return matcher.store.read(matcher.table).drop(DAY)


GRADING_WAITS_SQL = """
SELECT file_id, s.learner_id, s.exercise_id, pushed_at, grade_id,
       epoch_us(graded_at) - epoch_us(pushed_at) AS wait_us
FROM script_files s
LEFT JOIN gradebook g ON g.learner_id = s.learner_id AND g.exercise_id = s.exercise_id
                     AND graded_at BETWEEN pushed_at AND pushed_at + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY graded_at, grade_id) = 1
"""


def _run_streams(
    store: TableStore,
    target_table: str,
    data_dir: str,
    live: bool,
    **inputs: tuple[Sink, list[str]],
) -> None:
    """Stream the listed columns of each input table to its sink; an empty list selects all."""
    feeds = {
        table: ReplayFeed(
            load(store.spark, data_dir, table, *columns),
            ARRIVAL_TIME_COLUMNS[table],
            sink,
        )
        for table, (sink, columns) in inputs.items()
    }
    if live:
        for table, feed in feeds.items():
            checkpoint_dir = f"{store.location}/_progress/{target_table}/{table}"
            process_available_files(
                store.spark,
                table_path(data_dir, table),
                feed.rows.schema,
                feed.sink,
                checkpoint_dir,
            )
    else:
        backfill(*feeds.values())
    store.vacuum()


def _failure_flag() -> Column:
    return F.col("error_code").isNotNull().cast("int")
