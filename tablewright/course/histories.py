"""Window function queries over statement and grade histories."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tablewright.course.tables import load, statements
from tablewright.functions.times import micros_between
from tablewright.operators.ordering import asc
from tablewright.operators.slicing import (
    OrderedGroups,
    highest,
    lowest,
    ordered_groups,
    row_count,
    total,
)
from tablewright.operators.windows import with_peer_group_sums, with_trailing_sums


def statement_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statements with lag/lead values and their learner's first, third and last statement."""

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_id": F.lag("statement_id").over(window),
            "gap_us": micros_between(
                F.lag("started_at").over(window), F.col("started_at")
            ),
            "next_tag": F.lead("command_tag").over(window),
        }

    sort_key = F.struct("started_at", "statement_id")
    third_sort_key = F.when(F.col("row_no") == 3, sort_key)
    return (
        _group_statements_by_learner(spark, data_dir, "command_tag")
        .with_neighbours(build_lag_lead_columns, preceding=1, following=1)
        .with_running(row_no=row_count())
        .with_totals(
            first=lowest(sort_key), third=lowest(third_sort_key), last=highest(sort_key)
        )
        .rows()
        .select(
            "statement_id",
            "learner_id",
            "previous_id",
            "gap_us",
            "next_tag",
            F.col("first.statement_id").alias("first_id"),
            F.col("third.statement_id").alias("third_id"),
            F.col("last.statement_id").alias("last_id"),
        )
    )


STATEMENT_NEIGHBOURS_SQL = """
SELECT statement_id, learner_id, lag(statement_id) OVER w AS previous_id,
       epoch_us(started_at) - epoch_us(lag(started_at) OVER w) AS gap_us,
       lead(command_tag) OVER w AS next_tag, first_value(statement_id) OVER w AS first_id,
       nth_value(statement_id, 3) OVER w AS third_id, last_value(statement_id) OVER w AS last_id
FROM (SELECT DISTINCT * FROM statement_log WHERE learner_id IS NOT NULL)
WINDOW w AS (PARTITION BY learner_id ORDER BY started_at, statement_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""


def running_time(spark: SparkSession, data_dir: str, recent: int = 10) -> DataFrame:
    """Compute the running total, moving average and moving maximum of duration per learner.

    The moving aggregates cover the last ``recent`` statements, including the current one.
    """

    def build_moving_aggregates(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - recent, 0)
        return {
            "moving_mean_us": F.avg("duration_us").over(frame),
            "moving_max_us": F.max("duration_us").over(frame),
        }

    return (
        _group_statements_by_learner(spark, data_dir, "duration_us")
        .with_neighbours(build_moving_aggregates, preceding=recent - 1)
        .with_running(running_us=total(F.col("duration_us")))
        .rows()
        .select(
            "statement_id",
            "learner_id",
            "running_us",
            "moving_mean_us",
            "moving_max_us",
        )
    )


RUNNING_TIME_SQL = """
SELECT statement_id, learner_id, (sum(duration_us) OVER w)::BIGINT AS running_us,
       avg(duration_us) OVER (w ROWS 9 PRECEDING) AS moving_mean_us,
       max(duration_us) OVER (w ROWS 9 PRECEDING) AS moving_max_us
FROM (SELECT DISTINCT * FROM statement_log WHERE learner_id IS NOT NULL)
WINDOW w AS (PARTITION BY learner_id ORDER BY started_at, statement_id)
"""


def trailing_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each statement, total the learner's statements, failures and time in the trailing hour."""
    log = statements(
        spark, data_dir, "learner_id", "started_at", "error_code", "duration_us"
    )
    trailing_sums = with_trailing_sums(
        log.where(F.col("learner_id").isNotNull()),
        ["learner_id"],
        "started_at",
        timedelta(hours=1),
        {
            "hour_statements": F.lit(1),
            "hour_failed": F.col("error_code").isNotNull().cast("int"),
            "hour_timed": F.col("duration_us").isNotNull().cast("int"),
            "hour_us": F.col("duration_us"),
        },
        identity="statement_id",
    )
    hour_us = F.when(F.col("hour_timed") > 0, F.col("hour_us"))
    return trailing_sums.select(
        "statement_id",
        "learner_id",
        "hour_statements",
        "hour_failed",
        hour_us.alias("hour_us"),
    )


TRAILING_HOUR_LOAD_SQL = """
SELECT statement_id, learner_id, count(*) OVER w AS hour_statements,
       count(error_code) OVER w AS hour_failed, (sum(duration_us) OVER w)::BIGINT AS hour_us
FROM (SELECT DISTINCT * FROM statement_log WHERE learner_id IS NOT NULL)
WINDOW w AS (PARTITION BY learner_id ORDER BY started_at RANGE INTERVAL 1 HOUR PRECEDING)
"""


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct transaction blocks from the statement log and report the outcome of each.

    ``outcome`` is 'committed', 'rolled_back', 'aborted' (a commit rolled back due to an error)
    or 'open'. A failed or nested ``BEGIN`` does not start a new transaction.
    """
    tag = F.col("command_tag")
    is_end = tag.isin("COMMIT", "ROLLBACK").eqNullSafe(True)
    is_begin = (tag == "BEGIN") & F.col("error_code").isNull()
    log = statements(
        spark, data_dir, "session_id", "started_at", "command_tag", "error_code"
    )
    order_by = [asc("started_at"), asc("statement_id")]
    sessions = ordered_groups(
        log.where("session_id IS NOT NULL"), ["session_id"], order_by
    )
    running_counts = sessions.with_running(
        row_no=row_count(),
        ends=total(is_end.cast("int")),
        errors=total(F.col("error_code").isNotNull().cast("int")),
    )

    def get_value_at_begin(column: str) -> Column:
        return F.min_by(column, F.when(is_begin, F.col("row_no")))

    # Each COMMIT or ROLLBACK ends a session segment; the transaction starts at its first BEGIN.
    error_count = F.max("errors") - get_value_at_begin("errors")
    outcome = (
        F.when(F.bool_or(tag == "ROLLBACK"), "rolled_back")
        .when(~F.bool_or(is_end), "open")
        .when(error_count > 0, "aborted")
        .otherwise("committed")
    )
    return (
        running_counts.rows()
        .groupBy("session_id", (F.col("ends") - is_end.cast("int")).alias("stretch"))
        .agg(
            get_value_at_begin("statement_id").alias("begin_id"),
            get_value_at_begin("started_at").alias("began_at"),
            (F.max("row_no") - get_value_at_begin("row_no") + 1).alias("statements"),
            error_count.alias("failed"),
            outcome.alias("outcome"),
        )
        .where("begin_id IS NOT NULL")
        .drop("stretch")
    )


TRANSACTIONS_SQL = """
WITH stretches AS (
    SELECT *, count(*) FILTER (command_tag IN ('COMMIT', 'ROLLBACK')) OVER (
                  PARTITION BY session_id ORDER BY started_at, statement_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stretch
    FROM (SELECT DISTINCT * FROM statement_log WHERE session_id IS NOT NULL)
), blocks AS (
    FROM stretches
    QUALIFY bool_or(command_tag = 'BEGIN' AND error_code IS NULL) OVER (
                PARTITION BY session_id, stretch ORDER BY started_at, statement_id)
)
SELECT session_id, first(statement_id ORDER BY started_at, statement_id) AS begin_id,
       min(started_at) AS began_at, count(*) AS statements, count(error_code) AS failed,
       CASE last(command_tag ORDER BY started_at, statement_id)
            WHEN 'ROLLBACK' THEN 'rolled_back'
            WHEN 'COMMIT' THEN if(failed > 0, 'aborted', 'committed') ELSE 'open' END AS outcome
FROM blocks
GROUP BY session_id, stretch
"""


def recent_form(spark: SparkSession, data_dir: str, grading_days: int = 3) -> DataFrame:
    """For each grade, average the learner's points over their last ``grading_days`` graded dates."""
    grades = (
        load(spark, data_dir, "gradebook")
        .dropna(subset=["learner_id", "graded_at"])
        .withColumn("graded_on", F.col("graded_at").cast("date"))
    )
    sum_exprs = {
        "frame_grades": F.lit(1),
        "frame_scored": F.col("points").isNotNull().cast("int"),
        "frame_points": F.col("points"),
    }
    window_sums = with_peer_group_sums(
        grades,
        ["learner_id"],
        "graded_on",
        sum_exprs,
        "grade_id",
        preceding=grading_days - 1,
    )
    mean = F.try_divide("frame_points", "frame_scored").alias("frame_mean")
    return window_sums.select(
        "grade_id", "learner_id", "graded_on", "frame_grades", mean
    )


RECENT_FORM_SQL = """
SELECT grade_id, learner_id, graded_at::DATE AS graded_on, count(*) OVER w AS frame_grades,
       avg(points) OVER w AS frame_mean
FROM gradebook
WHERE learner_id IS NOT NULL AND graded_at IS NOT NULL
WINDOW w AS (PARTITION BY learner_id ORDER BY graded_at::DATE GROUPS 2 PRECEDING)
"""


def grades_among_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each grade, aggregate the exercise's other final grades, overall and nearest in time.

    Spark windows support neither ``EXCLUDE CURRENT ROW`` nor ``FILTER``. The current grade is
    subtracted from the exercise totals, and nearby grades use separate preceding and following
    frames.
    """
    final_points = F.col("final_points")
    is_final = final_points.isNotNull().cast("int")

    def build_nearby_max(window: WindowSpec) -> dict[str, Column]:
        frames = (window.rowsBetween(-2, -1), window.rowsBetween(1, 2))
        return {
            "nearby_best": F.greatest(
                *[F.max(final_points).over(frame) for frame in frames]
            )
        }

    grades = load(spark, data_dir, "gradebook").select(
        "grade_id",
        "exercise_id",
        "graded_at",
        F.when(F.col("status") == "graded", F.col("points")).alias("final_points"),
    )
    peer_count = F.col("finals") - is_final
    peer_mean = F.try_divide(
        F.col("finals_sum") - F.coalesce(final_points, F.lit(0)), peer_count
    )
    return (
        ordered_groups(grades, ["exercise_id"], [asc("graded_at"), asc("grade_id")])
        .with_neighbours(build_nearby_max, preceding=2, following=2)
        .with_totals(finals=total(is_final), finals_sum=total(final_points))
        .rows()
        .select(
            "grade_id",
            peer_count.alias("peers"),
            peer_mean.alias("peer_mean"),
            "nearby_best",
        )
    )


GRADES_AMONG_PEERS_SQL = """
SELECT grade_id, count(points) FILTER (status = 'graded') OVER everyone AS peers,
       avg(points) FILTER (status = 'graded') OVER everyone AS peer_mean,
       max(points) FILTER (status = 'graded') OVER nearby AS nearby_best
FROM gradebook
WINDOW everyone AS (PARTITION BY exercise_id ORDER BY grade_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW),
       nearby AS (PARTITION BY exercise_id ORDER BY graded_at NULLS LAST, grade_id
                  ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING EXCLUDE CURRENT ROW)
"""


def _group_statements_by_learner(
    spark: SparkSession, data_dir: str, *columns: str
) -> OrderedGroups:
    log = statements(spark, data_dir, "learner_id", "started_at", *columns)
    learner_log = log.where(F.col("learner_id").isNotNull())
    return ordered_groups(
        learner_log, ["learner_id"], [asc("started_at"), asc("statement_id")]
    )
