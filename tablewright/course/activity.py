"""Usage metrics for the practice database over time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.course.tables import load, open_store, statements
from tablewright.functions.times import floor_time, week_start
from tablewright.operators import timelines
from tablewright.operators.skew import salted_join
from tablewright.sources.series import generate_time_series

DATA_COMMANDS = ["SELECT", "INSERT", "UPDATE", "DELETE"]


def hourly_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statements per hour and DML command, zero-filling gaps in the log's time range."""
    hour = timedelta(hours=1)
    grid = generate_time_series(
        load(spark, data_dir, "statement_log"), "started_at", hour
    ).select(
        F.col("step_start").alias("hour_start"),
        F.explode(F.lit(DATA_COMMANDS)).alias("command_tag"),
        F.col("step_no").alias("hour_no"),
    )
    counts = (
        statements(spark, data_dir, "started_at", "command_tag")
        .where(F.col("command_tag").isin(DATA_COMMANDS))
        .groupBy(
            floor_time(F.col("started_at"), hour).alias("hour_start"), "command_tag"
        )
        .agg(F.count("*").alias("statements"))
    )
    return grid.join(counts, ["hour_start", "command_tag"], "left").fillna(
        {"statements": 0}
    )


HOURLY_COMMANDS_SQL = """
WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(started_at)), max(started_at),
                                  INTERVAL 1 HOUR)) AS hour_start
    FROM statement_log
), grid AS (
    SELECT *, unnest(['SELECT', 'INSERT', 'UPDATE', 'DELETE']) AS command_tag FROM hours
)
SELECT hour_start, command_tag, dense_rank() OVER (ORDER BY hour_start) AS hour_no,
       count(DISTINCT statement_id) AS statements
FROM grid
LEFT JOIN (SELECT *, date_trunc('hour', started_at) AS hour_start FROM statement_log)
     USING (hour_start, command_tag)
GROUP BY hour_start, command_tag
"""


def peak_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak concurrent connection count and when it was first reached."""
    peaks = timelines.daily_peak_concurrency(
        load(spark, data_dir, "db_sessions"), "opened_at", "closed_at"
    )
    return peaks.withColumnRenamed("day", "open_date")


PEAK_CONNECTIONS_SQL = """
WITH lasting AS (FROM db_sessions WHERE opened_at < closed_at), instants AS (
    SELECT opened_at AS peak_at FROM lasting
    UNION
    SELECT unnest(generate_series(opened_at::DATE::TIMESTAMP, closed_at, INTERVAL 1 DAY))
    FROM lasting
)
SELECT peak_at::DATE AS open_date, count(*) AS peak, peak_at
FROM instants JOIN lasting ON opened_at <= peak_at AND peak_at < closed_at
GROUP BY peak_at
QUALIFY row_number() OVER (PARTITION BY open_date ORDER BY peak DESC, peak_at) = 1
"""


def connected_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each learner's overlapping sessions to avoid double-counting time online."""
    sessions = load(spark, data_dir, "db_sessions").dropna(subset=["learner_id"])
    periods = timelines.merge_overlapping_periods(
        sessions, ["learner_id"], "opened_at", "closed_at"
    )
    return periods.withColumnRenamed("count", "sessions")


CONNECTED_PERIODS_SQL = """
WITH lasting AS (FROM db_sessions WHERE opened_at < closed_at), openings AS (
    SELECT s.session_id, learner_id, s.opened_at, s.closed_at,
           count(*) FILTER (o.closed_at > s.opened_at) AS open_now,
           min(o.opened_at) = s.opened_at AS is_first
    FROM lasting s JOIN lasting o USING (learner_id)
    WHERE s.opened_at BETWEEN o.opened_at AND o.closed_at
    GROUP BY s.session_id, learner_id, s.opened_at, s.closed_at
)
SELECT learner_id, since AS opened_at, max(closed_at) AS closed_at, count(*) AS sessions,
       max(open_now) AS peak
FROM (SELECT *, max(opened_at) FILTER (is_first)
                OVER (PARTITION BY learner_id ORDER BY opened_at) AS since FROM openings)
GROUP BY learner_id, since
"""


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each learner's streaks of consecutive active days and the gaps between them."""
    log = statements(spark, data_dir, "learner_id", "started_at").where(
        "learner_id IS NOT NULL"
    )
    streaks = timelines.find_day_streaks(
        log, ["learner_id"], F.col("started_at").cast("date")
    )
    return streaks.withColumnRenamed("count", "statements")


ACTIVITY_STREAKS_SQL = """
WITH days AS (
    SELECT learner_id, started_at::DATE AS d, statement_id,
           d - (dense_rank() OVER (PARTITION BY learner_id ORDER BY d))::INT AS streak
    FROM statement_log
    WHERE learner_id IS NOT NULL
)
SELECT learner_id, min(d) AS first_date, max(d) AS last_date,
       count(DISTINCT d)::INT AS active_days, count(DISTINCT statement_id) AS statements,
       (min(d) - lag(max(d)) OVER (PARTITION BY learner_id ORDER BY streak) - 1)::INT
           AS idle_before
FROM days
GROUP BY learner_id, streak
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for learner cohorts defined by the week of first connection.

    Both windows have one row per week in each partition, so the date range bounds partition size.
    """
    first_week = F.min("week").over(Window.partitionBy("learner_id"))
    weeks_later = (F.datediff("week", "first_week") / 7).cast("int")
    return (
        load(spark, data_dir, "db_sessions")
        .where("learner_id IS NOT NULL")
        .select("learner_id", week_start(F.col("opened_at")).alias("week"))
        .distinct()
        .withColumn("first_week", first_week)
        .groupBy("first_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("returned"))
        .withColumn(
            "starters", F.max("returned").over(Window.partitionBy("first_week"))
        )
        .withColumn("retention", F.col("returned") / F.col("starters"))
    )


WEEKLY_RETENTION_SQL = """
WITH visits AS (
    SELECT learner_id, date_trunc('week', opened_at)::DATE AS week,
           min(week) OVER (PARTITION BY learner_id) AS first_week
    FROM db_sessions
    WHERE learner_id IS NOT NULL
)
SELECT first_week, ((week - first_week) // 7)::INT AS weeks_later,
       count(DISTINCT learner_id) AS returned, starters, returned / starters AS retention
FROM visits
JOIN (SELECT first_week, count(DISTINCT learner_id) AS starters FROM visits GROUP BY ALL)
     USING (first_week)
GROUP BY first_week, week, starters
"""


def exercise_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count learners per exercise at each funnel stage: tried, succeeded, submitted and graded."""
    keys = ["learner_id", "exercise_id"]

    def build_stage(
        previous: DataFrame, events: DataFrame, ts_col: str, id_col: str
    ) -> DataFrame:
        """Return each key's earliest event time at or after it reached the ``previous`` stage."""
        return (
            salted_join(events, previous, keys, "inner", identity=[id_col])
            .where(F.col(ts_col) >= F.col("reached_at"))
            .groupBy(keys)
            .agg(F.min(ts_col).alias("reached_at"))
        )

    first_success = F.min(F.when(F.col("error_code").isNull(), F.col("started_at")))
    tried = (
        load(spark, data_dir, "statement_log")
        .where("learner_id IS NOT NULL AND exercise_id IS NOT NULL")
        .groupBy(keys)
        .agg(first_success.alias("reached_at"))
    )
    submitted = build_stage(
        tried, load(spark, data_dir, "script_files"), "pushed_at", "file_id"
    )
    final_grades = load(spark, data_dir, "gradebook").where("status = 'graded'")
    graded = build_stage(submitted, final_grades, "graded_at", "grade_id")
    stage = F.col("stage")
    return (
        tried.withColumn("stage", F.lit("tried"))
        .union(submitted.withColumn("stage", F.lit("handed_in")))
        .union(graded.withColumn("stage", F.lit("graded")))
        .groupBy("exercise_id")
        .agg(
            F.count_if(stage == "tried").alias("tried"),
            F.count_if((stage == "tried") & F.col("reached_at").isNotNull()).alias(
                "succeeded"
            ),
            F.count_if(stage == "handed_in").alias("handed_in"),
            F.count_if(stage == "graded").alias("graded"),
        )
    )


EXERCISE_FUNNEL_SQL = """
WITH tries AS (
    SELECT learner_id, exercise_id, min(started_at) FILTER (error_code IS NULL) AS worked_at
    FROM statement_log
    WHERE learner_id IS NOT NULL AND exercise_id IS NOT NULL
    GROUP BY ALL
), hand_ins AS (
    SELECT learner_id, exercise_id, worked_at,
           min(pushed_at) FILTER (pushed_at >= worked_at) AS handed_at
    FROM tries LEFT JOIN script_files USING (learner_id, exercise_id)
    GROUP BY learner_id, exercise_id, worked_at
), grades AS (
    SELECT exercise_id, worked_at, handed_at,
           min(graded_at) FILTER (status = 'graded' AND graded_at >= handed_at) AS marked_at
    FROM hand_ins LEFT JOIN gradebook USING (learner_id, exercise_id)
    GROUP BY learner_id, exercise_id, worked_at, handed_at
)
SELECT exercise_id, count(*) AS tried, count(worked_at) AS succeeded,
       count(handed_at) AS handed_in, count(marked_at) AS graded
FROM grades
GROUP BY exercise_id
"""


def timeout_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each learner's statement timeout history as validity periods (SCD Type 2)."""
    periods = timelines.build_validity_periods(
        load(spark, data_dir, "timeout_changes").where("learner_id IS NOT NULL"),
        ["learner_id"],
        time="set_at",
        change_id="setting_id",
        value="timeout_ms",
    )
    return open_store(spark, data_dir, output_dir).replace("timeout_history", periods)


TIMEOUT_HISTORY_SQL = """
WITH settled AS (
    FROM timeout_changes WHERE learner_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY learner_id, set_at ORDER BY setting_id DESC) = 1
), starts AS (
    FROM settled
    WINDOW w AS (PARTITION BY learner_id ORDER BY set_at)
    QUALIFY row_number() OVER w = 1 OR timeout_ms IS DISTINCT FROM lag(timeout_ms) OVER w
)
SELECT learner_id, row_number() OVER v AS version_no, timeout_ms, set_at AS valid_from,
       lead(set_at) OVER v AS valid_to
FROM starts
WINDOW v AS (PARTITION BY learner_id ORDER BY set_at)
"""
