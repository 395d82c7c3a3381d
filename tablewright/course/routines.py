"""The course's grading rules as reusable routines.

They are written in SQL or composed of built-ins, so Catalyst inlines them into the calling
query and no rows are serialized to Python. Functions are persisted in their job's database, so
later processes can call them from SQL.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.course.tables import (
    SQL_DIR,
    register_input_tables,
    load,
    open_database,
)
from tablewright.functions.numbers import weighted_mean_excluding_lowest
from tablewright.plans.queries import named_tables

STANDINGS_PARAMETERS = (
    ("basics", 60),
    ("basics", 85),
    ("analytics", 60),
    ("analytics", None),
)


def read_routine_sql(name: str) -> str:
    """Read the SQL for a function definition or procedure body."""
    return (SQL_DIR / "routines" / f"{name}.sql").read_text("utf-8")


def hand_in_credit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply ``late_credit`` to each submission, with and without a 48-hour grace period."""
    database = open_database(spark, "grading", output_dir)
    database.define(read_routine_sql("late_credit"))
    late_credit = database.qualified("late_credit")
    return (
        load(spark, data_dir, "script_files")
        .join(load(spark, data_dir, "exercises"), "exercise_id", "left")
        .selectExpr(
            "file_id",
            "exercise_id",
            f"{late_credit}(pushed_at, due_at) AS credit_percent",
            f"{late_credit}(pushed_at, due_at + INTERVAL '48' HOUR) AS extended_percent",
        )
    )


HAND_IN_CREDIT_SQL = """
SELECT file_id, exercise_id,
       CASE WHEN late <= 0 THEN 100 WHEN late > 10 THEN 0
            ELSE 100 - 10 * ceil(late) END::INT AS credit_percent,
       CASE WHEN late <= 2 THEN 100 WHEN late > 12 THEN 0
            ELSE 120 - 10 * ceil(late) END::INT AS extended_percent
FROM (SELECT *, (epoch_us(pushed_at) - epoch_us(due_at)) / 86400e6 AS late
      FROM script_files LEFT JOIN exercises USING (exercise_id))
"""


def standings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    wanted: Sequence[Sequence] = STANDINGS_PARAMETERS,
) -> DataFrame:
    """Call the ``course_standings`` table function for each (course, threshold) in ``wanted``."""
    query = """
        SELECT CAST(:course AS STRING) AS course, CAST(:min_points AS INT) AS min_points, *
        FROM course_standings(:course, :min_points)
    """
    database = open_database(spark, "grading", output_dir)
    register_input_tables(database, data_dir, "gradebook", "exercises")
    database.define(read_routine_sql("course_standings"))
    result_dfs = [
        database.sql(query, {"course": course, "min_points": min_points})
        for course, min_points in wanted
    ]
    return reduce(DataFrame.union, result_dfs)


STANDINGS_SQL = """
SELECT course, min_points, learner_id, count(DISTINCT exercise_id) AS solved,
       max(points) AS best_points
FROM (VALUES ('basics', 60), ('basics', 85), ('analytics', 60), ('analytics', NULL))
     AS calls(course, min_points)
JOIN exercises USING (course)
JOIN gradebook USING (exercise_id)
WHERE points >= min_points AND learner_id IS NOT NULL
GROUP BY ALL
"""


def bands_under_two_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pass_mark: int = 60,
    new_pass_mark: int = 75,
) -> DataFrame:
    """Query a stored report from a new session before and after replacing ``grade_band``."""
    database = open_database(spark, "banding", output_dir)
    if "gradebook" not in database:
        database.save({"gradebook": load(spark, data_dir, "gradebook")})

    def run_report(phase: str) -> DataFrame:
        query = "SELECT :phase AS phase, * FROM bands_by_exercise('graded')"
        return database.in_new_session().sql(query, {"phase": phase})

    database.define(read_routine_sql("grade_band").format(pass_mark=pass_mark))
    database.define(read_routine_sql("bands_by_exercise"))
    before_df = run_report("reopened")
    database.define(read_routine_sql("grade_band").format(pass_mark=new_pass_mark))
    return before_df.union(run_report("replaced"))


BANDS_UNDER_TWO_RULES_SQL = """
SELECT phase, exercise_id,
       CASE WHEN points BETWEEN mark AND 100 THEN 'pass'
            WHEN points >= 0 AND points < mark THEN 'fail' END AS band,
       count(*) AS grades, count(DISTINCT learner_id) AS learner_count
FROM (SELECT *, unnest(['reopened', 'replaced']) AS phase, unnest([60, 75]) AS mark FROM gradebook)
WHERE status = 'graded'
GROUP BY ALL
"""


def final_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each learner's weighted mean of points, excluding their lowest grade."""
    points, weight = F.col("points"), F.col("weight")
    return (
        load(spark, data_dir, "gradebook")
        .groupBy("learner_id")
        .agg(
            F.count_if(points.isNotNull() & (weight > 0)).alias("usable"),
            weighted_mean_excluding_lowest(points, weight).alias("final_mark"),
        )
    )


FINAL_MARKS_SQL = """
SELECT learner_id, count(*) FILTER (ok) AS usable,
       (sum(points * weight) FILTER (counts))::DOUBLE / (sum(weight) FILTER (counts))::DOUBLE
           AS final_mark
FROM (SELECT *, ok AND (row_number() OVER (w ORDER BY points, weight DESC) > 1
                        OR count(*) OVER w = 1) AS counts
      FROM (SELECT *, points IS NOT NULL AND weight > 0 AS ok FROM gradebook)
      WINDOW w AS (PARTITION BY learner_id, ok))
GROUP BY learner_id
"""


def curved_grades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_means: Sequence[int] = (80, 50),
) -> DataFrame:
    """Run the ``curve_grades`` procedure for each target mean and union its working tables."""
    database = open_database(spark, "curves", output_dir)
    tables = {"gradebook": load(spark, data_dir, "gradebook")}
    result_dfs = []
    with database.as_current(), named_tables(spark, tables):
        for target in target_means:
            table = f"curved_to_{target}"
            spark.sql(
                read_routine_sql("curve_grades"),
                args={"target_mean": target, "working_table": table},
            )
            result_dfs.append(
                database.read(table).select(F.lit(target).alias("target_mean"), "*")
            )
    database.record()
    return reduce(DataFrame.union, result_dfs)


CURVED_GRADES_SQL = """
SELECT target_mean, grade_id,
       greatest(0, ceil(target_mean - avg(points) OVER (PARTITION BY target_mean)))::INT AS uplift,
       least(100, points + uplift) AS points
FROM (SELECT *, unnest([80, 50]) AS target_mean FROM gradebook)
WHERE status = 'graded' AND points BETWEEN 0 AND 100
"""
