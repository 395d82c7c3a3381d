"""End-of-term jobs: grade validation and loading, the outcome report and the grade sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.course.tables import (
    load,
    load_validated_table,
    open_store,
    resolve_output_folder,
)
from tablewright.operators.ordering import desc
from tablewright.operators.skew import salted_join
from tablewright.operators.top import first_per_group
from tablewright.sources.csv_export import CsvExport
from tablewright.storage.scratch import stage
from tablewright.storage.store import Replace, TableStore

COURSES = ("basics", "analytics", "modelling", "reporting", "tuning", "operations")


def publish_gradebook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid grades, quarantine rejected grades, and report both by course and outcome.

    Writes the ``grades`` and ``grades_quarantine`` tables, which are published together,
    and the ``report`` CSV export to ``output_dir``.
    """
    gradebook, learners, exercises = (
        load_validated_table(spark, data_dir, table)
        for table in ("gradebook", "learners", "exercises")
    )
    output_folder = resolve_output_folder(spark, output_dir)
    store = TableStore(spark, output_folder)

    rejected = stage(_find_rejected_grades(gradebook, learners, exercises))
    store.publish(
        Replace("grades", gradebook.join(rejected.rows, "grade_id", "left_anti")),
        Replace("grades_quarantine", gradebook.join(rejected.rows, "grade_id")),
    )
    rejected.discard()

    export = CsvExport(spark, output_folder / "report")
    export.write(_build_outcome_report(store, exercises))
    return export.read()


def _find_rejected_grades(
    gradebook: DataFrame, learners: DataFrame, exercises: DataFrame
) -> DataFrame:
    """Return the ``grade_id`` and ``outcome`` of each grade that violates a constraint.

    Only the columns required for validation are shuffled.
    """
    known_learners = learners.select("learner_id", F.lit(True).alias("has_learner"))
    known_exercises = exercises.select("exercise_id", F.lit(True).alias("has_exercise"))
    rejection_reason = (
        F.when(F.col("has_learner").isNull(), "no_learner")
        .when(F.col("has_exercise").isNull(), "no_exercise")
        .when(F.col("points").isNull() | ~F.col("points").between(0, 100), "bad_points")
    )
    checked = (
        salted_join(
            gradebook, known_learners, ["learner_id"], "left", identity=["grade_id"]
        )
        .join(known_exercises, "exercise_id", "left")
        .withColumn("problem", rejection_reason)
    )
    accepted = first_per_group(
        checked.where("problem IS NULL"),
        ["learner_id", "exercise_id"],
        [desc("graded_at"), desc("grade_id")],
    )
    return checked.join(accepted, "grade_id", "left_anti").select(
        "grade_id", F.coalesce("problem", F.lit("superseded")).alias("outcome")
    )


def _build_outcome_report(store: TableStore, exercises: DataFrame) -> DataFrame:
    return (
        store.read("grades")
        .withColumn("outcome", F.lit("accepted"))
        .unionByName(store.read("grades_quarantine"))
        .join(exercises, "exercise_id", "left")
        .groupBy("course", "outcome")
        .agg(
            F.count("*").alias("grades"),
            F.count_distinct("learner_id").alias("learner_count"),
            F.avg("points").alias("mean_points"),
        )
    )


PUBLISH_GRADEBOOK_SQL = """
WITH checked AS (
    SELECT g.*, course,
           CASE WHEN l.learner_id IS NULL THEN 'no_learner'
                WHEN e.exercise_id IS NULL THEN 'no_exercise'
                WHEN points IS NULL OR points NOT BETWEEN 0 AND 100 THEN 'bad_points' END AS problem
    FROM gradebook g
    LEFT JOIN learners l ON l.learner_id = g.learner_id
    LEFT JOIN exercises e ON e.exercise_id = g.exercise_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY problem, learner_id, exercise_id
                                 ORDER BY graded_at DESC NULLS LAST, grade_id DESC) AS n
    FROM checked
)
SELECT course, coalesce(problem, if(n = 1, 'accepted', 'superseded')) AS outcome,
       count(*) AS grades, count(DISTINCT learner_id) AS learner_count, avg(points) AS mean_points
FROM ranked
GROUP BY ALL
"""


def grade_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the sum of each learner's best final score per exercise, pivoted by course."""
    course, score = F.col("course"), F.col("score")
    filters = {name: course == name for name in COURSES} | {
        "other_courses": ~course.isin(*COURSES)
    }
    course_totals = (
        load(spark, data_dir, "gradebook")
        .where("status = 'graded' AND points BETWEEN 0 AND 100")
        .groupBy("learner_id", "exercise_id")
        .agg(F.max("points").alias("score"))
        .join(
            load(spark, data_dir, "exercises", "exercise_id", "course"), "exercise_id"
        )
        .groupBy("learner_id")
        .agg(
            *[
                F.sum(F.when(condition, score)).alias(name)
                for name, condition in filters.items()
            ],
            F.sum(score).alias("total_points"),
        )
    )
    learners = load(spark, data_dir, "learners", "learner_id", "login", "cohort")
    store = open_store(spark, data_dir, output_dir)
    return store.replace(
        "grade_sheet", learners.join(course_totals, "learner_id", "left")
    )


GRADE_SHEET_SQL = f"""
SELECT learner_id, login, cohort,
       {", ".join(f"(sum(score) FILTER (course = '{c}'))::BIGINT AS {c}" for c in COURSES)},
       (sum(score) FILTER (course NOT IN {COURSES}))::BIGINT AS other_courses,
       sum(score)::BIGINT AS total_points
FROM learners
LEFT JOIN (SELECT learner_id, exercise_id, course, max(points) AS score
           FROM gradebook JOIN exercises USING (exercise_id)
           WHERE status = 'graded' AND points BETWEEN 0 AND 100
           GROUP BY ALL) USING (learner_id)
GROUP BY ALL
"""
