"""Ranking, pagination and latest-record jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.course.tables import load
from tablewright.operators.ordering import asc, desc
from tablewright.operators.top import first_per_group, page_of_distinct, top_with_ties
from tablewright.operators.windows import tile, with_ranks


def rank_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grade's ranks and quartile within its exercise, by descending points."""
    grades_df = load(spark, data_dir, "gradebook", "grade_id", "exercise_id", "points")
    group_size = F.col("group_size")
    return with_ranks(
        grades_df, ["exercise_id"], [desc("points")], [asc("grade_id")]
    ).select(
        "grade_id",
        "exercise_id",
        "row_no",
        "place",
        "dense_place",
        ((F.col("place") - 1) / F.greatest(group_size - 1, F.lit(1))).alias(
            "relative_place"
        ),
        (F.col("reached") / group_size).alias("share_reached"),
        tile(F.col("row_no"), group_size, 4).alias("quartile"),
    )


RANK_GRADES_SQL = """
SELECT grade_id, exercise_id, row_number() OVER strict AS row_no, rank() OVER tied AS place,
       dense_rank() OVER tied AS dense_place, percent_rank() OVER tied AS relative_place,
       cume_dist() OVER tied AS share_reached, (ntile(4) OVER strict)::INT AS quartile
FROM gradebook
WINDOW tied AS (PARTITION BY exercise_id ORDER BY points DESC NULLS LAST),
       strict AS (PARTITION BY exercise_id ORDER BY points DESC NULLS LAST, grade_id)
"""


def largest_results(
    spark: SparkSession, data_dir: str, offset: int = 200, page_size: int = 100
) -> DataFrame:
    """Return one page of the statements that returned or affected the most rows."""
    log_df = load(
        spark, data_dir, "statement_log", "statement_id", "rows_out", "started_at"
    )
    sort_keys = [desc("rows_out"), asc("started_at"), asc("statement_id")]
    return page_of_distinct(log_df, sort_keys, offset, page_size).select(
        "row_no", *log_df.columns
    )


LARGEST_RESULTS_SQL = """
SELECT row_number() OVER (ORDER BY rows_out DESC NULLS LAST, started_at, statement_id) AS row_no, *
FROM (SELECT DISTINCT statement_id, rows_out, started_at FROM statement_log)
QUALIFY row_no BETWEEN 201 AND 300
"""


def best_grades(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` grades by points, including ties."""
    grades_df = load(spark, data_dir, "gradebook", "grade_id", "learner_id", "points")
    return top_with_ties(grades_df, [desc("points")], limit)


BEST_GRADES_SQL = """
SELECT grade_id, learner_id, points, rank() OVER (ORDER BY points DESC NULLS LAST) AS place
FROM gradebook
QUALIFY place <= 100
"""


def latest_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest submitted version of each learner's script."""
    key_cols = ["learner_id", "file_path"]
    latest_df = first_per_group(
        load(spark, data_dir, "script_files"),
        key_cols,
        [desc("pushed_at"), desc("file_id")],
    )
    return latest_df.select(*key_cols, "file_id", "exercise_id", "pushed_at", "body")


LATEST_SCRIPTS_SQL = """
SELECT DISTINCT ON (learner_id, file_path)
       learner_id, file_path, file_id, exercise_id, pushed_at, body
FROM script_files
ORDER BY pushed_at DESC, file_id DESC
"""
