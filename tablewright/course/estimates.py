"""Sampling and approximate aggregations for large tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.course.tables import load, statements
from tablewright.functions.times import week_start
from tablewright.operators.estimates import (
    find_frequent_values,
    trailing_distinct_counts,
)
from tablewright.operators.sampling import sample_keys, sample_rows

PERCENTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def sample_grades(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of the grades."""
    grades = load(
        spark, data_dir, "gradebook", "grade_id", "learner_id", "exercise_id", "points"
    )
    return sample_rows(grades, ["grade_id"], fraction, seed)


def sample_learner_histories(
    spark: SparkSession, data_dir: str, percent: int = 10, seed: int = 42
) -> DataFrame:
    """Return all statements for a sample of learners that is consistent across runs and tables."""
    log = statements(spark, data_dir, "learner_id", "started_at", "command_tag")
    return sample_keys(log, "learner_id", percent, seed)


SAMPLE_LEARNER_HISTORIES_SQL = """
SELECT DISTINCT statement_id, learner_id, started_at, command_tag
FROM statement_log
WHERE ('0x' || md5('42:' || learner_id)[:8])::BIGINT % 100 < 10
"""


def active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active learners per day and over a trailing 7-day window."""
    log = load(spark, data_dir, "statement_log")
    counts = trailing_distinct_counts(
        log, F.col("started_at").cast("date"), "learner_id", days=7
    )
    return counts.toDF("log_date", "day_learners", "week_learners")


def weekly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate statement duration percentiles by week and command."""
    estimates = F.percentile_approx(
        "duration_us", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        statements(spark, data_dir, "started_at", "command_tag", "duration_us")
        .where("duration_us IS NOT NULL")
        .groupBy(week_start(F.col("started_at")).alias("week_start"), "command_tag")
        .agg(
            F.count("*").alias("timed"),
            *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
        )
    )


def frequent_statements(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Return SQL texts used by at least ``1 / one_in`` of statements, with their call counts."""
    log = load(spark, data_dir, "statement_log")
    return find_frequent_values(log, "sql_text", "statement_id", one_in).toDF(
        "sql_text", "calls"
    )
