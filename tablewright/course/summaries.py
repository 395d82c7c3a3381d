"""Grouped aggregations over the statement log and the gradebook."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.course.tables import load, statements
from tablewright.functions.numbers import finite_or_null
from tablewright.functions.text import sql_shape
from tablewright.operators import aggregates
from tablewright.operators.skew import salted_join


def command_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration statistics for each (learner, command) with at least two statements."""
    return (
        statements(spark, data_dir, "learner_id", "command_tag", "duration_us")
        .groupBy("learner_id", "command_tag")
        .agg(
            F.count("*").alias("statements"),
            F.count("duration_us").alias("timed"),
            F.sum("duration_us").alias("total_us"),
            F.try_divide(F.sum("duration_us"), F.count("duration_us")).alias("mean_us"),
            F.min("duration_us").alias("min_us"),
            F.max("duration_us").alias("max_us"),
        )
        .where("statements >= 2")
    )


COMMAND_TIMINGS_SQL = """
SELECT learner_id, command_tag, count(*) AS statements, count(duration_us) AS timed,
       sum(duration_us)::BIGINT AS total_us, avg(duration_us) AS mean_us,
       min(duration_us) AS min_us, max(duration_us) AS max_us
FROM (SELECT DISTINCT * FROM statement_log)
GROUP BY ALL
HAVING count(*) >= 2
"""


def exercise_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts and filtered totals per exercise in one large shuffle.

    Each distinct-count column has its own grouping set. The ``statement_id`` set also
    deduplicates the log, which avoids a separate deduplication pass.
    """
    distinct_cols = ["statement_id", "learner_id", "session_id", "sql_text"]
    rows_written = F.when(
        F.col("command_tag").isin("INSERT", "UPDATE", "DELETE"), F.col("rows_out")
    )
    grouped_df = (
        load(spark, data_dir, "statement_log")
        .withColumns(
            {"failed": F.col("error_code").isNotNull(), "written": rows_written}
        )
        .groupingSets(
            [["exercise_id", name] for name in distinct_cols],
            "exercise_id",
            *distinct_cols,
        )
        .agg(
            F.count("*").alias("copies"),
            F.bool_or("failed").alias("failed"),
            F.max("written").alias("written"),
        )
    )
    is_statement = F.col("statement_id").isNotNull()
    return grouped_df.groupBy("exercise_id").agg(
        F.sum(F.when(is_statement, F.col("copies"))).alias("delivered"),
        F.count("statement_id").alias("statements"),
        F.count("learner_id").alias("learner_count"),
        F.count("session_id").alias("session_count"),
        F.count("sql_text").alias("text_count"),
        F.count_if(F.col("failed") & is_statement).alias("failed"),
        F.count_if(F.col("failed") & F.col("learner_id").isNotNull()).alias(
            "failed_learners"
        ),
        F.sum(F.when(is_statement, F.col("written"))).alias("rows_written"),
    )


EXERCISE_USAGE_SQL = """
SELECT exercise_id, sum(copies)::BIGINT AS delivered, count(*) AS statements,
       count(DISTINCT learner_id) AS learner_count, count(DISTINCT session_id) AS session_count,
       count(DISTINCT sql_text) AS text_count, count(error_code) AS failed,
       count(DISTINCT learner_id) FILTER (error_code IS NOT NULL) AS failed_learners,
       (sum(rows_out) FILTER (command_tag IN ('INSERT', 'UPDATE', 'DELETE')))::BIGINT
           AS rows_written
FROM (SELECT *, count(*) AS copies FROM statement_log GROUP BY ALL)
GROUP BY exercise_id
"""


def grade_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up grades by course and topic, crossed with cohort, with subtotals and a grand total."""
    cohorts_df = load(spark, data_dir, "learners", "learner_id", "cohort")
    grades_df = salted_join(
        load(spark, data_dir, "gradebook"),
        cohorts_df,
        ["learner_id"],
        "left",
        identity=["grade_id"],
    ).join(load(spark, data_dir, "exercises"), "exercise_id", "left")
    group_cols = ["course", "topic", "cohort"]
    grouping_sets = [
        group_cols,
        ["course", "topic"],
        ["course", "cohort"],
        ["course"],
        ["cohort"],
        [],
    ]
    measures = {
        "grades": F.lit(1),
        "scored": F.col("points").isNotNull().cast("int"),
        "total_points": F.col("points"),
    }
    return aggregates.sum_grouping_sets(
        grades_df, group_cols, grouping_sets, measures
    ).select(
        "level_no",
        *group_cols,
        F.coalesce("grades", F.lit(0)).alias("grades"),
        "total_points",
        F.try_divide("total_points", "scored").alias("mean_points"),
    )


GRADE_SUBTOTALS_SQL = """
SELECT grouping(course, topic, cohort)::INT AS level_no, course, topic, cohort,
       count(*) AS grades, sum(points)::BIGINT AS total_points, avg(points) AS mean_points
FROM gradebook LEFT JOIN exercises USING (exercise_id) LEFT JOIN learners USING (learner_id)
GROUP BY ROLLUP (course, topic), ROLLUP (cohort)
"""


def cost_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of duration (y) on planner cost (x) for each command.

    Spark's ``corr`` fails on a constant column, so the fit is derived from the moments.
    """
    x, y = F.col("plan_cost"), F.col("duration_us")

    def is_non_constant(value: Column) -> Column:
        return F.min(value) < F.max(value)

    covariance = F.covar_samp(x, y)
    slope = F.when(is_non_constant(x), F.try_divide(covariance, F.var_samp(x)))
    correlation = F.try_divide(covariance, F.sqrt(F.var_samp(x)) * F.stddev_samp(y))
    metrics = {
        "spread_us": F.stddev_samp(y),
        "cost_variance": F.var_samp(x),
        "covariance": covariance,
        "correlation": F.when(is_non_constant(x) & is_non_constant(y), correlation),
        "slope": slope,
        "intercept": F.avg(y) - slope * F.avg(x),
    }
    return (
        statements(spark, data_dir, "command_tag", "plan_cost", "duration_us")
        .where(finite_or_null(x).isNotNull() & y.isNotNull())
        .groupBy("command_tag")
        .agg(
            F.count("*").alias("pairs"),
            *[finite_or_null(expr).alias(name) for name, expr in metrics.items()],
        )
    )


COST_FIT_SQL = """
SELECT command_tag, count(*) AS pairs, stddev_samp(y) AS spread_us, var_samp(x) AS cost_variance,
       covar_samp(x, y) AS covariance,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM (SELECT DISTINCT statement_id, command_tag, plan_cost AS x, duration_us AS y
      FROM statement_log)
WHERE isfinite(x) AND y IS NOT NULL
GROUP BY command_tag
"""


def command_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration percentiles and the most frequent error for each command."""
    percentiles_df = aggregates.exact_percentiles(
        statements(spark, data_dir, "command_tag", "duration_us"),
        ["command_tag"],
        "duration_us",
        continuous={"median_us": 0.5, "p95_us": 0.95},
        discrete={"p99_us": 0.99},
    )
    # Keep null-duration rows so that commands with no recorded duration still appear in the output.
    errors_df = (
        statements(spark, data_dir, "command_tag", "error_code", "duration_us")
        .where("error_code IS NOT NULL OR duration_us IS NULL")
        .groupBy("command_tag", "error_code")
        .agg(F.count("*").alias("failures"))
    )
    return (
        percentiles_df.unionByName(errors_df, allowMissingColumns=True)
        .groupBy("command_tag")
        .agg(
            F.coalesce(F.max("count"), F.lit(0)).alias("timed"),
            *[F.max(name).alias(name) for name in ("median_us", "p95_us", "p99_us")],
            aggregates.most_frequent(F.col("error_code"), F.col("failures")).alias(
                "top_error"
            ),
        )
    )


COMMAND_PERCENTILES_SQL = """
SELECT command_tag, count(duration_us) AS timed, quantile_cont(duration_us, 0.5) AS median_us,
       quantile_cont(duration_us, 0.95) AS p95_us,
       list(duration_us ORDER BY duration_us NULLS LAST)[(99 * timed + 99) // 100] AS p99_us,
       first(error_code ORDER BY n DESC, error_code) FILTER (error_code IS NOT NULL) AS top_error
FROM (SELECT *, count(*) OVER (PARTITION BY command_tag, error_code) AS n
      FROM (SELECT DISTINCT * FROM statement_log))
GROUP BY command_tag
"""


def session_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each session's commands in execution order, along with its distinct error codes."""
    log_df = statements(
        spark, data_dir, "session_id", "started_at", "command_tag", "error_code"
    )
    return aggregates.ordered_string_agg(
        log_df.where(F.col("session_id").isNotNull()),
        ["session_id"],
        ["started_at", "statement_id"],
        listed={"commands": F.coalesce("command_tag", F.lit("?"))},
        distinct={"errors": F.col("error_code")},
    ).withColumnRenamed("count", "statements")


SESSION_COMMANDS_SQL = """
SELECT session_id, count(*) AS statements,
       string_agg(coalesce(command_tag, '?'), ',' ORDER BY started_at, statement_id) AS commands,
       string_agg(DISTINCT error_code, ',' ORDER BY error_code) AS errors
FROM (SELECT DISTINCT * FROM statement_log)
WHERE session_id IS NOT NULL
GROUP BY session_id
"""


def session_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-session flags (all statements fast, any disk read) and aggregate lock masks."""
    return (
        statements(
            spark, data_dir, "session_id", "duration_us", "blocks_read", "lock_mask"
        )
        .groupBy("session_id")
        .agg(
            F.bool_and(F.col("duration_us") < 100_000).alias("all_fast"),
            F.bool_or(F.col("blocks_read") > 0).alias("any_disk"),
            F.bit_and("lock_mask").alias("locks_always"),
            F.bit_or("lock_mask").alias("locks_ever"),
            F.bit_xor("lock_mask").alias("locks_odd"),
        )
    )


SESSION_FLAGS_SQL = """
SELECT session_id, bool_and(duration_us < 100000) AS all_fast,
       bool_or(blocks_read > 0) AS any_disk, bit_and(lock_mask) AS locks_always,
       bit_or(lock_mask) AS locks_ever, bit_xor(lock_mask) AS locks_odd
FROM (SELECT DISTINCT * FROM statement_log)
GROUP BY session_id
"""


def statement_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, distinct learners and total duration by normalized SQL text."""
    return (
        statements(spark, data_dir, "sql_text", "learner_id", "duration_us")
        .where(F.col("sql_text").isNotNull())
        .groupBy(sql_shape(F.col("sql_text")).alias("shape"))
        .agg(
            F.count("*").alias("calls"),
            F.count_distinct("learner_id").alias("learner_count"),
            F.sum("duration_us").alias("total_us"),
        )
    )


STATEMENT_SHAPES_SQL = r"""
SELECT sql_text
           .regexp_replace('(''[^'']*'')+', '?', 'g')
           .regexp_replace('--[^\n]*', '', 'g')
           .translate('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           .regexp_replace('(^|[^a-z_0-9])[0-9]+', '\1?', 'g')
           .regexp_replace('[ \t\r\n]+', ' ', 'g')
           .regexp_replace('\?((\.|, |,)\?)+', '?', 'g')
           .regexp_replace('^[ ;]+|[ ;]+$', '', 'g') AS shape,
       count(*) AS calls, count(DISTINCT learner_id) AS learner_count,
       sum(duration_us)::BIGINT AS total_us
FROM (SELECT DISTINCT * FROM statement_log)
WHERE sql_text IS NOT NULL
GROUP BY ALL
"""
