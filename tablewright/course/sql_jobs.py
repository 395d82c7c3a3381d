"""Course jobs written in SQL: ad hoc queries, saved scripts, databases and views."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.course.tables import (
    SQL_DIR,
    register_input_tables,
    load,
    open_database,
    open_store,
)
from tablewright.functions.times import timestamp_literal
from tablewright.plans.queries import query_folder
from tablewright.plans.scripts import run_scripts
from tablewright.plans.views import create_materialized_view, refresh_materialized_view
from tablewright.storage.database import Database
from tablewright.storage.increments import load_increment


def connection_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a ``SELECT`` without ``FROM`` to check SQL works and the main tables are readable."""
    return query_folder(spark, data_dir, CONNECTION_CHECK_SQL)


CONNECTION_CHECK_SQL = """
SELECT 1 + 1 AS result,
       (SELECT count(*) FROM learners) AS learner_rows,
       (SELECT count(*) FROM gradebook) AS grade_rows,
       (SELECT count(*) FROM statement_log) AS log_rows
"""


def regional_revenue(
    spark: SparkSession, data_dir: str, first_year: int = 1995, last_year: int = 2001
) -> DataFrame:
    """Compute order count and exact revenue by region and year from the sample sales tables."""
    sql = (SQL_DIR / "regional_revenue.sql").read_text("utf-8")
    return query_folder(
        spark, data_dir, sql, {"first_year": first_year, "last_year": last_year}
    )


REGIONAL_REVENUE_SQL = """
SELECT r_name AS region_name, year(o_orderdate)::INT AS order_year, count(*) AS order_count,
       sum(try_cast(o_totalprice::VARCHAR AS DECIMAL(28, 2)))::DOUBLE AS revenue
FROM orders
JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey
JOIN region ON r_regionkey = n_regionkey
WHERE year(o_orderdate) BETWEEN 1995 AND 2001
GROUP BY ALL
"""


def cohort_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count daily statements, failures and learners per cohort using three SQL scripts."""
    database = open_database(spark, "cohort_activity", output_dir)
    return run_scripts(database, f"file:{SQL_DIR}/cohort_activity", data_dir)


COHORT_ACTIVITY_SQL = """
SELECT cohort, started_at::DATE AS log_date, count(*) AS statements, count(error_code) AS failed,
       count(DISTINCT learner_id) AS learner_count
FROM (SELECT DISTINCT * FROM statement_log) LEFT JOIN learners USING (learner_id)
GROUP BY ALL
"""


def grade_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    script_dir: str = f"file:{SQL_DIR}/grade_ledger",
) -> DataFrame:
    """Run four SQL scripts that post each grade to a ledger once and aggregate by exercise.

    After a failure, rerunning with the same ``output_dir`` resumes from the failed statement.
    """
    database = open_database(spark, "grade_ledger", output_dir)
    return run_scripts(database, script_dir, data_dir, job="grade_ledger")


GRADE_LEDGER_SQL = """
SELECT CASE WHEN status = 'graded' THEN 'final' ELSE 'open' END AS batch_name, exercise_id,
       count(*) AS grades, sum(points)::BIGINT AS total_points
FROM gradebook
GROUP BY ALL
"""


def database_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a practice database's row counts after load, reopen in a new session, and reset."""
    tables = ("learners", "gradebook", "statement_log")

    def collect_table_stats(phase: str, database: Database) -> list[Column]:
        row_counts = {
            table: database.read(table).count() for table in tables if table in database
        }
        return [
            F.struct(
                F.lit(phase).alias("phase"),
                F.lit(table).alias("table_name"),
                F.lit(table in row_counts).alias("present"),
                F.lit(row_counts.get(table)).cast("bigint").alias("stored_rows"),
            )
            for table in tables
        ]

    database = open_database(spark, "practice", None)
    database.save({table: load(spark, data_dir, table) for table in tables})
    table_stats = collect_table_stats("loaded", database)
    table_stats += collect_table_stats("reopened", database.in_new_session())
    database.reset()
    table_stats += collect_table_stats("reset", database)
    return spark.range(1).select(F.inline(F.array(*table_stats)))


DATABASE_LIFECYCLE_SQL = """
SELECT phase, table_name, phase <> 'reset' AS present,
       CASE WHEN phase <> 'reset' THEN n END AS stored_rows
FROM (
    SELECT *, unnest(['loaded', 'reopened', 'reset']) AS phase
    FROM (SELECT 'learners' AS table_name, count(*) AS n FROM learners
          UNION ALL SELECT 'gradebook', count(*) FROM gradebook
          UNION ALL SELECT 'statement_log', count(*) FROM statement_log))
"""


def open_appeals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return appealed grades with their course through a persistent, non-materialized view."""
    database = open_database(spark, "appeals", output_dir)
    register_input_tables(database, data_dir, "gradebook", "exercises")
    spark.sql(f"""
        CREATE OR REPLACE VIEW {database.name}.open_appeals AS
        SELECT grade_id, learner_id, course, title, points
        FROM {database.name}.gradebook LEFT JOIN {database.name}.exercises USING (exercise_id)
        WHERE status = 'appealed'
    """)
    database.record()
    return database.read("open_appeals")


OPEN_APPEALS_SQL = """
SELECT grade_id, learner_id, course, title, points
FROM gradebook LEFT JOIN exercises USING (exercise_id)
WHERE status = 'appealed'
"""

_DAILY_LOAD_VIEW = """
SELECT log_date, command_tag, count(*) AS statements, sum(duration_us) AS total_us
FROM timings
GROUP BY ALL
"""


def daily_load_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_at: str = "2024-04-01",
) -> DataFrame:
    """Return a daily materialized view as of ``built_at`` ('stale') and after refresh ('fresh')."""
    store = open_store(spark, data_dir, output_dir)
    timings_df = load(spark, data_dir, "statement_log").selectExpr(
        "statement_id",
        "logged_at",
        "command_tag",
        "duration_us",
        "date(started_at) AS log_date",
    )
    is_before_cutoff = F.col("logged_at") < timestamp_literal(built_at)

    load_increment(
        store, "timings", timings_df.where(is_before_cutoff), "statement_id", "log_date"
    )
    create_materialized_view(
        store, "daily_load", _DAILY_LOAD_VIEW, daily_over="timings"
    )
    load_increment(
        store,
        "timings",
        timings_df.where(~is_before_cutoff),
        "statement_id",
        "log_date",
    )
    stale_df = store.read("daily_load").select(F.lit("stale").alias("phase"), "*")
    refresh_materialized_view(store, "daily_load")
    return stale_df.union(store.read("daily_load").select(F.lit("fresh"), "*"))


DAILY_LOAD_REFRESH_SQL = """
SELECT phase, started_at::DATE AS log_date, command_tag, count(*) AS statements,
       sum(duration_us)::BIGINT AS total_us
FROM (SELECT 'stale' AS phase, * FROM statement_log WHERE logged_at < '2024-04-01'
      UNION SELECT 'fresh', * FROM statement_log)
GROUP BY ALL
"""
