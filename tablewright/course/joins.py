"""Reports that join the course tables."""

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.course.tables import load, statements
from tablewright.functions.times import epoch_micros, from_epoch_micros
from tablewright.operators import joins
from tablewright.operators.ordering import asc, desc
from tablewright.operators.ranges import Period, overlapping_pairs, range_join
from tablewright.operators.skew import (
    find_hot_join_keys,
    many_to_many_join,
    salted_join,
)
from tablewright.operators.top import first_per_group, top_per_group
from tablewright.storage.scratch import stage


def load_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate statement count and total duration by cohort, course and client application.

    The log is pre-aggregated per session before it is joined to the two large tables.
    """
    log = load(spark, data_dir, "statement_log")
    totals = (
        statements(
            spark, data_dir, "session_id", "learner_id", "exercise_id", "duration_us"
        )
        .join(
            load(spark, data_dir, "exercises", "exercise_id", "course"), "exercise_id"
        )
        .groupBy("session_id", "learner_id", "course")
        .agg(F.count("*").alias("statements"), F.sum("duration_us").alias("total_us"))
    )
    for table, key, attribute in (
        ("db_sessions", "session_id", "client_app"),
        ("learners", "learner_id", "cohort"),
    ):
        dimension = load(spark, data_dir, table, key, attribute)
        hot_keys = find_hot_join_keys(log, dimension, [key], ["statement_id"])
        totals = salted_join(
            totals,
            dimension,
            [key],
            "inner",
            identity=["session_id", "learner_id"],
            hot=hot_keys,
        )
    return totals.groupBy("cohort", "course", "client_app").agg(
        F.sum("statements").alias("statements"), F.sum("total_us").alias("total_us")
    )


LOAD_BY_COHORT_SQL = """
SELECT cohort, course, client_app, count(*) AS statements, sum(duration_us)::BIGINT AS total_us
FROM (SELECT DISTINCT * FROM statement_log) s
JOIN db_sessions USING (session_id)
JOIN learners l ON l.learner_id = s.learner_id
JOIN exercises USING (exercise_id)
GROUP BY ALL
"""


def reconcile_hand_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile submissions with grades per learner and exercise using a full outer join."""
    join_keys = ["learner_id", "exercise_id"]
    scripts = load(spark, data_dir, "script_files")
    file_counts = scripts.groupBy(join_keys).agg(F.count("*").alias("file_count"))
    grades = (
        load(spark, data_dir, "gradebook")
        .groupBy(join_keys)
        .agg(F.count("*").alias("grades"), F.max("points").alias("best_points"))
    )
    match_status = (
        F.when(F.col("grades").isNull(), "script_only")
        .when(F.col("file_count").isNull(), "grade_only")
        .otherwise("both")
    )
    return file_counts.join(grades, join_keys, "full").select(
        *join_keys, match_status.alias("side"), "file_count", "grades", "best_points"
    )


RECONCILE_HAND_INS_SQL = """
SELECT learner_id, exercise_id,
       CASE WHEN grades IS NULL THEN 'script_only' WHEN file_count IS NULL THEN 'grade_only'
            ELSE 'both' END AS side,
       file_count, grades, best_points
FROM (SELECT learner_id, exercise_id, count(*) AS file_count FROM script_files GROUP BY ALL)
FULL JOIN (SELECT learner_id, exercise_id, count(*) AS grades, max(points) AS best_points
           FROM gradebook GROUP BY ALL) USING (learner_id, exercise_id)
"""


def assign_exercises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join active learners with exercises and compute the days allowed for each."""
    learners = load(spark, data_dir, "learners")
    active_learners = learners.where("is_active").select("learner_id", "enrolled_on")
    exercises = load(spark, data_dir, "exercises", "exercise_id", "opens_at", "due_at")
    starts_on = F.greatest("enrolled_on", F.col("opens_at").cast("date"))
    return joins.cross_join_lookup(active_learners, exercises).select(
        "learner_id",
        "exercise_id",
        starts_on.alias("starts_on"),
        F.datediff(F.col("due_at").cast("date"), starts_on).alias("days_allowed"),
    )


ASSIGN_EXERCISES_SQL = """
SELECT learner_id, exercise_id, greatest(enrolled_on, opens_at::DATE) AS starts_on,
       (due_at::DATE - starts_on)::INT AS days_allowed
FROM learners, exercises
WHERE is_active
"""


def troubled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active learners' sessions that contain at least one failed statement."""
    sessions = load(spark, data_dir, "db_sessions")
    active_learners = (
        load(spark, data_dir, "learners").where("is_active").select("learner_id")
    )
    failures = load(spark, data_dir, "statement_log").where("error_code IS NOT NULL")
    return (
        salted_join(
            sessions,
            active_learners,
            ["learner_id"],
            "left_semi",
            identity=["session_id"],
        )
        .join(failures.select("session_id").distinct(), "session_id", "left_semi")
        .select("session_id", "learner_id", "opened_at")
    )


TROUBLED_SESSIONS_SQL = """
SELECT session_id, learner_id, opened_at
FROM db_sessions
WHERE session_id IN (SELECT session_id FROM statement_log WHERE error_code IS NOT NULL)
  AND learner_id IN (SELECT learner_id FROM learners WHERE is_active)
"""


def idlers_and_strangers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find learners with no statements and sessions with no active learner account.

    Each check is reported with ``NOT EXISTS`` semantics as '<finding>' and with ``NOT IN``
    semantics as '<finding>_strict'.
    """

    def find_unmatched(
        name: str, left: DataFrame, row_id: str, right: DataFrame
    ) -> DataFrame:
        finding_labels = F.when(
            joins.not_in_null_guard("learner_id", right),
            F.lit([name, f"{name}_strict"]),
        ).otherwise(F.lit([name]))
        return (
            joins.not_exists(left, right, "learner_id", [row_id])
            .withColumn("readings", finding_labels)
            .select(
                F.explode_outer("readings").alias("finding"),
                F.col(row_id).alias("row_id"),
            )
        )

    learners = load(spark, data_dir, "learners")
    idle = find_unmatched(
        "idle", learners, "learner_id", load(spark, data_dir, "statement_log")
    )
    sessions = load(spark, data_dir, "db_sessions")
    return idle.union(
        find_unmatched("stranger", sessions, "session_id", learners.where("is_active"))
    )


IDLERS_AND_STRANGERS_SQL = """
WITH active AS (SELECT learner_id FROM learners WHERE is_active)
SELECT 'idle' AS finding, learner_id AS row_id
FROM learners ANTI JOIN statement_log USING (learner_id)
UNION ALL SELECT 'idle_strict', learner_id
FROM learners WHERE learner_id NOT IN (SELECT learner_id FROM statement_log)
UNION ALL SELECT 'stranger', session_id FROM db_sessions ANTI JOIN active USING (learner_id)
UNION ALL SELECT 'stranger_strict', session_id
FROM db_sessions WHERE learner_id NOT IN (FROM active)
"""


def locate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session to every network block containing its address and flag the narrowest.

    Addresses are deduplicated first, so a gateway shared by many sessions is looked up once.
    """
    sessions = load(spark, data_dir, "db_sessions", "session_id", "client_addr")
    join_keys = ["client_addr"]
    address_blocks = range_join(
        sessions.select(join_keys).distinct(),
        load(spark, data_dir, "net_blocks"),
        point="client_addr",
        first="first_addr",
        last="last_addr",
        point_id="client_addr",
        range_id="block_id",
    )
    width = (F.col("last_addr").cast("decimal(20,0)") - F.col("first_addr")).alias(
        "width"
    )
    matches = stage(
        address_blocks.select("client_addr", "block_id", "site", width)
    ).rows
    narrowest = first_per_group(matches, join_keys, [asc("width"), asc("block_id")])
    wider = matches.join(narrowest, ["client_addr", "block_id"], "left_anti")

    in_narrowest = salted_join(
        sessions, narrowest, join_keys, "left", identity=["session_id"]
    )
    in_wider = many_to_many_join(
        sessions, wider, join_keys, ["session_id"], ["block_id"]
    )
    has_match = F.when(F.col("block_id").isNotNull(), True)
    return in_narrowest.select(
        "session_id", "block_id", "site", has_match.alias("narrowest")
    ).union(in_wider.select("session_id", "block_id", "site", F.lit(False)))


LOCATE_SESSIONS_SQL = """
SELECT session_id, block_id, site,
       block_id = first(block_id) OVER (
           PARTITION BY session_id ORDER BY last_addr::HUGEINT - first_addr, block_id) AS narrowest
FROM db_sessions LEFT JOIN net_blocks ON client_addr BETWEEN first_addr AND last_addr
"""


def slowest_statements(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Return each learner's slowest statements as a lateral top-N, limited before the join."""
    durations = statements(spark, data_dir, "learner_id", "duration_us").dropna()
    order_by = [desc("duration_us"), asc("statement_id")]
    slowest = top_per_group(durations, ["learner_id"], order_by, top_n)
    return (
        load(spark, data_dir, "learners")
        .join(slowest, "learner_id", "left")
        .select("learner_id", "login", "place", "statement_id", "duration_us")
    )


SLOWEST_STATEMENTS_SQL = """
SELECT learner_id, login, place::INT AS place, statement_id, duration_us
FROM learners LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY learner_id
                                 ORDER BY duration_us DESC, statement_id) AS place
    FROM (SELECT DISTINCT * FROM statement_log WHERE duration_us IS NOT NULL)
    QUALIFY place <= 3) USING (learner_id)
"""


def limits_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join statements to their learner's timeout setting and flag those that exceeded it."""
    matched = joins.asof_join(
        statements(spark, data_dir, "learner_id", "started_at", "duration_us"),
        load(spark, data_dir, "timeout_changes"),
        ["learner_id"],
        left_time="started_at",
        right_time="set_at",
        left_id="statement_id",
        right_id="setting_id",
    )
    over_limit = F.col("duration_us") > F.col("timeout_ms").cast("bigint") * 1000
    return matched.select(
        "statement_id",
        "setting_id",
        "set_at",
        "timeout_ms",
        over_limit.alias("over_limit"),
    )


LIMITS_IN_FORCE_SQL = """
SELECT statement_id, setting_id, set_at, timeout_ms,
       duration_us > timeout_ms::BIGINT * 1000 AS over_limit
FROM statement_log s
LEFT JOIN timeout_changes t ON t.learner_id = s.learner_id AND set_at <= started_at
QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY set_at DESC, setting_id DESC) = 1
"""


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of overlapping sessions for each learner."""
    sessions = load(spark, data_dir, "db_sessions").withColumns(
        {
            "opened": epoch_micros(F.col("opened_at")),
            "closed": epoch_micros(F.col("closed_at")),
        }
    )
    pairs = overlapping_pairs(
        sessions, Period("session_id", "opened", "closed"), ["learner_id"]
    )
    return pairs.select(
        "first_id",
        "second_id",
        "learner_id",
        from_epoch_micros(F.col("overlap_start")).alias("overlap_start"),
        (F.col("overlap_end") - F.col("overlap_start")).alias("overlap_us"),
    )


CONCURRENT_SESSIONS_SQL = """
SELECT a.session_id AS first_id, b.session_id AS second_id, learner_id,
       greatest(a.opened_at, b.opened_at) AS overlap_start,
       epoch_us(least(a.closed_at, b.closed_at)) - epoch_us(overlap_start) AS overlap_us
FROM db_sessions a JOIN db_sessions b USING (learner_id)
WHERE a.session_id < b.session_id AND a.opened_at < a.closed_at AND b.opened_at < b.closed_at
  AND a.opened_at < b.closed_at AND b.opened_at < a.closed_at
"""


def grades_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grades above their exercise's mean, along with the overall mean."""
    grades = load(spark, data_dir, "gradebook", "grade_id", "exercise_id", "points")
    exercise_means = grades.groupBy("exercise_id").agg(
        F.avg("points").alias("exercise_mean")
    )
    overall_mean = grades.agg(F.avg("points")).scalar()
    return (
        salted_join(
            grades, exercise_means, ["exercise_id"], "inner", identity=["grade_id"]
        )
        .where("points > exercise_mean")
        .select(*grades.columns, "exercise_mean", overall_mean.alias("overall_mean"))
    )


GRADES_ABOVE_MEAN_SQL = """
SELECT *
FROM (SELECT grade_id, exercise_id, points,
             (SELECT avg(points) FROM gradebook WHERE exercise_id = g.exercise_id) AS exercise_mean,
             (SELECT avg(points) FROM gradebook) AS overall_mean
      FROM gradebook g)
WHERE points > exercise_mean
"""


def finals_against_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each final grade with the same learner's drafts using ``> ALL`` and ``> ANY``."""
    grades = load(spark, data_dir, "gradebook")
    finals = grades.where("status = 'graded'")
    drafts = grades.where("status = 'draft'")
    comparisons = joins.compare_with_group(
        finals, drafts, ["learner_id"], "points", operator.gt, identity=["grade_id"]
    )
    return comparisons.selectExpr(
        "grade_id",
        "compared AS drafts",
        "holds_for_all AS above_all",
        "holds_for_any AS above_any",
    )


FINALS_AGAINST_DRAFTS_SQL = """
WITH d AS (SELECT * FROM gradebook WHERE status = 'draft')
SELECT grade_id,
       (SELECT count(*) FROM d WHERE d.learner_id = g.learner_id) AS drafts,
       points > ALL (SELECT d.points FROM d WHERE d.learner_id = g.learner_id) AS above_all,
       points > ANY (SELECT d.points FROM d WHERE d.learner_id = g.learner_id) AS above_any
FROM gradebook g
WHERE status = 'graded'
"""
