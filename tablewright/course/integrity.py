"""Integrity constraint checks for the course tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.course.tables import load
from tablewright.functions.text import ascii_lower
from tablewright.operators.constraints import (
    ForeignKey,
    find_check_violations,
    find_key_violations,
    find_foreign_key_violations,
    find_overlapping_ranges,
)
from tablewright.operators.profile import profile_columns

GRADE_RULES = {
    "learner_required": "learner_id IS NOT NULL",
    "status_required": "status IS NOT NULL",
    "points_range": "points BETWEEN 0 AND 100",
    "attempts_positive": "attempts >= 1",
    "status_known": "status IN ('graded', 'draft', 'appealed', 'void')",
    "graded_has_time": "status <> 'graded' OR graded_at IS NOT NULL",
}

CHECKED_REFERENCES = (
    ForeignKey("gradebook", "learner_id", "learners", "learner_id"),
    ForeignKey("gradebook", "exercise_id", "exercises", "exercise_id"),
    ForeignKey("statement_log", "learner_id", "learners", "learner_id"),
    ForeignKey("statement_log", "session_id", "db_sessions", "session_id"),
    ForeignKey("learners", "mentor_id", "learners", "learner_id"),
)

PROFILED_COLUMNS = (
    "statement_id",
    "session_id",
    "learner_id",
    "exercise_id",
    "duration_us",
    "command_tag",
    "error_code",
)


def broken_grade_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per grade and violated NOT NULL or CHECK constraint."""
    rules = {name: F.expr(predicate) for name, predicate in GRADE_RULES.items()}
    return find_check_violations(load(spark, data_dir, "gradebook"), rules).select(
        "grade_id", "rule_name"
    )


BROKEN_GRADE_RULES_SQL = """
SELECT grade_id, 'learner_required' AS rule_name FROM gradebook WHERE learner_id IS NULL
UNION ALL SELECT grade_id, 'status_required' FROM gradebook WHERE status IS NULL
UNION ALL SELECT grade_id, 'points_range' FROM gradebook WHERE points < 0 OR points > 100
UNION ALL SELECT grade_id, 'attempts_positive' FROM gradebook WHERE attempts < 1
UNION ALL SELECT grade_id, 'status_known' FROM gradebook
          WHERE status NOT IN ('graded', 'draft', 'appealed', 'void')
UNION ALL SELECT grade_id, 'graded_has_time' FROM gradebook
          WHERE status = 'graded' AND graded_at IS NULL
"""


def broken_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that violate login or email uniqueness, or the grade or statement primary key."""
    learners = load(spark, data_dir, "learners").withColumn(
        "email", ascii_lower(F.trim("email"))
    )
    gradebook = load(spark, data_dir, "gradebook")
    log = load(spark, data_dir, "statement_log")
    grade_key = ["learner_id", "exercise_id"]
    violations = {
        "learner_login": find_key_violations(learners, ["login"], "learner_id"),
        "learner_email": find_key_violations(learners, ["email"], "learner_id"),
        "grade_pair": find_key_violations(
            gradebook, grade_key, "grade_id", primary=True
        ),
        "statement_key": find_key_violations(
            log, ["statement_id"], "statement_id", primary=True
        ),
    }
    labelled_violations = [
        df.select(F.lit(name).alias("constraint_name"), "*")
        for name, df in violations.items()
    ]
    return reduce(DataFrame.union, labelled_violations)


BROKEN_KEYS_SQL = """
WITH keyed(constraint_name, row_id, is_primary, k) AS (
    SELECT 'learner_login', learner_id, false, login FROM learners
    UNION ALL
    SELECT 'learner_email', learner_id, false,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM learners
    UNION ALL SELECT 'grade_pair', grade_id, true, learner_id || '/' || exercise_id FROM gradebook
    UNION ALL SELECT 'statement_key', statement_id, true, statement_id::VARCHAR FROM statement_log
)
SELECT DISTINCT constraint_name, row_id, if(k IS NULL, 'null_key', 'duplicate') AS problem,
       nullif(count(k) OVER (PARTITION BY constraint_name, k), 0) AS copies
FROM keyed
QUALIFY copies > 1 OR (k IS NULL AND is_primary)
"""


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that reference a missing learner, exercise or session."""
    table_names = {
        name for key in CHECKED_REFERENCES for name in (key.table, key.parent)
    }
    tables = {name: load(spark, data_dir, name) for name in table_names}
    orphans = [
        find_foreign_key_violations(
            tables, key, row_id=tables[key.table].columns[0]
        ).select(F.lit(key.name).alias("reference_name"), "*")
        for key in CHECKED_REFERENCES
    ]
    return reduce(DataFrame.union, orphans)


BROKEN_REFERENCES_SQL = """
WITH orphans(reference_name, missing_id, row_id) AS (
    SELECT 'gradebook.learner_id', learner_id, grade_id
    FROM gradebook ANTI JOIN learners USING (learner_id)
    UNION ALL SELECT 'gradebook.exercise_id', exercise_id, grade_id
    FROM gradebook ANTI JOIN exercises USING (exercise_id)
    UNION ALL SELECT 'statement_log.learner_id', learner_id, statement_id
    FROM statement_log ANTI JOIN learners USING (learner_id)
    UNION ALL SELECT 'statement_log.session_id', session_id, statement_id
    FROM statement_log ANTI JOIN db_sessions USING (session_id)
    UNION ALL SELECT 'learners.mentor_id', l.mentor_id, l.learner_id
    FROM learners l ANTI JOIN learners m ON m.learner_id = l.mentor_id
)
SELECT reference_name, missing_id, count(*) AS child_rows, min(row_id) AS first_row_id
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
"""


def clashing_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find network blocks whose address range overlaps another block's."""
    blocks = load(spark, data_dir, "net_blocks")
    return find_overlapping_ranges(blocks, "first_addr", "last_addr", "block_id")


CLASHING_BLOCKS_SQL = """
SELECT *
FROM net_blocks a
WHERE first_addr <= last_addr AND EXISTS (
    FROM net_blocks b
    WHERE b.block_id <> a.block_id AND b.first_addr <= b.last_addr
      AND b.first_addr <= a.last_addr AND a.first_addr <= b.last_addr)
"""


def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the main log columns: null count, distinct count, min, max and mode."""
    return profile_columns(load(spark, data_dir, "statement_log"), PROFILED_COLUMNS)


LOG_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_rows,
           count(v) AS distinct_values, min(v)::VARCHAR AS lowest, max(v)::VARCHAR AS highest,
           (first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL))::VARCHAR AS top_value,
           max(n) FILTER (v IS NOT NULL) AS top_rows
    FROM (SELECT {name} AS v, count(*) AS n FROM statement_log GROUP BY v)
    """ for name in PROFILED_COLUMNS)
