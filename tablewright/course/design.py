"""Schema discovery for the course tables: foreign key candidates and functional dependencies."""

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession

from tablewright.course.tables import load, statements
from tablewright.operators.discovery import (
    find_foreign_key_candidates,
    find_functional_dependencies,
)

ID_COLUMNS = {
    "learners": ["learner_id", "mentor_id"],
    "exercises": ["exercise_id"],
    "gradebook": ["grade_id", "learner_id", "exercise_id"],
    "script_files": ["file_id", "learner_id", "exercise_id"],
    "db_sessions": ["session_id", "learner_id"],
    "statement_log": ["session_id", "learner_id", "exercise_id"],
    "timeout_changes": ["setting_id", "learner_id"],
}
MIN_MATCHING_PERCENT = 90
LOG_ATTRIBUTES = [
    "session_id",
    "learner_id",
    "exercise_id",
    "command_tag",
    "error_code",
]


def suggest_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer foreign key candidates from id column values and count their orphan rows.

    Dense id ranges can contain each other by chance. A real foreign key usually references
    a large fraction of its parent's values.
    """
    tables = {
        name: load(spark, data_dir, name, *columns)
        for name, columns in ID_COLUMNS.items()
    }
    return find_foreign_key_candidates(tables, MIN_MATCHING_PERCENT)


_ID_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}.{column}', {column}, count(*) FROM {table} GROUP BY {column}"
    for table, columns in ID_COLUMNS.items()
    for column in columns
)

SUGGEST_FOREIGN_KEYS_SQL = f"""
WITH counts(name, id, n) AS ({_ID_COUNTS_SQL}), sizes AS (
    SELECT name, sum(n)::BIGINT AS n_rows, count(*) AS n_values
    FROM counts WHERE id IS NOT NULL GROUP BY name
), shared AS (
    SELECT c.name AS child, p.name AS parent, sum(c.n)::BIGINT AS found, count(*) AS used_values
    FROM counts c JOIN counts p ON p.id = c.id AND p.name <> c.name
    GROUP BY ALL
)
SELECT child, parent, c.n_rows AS child_rows, c.n_rows - found AS orphan_rows,
       p.n_values AS parent_values, used_values
FROM shared JOIN sizes c ON c.name = child JOIN sizes p ON p.name = parent
WHERE p.n_rows = p.n_values AND 100 * found >= {MIN_MATCHING_PERCENT} * c.n_rows
"""


def log_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functional dependencies between log columns to identify normalization candidates."""
    return find_functional_dependencies(
        statements(spark, data_dir, *LOG_ATTRIBUTES), LOG_ATTRIBUTES
    )


LOG_DEPENDENCIES_SQL = "UNION ALL".join(f"""
    SELECT '{lhs}' AS determinant, '{rhs}' AS dependent, sum(size)::BIGINT AS checked_rows,
           count(*) AS groups, count(*) FILTER (variants > 1) AS broken_groups,
           sum(size - agreeing)::BIGINT AS violating_rows
    FROM (SELECT sum(n) AS size, max(n) AS agreeing, count(*) AS variants
          FROM (SELECT {lhs}, count(DISTINCT statement_id) AS n
                FROM statement_log WHERE {lhs} IS NOT NULL GROUP BY {lhs}, {rhs})
          GROUP BY {lhs})
    HAVING count(*) > 0
    """ for lhs, rhs in permutations(LOG_ATTRIBUTES, 2))
