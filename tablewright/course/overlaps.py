"""Set operations on practised, submitted and graded (learner, exercise) pairs.

Each job returns two results, labelled by the ``semantics`` column: 'set' (deduplicated) and
'bag' (multiset semantics, where duplicates count).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.course.tables import load
from tablewright.operators.bags import (
    IN_LEFT,
    IN_RIGHT,
    count_occurrences,
    except_all,
    intersect_all,
)

PAIR_COLUMNS = ("learner_id", "exercise_id")


def handed_in_or_graded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of submissions and grades."""
    union_df = load(spark, data_dir, "script_files", *PAIR_COLUMNS).union(
        load(spark, data_dir, "gradebook", *PAIR_COLUMNS)
    )
    return _union_set_and_bag_results(union_df.distinct(), union_df)


HANDED_IN_OR_GRADED_SQL = """
WITH a AS (SELECT learner_id, exercise_id FROM script_files),
     b AS (SELECT learner_id, exercise_id FROM gradebook)
SELECT 'set' AS semantics, * FROM (FROM a UNION FROM b)
UNION ALL SELECT 'bag', * FROM (FROM a UNION ALL FROM b)
"""


def practised_and_handed_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect logged statements with submissions; both results share one count aggregation."""
    practised_df = load(spark, data_dir, "statement_log", *PAIR_COLUMNS)
    submitted_df = load(spark, data_dir, "script_files", *PAIR_COLUMNS)
    intersection_df = count_occurrences(practised_df, submitted_df).where(
        F.least(IN_LEFT, IN_RIGHT) > 0
    )
    return _union_set_and_bag_results(
        intersection_df, intersect_all(practised_df, submitted_df)
    )


PRACTISED_AND_HANDED_IN_SQL = """
WITH a AS (SELECT learner_id, exercise_id FROM statement_log),
     b AS (SELECT learner_id, exercise_id FROM script_files)
SELECT 'set' AS semantics, * FROM (FROM a INTERSECT FROM b)
UNION ALL SELECT 'bag', * FROM (FROM a INTERSECT ALL FROM b)
"""


def handed_in_but_ungraded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions with no matching grade; both results share one count aggregation."""
    submitted_df = load(spark, data_dir, "script_files", *PAIR_COLUMNS)
    graded_df = load(spark, data_dir, "gradebook", *PAIR_COLUMNS)
    ungraded_df = count_occurrences(submitted_df, graded_df).where(
        (F.col(IN_LEFT) > 0) & (F.col(IN_RIGHT) == 0)
    )
    return _union_set_and_bag_results(ungraded_df, except_all(submitted_df, graded_df))


HANDED_IN_BUT_UNGRADED_SQL = """
WITH a AS (SELECT learner_id, exercise_id FROM script_files),
     b AS (SELECT learner_id, exercise_id FROM gradebook)
SELECT 'set' AS semantics, * FROM (FROM a EXCEPT FROM b)
UNION ALL SELECT 'bag', * FROM (FROM a EXCEPT ALL FROM b)
"""


def _union_set_and_bag_results(set_df: DataFrame, bag_df: DataFrame) -> DataFrame:
    return set_df.select(F.lit("set").alias("semantics"), *PAIR_COLUMNS).union(
        bag_df.select(F.lit("bag"), *PAIR_COLUMNS)
    )
