"""``INTERSECT ALL`` and ``EXCEPT ALL`` that avoid output skew on heavily duplicated rows.

Spark's versions count duplicates the same way, but then emit all copies of a row from one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.skew import min_slice_rows, repartition_fixed

IN_LEFT, IN_RIGHT = "in_left", "in_right"


def count_occurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences as ``in_left`` and ``in_right``; nulls are equal."""
    combined_df = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.withColumn("_is_left", F.lit(False))
    )
    return combined_df.groupBy(*left.columns).agg(
        F.count_if("_is_left").alias(IN_LEFT),
        F.count_if(~F.col("_is_left")).alias(IN_RIGHT),
    )


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times, dropping rows where that is not positive."""
    batch_size = F.lit(min_slice_rows(df.sparkSession))
    counted_df = df.withColumn("_times", num_copies).where(F.col("_times") > 0)
    batches_df = counted_df.withColumn(
        "_left", F.explode(F.sequence("_times", F.lit(1), -batch_size))
    )
    return (
        repartition_fixed(batches_df, [*df.columns, "_left"])
        .withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), F.least("_left", batch_size)))
        )
        .select(df.columns)
    )


def intersect_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the multiset intersection: each row repeated by the smaller of its two counts."""
    return repeat_rows(
        count_occurrences(left, right), F.least(IN_LEFT, IN_RIGHT)
    ).select(left.columns)


def except_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the multiset difference: each row repeated by its ``left`` minus ``right`` count."""
    count_diff = F.col(IN_LEFT) - F.col(IN_RIGHT)
    return repeat_rows(count_occurrences(left, right), count_diff).select(left.columns)
