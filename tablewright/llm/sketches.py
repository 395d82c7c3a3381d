"""Mergeable quantile sketches stored as DataFrame rows.

A sketch counts values in buckets of geometrically growing width (Masson, Rim and Lee, "DDSketch",
VLDB 2019). Its size depends on the value range rather than the row count, and sketches are merged
by summing bucket counts. Unlike a sampling sketch, the result is independent of partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sketch each group's non-null values, returning ``keys``, ``bucket`` and ``count``."""
    upper_bound = F.pow(
        F.lit(_BUCKET_GROWTH_FACTOR),
        F.ceil(F.log(_BUCKET_GROWTH_FACTOR, F.abs(value_col))),
    )
    bucket_value = F.coalesce(
        F.signum(value_col) * upper_bound * (1 - RELATIVE_ERROR), F.lit(0.0)
    )
    return (
        df.dropna(subset=[value_col])
        .groupBy(*keys, bucket_value.alias("bucket"))
        .count()
    )


def merge_sketches(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys`` to roll up finer-grained groups or combine batches."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return each group's ``count`` and named quantiles, accurate to within ``RELATIVE_ERROR``."""
    group_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(group_window.orderBy("bucket")) / F.sum(
        "count"
    ).over(group_window)
    quantile_exprs = [
        F.min(F.when(F.col("share") >= probability, F.col("bucket"))).alias(name)
        for name, probability in quantiles.items()
    ]
    cumulative_df = merge_sketches(sketches_df, keys).withColumn(
        "share", cumulative_fraction
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("count"), *quantile_exprs
    )
