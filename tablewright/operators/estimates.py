"""Approximate aggregations that shuffle far less data than their exact equivalents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers: 8 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14


def trailing_distinct_counts(
    df: DataFrame, day: Column, value_col: str, days: int
) -> DataFrame:
    """Estimate distinct counts per day (``on_day``) and over the trailing ``days`` (``in_period``).

    Builds one HyperLogLog sketch per day and merges the sketches for each trailing window.
    Only days that have rows are returned.
    """
    daily_sketches = df.groupBy(day.alias("day")).agg(
        F.hll_sketch_agg(value_col, SKETCH_BITS).alias("sketch")
    )
    daily_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("day", F.col("age")).alias("day"))
        .agg(
            F.max(daily_estimate).alias("on_day"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("in_period"),
        )
        .where(F.col("on_day").isNotNull())
    )


def find_frequent_values(
    df: DataFrame, value_col: str, id_col: str, one_in_n: int
) -> DataFrame:
    """Return values that make up at least ``1 / one_in_n`` of non-null rows, with their ``count``.

    Rows with the same ``id_col`` count once. Values are counted by 64-bit hash to keep long
    strings out of the shuffle; counts are exact unless two hashes collide.
    """
    hashed = df.where(F.col(value_col).isNotNull()).withColumn(
        "_print", F.xxhash64(value_col)
    )
    counts = hashed.select(id_col, "_print").distinct().groupBy("_print").count()
    frequent = counts.where(
        F.col("count") * one_in_n >= counts.agg(F.sum("count")).scalar()
    )
    # At most ``one_in_n`` values can meet the threshold, which bounds the broadcast size.
    return (
        hashed.join(F.broadcast(frequent), "_print")
        .select(value_col, "count")
        .distinct()
    )
