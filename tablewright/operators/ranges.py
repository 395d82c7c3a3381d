"""Range and overlap joins between two large tables, implemented as binned equi-joins.

No single bin size suits ranges of very different lengths: small bins replicate long ranges many
times, and large bins put too many short ranges together. Each range is therefore assigned the
smallest bin size that covers its length, so it spans about two bins. Each point probes one bin
for every bin size in use.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.skew import many_to_many_join

# Bins (grid cells) grow 8x per level, so 64-bit values need at most 22 levels.
GRID_STEP_BITS = 3
MAX_CELL_BITS = 63


class Period(NamedTuple):
    """Column names describing a half-open integer interval ``[start, end)``."""

    identity: str
    start: str
    end: str


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    *,
    point: str,
    first: str,
    last: str,
    point_id: str,
    range_id: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join each point to every range that contains it and has the same ``keys``.

    Points and bounds are integers, and both bounds are inclusive. Nulls and reversed ranges never
    match. The two id columns are used to spread skewed bins across tasks.
    """
    length = F.col(last).cast("decimal(20,0)") - F.col(first) + 1
    required_bits = F.ceil(F.log2(length) / GRID_STEP_BITS) * GRID_STEP_BITS
    sized_ranges = (
        ranges.dropna(subset=[*keys, first, last])
        .where(F.col(first) <= F.col(last))
        .withColumn("_bits", F.least(required_bits, F.lit(MAX_CELL_BITS)).cast("int"))
    )
    bin_size_bits = sorted(
        bits for (bits,) in sized_ranges.select("_bits").distinct().collect()
    )
    binned_ranges = sized_ranges.withColumn(
        "_cell", F.explode(F.sequence(_cell(first), _cell(last)))
    )
    binned_points = (
        points.dropna(subset=[*keys, point])
        .withColumn("_bits", F.explode(F.lit(bin_size_bits).cast("array<int>")))
        .withColumn("_cell", _cell(point))
    )
    return (
        many_to_many_join(
            binned_points,
            binned_ranges,
            [*keys, "_bits", "_cell"],
            [point_id],
            [range_id],
        )
        .where(F.col(point).between(F.col(first), F.col(last)))
        .drop("_bits", "_cell")
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    left_period: Period,
    right_period: Period,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join two tables on overlapping periods and equal ``keys``.

    Two periods overlap exactly when one starts inside the other, which reduces to a range join.
    """
    right_later = _join_on_contained_start(right, right_period, left, left_period, keys)
    left_later = _join_on_contained_start(
        left, left_period, right, right_period, keys
    ).where(F.col(left_period.start) > F.col(right_period.start))
    return left_later.unionByName(right_later)


def overlapping_pairs(
    df: DataFrame, period: Period, keys: Sequence[str] = ()
) -> DataFrame:
    """Self-join ``df`` on overlapping periods and equal ``keys``, emitting each pair once.

    Returns the keys, ``first_id`` < ``second_id``, ``overlap_start`` and ``overlap_end``.
    """
    periods = df.select(*keys, *period)
    earlier = Period("earlier_id", "earlier_start", "earlier_end")
    later = Period("later_id", "later_start", "later_end")
    pairs = _join_on_contained_start(
        periods.toDF(*keys, *later), later, periods.toDF(*keys, *earlier), earlier, keys
    )
    return pairs.where("earlier_start < later_start OR earlier_id < later_id").select(
        *keys,
        F.least("earlier_id", "later_id").alias("first_id"),
        F.greatest("earlier_id", "later_id").alias("second_id"),
        F.col("later_start").alias("overlap_start"),
        F.least("earlier_end", "later_end").alias("overlap_end"),
    )


def _join_on_contained_start(
    inner: DataFrame,
    inner_period: Period,
    outer: DataFrame,
    outer_period: Period,
    keys: Sequence,
) -> DataFrame:
    """Join each non-empty ``inner`` period to the ``outer`` periods that contain its start."""
    points = inner.where(F.col(inner_period.start) < F.col(inner_period.end))
    ranges = outer.withColumn("_last", F.try_subtract(outer_period.end, F.lit(1)))
    return range_join(
        points,
        ranges,
        point=inner_period.start,
        first=outer_period.start,
        last="_last",
        point_id=inner_period.identity,
        range_id=outer_period.identity,
        keys=keys,
    ).drop("_last")


def _cell(value_col: str) -> Column:
    return F.call_function(
        "shiftright", F.col(value_col).cast("bigint"), F.col("_bits")
    )
