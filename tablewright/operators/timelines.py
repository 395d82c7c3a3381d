"""Gaps-and-islands, sessionization and interval overlap operators."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablewright.functions.times import floor_time
from tablewright.operators.ordering import asc, desc
from tablewright.operators.skew import find_hot_keys
from tablewright.operators.slicing import (
    highest,
    ordered_groups,
    ordered_table,
    row_count,
    total,
)
from tablewright.operators.top import first_per_group
from tablewright.storage.scratch import stage


def find_day_streaks(df: DataFrame, keys: Sequence[str], day: Column) -> DataFrame:
    """Return each key's streaks of consecutive active dates.

    Returns ``first_date``, ``last_date``, ``active_days``, the row ``count`` and ``idle_before``,
    the number of inactive days since the previous streak. Windows process one row per key and
    date, so the date range bounds their size regardless of skew.
    """
    daily_counts_df = df.groupBy(*keys, day.alias("_day")).count()
    window = Window.partitionBy(*keys).orderBy("_day")
    gap_days = F.datediff("_day", F.lag("_day").over(window)) - 1
    streak_id = F.date_sub("_day", F.row_number().over(window))
    return (
        daily_counts_df.withColumns(
            {"_streak": streak_id, "_idle": F.nullif(gap_days, F.lit(0))}
        )
        .groupBy(*keys, "_streak")
        .agg(
            F.min("_day").alias("first_date"),
            F.max("_day").alias("last_date"),
            F.count("*").cast("int").alias("active_days"),
            F.sum("count").alias("count"),
            F.max("_idle").alias("idle_before"),
        )
        .drop("_streak")
    )


def merge_sessions(
    sessions_df: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's sessions (``first_at`` to ``last_at``) that are at most ``max_gap`` apart.

    Single events are zero-length sessions, and the result can be merged again with new data.
    Sessions that start in the same ``max_gap``-wide time bucket always merge, so they are
    pre-aggregated before the shuffle. That leaves at most one row per key and bucket,
    regardless of skew.
    """
    aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *[F.sum(name).alias(name) for name in sum_cols],
    ]
    time_bucket = floor_time(F.col("first_at"), max_gap).alias("_stretch")
    window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.groupBy(*keys, time_bucket)
        .agg(*aggs)
        .withColumn(
            "_after_pause", F.col("first_at") > max_previous_end + F.lit(max_gap)
        )
        .withColumn("_spell", F.count_if("_after_pause").over(window))
        .groupBy(*keys, "_spell")
        .agg(*aggs)
        .drop("_spell")
    )


def build_validity_periods(
    changes_df: DataFrame, keys: Sequence[str], time: str, change_id: str, value: str
) -> DataFrame:
    """Convert a change log to SCD Type 2 rows with ``valid_from``, ``valid_to``, ``version_no``.

    Changes with the same key and timestamp are deduplicated to the highest ``change_id``. A
    change that leaves the value the same (compared null-safely) does not start a new period.
    """
    hot_keys = find_hot_keys(changes_df, keys, [change_id])
    deduplicated_df = changes_df.groupBy(*keys, F.col(time).alias("valid_from")).agg(
        F.max_by(value, change_id).alias(value)
    )

    def flag_period_start(window: WindowSpec) -> dict[str, Column]:
        is_first = F.lag("valid_from").over(window).isNull()
        return {
            "_starts": is_first | ~F.lag(value).over(window).eqNullSafe(F.col(value))
        }

    def get_period_end(window: WindowSpec) -> dict[str, Column]:
        return {"valid_to": F.lead("valid_from").over(window)}

    return (
        ordered_groups(deduplicated_df, keys, [asc("valid_from")], hot_keys)
        .with_neighbours(flag_period_start, preceding=1)
        .where(F.col("_starts"))
        .with_neighbours(get_period_end, following=1)
        .with_running(version_no=row_count())
        .rows()
        .select(*keys, "version_no", value, "valid_from", "valid_to")
    )


def merge_overlapping_periods(
    periods_df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge each key's overlapping or adjacent half-open periods ``[start, end)``.

    Each merged period has the ``count`` of its input periods and their ``peak`` concurrency.
    Periods that are empty, reversed or have a null endpoint are ignored. Null keys form their
    own group. A sweep line over the net change per timestamp avoids a self-join.
    """
    valid_df = periods_df.where(F.col(start) < F.col(end))
    endpoints = F.array(
        F.struct(F.col(start).alias("_at"), F.lit(1).alias("_change")),
        F.struct(F.col(end).alias("_at"), F.lit(-1).alias("_change")),
    )
    delta = F.col("_change")
    deltas_df = (
        valid_df.select(*keys, F.inline(endpoints))
        .groupBy(*keys, "_at")
        .agg(F.count_if(delta > 0).alias("_opened"), F.sum(delta).alias("_change"))
    )
    return (
        ordered_groups(
            deltas_df, keys, [asc("_at")], find_hot_keys(valid_df, keys, [start, end])
        )
        .with_running(_open=total(delta))
        .with_running(_since=highest(F.when(F.col("_open") == delta, F.col("_at"))))
        .rows()
        .groupBy(*keys, F.col("_since").alias(start))
        .agg(
            F.max("_at").alias(end),
            F.sum("_opened").alias("count"),
            F.max("_open").alias("peak"),
        )
    )


def daily_peak_concurrency(periods_df: DataFrame, start: str, end: str) -> DataFrame:
    """Return the ``peak`` concurrency of half-open periods per ``day``, first hit at ``peak_at``.

    Concurrency is a running sum of the net starts and ends per timestamp. A zero-delta event is
    added at every midnight inside a period, so days on which nothing starts or ends still appear.
    """
    valid_df = periods_df.where(F.col(start) < F.col(end))
    endpoints = F.array(
        F.struct(F.col(start).alias("peak_at"), F.lit(1).alias("change")),
        F.struct(F.col(end).alias("peak_at"), F.lit(-1).alias("change")),
    )
    midnights_df = (
        valid_df.select(F.col(start).cast("date"), F.col(end).cast("date"))
        .distinct()
        .select(
            F.explode(F.sequence(F.unix_date(start), F.unix_date(end))).alias("day")
        )
        .select(F.date_from_unix_date("day").cast("timestamp_ntz"), F.lit(0))
    )
    events_df = valid_df.select(F.inline(endpoints)).union(midnights_df)
    staged_deltas = stage(
        events_df.groupBy("peak_at").agg(F.sum("change").alias("change"))
    )
    concurrency_df = (
        ordered_table(staged_deltas.rows, [asc("peak_at")], staged_deltas.count)
        .with_running(peak=total(F.col("change")))
        .rows()
        .where("peak > 0")
        .select(F.col("peak_at").cast("date").alias("day"), "peak", "peak_at")
    )
    return first_per_group(concurrency_df, ["day"], [desc("peak"), asc("peak_at")])
