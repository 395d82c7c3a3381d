"""Ordered aggregates and subtotals that avoid loading an entire group into one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import quotient
from tablewright.operators.ordering import asc
from tablewright.operators.skew import find_hot_keys
from tablewright.operators.slicing import SLICE, ordered_groups, total
from tablewright.storage.scratch import stage


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    continuous: Mapping[str, float],
    discrete: Mapping[str, float],
) -> DataFrame:
    """Compute ``count`` and the named ``percentile_cont`` and ``percentile_disc`` per group.

    Spark's exact percentile keeps every distinct value of a group in one task's memory. This
    builds a histogram instead and uses a cumulative count to find the value at each position.
    Groups with only null values are omitted.
    """
    histogram = stage(
        df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    hot_keys = find_hot_keys(
        histogram.rows, keys, [value_col], known_count=histogram.count
    )
    cumulative_df = (
        ordered_groups(histogram.rows, keys, [asc(value_col)], hot_keys)
        .with_running(_through=total(F.col("count")))
        .with_totals(_size=total(F.col("count")))
        .rows()
    )

    def get_value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_through") >= position, F.col(value_col)))

    agg_exprs = [F.sum("count").alias("count")]
    for name, percentile in continuous.items():
        numerator, denominator = _as_integer_ratio(percentile)
        offset = (F.col("_size") - 1) * numerator
        position, remainder = 1 + quotient(offset, F.lit(denominator)), F.max(
            offset % denominator
        )
        lower = get_value_at(position).cast("double")
        upper = get_value_at(position + 1).cast("double")
        interpolated = lower + remainder / denominator * (upper - lower)
        agg_exprs.append(
            F.when(remainder > 0, interpolated).otherwise(lower).alias(name)
        )
    for name, percentile in discrete.items():
        numerator, denominator = _as_integer_ratio(percentile)
        position = quotient(
            F.col("_size") * numerator + denominator - 1, F.lit(denominator)
        )
        agg_exprs.append(get_value_at(position).alias(name))
    return cumulative_df.groupBy(*keys).agg(*agg_exprs)


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate pre-counted values to their mode, ignoring nulls; ties pick the lowest value."""
    sort_key = F.struct((-count).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]


def ordered_string_agg(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    listed: Mapping[str, Column],
    distinct: Mapping[str, Column] | None = None,
    separator: str = ",",
) -> DataFrame:
    """Compute a row ``count`` and ``string_agg`` per group (null if all its values are null).

    ``listed`` values are concatenated in ascending ``order_by`` order; ``distinct`` values are
    deduplicated and sorted by value. Skewed groups are sorted and concatenated per slice, so
    only the partial results are combined in a single task.
    """
    distinct = distinct or {}

    def concat_sorted(text: Column, sort_by: Sequence[str]) -> Column:
        items = F.collect_list(
            F.when(text.isNotNull(), F.struct(*sort_by, text.alias("_text")))
        )
        return _join_or_null(F.sort_array(items)["_text"], separator)

    groups = ordered_groups(
        df, keys, [asc(name, nulls_last=False) for name in order_by]
    )
    result_df = groups.sliced_rows.groupBy(*groups.slice_keys).agg(
        F.count("*").alias("count"),
        *[concat_sorted(text, order_by).alias(name) for name, text in listed.items()],
        *[F.collect_set(text).alias(name) for name, text in distinct.items()],
    )
    if groups.is_sliced:
        result_df = result_df.groupBy(*keys).agg(
            F.sum("count").alias("count"),
            *[concat_sorted(F.col(name), [SLICE]).alias(name) for name in listed],
            *[
                F.array_distinct(F.flatten(F.collect_set(name))).alias(name)
                for name in distinct
            ],
        )
    return result_df.withColumns(
        {name: _join_or_null(F.sort_array(name), separator) for name in distinct}
    )


def sum_grouping_sets(
    df: DataFrame,
    columns: Sequence[str],
    grouping_sets: Sequence[Sequence[str]],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Compute sums over ``GROUPING SETS``, returning ``grouping_id`` as ``level_no``.

    Rows are pre-aggregated by all ``columns``, so only partial sums are expanded per grouping set.
    As in standard SQL, and unlike in Spark, a grand total exists even for empty input.
    """
    partial_df = df.groupBy(*columns).agg(
        *[F.sum(value).alias(n) for n, value in sums.items()]
    )
    totals_df = partial_df.groupingSets(grouping_sets, *columns).agg(
        F.grouping_id().cast("int").alias("level_no"),
        *[F.sum(name).alias(name) for name in sums],
    )
    if all(grouping_sets):
        return totals_df
    grand_total_df = df.sparkSession.range(1).select(
        F.lit(2 ** len(columns) - 1).alias("level_no")
    )
    return (
        totals_df.unionByName(grand_total_df, allowMissingColumns=True)
        .groupBy("level_no", *columns)
        .agg(*[F.sum(name).alias(name) for name in sums])
    )


def _as_integer_ratio(percentile: float) -> tuple[int, int]:
    """Convert a percentile to an integer ratio, so that 0.99 of 100 rows is exactly position 99."""
    if not 0 <= percentile <= 1:
        raise ValueError(f"a percentile must lie from 0 to 1, not at {percentile}")
    return Fraction(percentile).limit_denominator().as_integer_ratio()


def _join_or_null(strings: Column, separator: str) -> Column:
    return F.when(F.size(strings) > 0, F.array_join(strings, separator))
