"""Skew-resistant window computations over groups of any size.

Spark processes each window partition in a single task. Here a hot group is first
range-partitioned, at boundaries sampled from its sort order, into slices that run in parallel.
Each slice needs little data from the others: their partial aggregates, or the few rows at their
boundaries. The method follows Tao, Lin and Xiao, "Minimal MapReduce Algorithms" (SIGMOD 2013).
Without hot groups the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tablewright.operators import skew
from tablewright.operators.ordering import (
    Order,
    asc,
    compare,
    reverse_order,
    sort_columns,
    sort_names,
)

# Slice index within a hot group, increasing in sort order; null in all other groups.
SLICE = "_slice"

_MIN_TABLE_SLICES = 16
_KEY_HASH = "_key_hash"
_BORROWED = "_borrowed"
_JSON_MICROSECONDS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that ignores nulls and can be reapplied to merge its partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.sum, lambda a, b: F.coalesce(a + b, a, b))


def row_count() -> MergeableAggregate:
    return total(F.lit(1))


def highest(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, F.greatest)


def lowest(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Chained steps share one shuffle."""

    sliced_rows: DataFrame
    keys: Sequence[str]
    order: Order
    in_hot_group: Column | None = None

    @property
    def is_sliced(self) -> bool:
        return self.in_hot_group is not None

    @property
    def slice_keys(self) -> list[str]:
        """The window partition columns, which keep each partition small enough for one task."""
        return [*self.keys, SLICE] if self.is_sliced else list(self.keys)

    def rows(self) -> DataFrame:
        return self.sliced_rows.drop(SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, sliced_rows=self.sliced_rows.where(condition))

    def with_running(self, **aggs: MergeableAggregate) -> OrderedGroups:
        """Add running aggregates from the start of the group through the current row."""
        running_window = self._window(self.order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        carry_window = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        partial_cols = {
            name: agg.aggregate(agg.value).over(running_window)
            for name, agg in aggs.items()
        }
        final_cols = {
            name: agg.combine(_carry_column(name), F.col(name))
            for name, agg in aggs.items()
        }
        return self._with_carry(aggs, partial_cols, carry_window, final_cols)

    def with_totals(self, **aggs: MergeableAggregate) -> OrderedGroups:
        """Add aggregates over the whole group to every row."""
        full_window = self._window(self.order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        partial_cols = {
            name: agg.aggregate(agg.value).over(full_window)
            for name, agg in aggs.items()
        }
        final_cols = {name: F.coalesce(_carry_column(name), name) for name in aggs}
        return self._with_carry(
            aggs, partial_cols, Window.partitionBy(*self.keys), final_cols
        )

    def with_neighbours(
        self,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        preceding: int = 0,
        following: int = 0,
    ) -> OrderedGroups:
        """Add window columns that read at most ``preceding`` rows back and ``following`` ahead."""
        window_cols = build_columns(self._window(self.order))
        if not self.is_sliced:
            return replace(self, sliced_rows=self.sliced_rows.withColumns(window_cols))
        padded_df = self.sliced_rows.withColumn(_BORROWED, F.lit(False))
        for num_rows, order in (
            (preceding, self.order),
            (following, reverse_order(self.order)),
        ):
            if num_rows:
                overlap_df = self._rows_before_slices(order, num_rows)
                padded_df = padded_df.unionByName(
                    overlap_df.withColumn(_BORROWED, F.lit(True))
                )
        result_df = (
            padded_df.withColumns(window_cols).where(~F.col(_BORROWED)).drop(_BORROWED)
        )
        return replace(self, sliced_rows=result_df)

    def _window(self, order: Order) -> WindowSpec:
        return Window.partitionBy(*self.slice_keys).orderBy(*sort_columns(order))

    def _hot_rows(self) -> DataFrame:
        return self.sliced_rows.where(self.in_hot_group)

    def _with_carry(
        self,
        aggs: Mapping[str, MergeableAggregate],
        partial_cols: dict[str, Column],
        carry_window: WindowSpec,
        final_cols: dict[str, Column],
    ) -> OrderedGroups:
        """Add per-slice ``partial_cols``, then merge them across slices with ``final_cols``.

        ``final_cols`` reads the carry columns: slice totals aggregated over ``carry_window``.
        """
        df = self.sliced_rows.withColumns(partial_cols)
        if not self.is_sliced:
            return replace(self, sliced_rows=df)
        per_slice = self._hot_rows().groupBy(*self.slice_keys)
        carry_df = per_slice.agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()]
        ).select(
            *[F.col(key).alias(f"_carry_{key}") for key in self.slice_keys],
            *[
                agg.aggregate(F.col(name)).over(carry_window).alias(f"_carry_{name}")
                for name, agg in aggs.items()
            ],
        )
        join_condition = [
            F.col(key).eqNullSafe(_carry_column(key)) for key in self.slice_keys
        ]
        # One carry row per slice, so the number of boundaries and hot keys bounds the broadcast.
        joined_df = df.join(F.broadcast(carry_df), join_condition, "left")
        return replace(
            self, sliced_rows=joined_df.withColumns(final_cols).drop(*carry_df.columns)
        )

    def _rows_before_slices(self, order: Order, num_rows: int) -> DataFrame:
        """Return copies of the ``num_rows`` rows before each slice, assigned to that slice.

        They can come from several slices when some have fewer than ``num_rows`` rows.
        """
        data_cols = [name for name in self.sliced_rows.columns if name != SLICE]
        slice_tails_df = (
            self._hot_rows()
            .withColumn(
                "_from_end", F.row_number().over(self._window(reverse_order(order)))
            )
            .where(F.col("_from_end") <= num_rows)
        )
        group_window = Window.partitionBy(*self.keys).orderBy(*sort_columns(order))
        preceding_rows = F.collect_list(F.struct(*data_cols)).over(
            group_window.rowsBetween(-num_rows, -1)
        )
        is_slice_start = F.lag(SLICE).over(group_window) != F.col(SLICE)
        return (
            slice_tails_df.select(
                SLICE, preceding_rows.alias("rows"), is_slice_start.alias("opens_slice")
            )
            .where("opens_slice")
            .select(SLICE, F.inline("rows"))
        )


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    hot_keys: skew.HotKeys | None = None,
    sample_by: Sequence[str] = (),
) -> OrderedGroups:
    """Group and order ``df``, slicing the groups in ``hot_keys`` (found by sampling if omitted).

    ``order`` must be unique within a group, since tied rows cannot be split across slices.
    Sampling also hashes the sort columns, unless ``sample_by`` names columns closer to the scan.
    """
    sample_cols = sample_by or sort_names(order)
    if hot_keys is None:
        hot_keys = skew.find_hot_keys(df, keys, sample_cols)
    if not hot_keys:
        return OrderedGroups(df, keys, order)
    is_hot = hot_keys.contain(keys)
    slice_index = _slice_number(
        df.where(is_hot), keys, order, sample_cols, hot_keys.slice_rows
    )
    return OrderedGroups(
        df.withColumn(SLICE, F.when(is_hot, slice_index)), keys, order, is_hot
    )


def ordered_table(df: DataFrame, order: Order, num_rows: int) -> OrderedGroups:
    """Order a table of ``num_rows`` rows as a single group, which is always sliced.

    Spark still warns about unpartitioned windows, but those only process the sample and a few
    rows per slice.
    """
    spark = df.sparkSession
    num_slices = min(
        num_rows // skew.min_slice_rows(spark), skew.target_slice_count(spark)
    )
    rows_per_slice = num_rows // max(num_slices, _MIN_TABLE_SLICES) + 1
    slice_index = _slice_number(df, [], order, sort_names(order), rows_per_slice)
    return OrderedGroups(df.withColumn(SLICE, slice_index), [], order, F.lit(True))


def _carry_column(name: str) -> Column:
    return F.col(f"_carry_{name}")


def _slice_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    sample_cols: Sequence[str],
    rows_per_slice: int,
) -> Column:
    """Return each row's slice index: the number of boundaries at or before the row.

    Boundaries are sampled roughly every ``rows_per_slice`` rows.
    """
    fraction = min(1.0, skew.SAMPLED_ROWS_PER_SLICE / rows_per_slice)
    sort_key = [skew.key_hash(keys).alias(_KEY_HASH), *sort_names(order)]
    sample_df = (
        skew.sample_by_hash(df, [*keys, *sample_cols], fraction)
        .select(sort_key)
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy(_KEY_HASH).orderBy(*sort_columns(order))
    )
    boundaries_df = sample_df.select(
        _KEY_HASH,
        row_number.alias("place"),
        F.to_json(F.struct(*sample_df.columns), _JSON_MICROSECONDS).alias("cut"),
    ).where(F.col("place") % round(fraction * rows_per_slice) == 0)
    json_boundaries = [row.cut for row in sorted(boundaries_df.collect())]
    # One JSON string is constant-folded into one literal; a literal per value is slow to plan.
    boundaries = F.from_json(
        F.lit(f"[{','.join(json_boundaries)}]"), ArrayType(sample_df.schema)
    )
    return _bisect_boundaries(
        F.struct(*sort_key), boundaries, len(json_boundaries), [asc(_KEY_HASH), *order]
    )


def _bisect_boundaries(
    sort_key: Column, boundaries: Column, num_boundaries: int, order: Order
) -> Column:
    """Count the sorted ``boundaries`` at or before ``sort_key`` using binary search."""

    def search_step(index: Column, stride: Column) -> Column:
        candidate = index + stride
        is_at_or_before = (
            compare(order, F.get(boundaries, candidate - 1), sort_key) <= 0
        )
        return F.when(
            (candidate <= num_boundaries) & is_at_or_before, candidate
        ).otherwise(index)

    strides = [
        2**power for power in reversed(range(max(1, num_boundaries.bit_length())))
    ]
    return F.aggregate(F.lit(strides), F.lit(0), search_step)
