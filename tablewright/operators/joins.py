"""Joins and subquery forms that Spark lacks or can only plan as a nested loop join."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.ordering import asc
from tablewright.operators.skew import is_broadcastable, salted_join, repartition_fixed
from tablewright.operators.slicing import highest, ordered_groups

# Maximum number of lookup rows that ``cross_join_lookup`` sends to one task.
MAX_PAIRED_ROWS = 10_000

# Maximum number of keys that ``drop_existing_keys`` broadcasts.
MAX_BROADCAST_KEYS = 500_000


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_time: str,
    right_time: str,
    left_id: str,
    right_id: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its time.

    Ties are broken by the highest ``right_id``. Null keys and times never match, and
    unmatched rows get nulls. To avoid generating candidate pairs, both sides are unioned into
    one timeline and the latest right row is forward-filled.
    """
    payload_cols = [
        name for name in right.columns if name not in (*keys, right_time, right_id)
    ]
    right_events = right.dropna(subset=[*keys, right_time]).select(
        *keys,
        F.col(right_time).alias("_at"),
        F.lit(False).alias("_is_left"),
        F.xxhash64(right_id).alias("_spread"),
        F.struct(right_time, right_id, *payload_cols).alias("_offer"),
    )
    left_events = left.withColumns(
        {
            "_at": F.col(left_time),
            "_is_left": F.lit(True),
            "_spread": F.xxhash64(left_id),
        }
    )
    timeline = left_events.unionByName(right_events, allowMissingColumns=True)
    order = [asc("_at", nulls_last=False), asc("_is_left"), asc("_spread")]
    return (
        ordered_groups(timeline, keys, order)
        .with_running(_match=highest(F.col("_offer")))
        .rows()
        .where("_is_left")
        .select(*left.columns, "_match.*")
    )


def not_exists(
    rows: DataFrame, subquery: DataFrame, key: str, identity: Sequence[str]
) -> DataFrame:
    """Return rows whose ``key`` has no match in ``subquery``, including rows with a null key."""
    return salted_join(
        rows, subquery.select(key).distinct(), [key], "left_anti", identity=identity
    )


def drop_existing_keys(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Anti-join a batch of ``row_count`` rows with unique keys against a table of any size.

    Spark can only broadcast the right side of an anti-join, so even a tiny batch would shuffle
    every key of a large table. For small batches, a broadcast semi-join filters the table first.
    """
    existing = existing.select(*keys)
    if row_count <= MAX_BROADCAST_KEYS and not is_broadcastable(existing):
        batch_keys = F.broadcast(rows.select(*keys))
        existing = F.broadcast(
            existing.join(batch_keys, list(keys), "left_semi").distinct()
        )
    return rows.join(existing, list(keys), "left_anti").select(rows.columns)


def not_in_null_guard(key: str, subquery: DataFrame) -> Column:
    """Build a filter that gives ``not_exists`` the null semantics of ``NOT IN``.

    Spark's own ``NOT IN`` broadcasts all of ``subquery`` regardless of size. This needs only one
    boolean: whether ``subquery`` contains a null, which is itself null if ``subquery`` is empty.
    """
    has_null = subquery.agg(F.bool_or(F.col(key).isNull())).scalar()
    return has_null.isNull() | (F.col(key).isNotNull() & ~has_null)


def compare_with_group(
    rows: DataFrame,
    subquery: DataFrame,
    keys: Sequence[str],
    value: str,
    compare_op: Callable[[Column, Column], Column],
    identity: Sequence[str],
) -> DataFrame:
    """Evaluate ``ALL`` and ``ANY`` comparisons of ``value`` against a correlated ``subquery``.

    ``compare_op`` is ``operator.lt``, ``le``, ``gt`` or ``ge``. Adds ``compared``, the number of
    subquery rows with the same ``keys``, plus ``holds_for_all`` and ``holds_for_any`` under
    three-valued logic. Only a group's min, max and whether it contains a null matter, so the
    subquery is aggregated before the join.
    """
    group_stats = subquery.groupBy(*keys).agg(
        F.count("*").alias("compared"),
        F.min(value).alias("_least"),
        F.max(value).alias("_most"),
        F.bool_or(F.col(value).isNull()).alias("_has_null"),
    )
    holds_for_min = compare_op(F.col(value), F.col("_least"))
    holds_for_max = compare_op(F.col(value), F.col("_most"))
    is_empty = F.col("compared").isNull()
    has_no_nulls = ~F.col("_has_null")
    return salted_join(rows, group_stats, keys, "left", identity=identity).select(
        *rows.columns,
        F.coalesce("compared", F.lit(0)).alias("compared"),
        (is_empty | (holds_for_min & holds_for_max & F.when(has_no_nulls, True))).alias(
            "holds_for_all"
        ),
        (
            ~is_empty & (holds_for_min | holds_for_max | F.when(has_no_nulls, False))
        ).alias("holds_for_any"),
    )


def cross_join_lookup(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Cross join ``rows`` with ``lookup``, returning the columns of both.

    ``lookup`` is counted first. A small lookup is attached as a single array via a scalar
    subquery. A larger one is hashed into blocks and equi-joined on the block number.
    """
    num_blocks = ceil(lookup.count() / MAX_PAIRED_ROWS)
    entries = F.collect_list(F.struct(*lookup.columns)).alias("_entries")
    if num_blocks <= 1:
        with_entries = repartition_fixed(rows, rows.columns).withColumn(
            "_entries", lookup.agg(entries).scalar()
        )
        return with_entries.select(*rows.columns, F.inline("_entries"))
    bucketed = lookup.withColumn(
        "_block", F.pmod(F.hash(*lookup.columns), F.lit(num_blocks))
    )
    lookup_blocks = bucketed.groupBy("_block").agg(entries)
    replicated = rows.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    joined = salted_join(
        replicated, lookup_blocks, ["_block"], "inner", identity=rows.columns
    )
    return joined.select(*rows.columns, F.inline("_entries"))
