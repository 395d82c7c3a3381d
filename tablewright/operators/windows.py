"""Ranking, RANGE frames and GROUPS frames that run in parallel and in linear time under skew."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.numbers import quotient
from tablewright.functions.times import epoch_micros, to_micros
from tablewright.operators.ordering import Order, asc, sort_columns, sort_names
from tablewright.operators.skew import HotKeys, find_hot_keys, salted_join
from tablewright.operators.slicing import ordered_groups, row_count, total


def with_ranks(
    df: DataFrame, keys: Sequence[str], order: Order, tiebreak: Order
) -> DataFrame:
    """Rank rows within their group; rows that tie on ``order`` are peers.

    Adds ``place`` (rank), ``dense_place`` (dense rank), ``row_no`` (row number, with peers ordered
    by ``tiebreak``), ``reached`` (cumulative row count, including peers) and ``group_size``.
    """
    hot_keys = find_hot_keys(df, keys, sort_names(tiebreak))
    if not hot_keys:
        group_window = Window.partitionBy(*keys)
        rank_window = group_window.orderBy(*sort_columns(order))
        ranks = {
            "row_no": F.row_number().over(
                group_window.orderBy(*sort_columns([*order, *tiebreak]))
            ),
            "place": F.rank().over(rank_window),
            "dense_place": F.dense_rank().over(rank_window),
            "reached": F.count("*").over(rank_window),
            "group_size": F.count("*").over(group_window),
        }
        return df.withColumns(
            {name: rank.cast("bigint") for name, rank in ranks.items()}
        )

    peer_keys = [*keys, *sort_names(order)]
    peer_counts_df = df.groupBy(*peer_keys).agg(F.count("*").alias("_peers"))
    peer_ranks_df = (
        ordered_groups(peer_counts_df, keys, order)
        .with_running(reached=total(F.col("_peers")), dense_place=row_count())
        .with_totals(group_size=total(F.col("_peers")))
        .rows()
    )
    id_cols = sort_names(tiebreak)
    hot_peer_keys = find_hot_keys(df, peer_keys, id_cols)
    ranked_df = salted_join(
        df,
        peer_ranks_df,
        peer_keys,
        "inner",
        identity=id_cols,
        null_safe=True,
        hot=hot_peer_keys,
    )
    rank_offset = F.col("reached") - F.col("_peers")
    return (
        ordered_groups(ranked_df, peer_keys, tiebreak, hot_peer_keys)
        .with_running(_peer_no=row_count())
        .rows()
        .withColumns(
            {"row_no": rank_offset + F.col("_peer_no"), "place": rank_offset + 1}
        )
        .drop("_peers", "_peer_no")
    )


def tile(row_no: Column, group_size: Column, num_buckets: int) -> Column:
    """Compute ``ntile`` from a row number. Bucket sizes differ by at most one, larger first."""
    bucket_size = quotient(group_size, F.lit(num_buckets))
    remainder = group_size % num_buckets
    in_larger_bucket = row_no <= remainder * (bucket_size + 1)
    bucket_index = F.when(
        in_larger_bucket, quotient(row_no - 1, bucket_size + 1)
    ).otherwise(quotient(row_no - 1 - remainder, bucket_size))
    return (bucket_index + 1).cast("int")


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: timedelta,
    sums: Mapping[str, Column],
    identity: str,
) -> DataFrame:
    """Add exact sums over ``RANGE BETWEEN duration PRECEDING AND CURRENT ROW``; nulls count as 0.

    Spark recomputes a sliding frame for every row, which is quadratic when events are dense.
    The difference of two running sums is linear. ``time_col`` must not contain nulls.
    """
    values = {
        name: F.coalesce(value, F.lit(0).cast("bigint")) for name, value in sums.items()
    }
    timestamped_df = df.withColumns({"_at": epoch_micros(F.col(time_col)), **values})
    expiry_micros = to_micros(duration) + 1
    hot_keys = find_hot_keys(df, keys, [identity])

    time_window = Window.partitionBy(*keys).orderBy("_at")
    running_window = time_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_window = time_window.rangeBetween(Window.unboundedPreceding, -expiry_micros)
    trailing_sums = {
        name: F.sum(name).over(running_window)
        - F.coalesce(F.sum(name).over(expired_window), F.lit(0))
        for name in sums
    }
    if not hot_keys:
        return timestamped_df.withColumns(trailing_sums).drop("_at")
    non_hot_df = timestamped_df.where(~hot_keys.contain(keys)).withColumns(
        trailing_sums
    )
    hot_df = _sweep_trailing_sums(
        timestamped_df.where(hot_keys.contain(keys)),
        keys,
        list(sums),
        identity,
        expiry_micros,
        hot_keys,
    )
    return non_hot_df.unionByName(hot_df).drop("_at")


def _sweep_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
    identity: str,
    expiry_micros: int,
    hot_keys: HotKeys,
) -> DataFrame:
    """Compute trailing sums as one running sum over add and expire events, which can be sliced.

    Each row reads the sum after all changes at its timestamp, so tied rows get the same result.
    """

    def build_event(phase: int, offset_micros: int, sign: int) -> Column:
        event_time = (F.col("_at") + offset_micros).alias("_event_at")
        return F.struct(
            event_time, F.lit(phase).alias("_phase"), F.lit(sign).alias("_sign")
        )

    expire_event = build_event(0, expiry_micros, -1)
    add_event = build_event(1, 0, 1)
    read_event = build_event(2, 0, 0)
    events_df = df.select("*", F.inline(F.array(expire_event, add_event, read_event)))
    order = [asc("_event_at"), asc("_phase"), asc(identity)]
    running_sums = {
        f"_sum_{name}": total(F.col(name) * F.col("_sign")) for name in sum_cols
    }
    return (
        ordered_groups(events_df, keys, order, hot_keys, sample_by=[identity])
        .with_running(**running_sums)
        .rows()
        .where(F.col("_sign") == 0)
        .withColumns({name: F.col(f"_sum_{name}") for name in sum_cols})
        .select(df.columns)
    )


def with_peer_group_sums(
    df: DataFrame,
    keys: Sequence[str],
    peer_col: str,
    sums: Mapping[str, Column],
    identity: str,
    preceding: int = 0,
    following: int = 0,
) -> DataFrame:
    """Add sums over ``GROUPS BETWEEN preceding AND following``, which Spark has no syntax for.

    Rows are pre-aggregated by ``peer_col``, so the frame slides over one row per peer group.
    """
    peer_sums_df = df.groupBy(*keys, peer_col).agg(
        *[F.sum(value).alias(n) for n, value in sums.items()]
    )
    windowed_groups = ordered_groups(
        peer_sums_df, keys, [asc(peer_col)]
    ).with_neighbours(
        lambda window: {
            name: F.sum(name).over(window.rowsBetween(-preceding, following))
            for name in sums
        },
        preceding,
        following,
    )
    return salted_join(
        df,
        windowed_groups.rows(),
        [*keys, peer_col],
        "inner",
        identity=[identity],
        null_safe=True,
    )
