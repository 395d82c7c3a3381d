"""Hot key detection and salted joins for skewed data.

A small sample determines how work is partitioned. It never affects the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_ROWS_SETTING = "spark.tablewright.minSliceRows"
DEFAULT_SLICE_ROWS = 50_000

# Maximum slices per table, which also bounds every list of hot keys or slice boundaries.
MAX_SLICES = 16_384
MIN_SLICES = 32
SLICES_PER_SHUFFLE_PARTITION = 4
SAMPLED_ROWS_PER_SLICE = 32
# Tiles (salt pairs) of a hot join key are hashed to tasks, so they are kept smaller than a slice.
TILES_PER_SLICE = 4

_SALT, _RIGHT_SALT = "_salt", "_second_salt"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot keys to split into slices of ``slice_rows`` rows. Falsy when empty."""

    hashes: tuple[int, ...] = ()
    slice_rows: int = 0
    most_slices: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contain(self, keys: Sequence[str]) -> Column:
        """Check if a row's key is hot. Uses SQL text to pass a long list to the JVM in one call."""
        columns = ", ".join(f"`{key}`" for key in keys)
        return F.expr(
            f"xxhash64({columns or 0}) IN ({', '.join(map(str, self.hashes))})"
        )


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys or [F.lit(0)])


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which a group is not worth splitting."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def target_slice_count(spark: SparkSession) -> int:
    """Return the number of slices needed to use all of the session's shuffle partitions."""
    num_slices = SLICES_PER_SHUFFLE_PARTITION * _shuffle_partitions(spark)
    return max(MIN_SLICES, min(num_slices, MAX_SLICES))


def slice_size(spark: SparkSession, total_rows: float) -> int:
    """Return the target number of rows per task for a table with ``total_rows`` rows."""
    return max(min_slice_rows(spark), ceil(total_rows / target_slice_count(spark)))


def repartition_fixed(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition across all shuffle partitions before work that is expensive for its input size.

    AQE sizes partitions by bytes and would coalesce those of a plain ``repartition``.
    """
    return df.repartition(_shuffle_partitions(df.sparkSession), *partition_cols)


def sample_by_hash(
    df: DataFrame, identity: Sequence[str], fraction: float
) -> DataFrame:
    """Take a deterministic sample that Catalyst can push below a union, distinct or aggregation."""
    if fraction >= 1:
        return df
    return df.where(F.xxhash64(*identity) < int((2 * fraction - 1) * 2**63))


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    known_count: int | None = None,
) -> HotKeys:
    """Estimate which keys have more rows than both a slice and an average shuffle partition.

    A smaller key at most doubles the work of its task, which is cheaper than splitting it.

    ``identity`` distinguishes rows that share a key; leave it empty if they may be duplicates.
    The sampling job is skipped if ``known_count`` rows fit in a single slice.
    """
    spark = df.sparkSession
    min_rows = min_slice_rows(spark)
    num_slices = target_slice_count(spark)
    if known_count is not None and known_count <= min_rows:
        return HotKeys()
    fraction = min(1.0, SAMPLED_ROWS_PER_SLICE / min_rows)
    sample = (
        sample_by_hash(df, [*keys, *identity], fraction)
        if identity
        else df.sample(fraction, 0)
    )
    top_keys = (
        sample.select(key_hash(keys).alias("hash"))
        .rollup("hash")
        .count()
        .orderBy(F.desc("count"), "hash")
        .limit(num_slices + 1)
    )
    estimated_counts = {
        row["hash"]: row["count"] / fraction for row in top_keys.collect()
    }
    total_rows = estimated_counts.pop(None, 0)
    slice_rows = slice_size(spark, total_rows)
    skew_threshold = max(
        slice_rows, total_rows * SLICES_PER_SHUFFLE_PARTITION / num_slices
    )
    hot_hashes = tuple(
        hash_value
        for hash_value, count in estimated_counts.items()
        if count > skew_threshold
    )
    return HotKeys(
        hot_hashes,
        slice_rows,
        ceil(max(estimated_counts.values(), default=1) / slice_rows),
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``df`` is within the broadcast join threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def find_hot_join_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], identity: Sequence[str]
) -> HotKeys:
    """Find the hot join keys of ``left``, skipping detection if ``right`` can be broadcast."""
    return HotKeys() if is_broadcastable(right) else find_hot_keys(left, on, identity)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    identity: Sequence[str] = (),
    null_safe: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join with salting to spread each hot key of ``left`` across many tasks.

    AQE splits a skewed join only when both sides come directly from a shuffle, which an
    aggregated ``right`` does not. Here the left rows of a hot key are salted by ``identity`` and
    only that key's right rows are replicated. Without ``identity``, rows are salted by input
    partition id, which unlike a random salt is stable across task retries.

    The ``on`` columns must have the same names and types on both sides.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied rows of the right side")
    if hot is None:
        hot = find_hot_join_keys(left, right, on, identity)
    join_keys = list(on)
    if hot:
        num_salts = F.when(hot.contain(on), hot.most_slices).otherwise(1)
        left, right = _salt(left, right, on, num_salts, identity, _SALT)
        join_keys.append(_SALT)
    if not null_safe:
        return left.join(right, join_keys, how).drop(_SALT)
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        _SALT, *right_aliases.values()
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_identity: Sequence[str],
    right_identity: Sequence[str],
) -> DataFrame:
    """Inner join that handles skewed keys with many rows on either side or many output pairs.

    Each skewed key is salted on both sides, splitting its pairs into a grid of tiles whose
    dimensions depend on that key's row counts.
    """
    if is_broadcastable(right):
        return repartition_fixed(left, left_identity).join(right, list(on))
    salt_counts = _estimate_salt_counts(left, right, on, left_identity, right_identity)
    if not salt_counts:
        return left.join(right, list(on))

    def get_num_salts(side: int) -> Column:
        counts_by_hash = F.expr(
            f"map({', '.join(f'{h}L, {counts[side]}' for h, counts in salt_counts.items())})"
        )
        return F.when(
            HotKeys(tuple(salt_counts)).contain(on), counts_by_hash[key_hash(on)]
        ).otherwise(1)

    left, right = _salt(left, right, on, get_num_salts(0), left_identity, _SALT)
    right, left = _salt(right, left, on, get_num_salts(1), right_identity, _RIGHT_SALT)
    join_keys = [*on, _SALT, _RIGHT_SALT]
    return (
        repartition_fixed(left, join_keys)
        .join(repartition_fixed(right, join_keys), join_keys)
        .drop(_SALT, _RIGHT_SALT)
    )


def _estimate_salt_counts(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_identity: Sequence[str],
    right_identity: Sequence[str],
) -> dict[int, tuple[int, int]]:
    """Estimate (left, right) salt counts for keys whose input plus output rows exceed a slice."""
    spark = left.sparkSession
    fraction = min(1.0, sqrt(SAMPLED_ROWS_PER_SLICE / min_slice_rows(spark)))
    left_sample, right_sample = (
        sample_by_hash(df, [*on, *identity], fraction).select(
            key_hash(on), F.lit(is_left)
        )
        for df, identity, is_left in (
            (left, left_identity, True),
            (right, right_identity, False),
        )
    )
    left_count = F.count_if("is_left") / fraction
    right_count = F.count_if(~F.col("is_left")) / fraction
    top_keys = (
        left_sample.union(right_sample)
        .toDF("hash", "is_left")
        .groupBy("hash")
        .agg(left_count.alias("lefts"), right_count.alias("rights"))
        .rollup("hash")
        .agg(
            F.expr("sum(lefts * rights + lefts + rights) work"),
            F.max("lefts"),
            F.max("rights"),
        )
        .orderBy(F.desc("work"), "hash")
        .limit(target_slice_count(spark) + 1)
    )
    key_stats = {hash_value: stats for hash_value, *stats in top_keys.collect()}
    slice_rows = slice_size(spark, key_stats.pop(None, [0])[0])
    salt_counts = {}
    for hash_value, (cost, left_rows, right_rows) in key_stats.items():
        if cost > slice_rows:
            num_tiles = ceil(TILES_PER_SLICE * cost / slice_rows)
            num_left_salts = min(
                num_tiles, ceil(sqrt(num_tiles * (left_rows + 1) / (right_rows + 1)))
            )
            salt_counts[hash_value] = num_left_salts, ceil(num_tiles / num_left_salts)
    return salt_counts


def _salt(
    salted_side: DataFrame,
    replicated_side: DataFrame,
    on: Sequence[str],
    num_salts: Column,
    identity: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each ``salted_side`` row and repeat ``replicated_side`` rows per salt."""
    if salted_side.select(*on).dtypes != replicated_side.select(*on).dtypes:
        raise TypeError(
            f"the join keys {list(on)} differ in type between the two sides"
        )
    salt_source = F.hash(*identity) if identity else F.spark_partition_id()
    return (
        salted_side.withColumn(salt_col, F.pmod(salt_source, num_salts)),
        replicated_side.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
        ),
    )


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
