"""Deterministic sampling based on row values, independent of file layout and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(
    df: DataFrame, id_cols: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample each row with probability ``fraction``.

    ``DataFrame.sample`` samples per partition, so its result changes with cluster size.
    A seeded hash of ``id_cols`` always selects the same rows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie from 0 to 1, not at {fraction}")
    scaled_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *id_cols), 11) / 2**53
    return df.where(scaled_hash < fraction)


def sample_keys(df: DataFrame, key: str, percent: int, seed: int) -> DataFrame:
    """Sample roughly the given ``percent`` of non-null keys, keeping all of their rows.

    Selection uses the MD5 of 'seed:key', so it is reproducible across tables and SQL engines.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    hash_value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return df.where(hash_value % 100 < percent)
