"""Helpers for keying, materialising and filtering corpus rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.storage.scratch import StagedResult, stage

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A Bloom filter has at most 2**20 blocks of 64 bits, regardless of how many values it holds.
_BLOOM_BLOCK_INDEX_BITS = 20
_BITS_PER_VALUE = 3


def row_key(docs: DataFrame, *extra_columns: str) -> Column:
    """Build a join key from ``doc_id`` and a hash of ``text`` and ``extra_columns``.

    Ids may be null or duplicated, so per-row results are joined back on this key. Rows with the
    same key get the same result. The key is a struct, so null ids match each other in joins.
    """
    hash_inputs = [
        part
        for name in ("text", *extra_columns)
        for part in (docs[name].isNull(), docs[name])
    ]
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(*hash_inputs).alias("content")
    )


def exclude_rejected_docs(
    docs: DataFrame, rejected: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``row_key`` is not in ``rejected.key``."""
    rejected_keys = materialise(rejected.select("key").distinct()).rows
    return docs.join(
        rejected_keys,
        row_key(docs, *extra_columns) == rejected_keys["key"],
        "left_anti",
    )


def materialise(df: DataFrame, **measures: Column) -> StagedResult:
    """Stage ``df`` on shared storage and immediately clean up its upstream shuffle files.

    Spark would otherwise keep those files until its next garbage collection, so a multi-step job
    would need disk space for all its shuffles at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return stage(df, **measures)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def discard(*tables: StagedResult) -> None:
    for table in tables:
        table.discard()


def bloom_filter_rows(df: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    """Approximately semi-join ``df`` to ``lookup_df`` on ``column`` without shuffling ``df``.

    Broadcasts a fixed-size blocked Bloom filter. All matching rows are kept, but the false
    positive rate rises as ``lookup_df`` grows, so use it only to prefilter an exact join.
    """

    def compute_block_index(value: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(value), 64 - _BLOOM_BLOCK_INDEX_BITS)

    def build_mask(value: Column) -> Column:
        mask, one = F.lit(0), F.lit(1).cast("bigint")
        for hash_index in range(_BITS_PER_VALUE):
            bit_position = (
                F.shiftright(F.xxhash64(value), 6 * hash_index)
                .bitwiseAND(63)
                .cast("int")
            )
            mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_position))
        return mask

    value = F.col(column)
    blocks = lookup_df.groupBy(compute_block_index(value).alias("_cell")).agg(
        F.bit_or(build_mask(value)).alias("_bits")
    )
    all_bits_set = build_mask(value).bitwiseAND(F.bitwise_not("_bits")) == 0
    return df.join(
        F.broadcast(blocks),
        (compute_block_index(value) == F.col("_cell")) & all_bits_set,
        "left_semi",
    )
