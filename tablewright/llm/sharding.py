"""Assign records to weighted shards using rendezvous hashing.

Each shard is scored by a hash of the key and shard index, scaled by the shard's weight, and the
highest score is selected (Thaler and Ravishankar, 1998; weighting from Schindelhauer and Schomaker,
2005). Scores are independent, so adding a shard only moves records into that shard, and removing
one only reassigns its own records.
"""

from collections.abc import Sequence
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.expressions import let
from tablewright.llm.rows import materialise
from tablewright.operators.skew import find_hot_keys, target_slice_count
from tablewright.storage.files import Location

_BUCKET_COLUMNS = ["shard", "stretch", "lot"]


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard for ``key`` as an index into ``weights``. A weight of 0 disables a shard.

    Keys are hashed as strings, so widening their type does not change the assignment. Null is
    treated as a regular key.
    """
    if not any(weights) or not all(
        isfinite(weight) and weight >= 0 for weight in weights
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def compute_scores(key_hash: Column) -> Column:
        def score_shard(weight: Column, shard: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(key_hash, shard), 12) + 0.5
            ) / 2.0**52
            return weight / -F.log(uniform)

        return F.transform(F.lit([float(weight) for weight in weights]), score_shard)

    shard_scores = let(F.xxhash64(key.cast("string")), compute_scores)
    return let(
        shard_scores, lambda scores: F.array_position(scores, F.array_max(scores)) - 1
    ).cast("int")


def assign_shards(
    df: DataFrame, key: str, weights: Sequence[float], tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key and ``tie_breakers``, giving each shard a reproducible
    pseudorandom order. Rows with the same key, including null, get the same shard and distinct
    slots; the order of rows that also match on every tie-breaker is nondeterministic. Existing
    ``shard`` and ``slot`` columns are overwritten and all others are preserved. Empty input
    produces empty output.

    To avoid numbering a whole shard in one task, rows are numbered within hash ranges and offset
    by the cumulative row count of the preceding ranges.
    """
    range_bits = target_slice_count(df.sparkSession).bit_length()
    range_bits = max(1, range_bits - len(weights).bit_length() + 1)
    ranked_df = df.select(
        F.struct("*").alias("row"),
        rendezvous_shard(df[key], weights).alias("shard"),
        F.xxhash64(key, *tie_breakers).alias("rank"),
    ).withColumn("stretch", F.shiftright("rank", 64 - range_bits))
    if hot_keys := find_hot_keys(ranked_df, ["rank"], identity=()):
        # Tied rows have no unique key, so salt hot keys by partition id and materialise the
        # result to keep the salt stable.
        salt = F.when(
            hot_keys.contain(["rank"]),
            F.spark_partition_id() % hot_keys.most_slices + 1,
        )
        ranked_df = materialise(
            ranked_df.withColumn("lot", F.coalesce(salt, F.lit(0)))
        ).rows
    else:
        ranked_df = ranked_df.withColumn("lot", F.lit(0))

    shard_window = Window.partitionBy("shard").orderBy("stretch", "lot")
    offset = F.sum("count").over(shard_window) - F.col("count")
    offsets = materialise(
        ranked_df.groupBy(*_BUCKET_COLUMNS)
        .count()
        .select(*_BUCKET_COLUMNS, offset.alias("offset"))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(*_BUCKET_COLUMNS).orderBy("rank")) - 1
    )
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return (
        ranked_df.join(offsets.rows, _BUCKET_COLUMNS)
        .withColumn("slot", F.col("offset") + index_in_bucket)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, folder: Location) -> None:
    """Write sharded rows as Parquet to a new folder, partitioned by shard (``shard=N``).

    Reading a shard's files in file name order yields its rows sorted by slot.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(str(folder))
