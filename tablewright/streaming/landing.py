"""Incremental ingestion of Parquet files from a landing folder."""

from collections.abc import Callable, Iterator
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.numbers import quotient
from tablewright.functions.times import epoch_micros
from tablewright.storage.scratch import create_work_folder

# A ``foreachBatch`` callback, which receives each micro-batch and its batch ID.
Sink = Callable[[DataFrame, int], None]

MAX_FILES_PER_BATCH = 10_000


class ReplayFeed(NamedTuple):
    """Historical ``rows`` to replay into ``sink``; ``arrived_at`` is the arrival time column."""

    rows: DataFrame
    arrived_at: str
    sink: Sink


def process_available_files(
    spark: SparkSession,
    landing_path: str,
    schema: StructType,
    sink: Sink,
    checkpoint_path: str,
) -> None:
    """Stream all files that have arrived since the last checkpoint into ``sink``, then stop."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFilesPerTrigger=MAX_FILES_PER_BATCH
    )
    writer = reader.parquet(landing_path).writeStream.foreachBatch(sink)
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def backfill(*feeds: ReplayFeed, num_deliveries: int = 3) -> None:
    """Replay stored tables through streams in their original arrival order.

    Each feed's arrival time range is split into ``num_deliveries`` intervals; rows with a null time
    go in the first. Feeds are processed round-robin: one delivery lands in a work folder, and its
    stream restarts from its checkpoint and processes it.
    """
    for _ in zip_longest(*[_replay_deliveries(feed, num_deliveries) for feed in feeds]):
        pass


def _replay_deliveries(feed: ReplayFeed, num_deliveries: int) -> Iterator[None]:
    """Write all deliveries in one pass, then process them in order, yielding after each."""
    spark = feed.rows.sparkSession
    arrival_time = F.col(feed.arrived_at)
    bounds_df = feed.rows.agg(
        epoch_micros(F.min(arrival_time)), epoch_micros(F.max(arrival_time))
    )
    min_us, max_us = bounds_df.toDF("first", "last").fillna(0).first()
    delivery_no = quotient(
        epoch_micros(arrival_time) - min_us,
        F.lit((max_us - min_us) // num_deliveries + 1),
    )
    folder = create_work_folder(spark, "backfill")
    deliveries_df = feed.rows.withColumn(
        "delivery_no", F.coalesce(delivery_no, F.lit(0))
    )
    deliveries_df.write.partitionBy("delivery_no").parquet(f"{folder}/packed")
    written_names = (folder / "packed").names()
    partitions = [
        name
        for n in range(num_deliveries)
        if (name := f"delivery_no={n}") in written_names
    ]
    if not partitions:
        feed.sink(feed.rows, 0)
    (folder / "landing").make_folder()
    for partition in partitions:
        folder.move(f"packed/{partition}", f"landing/{partition}")
        process_available_files(
            spark,
            f"{folder}/landing",
            feed.rows.schema,
            feed.sink,
            f"{folder}/progress",
        )
        yield
    folder.remove()
