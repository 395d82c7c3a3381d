"""Helpers for applying Python functions to Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum number of rows converted to Python objects at a time.
MAX_BATCH_ROWS = 512
# Approximate number of text bytes that a vectorized step processes at a time.
MAX_BATCH_BYTES = 6 << 20
# Soft limit: Spark closes a batch after the row that brings it to this size.
ARROW_BATCH_BYTES = 2 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchStep = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
# Called once per task. Returns a function that maps bytes to a tuple of field values.
MapperFactory = Callable[[], Callable[[bytes], tuple]]


def map_batches(df: DataFrame, step: BatchStep, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow``, defaulting the session's batch size to ``ARROW_BATCH_BYTES``.

    The JVM and Python hold several off-heap copies of each batch, and both retain that memory for
    later stages. Slicing a batch after transfer does not free any. Spark reads the config only at
    execution time, so it is left set on the session.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    return df.mapInArrow(step, schema)


def split_batches_by_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, MAX_BATCH_ROWS):
            yield batch.slice(start, MAX_BATCH_ROWS)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``MAX_BATCH_BYTES`` in ``column``, not counting their first row."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[column]).fill_null(0)) // MAX_BATCH_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in split_batches_by_rows(batches):
        yield from zip(*[column.to_pylist() for column in batch.columns])


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(schema.types)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def map_bytes(
    df: DataFrame, column: str, mapper_factory: MapperFactory, output_ddl: str
) -> DataFrame:
    """Replace a string or binary ``column`` with fields mapped from its bytes (empty if null)."""
    result_schema = arrow_schema(output_ddl)

    def apply_mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = None
        for batch in split_batches_by_rows(batches):
            mapper = mapper or mapper_factory()
            results = [mapper(value or b"") for value in batch[column].to_pylist()]
            passthrough = batch.drop_columns([column])
            result_batch = to_batch(results, result_schema)
            yield pa.record_batch(
                passthrough.columns + result_batch.columns,
                passthrough.schema.names + result_schema.names,
            )

    schema = StructType([*df.drop(column).schema, *StructType.fromDDL(output_ddl)])
    return map_batches(
        df.withColumn(column, F.col(column).cast("binary")), apply_mapper, schema
    )
