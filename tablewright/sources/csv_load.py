"""Bulk CSV loading with schema enforcement and a quarantine table for invalid lines.

Spark's CSV reader repairs stray quotes and parses numbers and dates leniently, so it cannot
report which lines were invalid. This module parses strictly and quarantines any line that fails.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tablewright.functions import casts
from tablewright.functions.text import is_full_match
from tablewright.operators.changes import with_identity_column
from tablewright.operators.ordering import asc
from tablewright.schemas import SchemaError
from tablewright.storage.scratch import stage
from tablewright.storage.store import Replace, TableStore

LOADED = "loaded"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"

# A field is either fully quoted with inner quotes doubled, or contains no commas or quotes.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the files in a directory as ``line_id``, ``file_name`` and ``raw_line``.

    IDs are sequential across files in name order, even when a file is split across tasks.
    """
    lines_df = spark.read.text(input_dir).select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("raw_line"),
    )
    numbered_df = with_identity_column(
        lines_df, "line_id", [asc("file_name"), asc("block"), asc("position")]
    )
    return numbered_df.select("line_id", "file_name", "raw_line")


def parse_lines(
    lines_df: DataFrame, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Parse each ``raw_line``, adding an ``outcome`` column and the schema's typed columns.

    Null, empty and header lines are skipped. Empty fields become null; whitespace is preserved.
    """
    line = F.col("raw_line")
    is_well_formed = is_full_match(line, ",".join([_FIELD] * len(schema)))
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    string_columns = {
        f"_text_{name}": _unquote(F.get("_fields", index))
        for index, name in enumerate(schema.names)
    }
    typed_columns = {
        field.name: _convert(F.col(f"_text_{field.name}"), field) for field in schema
    }
    checks = [
        F.col(name).isNotNull()
        | (F.col(f"_text_{name}").isNull() & F.lit(name not in required))
        for name in schema.names
    ]
    outcome = (
        F.when(F.col("_fields").isNull(), MALFORMED)
        .when(reduce(and_, checks), LOADED)
        .otherwise(BAD_VALUE)
    )
    return (
        lines_df.where(~line.isin("", ",".join(schema.names)))
        # Emit the fields from a generator so that downstream filters don't each re-split the line.
        .withColumn("_fields", F.explode(F.array(F.when(is_well_formed, fields))))
        .withColumns(string_columns)
        .withColumns(typed_columns)
        .select(*lines_df.columns, outcome.alias("outcome"), *schema.names)
    )


def load_lines(
    store: TableStore,
    table: str,
    lines_df: DataFrame,
    schema: StructType,
    required: Sequence[str] = (),
) -> None:
    """Publish valid lines to ``table`` and invalid lines to ``<table>_quarantine``."""
    parsed = stage(parse_lines(lines_df, schema, required))
    is_valid = F.col("outcome") == LOADED
    store.publish(
        Replace(table, parsed.rows.where(is_valid).select("line_id", *schema.names)),
        Replace(
            f"{table}_quarantine",
            parsed.rows.where(~is_valid).select(*lines_df.columns, "outcome"),
        ),
    )
    parsed.discard()


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _convert(text: Column, field: StructField) -> Column:
    match field.dataType:
        case StringType():
            return text
        case ByteType() | ShortType() | IntegerType() | LongType():
            return casts.to_integer(text, field.dataType.simpleString())
        case DecimalType(precision=precision, scale=scale):
            return casts.to_decimal(text, precision, scale)
        case DoubleType():
            return casts.to_double(text)
        case BooleanType():
            return casts.to_boolean(text)
        case DateType():
            return casts.to_date(text)
        case TimestampNTZType():
            return casts.to_timestamp(text)
    raise SchemaError(
        f"{field.name}: CSV lines cannot hold a {field.dataType.simpleString()}"
    )
