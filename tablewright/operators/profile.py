"""Exact column statistics computed in a single scan."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.aggregates import most_frequent
from tablewright.schemas import require_columns


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count, distinct count, min, max and mode.

    All columns are unpivoted and counted together. Each data type gets its own value column, so
    values are compared in their native type and only cast to string at the end.
    """
    require_columns(df, columns)
    dtypes = {name: df.schema[name].dataType for name in columns}
    value_cols = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }

    def build_unpivot_struct(name: str) -> Column:
        values = [
            (F.col(name) if dtype == dtypes[name] else F.lit(None).cast(dtype)).alias(
                col
            )
            for dtype, col in value_cols.items()
        ]
        return F.struct(F.lit(name).alias("column_name"), *values)

    def aggregate_as_string(agg_func: Callable[[Column], Column]) -> Column:
        return F.coalesce(
            *[agg_func(F.col(col)).cast("string") for col in value_cols.values()]
        )

    unpivoted = df.select(
        F.inline(F.array(*[build_unpivot_struct(name) for name in columns]))
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    # Add a zero null count per column so every column is reported even if the table is empty.
    zero_counts = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("count")
    )
    has_value = F.greatest(
        F.lit(False), *[F.col(col).isNotNull() for col in value_cols.values()]
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(F.when(~has_value, F.col("count"))).alias("null_rows"),
            F.count_if(has_value).alias("distinct_values"),
            aggregate_as_string(F.min).alias("lowest"),
            aggregate_as_string(F.max).alias("highest"),
            aggregate_as_string(
                lambda value: most_frequent(value, F.col("count"))
            ).alias("top_value"),
            F.max(F.when(has_value, F.col("count"))).alias("top_rows"),
        )
    )
