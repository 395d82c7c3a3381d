"""Distributed generation of series of any length."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.times import epoch_micros, from_epoch_micros, to_micros


def generate_time_series(df: DataFrame, time_column: str, step: timedelta) -> DataFrame:
    """Generate one row per epoch-aligned ``step`` interval covering the range of ``time_column``.

    Returns ``step_start`` and a 1-based ``step_no``. Avoids ``sequence``, which builds a single row.
    """
    min_micros, max_micros = df.agg(
        epoch_micros(F.min(time_column)), epoch_micros(F.max(time_column))
    ).first()
    step_micros = to_micros(step)
    start, end = (
        (0, 0)
        if min_micros is None
        else (min_micros // step_micros, max_micros // step_micros + 1)
    )
    return df.sparkSession.range(start, end).select(
        from_epoch_micros(F.col("id") * step_micros).alias("step_start"),
        (F.col("id") - start + 1).alias("step_no"),
    )
