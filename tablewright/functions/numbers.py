"""Arithmetic that returns null for undefined results instead of NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quotient(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating toward zero; return null if the divisor is 0."""
    nonzero_divisor = F.when(divisor != 0, divisor.cast("bigint"))
    return F.call_function("div", dividend.cast("bigint"), nonzero_divisor)


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    bigint_value = value.cast("bigint")
    return bigint_value - F.pmod(bigint_value, F.lit(step))


def ceil_to_multiple(value: Column, step: int) -> Column:
    """Round an integer up to the nearest multiple of ``step``."""
    return -floor_to_multiple(-value.cast("bigint"), step)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def weighted_mean_excluding_lowest(value: Column, weight: Column) -> Column:
    """Aggregate to a weighted mean, excluding the lowest value unless it is the only one.

    Null values and non-positive weights are ignored. Ties for the lowest value drop the row with
    the largest weight. The expression is built from sums and a minimum, so it works with any
    grouping and supports partial aggregation before the shuffle.
    """
    is_valid = value.isNotNull() & (weight > 0)
    lowest = F.min(
        F.when(is_valid, F.struct(value.alias("value"), (-weight).alias("removal")))
    )
    weight_adjustment = F.when(F.count_if(is_valid) > 1, lowest["removal"]).otherwise(0)
    weighted_sum = (
        F.sum(F.when(is_valid, value * weight)) + lowest["value"] * weight_adjustment
    )
    total_weight = F.sum(F.when(is_valid, weight)) + weight_adjustment
    mean = weighted_sum.cast("double") / total_weight.cast("double")
    # Clamp the mean so that floating-point rounding cannot push it outside the input range.
    return F.greatest(lowest["value"], F.least(mean, F.max(F.when(is_valid, value))))
