"""Arithmetic and formatting for ``timestamp_ntz`` columns, independent of the session time zone.

``date_trunc``, ``unix_micros`` and ``date_format`` first interpret these values in the session
time zone, which shifts them around daylight saving transitions.
"""

from datetime import timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)

# IANA time zone names missing from Java, each mapped to a zone with the same rules.
ZONES_MISSING_IN_JAVA = {
    "EST": "America/Panama",
    "Factory": "UTC",
    "GMT+0": "UTC",
    "GMT-0": "UTC",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def timestamp_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from a string such as '2024-04-01'."""
    return F.lit(text).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def micros_between(start: Column, end: Column) -> Column:
    return F.call_function("div", end - start, F.lit(MICROSECOND))


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(timestamp_literal("1970-01-01"), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_literal("1970-01-01") + F.lit(MICROSECOND) * micros


def floor_time(timestamp: Column, step: timedelta) -> Column:
    """Truncate a timestamp to a multiple of ``step``, such as an hour."""
    return timestamp - F.lit(MICROSECOND) * F.pmod(
        epoch_micros(timestamp), F.lit(to_micros(step))
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before the timestamp's date."""
    day = timestamp.cast("date")
    return F.date_sub(day, F.weekday(day))


def format_time(timestamp: Column, pattern: str) -> Column:
    """Format a timestamp with a Spark datetime pattern; ``to_csv`` avoids time zone conversion."""
    return F.to_csv(F.struct(timestamp), {"timestampNTZFormat": pattern, "sep": "\x1f"})


def is_zone_name(spark: SparkSession, column: str) -> Column:
    """Check for an exact IANA time zone name. Spark itself also accepts offsets and 'PST'."""
    java_zone_ids = spark._jvm.String.join(
        ",", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    )
    zone_names = [
        zone for zone in java_zone_ids.split(",") if not zone.startswith("SystemV/")
    ]
    quoted_names = ", ".join(
        f"'{name}'" for name in [*zone_names, *ZONES_MISSING_IN_JAVA]
    )
    return F.expr(f"`{column}` IN ({quoted_names})")


def utc_to_zone(timestamp: Column, zone_name: Column) -> Column:
    """Convert a UTC timestamp to local time in an IANA time zone."""
    zone_aliases = F.map_from_arrays(
        F.lit(list(ZONES_MISSING_IN_JAVA)), F.lit(list(ZONES_MISSING_IN_JAVA.values()))
    )
    resolved_zone = F.coalesce(F.try_element_at(zone_aliases, zone_name), zone_name)
    return F.convert_timezone(F.lit("UTC"), resolved_zone, timestamp)
