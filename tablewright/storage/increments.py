"""Incremental loads into date-partitioned tables, with overlapping or late-arriving batches."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import drop_existing_keys
from tablewright.storage.store import Append, TableStore


def unseen_part(
    store: TableStore, table: str, rows: DataFrame, key: str, day_column: str
) -> Append:
    """Build an ``Append`` of the deduplicated rows whose keys are not yet in ``table``.

    Rows with the same key must be identical. Duplicates then share a date partition however late
    they arrive, so only the key column of the batch's own partitions is scanned.
    """
    row_counts_by_day = dict(rows.groupBy(day_column).count().collect())
    new_df = rows.distinct()
    if table in store:
        existing_df = store.read(table, days=row_counts_by_day)
        new_df = drop_existing_keys(
            new_df, existing_df, [key], sum(row_counts_by_day.values())
        )
    return Append(table, new_df, day_column, row_counts_by_day)


def load_increment(
    store: TableStore, table: str, rows: DataFrame, key: str, day_column: str
) -> None:
    """Append rows with new keys without rewriting existing files."""
    store.publish(unseen_part(store, table, rows, key, day_column))


def collect_dates(day: Column) -> Column:
    """Aggregate distinct dates (a low-cardinality set) into one string for ``parse_dates``."""
    return F.array_join(F.collect_set(day).cast("array<string>"), " ")


def parse_dates(serialized_dates: str) -> set[date]:
    return set(map(date.fromisoformat, serialized_dates.split()))


def expand_dates(days: Iterable[date], days_before: int, days_after: int) -> set[date]:
    return {
        day + timedelta(offset)
        for day in days
        for offset in range(-days_before, days_after + 1)
    }
