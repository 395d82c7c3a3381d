"""Reversible sort specifications for ordering and comparing rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SortKey:
    """One column of a sort order. Nulls sort last by default in both directions."""

    name: str
    descending: bool = False
    nulls_last: bool = True

    def column(self) -> Column:
        col = F.col(self.name)
        if self.descending:
            return col.desc_nulls_last() if self.nulls_last else col.desc_nulls_first()
        return col.asc_nulls_last() if self.nulls_last else col.asc_nulls_first()


Order = Sequence[SortKey]


def asc(name: str, nulls_last: bool = True) -> SortKey:
    return SortKey(name, False, nulls_last)


def desc(name: str, nulls_last: bool = True) -> SortKey:
    return SortKey(name, True, nulls_last)


def sort_columns(order: Order) -> list[Column]:
    return [key.column() for key in order]


def sort_names(order: Order) -> list[str]:
    return [key.name for key in order]


def reverse_order(order: Order) -> Order:
    return [SortKey(key.name, not key.descending, not key.nulls_last) for key in order]


def compare(order: Order, left: Column, right: Column) -> Column:
    """Return -1, 0 or 1 if struct ``left`` sorts before, equal to or after struct ``right``."""
    result = F.lit(0)
    for key in reversed(order):
        a, b = left[key.name], right[key.name]
        before_by_value = a > b if key.descending else a < b
        before_by_null = b.isNull() if key.nulls_last else a.isNull()
        is_before = F.coalesce(before_by_value, before_by_null)
        result = F.when(a.eqNullSafe(b), result).when(is_before, -1).otherwise(1)
    return result
