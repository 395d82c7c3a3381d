"""Identifier and schema validation that fails before any rows are read or written."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class SchemaError(ValueError):
    """Raised when columns are missing, conflict or have the wrong type."""


def is_plain_name(name: str) -> bool:
    """Return whether a name can be used in SQL and in a path without quoting."""
    return re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name) is not None


def require_plain_name(name: str) -> str:
    """Return a database or table name, raising ``ValueError`` if it would need quoting."""
    if not is_plain_name(name):
        raise ValueError(
            f"{name!r} must be a letter followed by letters, digits or underscores"
        )
    return name


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``SchemaError`` if any of ``columns`` is missing from ``df``."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise SchemaError(f"unknown columns {missing_cols}; the table has {df.columns}")


def require_schema(actual: StructType, expected: StructType, table: str) -> None:
    """Raise ``SchemaError`` if column names or types differ from the expected schema."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, "
        f"expected {expected_types.get(name, 'no such column')}"
        for name in expected_types | actual_types
        if actual_types.get(name) != expected_types.get(name)
    ]
    if mismatches:
        raise SchemaError(f"{table}: " + "; ".join(mismatches))
