"""Helpers for comparing Spark's results with DuckDB's and with plain Python."""

import math
import subprocess
import sys
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tablewright
from tablewright.session import settings_restored
from tablewright.storage.scratch import shared_folder


def create_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts via Arrow, so reading it needs no Python worker."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples, using a null-safe key that ignores floats to tolerate rounding."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is None, value)
            for value in row
            if not isinstance(value, float | None)
        ]
        return [value is None for value in row], exact_values

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(result: DataFrame, expected) -> None:
    assert sort_rows(result.collect()) == sort_rows(expected)


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir) -> None:
    """Assert that column names, types and rows match DuckDB's, with a float tolerance of 1e-9."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_rows(actual), _rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_command(*args: str) -> subprocess.CompletedProcess:
    """Run the CLI in a subprocess, which gives it a separate Spark catalog."""
    command = [sys.executable, "-m", "tablewright", *args]
    root = Path(tablewright.__file__).parents[1]
    return subprocess.run(
        command, cwd=root, capture_output=True, text=True, timeout=300
    )


def local_path(location: object) -> Path:
    return Path(str(location).removeprefix("file:"))


def list_staging_dirs(spark: SparkSession) -> set[Path]:
    """Return the staging table directories currently on shared storage."""
    return set(local_path(shared_folder(spark)).glob("staged_*"))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, values: dict):
    """Temporarily override the session configuration within a ``with`` block."""
    with settings_restored(spark):
        for name, value in values.items():
            spark.conf.set(name, value)
        yield


def _rows(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def _is_close(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
