"""Tests for JDBC reads and writes against an embedded database."""

import uuid
from datetime import datetime
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tablewright.sources import jdbc
from tests.support import assert_rows, create_dataframe, get_query_plan, settings


@pytest.fixture
def connection(spark) -> jdbc.Connection:
    return jdbc.Connection.from_settings(spark)


@pytest.fixture
def table() -> str:
    return f"t_{uuid.uuid4().hex}"


@pytest.mark.parametrize("hot_owner", [7, None])
def test_partitioned_read_returns_each_row_once_and_splits_hot_key(
    spark, connection, table, hot_owner
):
    owners = [hot_owner] * 150 + [*range(100), None, 7]
    rows = list(enumerate(owners))
    jdbc.write_table(
        create_dataframe(spark, "id bigint, owner bigint", rows),
        connection,
        table,
        "replace",
    )
    for num_partitions in (1, 3, 8):
        result_df = jdbc.read_table(
            spark, connection, table, "owner", "id", num_partitions
        )
        assert_rows(result_df, rows)
    partition_sizes = result_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) <= 40


def test_round_trip_preserves_values(spark, connection, table):
    rows = [
        (2**63 - 1, " Ёж 🦉 " * 9000, datetime(2024, 3, 10, 2, 30, 0, 1)),
        (-(2**63), "", None),
        (0, None, datetime(1969, 12, 31, 23, 59, 59, 999_999)),
    ]
    source_df = create_dataframe(
        spark, "id bigint, name string, seen timestamp_ntz", rows
    )
    jdbc.write_table(source_df, connection, table, "replace", "id BIGINT")
    assert_rows(jdbc.read_table(spark, connection, table, "id", "id"), rows)


def test_replace_and_append_are_atomic(spark, connection, table):
    jdbc.write_table(spark.range(5), connection, table, "replace")
    jdbc.write_table(spark.range(1), connection, table, "replace")
    jdbc.write_table(spark.range(2), connection, table, "append")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        jdbc.write_table(
            spark.range(3).selectExpr("1 DIV id AS id"), connection, table, "replace"
        )
    assert_rows(
        jdbc.read_table(spark, connection, table, "id", "id"), [(0,), (0,), (1,)]
    )
    tables_df = spark.read.jdbc(connection.url, "SYS.SYSTABLES")
    assert tables_df.where(F.lower("TABLENAME").startswith(table)).count() == 1


def test_upsert_replaces_only_rows_with_matching_keys(spark, connection, table):
    for rows in ([(1, "kept"), (2, "old")], [(2, "new"), (3, None)]):
        source_df = create_dataframe(spark, "id bigint, name string", rows)
        jdbc.write_table(source_df, connection, table, "upsert", keys=["id"])
    result_df = jdbc.read_table(spark, connection, table, "id", "id")
    assert_rows(result_df, [(1, "kept"), (2, "new"), (3, None)])
    with pytest.raises(ValueError):
        jdbc.write_table(source_df, connection, table, "upsert")


def test_credentials_load_from_settings_and_are_not_exposed(spark, table):
    # Dummy credentials used only by this test.
    options = {
        "url": "jdbc:derby:memory:hidden;create=true",
        "user": "app",
        "password": "hidden-too",
    }
    with settings(
        spark, {jdbc.SETTINGS_PREFIX + name: value for name, value in options.items()}
    ):
        connection = jdbc.Connection.from_settings(spark)
    assert connection.properties["password"] == options["password"]
    jdbc.write_table(spark.range(1), connection, table, "append")
    result_df = jdbc.read_table(spark, connection, table, "id", "id")
    assert "hidden" not in repr(connection) + get_query_plan(result_df)


def test_cluster_requires_configured_jdbc_url(spark, monkeypatch):
    monkeypatch.setattr(jdbc, "runs_on_one_machine", lambda _: False)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        jdbc.Connection.from_settings(spark)


def test_deduplicates_rows_written_by_retried_task(
    spark, connection, table, monkeypatch
):
    original_write = DataFrameWriter.jdbc
    call_counter = count(1)

    def write_with_duplicate(writer, url, table_name, *args):
        original_write(writer, url, table_name, *args)
        if next(call_counter) == 3:
            original_write(spark.range(1).write, url, table_name, *args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_duplicate)
    jdbc.write_table(spark.range(2), connection, table, "append")
    assert_rows(jdbc.read_table(spark, connection, table, "id", "id"), [(0,), (1,)])


def test_applies_changes_atomically_by_key_and_preserves_other_columns(
    spark, connection, table
):
    initial_rows = [(1, 10, "kept"), (2, 20, "old"), (3, 30, "gone")]
    initial_df = create_dataframe(spark, "id long, n int, name string", initial_rows)
    jdbc.write_table(initial_df, connection, table, "append")
    jdbc.add_unique_key(spark, connection, table, ["n"])

    def apply_batch(*rows: tuple) -> None:
        changes_df = create_dataframe(spark, "id long, n int, gone boolean", rows)
        jdbc.apply_changes(
            changes_df, connection, table, ["id"], {"n": F.col("n")}, F.col("gone")
        )

    for invalid_batch in (
        [(3, 0, True), (4, 10, False)],
        [(2, 21, False), (2, 22, False)],
    ):
        with pytest.raises(Exception, match="duplicate key"):
            apply_batch(*invalid_batch)
    assert_rows(jdbc.read_table(spark, connection, table, "id", "id"), initial_rows)
    for _ in range(2):
        apply_batch((2, None, None), (3, 0, True), (2**62, 40, False), (5, 0, True))
    expected = [(1, 10, "kept"), (2, None, "old"), (2**62, 40, None)]
    assert_rows(jdbc.read_table(spark, connection, table, "id", "id"), expected)
