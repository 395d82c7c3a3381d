"""Partitioned reads and atomic writes for JDBC tables.

Table names are SQL identifiers in the database's own dialect and must come from the caller,
never from data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewright.session import runs_on_one_machine

SETTINGS_PREFIX = "spark.tablewright.jdbc."
EMBEDDED_URL = "jdbc:derby:memory:tablewright;create=true"
DEFAULT_CONNECTIONS = 8

_BUCKETS_PER_SLICE = 16
_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Connection:
    """A JDBC URL and connection properties, both omitted from ``repr`` to hide credentials."""

    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Connection:
        """Read ``spark.tablewright.jdbc.url``, ``.user``, ``.password`` and ``.driver``.

        A local session without a URL falls back to an embedded database. On a cluster the URL
        is required, because executors cannot reach an embedded database.
        """
        names = ("url", "user", "password", "driver")
        settings = {
            name: spark.conf.get(SETTINGS_PREFIX + name, None) for name in names
        }
        configured = {name: value for name, value in settings.items() if value}
        if "url" in configured:
            return cls(configured.pop("url"), configured)
        if runs_on_one_machine(spark):
            return cls(EMBEDDED_URL)
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that all executors reach"
        )


def read_table(
    spark: SparkSession,
    connection: Connection,
    table: str,
    split_on: str,
    key: str,
    slices: int = DEFAULT_CONNECTIONS,
    since: tuple[str, datetime] | None = None,
) -> DataFrame:
    """Read every row once, in about ``slices`` range partitions of integer column ``split_on``.

    Partitions have roughly equal row counts. A skewed value (including null) that exceeds one
    partition is split further on the integer column ``key``. Each partition is read in its own
    transaction, so the table must not change during the read.

    ``since`` is a (timestamp column, inclusive lower bound) filter pushed down to the database.
    """
    with _connect(spark, connection) as database:
        split_column = database.quote(split_on)
        base_filter = "1 = 1"
        if since:
            base_filter = f"{database.quote(since[0])} >= CAST('{since[1].isoformat(' ')}' AS TIMESTAMP)"
        from_clause = f"FROM {table} WHERE {base_filter}"
        [(row_count,)] = database.integers(f"SELECT COUNT(*) {from_clause}")
        target_rows = row_count // slices + 1
        skew_filters = [
            f"{split_column} IS NULL" if value is None else f"{split_column} = {value}"
            for (value,) in database.integers(
                f"SELECT {split_column} {from_clause} GROUP BY {split_column} HAVING COUNT(*) > {target_rows}"
            )
        ]
        non_skew_filter = (
            f"CASE WHEN {' OR '.join(skew_filters)} THEN 0 ELSE 1 END = 1"
            if skew_filters
            else "1 = 1"
        )
        predicates = _build_range_predicates(
            database,
            table,
            f"{base_filter} AND {non_skew_filter}",
            split_column,
            target_rows,
        )
        for skew_filter in skew_filters:
            row_filter = f"{base_filter} AND {skew_filter}"
            predicates += _build_range_predicates(
                database, table, row_filter, database.quote(key), target_rows
            )
    options = connection.properties | {
        "preferTimestampNTZ": "true",
        "fetchsize": "10000",
    }
    return spark.read.jdbc(
        connection.url, table, predicates=predicates, properties=options
    )


def write_table(
    rows: DataFrame,
    connection: Connection,
    table: str,
    mode: Literal["replace", "append", "upsert"],
    column_types: str | None = None,
    keys: Sequence[str] = (),
    num_connections: int = DEFAULT_CONNECTIONS,
) -> None:
    """Overwrite, append to or upsert into a table, creating it with ``column_types`` if needed.

    An 'upsert' replaces only the rows whose ``keys`` occur in ``rows``.

    Spark commits each task separately, so a failed or retried task would leave missing or
    duplicate rows. Tasks therefore write to a staging table, which is copied to the target in
    a single transaction once its row count is verified.
    """
    if mode not in (("upsert",) if keys else ("replace", "append")):
        raise ValueError(
            "mode must be 'replace' or 'append' without keys, or 'upsert' with keys"
        )
    rows.limit(0).write.jdbc(
        connection.url, table, "append", _write_options(connection, column_types)
    )
    with (
        _staging_table(
            rows.repartition(num_connections), connection, table, column_types
        ) as staging,
        _connect(rows.sparkSession, connection) as database,
    ):
        columns = ", ".join(map(database.quote, rows.columns))
        join_condition = " AND ".join(
            f"s.{key} = {table}.{key}" for key in map(database.quote, keys)
        )
        is_staged = f"EXISTS (SELECT 1 FROM {staging} s WHERE {join_condition})"
        delete_statements = {
            "append": [],
            "replace": [f"DELETE FROM {table}"],
            "upsert": [f"DELETE FROM {table} WHERE {is_staged}"],
        }[mode]
        insert_statement = (
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}"
        )
        database.commit([*delete_statements, insert_statement])


def add_unique_key(
    spark: SparkSession, connection: Connection, table: str, keys: Sequence[str]
) -> None:
    """Create a unique index on ``keys`` so that applying changes avoids a full table scan."""
    with _connect(spark, connection) as database:
        columns = ", ".join(map(database.quote, keys))
        database.commit(
            [f"CREATE UNIQUE INDEX key_{uuid.uuid4().hex[:12]} ON {table} ({columns})"]
        )


def apply_changes(
    changes_df: DataFrame,
    connection: Connection,
    table: str,
    keys: Sequence[str],
    values: Mapping[str, Column],
    delete_when: Column,
    num_connections: int = DEFAULT_CONNECTIONS,
) -> None:
    """Update, insert or delete rows by key in a single ``MERGE``.

    ``values`` and ``delete_when`` are expressions over ``changes_df``. Other columns and
    unmatched target rows are left unchanged. Duplicate keys in ``changes_df`` are rejected.
    """
    source_df = changes_df.select(
        *keys,
        *[value.alias(name) for name, value in values.items()],
        delete_when.eqNullSafe(True).cast("int").alias("_deletes"),
    )
    with _staging_table(
        source_df.repartition(num_connections), connection, table
    ) as staging:
        add_unique_key(source_df.sparkSession, connection, staging, keys)
        with _connect(source_df.sparkSession, connection) as database:
            quoted_keys, update_columns = (
                [*map(database.quote, names)] for names in (keys, values)
            )
            insert_columns = [*quoted_keys, *update_columns]
            delete_flag = database.quote("_deletes")
            merge_statement = f"""
                MERGE INTO {table} t USING {staging} s
                ON {" AND ".join(f"t.{key} = s.{key}" for key in quoted_keys)}
                WHEN MATCHED AND s.{delete_flag} = 1 THEN DELETE
                WHEN MATCHED THEN UPDATE SET {", ".join(f"{name} = s.{name}" for name in update_columns)}
                WHEN NOT MATCHED AND s.{delete_flag} = 0 THEN INSERT ({", ".join(insert_columns)})
                    VALUES ({", ".join(f"s.{name}" for name in insert_columns)})
            """
            database.commit([merge_statement])


def _write_options(connection: Connection, column_types: str | None) -> dict[str, str]:
    type_options = {"createTableColumnTypes": column_types} if column_types else {}
    return connection.properties | {"batchsize": "10000"} | type_options


@contextmanager
def _staging_table(
    rows: DataFrame,
    connection: Connection,
    beside: str,
    column_types: str | None = None,
) -> Iterator[str]:
    """Load ``rows`` into a staging table, yield its name, and drop it on exit."""
    staging = f"{beside}_{uuid.uuid4().hex[:12]}"
    options = _write_options(connection, column_types)
    rows.limit(0).write.jdbc(connection.url, staging, "append", options)
    try:
        _load_exactly_once(rows, connection, staging, options)
        yield staging
    finally:
        with _connect(rows.sparkSession, connection) as database:
            database.commit([f"DROP TABLE {staging}"])


def _load_exactly_once(
    rows: DataFrame, connection: Connection, table: str, options: dict
) -> None:
    """Load an empty table, starting over if a task retried after its commit wrote duplicates."""
    for _ in range(_WRITE_ATTEMPTS):
        observation = Observation()
        rows.observe(observation, F.count("*").alias("rows")).write.jdbc(
            connection.url, table, "append", options
        )
        with _connect(rows.sparkSession, connection) as database:
            if database.integers(f"SELECT COUNT(*) FROM {table}") == [
                (observation.get["rows"],)
            ]:
                return
            database.commit([f"DELETE FROM {table}"])
    raise RuntimeError(f"tasks wrote rows twice in each of {_WRITE_ATTEMPTS} attempts")


def _build_range_predicates(
    database: _ControlConnection,
    table: str,
    row_filter: str,
    column: str,
    target_rows: int,
) -> list[str]:
    """Build predicates that split rows matching ``row_filter`` into ranges of about ``target_rows``.

    The outer ranges are unbounded and the first includes nulls, so each row matches exactly one.
    """
    from_clause = f"FROM {table} WHERE {row_filter} AND {column} IS NOT NULL"
    [(row_count, min_value, max_value)] = database.integers(
        f"SELECT COUNT(*), MIN({column}), MAX({column}) {from_clause}"
    )
    boundaries = []
    if row_count > target_rows:
        bucket_width = (max_value - min_value) // (
            _BUCKETS_PER_SLICE * row_count // target_rows
        ) + 1
        histogram = database.integers(
            f"SELECT MIN(v), COUNT(*) FROM (SELECT {column} AS v, FLOOR({column} / {bucket_width}) AS b "
            f"{from_clause}) buckets GROUP BY b ORDER BY b"
        )
        partition_rows = 0
        for bucket_min, bucket_rows in histogram:
            if partition_rows >= target_rows:
                boundaries.append(bucket_min)
                partition_rows = 0
            partition_rows += bucket_rows
    if not boundaries:
        return [row_filter]
    inner_ranges = [
        f"{column} >= {lower} AND {column} < {upper}"
        for lower, upper in pairwise(boundaries)
    ]
    ranges = [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} >= {boundaries[-1]}",
    ]
    return [f"{row_filter} AND ({condition})" for condition in ranges]


class _ControlConnection:
    """A driver-side connection for planning and control statements. It transfers no table rows."""

    def __init__(self, connection):
        self._connection = connection
        self._statement = connection.createStatement()

    def quote(self, column: str) -> str:
        quote_char = self._connection.getMetaData().getIdentifierQuoteString()
        return quote_char + column.replace(quote_char, quote_char * 2) + quote_char

    def integers(self, query: str) -> list[tuple[int | None, ...]]:
        rows = []
        with closing(self._statement.executeQuery(query)) as result_set:
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                values = [result_set.getString(index) for index in column_indexes]
                rows.append(
                    tuple(None if value is None else int(value) for value in values)
                )
        return rows

    def commit(self, statements: Sequence[str]) -> None:
        for statement in statements:
            self._statement.execute(statement)
        self._connection.commit()


@contextmanager
def _connect(
    spark: SparkSession, connection: Connection
) -> Iterator[_ControlConnection]:
    jvm = spark._jvm
    properties = jvm.java.util.Properties()
    for name, value in connection.properties.items():
        if name == "driver":
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                value
            )
        else:
            properties.setProperty(name, value)
    with closing(
        jvm.java.sql.DriverManager.getConnection(connection.url, properties)
    ) as jdbc_conn:
        jdbc_conn.setAutoCommit(False)
        try:
            yield _ControlConnection(jdbc_conn)
        finally:
            jdbc_conn.rollback()
