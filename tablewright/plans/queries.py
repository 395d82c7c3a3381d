"""Ad hoc SQL over named tables, with bound parameters that are never interpreted as SQL."""

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import namespace_lock, without_temporary_views
from tablewright.sources.parquet import table_paths
from tablewright.storage.store import TableStore


def query_folder(
    spark: SparkSession, data_dir: str, sql: str, parameters: Mapping | None = None
) -> DataFrame:
    """Run SQL over the tables in ``data_dir``. Spark reports missing tables or parameters."""
    paths = table_paths(spark, data_dir)
    tables = {name: spark.read.parquet(paths[name]) for name in mentioned(paths, sql)}
    return query_tables(spark, tables, sql, parameters)


def query_store(
    store: TableStore, sql: str, parameters: Mapping | None = None
) -> DataFrame:
    """Run SQL over the published tables of a store."""
    tables = {name: store.read(name) for name in mentioned(store.names(), sql)}
    return query_tables(store.spark, tables, sql, parameters)


def query_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    sql: str,
    parameters: Mapping | None = None,
) -> DataFrame:
    """Run SQL with the given DataFrames registered as temporary views."""
    with named_tables(spark, tables):
        return spark.sql(sql, args=dict(parameters or {}))


def mentioned(names: Iterable[str], sql: str) -> list[str]:
    """Return the names that appear as whole words in ``sql``; only those tables need loading."""
    tokens = set(re.findall(r"\w+", sql.lower()))
    return [name for name in names if name.lower() in tokens]


@contextmanager
def named_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> Iterator[None]:
    """Register DataFrames as temporary views for the duration of a ``with`` block."""
    with namespace_lock(spark), without_temporary_views(spark, tables):
        try:
            for name, df in tables.items():
                df.createOrReplaceTempView(name)
            yield
        finally:
            for name in tables:
                spark.catalog.dropTempView(name)
