"""Tests for the lifecycle and cleanup of staged intermediate tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablewright.storage.scratch import stage, temporary_tables
from tests.support import assert_rows, list_staging_dirs


def test_scope_drops_all_except_retained_and_preexisting_tables(spark):
    preexisting = stage(spark.range(1))
    with temporary_tables() as retain:
        intermediate = stage(spark.range(3))
        dropped_early = stage(spark.range(1))
        dropped_early.discard()
        result = retain(stage(intermediate.rows.where("id > 0")))
    assert not intermediate.folder.exists()
    assert_rows(result.rows.union(preexisting.rows), [(0,), (1,), (2,)])


def test_retained_table_is_dropped_by_enclosing_scope(spark):
    with temporary_tables():
        with temporary_tables() as retain:
            table = retain(stage(spark.range(1)))
        assert table.folder.exists()
    assert not table.folder.exists()


def test_failed_write_cleans_up_staging_dirs(spark):
    initial_dirs = list_staging_dirs(spark)
    with pytest.raises(PySparkException, match="halfway"), temporary_tables():
        stage(
            stage(spark.range(1)).rows.select(
                F.raise_error("halfway").cast("int").alias("n")
            )
        )
    assert list_staging_dirs(spark) == initial_dirs


def test_scope_preserves_tables_staged_by_other_threads(spark):
    with temporary_tables(), ThreadPoolExecutor(1) as pool:
        other_thread_table = pool.submit(stage, spark.range(1)).result()
    assert_rows(other_thread_table.rows, [(0,)])
