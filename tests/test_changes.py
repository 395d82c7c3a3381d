"""Test DML and schema migration semantics, and the idempotency of course jobs."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewright.course import coursework, routines, sql_jobs
from tablewright.operators import changes
from tablewright.operators.ordering import desc
from tablewright.schemas import SchemaError
from tablewright.storage.store import TableStore
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import (
    create_arrow_table,
    assert_rows,
    create_dataframe,
    sort_rows,
    get_query_plan,
)

ACCOUNTS_SCHEMA = "id int, a int, b int"


@pytest.fixture
def accounts(spark):
    return create_dataframe(
        spark, ACCOUNTS_SCHEMA, [(1, 10, 20), (2, -5, 7), (3, None, 1), (None, 0, 0)]
    )


def read_stored_tables(spark, location) -> dict[str, list]:
    store = TableStore(spark, location)
    return {name: sorted(store.read(name).toJSON().collect()) for name in store.names()}


def test_assignments_use_old_values_and_null_conditions_leave_rows_unchanged(accounts):
    swapped = changes.update(
        accounts, F.col("a") > 0, {"a": F.col("b"), "b": F.col("a")}
    )
    assert_rows(swapped, [(1, 20, 10), (2, -5, 7), (3, None, 1), (None, 0, 0)])
    assert_rows(changes.delete(accounts, F.col("a") >= 0), [(2, -5, 7), (3, None, 1)])


def test_defaults_fill_omitted_columns_only(spark, accounts):
    source = create_dataframe(spark, "a int, id bigint", [(None, 4), (9, 1)])
    inserts = changes.prepare_insert_rows(
        accounts, source, {"a": 5, "b": 6}, skip_existing=["id"]
    )
    assert inserts.dtypes == accounts.dtypes
    assert_rows(inserts, [(4, None, 6)])


def test_merge_updates_deletes_and_inserts(spark, accounts, either_layout):
    source = create_dataframe(
        spark, "id int, v int", [(1, None), (2, -1), (4, 8), (5, -1), (None, 3)]
    )
    merged = changes.merge(accounts, source, ["id"], {"a": F.col("v")}, F.col("v") < 0)
    assert_rows(
        merged,
        [
            (1, None, 20, "updated"),
            (3, None, 1, "kept"),
            (4, 8, None, "inserted"),
            (None, 0, 0, "kept"),
            (None, 3, None, "inserted"),
        ],
    )


def test_small_batch_merge_does_not_shuffle_large_target(spark):
    target = spark.range(10**10).withColumn("a", F.lit(0))
    assert "hashpartitioning" not in get_query_plan(
        changes.merge(target, spark.range(3), ["id"], {})
    )


def test_small_batch_insert_does_not_shuffle_large_target_keys(spark):
    inserts = changes.prepare_insert_rows(
        spark.range(10**10), spark.range(3), skip_existing=["id"]
    )
    plan = get_query_plan(inserts)
    assert "BroadcastHashJoin LeftSemi" in plan and "SortMergeJoin" not in plan


def test_merge_rejects_duplicate_source_keys(spark, accounts):
    source = create_dataframe(spark, "id int, v int", [(9, 1), (9, 2)])
    with pytest.raises(changes.AmbiguousMergeError, match="'id': 9"):
        changes.merge(accounts, source, ["id"], {"a": F.col("v")})


@pytest.mark.parametrize(
    "migration",
    [
        {"drop": ["c"]},
        {"retype": {"c": "string"}},
        {"drop": ["a"], "rename": {"a": "c"}},
        {"rename": {"a": "B"}},
    ],
)
def test_migration_rejects_unknown_columns_and_name_collisions(accounts, migration):
    with pytest.raises(SchemaError):
        changes.alter_schema(accounts, **migration)


def test_migration_can_swap_column_names_and_reuse_dropped_name(accounts):
    altered = changes.alter_schema(
        accounts, add={"id": F.col("id") * 2}, drop=["id"], rename={"a": "b", "b": "a"}
    )
    assert altered.first().asDict() == {"b": 10, "a": 20, "id": 2}


@pytest.mark.parametrize("partitions", [1, 7])
def test_identity_values_are_consecutive_regardless_of_partitioning(spark, partitions):
    df = spark.range(5000).repartition(partitions)
    numbered = changes.with_identity_column(df, "key", [desc("id")], start=2**40)
    assert_rows(numbered, [(4999 - n, 2**40 + n) for n in range(5000)])


@pytest.mark.parametrize(
    "job",
    [
        coursework.publish_gradebook,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    first_run = read_stored_tables(spark, tmp_path)
    job(spark, awkward_dir, str(tmp_path))
    assert first_run and read_stored_tables(spark, tmp_path) == first_run


@pytest.mark.parametrize(
    "job", [sql_jobs.cohort_activity, sql_jobs.grade_ledger, routines.curved_grades]
)
def test_sql_jobs_can_rerun_in_same_database(spark, awkward_dir, tmp_path, job):
    first_run = sort_rows(job(spark, awkward_dir, str(tmp_path)).collect())
    assert_rows(job(spark, awkward_dir, str(tmp_path)), first_run)


def test_schema_mismatch_fails_coursework_job_and_preserves_published_tables(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, generate_edge_case_tables())
    output_dir = str(tmp_path / "out")
    coursework.publish_gradebook(spark, data_dir, output_dir)
    published = read_stored_tables(spark, output_dir)
    pq.write_table(
        create_arrow_table("learner_id string", []), tmp_path / "learners.parquet"
    )
    with pytest.raises(
        SchemaError, match="learners: learner_id is string, expected bigint"
    ):
        coursework.publish_gradebook(spark, data_dir, output_dir)
    assert read_stored_tables(spark, output_dir) == published
