"""Tests that every course job with reference SQL exactly matches DuckDB's result."""

import sys

import pytest

from tablewright.course.catalog import jobs
from tests.support import assert_matches_sql, get_query_plan

WITH_SQL = [
    pytest.param(job, sql, id=name)
    for name, job in jobs().items()
    if (sql := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("job", "sql"), WITH_SQL)
def test_matches_sql_on_course_tables(spark, medium_dir, job, sql):
    assert_matches_sql(job(spark, medium_dir), sql, medium_dir)


@pytest.mark.parametrize(("job", "sql"), WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_skewed_groups_split(
    spark, awkward_dir, tiny_slices, job, sql
):
    result_df = job(spark, awkward_dir)
    plan = get_query_plan(result_df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "EvalPython" not in plan
    assert_matches_sql(result_df, sql, awkward_dir)


@pytest.mark.parametrize(("job", "sql"), WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, job, sql):
    assert_matches_sql(job(spark, empty_dir), sql, empty_dir)
