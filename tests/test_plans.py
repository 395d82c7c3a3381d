"""Tests for predicate pushdown, column pruning, shuffle counts and exchange reuse."""

import re

import pytest

from tablewright.course import (
    columns,
    histories,
    joins,
    overlaps,
    routines,
    sql_jobs,
    summaries,
)
from tablewright.operators.skew import SLICE_ROWS_SETTING
from tests.support import get_query_plan, settings


def get_scan_details(df, label: str) -> str:
    return " ".join(re.findall(rf"{label}: (.*)", get_query_plan(df)))


def count_shuffles(df) -> int:
    return get_query_plan(df).count("Arguments: hashpartitioning")


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (columns.unfinished_sessions, "IsNull(closed_at)"),
        (columns.slow_or_aborted, "GreaterThanOrEqual(started_at,2024-03-01"),
        (sql_jobs.regional_revenue, "LessThan(o_orderdate,2002-01-01"),
        (sql_jobs.open_appeals, "EqualTo(status,appealed)"),
        (routines.standings, "GreaterThanOrEqual(points,85)"),
    ],
)
def test_filters_are_pushed_down(spark, small_dir, job, pushed):
    assert pushed in get_scan_details(job(spark, small_dir), "PushedFilters")


@pytest.mark.parametrize(
    "job", [columns.block_totals, summaries.command_timings, histories.running_time]
)
def test_deduplication_prunes_large_text_columns(spark, small_dir, job):
    read_schema = get_scan_details(job(spark, small_dir), "ReadSchema")
    assert (
        "statement_id" in read_schema
        and "sql_text" not in read_schema
        and "details" not in read_schema
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (columns.script_contents, 0),
        (routines.final_marks, 1),
        (summaries.exercise_usage, 2),
        (histories.statement_neighbours, 2),
        (histories.trailing_hour_load, 2),
    ],
)
def test_shuffle_count(spark, small_dir, job, expected):
    assert count_shuffles(job(spark, small_dir)) == expected


@pytest.mark.parametrize(
    ("job", "most"),
    [
        (histories.statement_neighbours, 11),
        (histories.running_time, 7),
        (histories.trailing_hour_load, 6),
        (joins.limits_in_force, 5),
    ],
)
def test_shuffle_count_with_skewed_groups_split(spark, awkward_dir, job, most):
    # Disable AQE because an adaptive plan only shows reused exchanges after execution.
    with settings(
        spark, {SLICE_ROWS_SETTING: "4", "spark.sql.adaptive.enabled": "false"}
    ):
        assert 2 < count_shuffles(job(spark, awkward_dir)) <= most


def test_set_and_multiset_results_reuse_exchange(spark, small_dir):
    result_df = overlaps.practised_and_handed_in(spark, small_dir)
    result_df.collect()
    assert "ReusedExchange" in get_query_plan(result_df)
