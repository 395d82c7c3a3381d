"""Tests that samples and approximate aggregates stay within their error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta
from math import sqrt

import pytest

from tablewright.course import estimates
from tablewright.operators.sampling import sample_rows
from tests.support import assert_rows, connect_duckdb


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_samples_about_ten_percent_of_each_gradebook_stratum(spark, data_dir):
    sampled_ids = [
        row.grade_id for row in estimates.sample_grades(spark, data_dir).collect()
    ]
    assert len(set(sampled_ids)) == len(sampled_ids)
    strata = connect_duckdb(data_dir).sql("""
        SELECT coalesce(list(grade_id), [])
        FROM (SELECT *, ntile(2) OVER (ORDER BY grade_id) AS half FROM gradebook)
        GROUP BY GROUPING SETS ((), half, exercise_id)
    """)
    for (ids,) in strata.fetchall():
        assert abs(len(set(sampled_ids) & set(ids)) - len(ids) / 10) <= 3 + 1.5 * sqrt(
            len(ids)
        )


def test_sample_depends_on_seed_not_partitioning(spark):
    df = spark.range(500)
    sample = sample_rows(df, ["id"], 0.1, seed=1).collect()
    assert_rows(sample_rows(df.repartition(7), ["id"], 0.1, seed=1), sample)
    assert sample_rows(df, ["id"], 0.1, seed=2).collect() != sample


def test_active_learner_estimates_are_within_five_percent(spark, data_dir):
    learners_by_day = defaultdict(set)
    activity = connect_duckdb(data_dir).sql(
        "SELECT DISTINCT started_at::DATE, learner_id FROM statement_log"
    )
    for day, learner_id in activity.fetchall():
        learners_by_day[day] |= {learner_id} - {None}
    rows = estimates.active_learners(spark, data_dir).collect()
    assert sorted(row.log_date for row in rows) == sorted(learners_by_day)
    for day, daily_estimate, weekly_estimate in rows:
        weekly_learners = set().union(
            *[learners_by_day[day - timedelta(days=offset)] for offset in range(7)]
        )
        assert daily_estimate == pytest.approx(
            len(learners_by_day[day]), rel=0.05, abs=2 if learners_by_day[day] else 0
        )
        assert weekly_estimate == pytest.approx(
            len(weekly_learners), rel=0.05, abs=2 if weekly_learners else 0
        )


def test_percentiles_are_within_rank_error_bound(spark, data_dir):
    groups = connect_duckdb(data_dir).sql("""
        SELECT date_trunc('week', started_at)::DATE, command_tag, list_sort(list(duration_us))
        FROM (SELECT DISTINCT * FROM statement_log WHERE duration_us IS NOT NULL)
        GROUP BY ALL
    """)
    durations = {(week, tag): values for week, tag, values in groups.fetchall()}
    for week, tag, row_count, *percentiles in estimates.weekly_percentiles(
        spark, data_dir
    ).collect():
        values = durations.pop((week, tag))
        assert row_count == len(values) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == estimate
            ]
            assert (
                min(abs(rank - quantile * row_count) for rank in ranks)
                <= 1 + row_count / 200
            )
    assert not durations


def test_frequent_statements_match_exact_counts(spark, data_dir):
    statements = connect_duckdb(data_dir).sql(
        "SELECT DISTINCT statement_id, sql_text FROM statement_log"
    )
    call_counts = Counter(text for _, text in statements.fetchall() if text is not None)
    total = call_counts.total()
    expected = [
        (text, count) for text, count in call_counts.items() if count * 200 >= total
    ]
    assert_rows(estimates.frequent_statements(spark, data_dir), expected)
