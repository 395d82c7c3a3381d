"""Test ordered aggregates, window frames and timelines against Spark built-ins and plain Python."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.operators.aggregates import exact_percentiles
from tablewright.operators.constraints import find_overlapping_ranges
from tablewright.operators.profile import profile_columns
from tablewright.operators.timelines import merge_sessions
from tablewright.operators.windows import with_peer_group_sums
from tests.support import assert_rows, create_dataframe

QUANTILES = (0, 0.07, 0.25, 0.5, 0.999, 1)
pairs = st.lists(
    st.tuples(st.integers(0, 200), st.integers(-2, 12)), min_size=15, max_size=40
)


@pytest.mark.parametrize("count", [1, 2, 100])
def test_percentiles_of_doubles(spark, either_layout, count):
    df = spark.range(1, count + 1).selectExpr("'k' AS k", "id / 4 AS v")
    continuous = {f"c{n}": quantile for n, quantile in enumerate(QUANTILES)}
    discrete = {f"d{n}": quantile for n, quantile in enumerate(QUANTILES)}
    actual = exact_percentiles(df, ["k"], "v", continuous, discrete).first()
    interpolated = df.agg(F.percentile("v", list(map(float, QUANTILES)))).first()[0]
    positions = [
        max(1, -(-round(quantile * 1000) * count // 1000)) for quantile in QUANTILES
    ]
    assert [actual[name] for name in continuous] == pytest.approx(interpolated)
    assert [actual[name] for name in discrete] == [
        position / 4 for position in positions
    ]


@given(pairs)
def test_window_frames_include_preceding_and_following_peer_groups(
    spark, tiny_slices, rows
):
    df = create_dataframe(
        spark, "id int, v int, peer int", [(n, *row) for n, row in enumerate(rows)]
    )
    result = with_peer_group_sums(df, [], "peer", {"s": F.col("v")}, "id", 1, 2)
    dense_rank = sorted({peer for _, peer in rows}).index
    sums = [
        sum(v for v, p in rows if -1 <= dense_rank(p) - dense_rank(peer) <= 2)
        for _, peer in rows
    ]
    assert_rows(result.select("id", "s"), enumerate(sums))


@given(pairs)
def test_overlapping_ranges_match_pairwise_search(spark, rows):
    ranges = [(n, start, start + length) for n, (start, length) in enumerate(rows)]
    point_sets = [set(range(first, last + 1)) for _, first, last in ranges]
    overlapping = [
        row
        for row, points in zip(ranges, point_sets)
        if sum(bool(points & other) for other in point_sets) > 1
    ]
    df = create_dataframe(spark, "id int, a int, b int", ranges)
    assert_rows(find_overlapping_ranges(df, "a", "b", "id"), overlapping)


@given(pairs)
def test_merge_sessions_matches_sequential_merge(spark, rows):
    gap = timedelta(minutes=5)
    base_time = datetime(2024, 3, 10)
    sessions = sorted(
        (
            1,
            base_time + timedelta(minutes=start),
            base_time + timedelta(minutes=start + abs(length)),
            1,
        )
        for start, length in rows
    )
    expected = [list(sessions[0])]
    for session in sessions[1:]:
        if session[1] - expected[-1][2] > gap:
            expected.append(list(session))
        else:
            expected[-1][2:] = max(expected[-1][2], session[2]), expected[-1][3] + 1
    df = create_dataframe(
        spark, "k int, first_at timestamp_ntz, last_at timestamp_ntz, n int", sessions
    )
    assert_rows(merge_sessions(df, ["k"], gap, ["n"]), expected)


def test_profiles_compare_values_using_column_type(spark):
    df = create_dataframe(
        spark, "n int, s string, b boolean", [(9, "9", None), (10, "10", None)]
    )
    assert_rows(
        profile_columns(df, df.columns),
        [
            ("n", 0, 2, "9", "10", "9", 1),
            ("s", 0, 2, "10", "9", "10", 1),
            ("b", 2, 0, None, None, None, None),
        ],
    )
