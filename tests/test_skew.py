"""Tests that hot keys are detected and redistributed without changing results."""

import operator

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators import joins
from tablewright.operators.bags import except_all, intersect_all
from tablewright.operators.ordering import SortKey, desc, sort_columns
from tablewright.operators.ranges import (
    Period,
    overlap_join,
    overlapping_pairs,
    range_join,
)
from tablewright.operators.skew import (
    find_hot_keys,
    find_hot_join_keys,
    many_to_many_join,
    salted_join,
)
from tablewright.operators.slicing import SLICE, highest, lowest, ordered_groups, total
from tablewright.operators.windows import tile
from tests.support import assert_rows, create_dataframe, settings

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}

keys = st.sampled_from(["hot", "hot", None, None, "cold"])
small_numbers = st.none() | st.integers(-3, 3)
grouped_rows = st.lists(
    st.tuples(keys, small_numbers, small_numbers), min_size=25, max_size=60
)


@pytest.fixture
def skewed(spark):
    """Return 1,500,000 rows, a third of which have key 0."""
    return spark.range(1_500_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS key"
    )


def create_indexed_dataframe(spark, rows):
    return create_dataframe(
        spark,
        "id int, k string, o int, v int",
        [(i, *row) for i, row in enumerate(rows)],
    )


def get_max_partition_fraction(df, *partition_cols) -> float:
    counts_df = df.groupBy(*partition_cols or [F.spark_partition_id()]).count()
    return counts_df.agg(F.max("count") / F.sum("count")).first()[0]


def test_detects_only_hot_keys(spark, skewed):
    hot_keys = find_hot_keys(skewed, ["key"], ["id"])
    assert_rows(
        skewed.where(hot_keys.contain(["key"])).select("key").distinct(), [(0,)]
    )
    assert not find_hot_keys(skewed.where("key > 0"), ["key"], ["id"])
    assert not find_hot_join_keys(skewed, spark.range(9).toDF("key"), ["key"], ["id"])


def test_skewed_group_is_split_into_balanced_slices(skewed):
    groups = ordered_groups(skewed, ["key"], [desc("id")])
    assert get_max_partition_fraction(groups.sliced_rows, "key", SLICE) < 0.07


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    max_ids_df = skewed.groupBy("key").agg(F.max("id").alias("last"))
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        assert get_max_partition_fraction(skewed.join(max_ids_df, "key")) > 0.33
        assert (
            get_max_partition_fraction(
                salted_join(skewed, max_ids_df, ["key"], "inner", identity=["id"])
            )
            < 0.13
        )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, skewed):
    duplicates_df = skewed.repartition(16, "id").select("key")
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        assert (
            get_max_partition_fraction(
                salted_join(duplicates_df, duplicates_df.distinct(), ["key"], "inner")
            )
            < 0.13
        )


def test_intersect_all_distributes_duplicate_rows_across_partitions(spark, skewed):
    df = skewed.select("key")
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        assert get_max_partition_fraction(intersect_all(df, df)) < 0.13


@given(grouped_rows, st.booleans(), st.booleans())
def test_sliced_windows_match_native_windows(
    spark, tiny_slices, rows, descending, nulls_last
):
    df = create_indexed_dataframe(spark, rows)
    value_col = F.col("v")
    sort_keys = [SortKey("o", descending, nulls_last), desc("id")]

    def build_cross_slice_columns(window):
        return {"near": F.sum(value_col).over(window.rowsBetween(-9, 2))}

    sliced_groups = (
        ordered_groups(df, ["k"], sort_keys)
        .with_neighbours(build_cross_slice_columns, preceding=9, following=2)
        .with_running(so_far=total(value_col), best=highest(value_col))
        .with_totals(worst=lowest(value_col))
    )
    window = Window.partitionBy("k").orderBy(*sort_columns(sort_keys))
    expected_df = df.withColumns(build_cross_slice_columns(window)).select(
        "*",
        F.sum(value_col).over(window),
        F.max(value_col).over(window),
        F.min(value_col).over(Window.partitionBy("k")),
    )
    assert sliced_groups.is_sliced
    assert_rows(sliced_groups.rows(), expected_df.collect())


@given(grouped_rows, st.sampled_from(["inner", "left", "left_semi", "left_anti"]))
def test_salted_join_matches_native_join(spark, tiny_slices, rows, how):
    left_df = create_indexed_dataframe(spark, rows)
    right_df = create_dataframe(
        spark, "k string, w int", [("hot", 1), ("hot", 2), (None, 3), ("other", 4)]
    )
    joined_df = salted_join(left_df, right_df, ["k"], how, identity=["id"])
    assert_rows(joined_df, left_df.join(right_df, "k", how).collect())


@given(grouped_rows, grouped_rows)
def test_many_to_many_join_matches_native_join(
    spark, tiny_slices, left_rows, right_rows
):
    left_df = create_indexed_dataframe(spark, left_rows)
    right_df = create_indexed_dataframe(spark, right_rows).selectExpr(
        "k", "id AS other"
    )
    joined_df = many_to_many_join(left_df, right_df, ["k"], ["id"], ["other"])
    assert_rows(joined_df, left_df.join(right_df, "k").collect())


def test_salted_join_rejects_mismatched_key_types_and_full_joins(spark, tiny_slices):
    left_df = spark.range(20).withColumn("k", F.lit(1))
    right_df = spark.range(2).toDF("k")
    with pytest.raises(TypeError):
        salted_join(left_df, right_df, ["k"], "inner", identity=["id"])
    with pytest.raises(ValueError):
        salted_join(left_df, left_df, ["k"], "full", identity=["id"])


@given(grouped_rows, grouped_rows)
def test_multiset_operations_match_native_operations(
    spark, tiny_slices, left_rows, right_rows
):
    left_df, right_df = (
        create_indexed_dataframe(spark, rows).select("k")
        for rows in (left_rows, right_rows)
    )
    assert_rows(
        intersect_all(left_df, right_df), left_df.intersectAll(right_df).collect()
    )
    assert_rows(except_all(left_df, right_df), left_df.exceptAll(right_df).collect())


ends = st.none() | st.integers(-70, 70) | st.integers(-(2**63), 2**63 - 1)


@given(st.lists(ends, min_size=20), st.lists(st.tuples(ends, ends), min_size=20))
def test_range_join_matches_nested_loop_join(spark, points, ranges):
    joined_df = range_join(
        create_dataframe(spark, "p bigint", zip(points)),
        create_dataframe(spark, "a bigint, b bigint", ranges),
        point="p",
        first="a",
        last="b",
        point_id="p",
        range_id="a",
    )
    candidates = [(p, a, b) for p in points for a, b in ranges if None not in (p, a, b)]
    assert_rows(joined_df, [(p, a, b) for p, a, b in candidates if a <= p <= b])


@given(grouped_rows, grouped_rows)
def test_overlap_join_matches_filtered_native_join(spark, left_rows, right_rows):
    left_df = create_indexed_dataframe(spark, left_rows)
    right_df = create_indexed_dataframe(spark, right_rows).toDF("id2", "k", "o2", "v2")
    joined_df = overlap_join(
        left_df, right_df, Period("id", "o", "v"), Period("id2", "o2", "v2"), ["k"]
    )
    expected_df = left_df.join(right_df, "k").where(
        "o < v AND o2 < v2 AND o < v2 AND o2 < v"
    )
    assert_rows(joined_df, expected_df.collect())


@given(
    grouped_rows, st.sampled_from([operator.lt, operator.le, operator.gt, operator.ge])
)
def test_all_and_any_follow_three_valued_logic(spark, rows, compare):
    expected = []
    for row_id, (key, subkey, value) in enumerate(rows):
        group_values = [
            v for k, o, v in rows[:15] if None not in (k, o) and (k, o) == (key, subkey)
        ]
        results = {
            None if None in (value, other) else compare(value, other)
            for other in group_values
        }
        all_result = next(
            result for result in (False, None, True) if result in results | {True}
        )
        any_result = next(
            result for result in (True, None, False) if result in results | {False}
        )
        expected.append((row_id, len(group_values), all_result, any_result))
    df = create_indexed_dataframe(spark, rows)
    subquery_df = df.where("id < 15")
    result_df = joins.compare_with_group(
        df, subquery_df, ["k", "o"], "v", compare, ["id"]
    )
    assert_rows(result_df.drop("k", "o", "v"), expected)


@pytest.mark.parametrize(
    ("others", "expected"),
    [([], [1, 2, None]), ([1], [2]), ([1, None], []), ([None], [])],
)
def test_not_in(spark, others, expected):
    df = create_dataframe(spark, "k int", zip([1, 2, None]))
    subquery_df = create_dataframe(spark, "k int", zip(others))
    unmatched_df = joins.not_exists(df, subquery_df, "k", ["k"]).where(
        joins.not_in_null_guard("k", subquery_df)
    )
    assert_rows(unmatched_df, zip(expected))


def test_cross_join_chunks_lookup_exceeding_array_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_PAIRED_ROWS", 3)
    joined_df = joins.cross_join_lookup(spark.range(4), spark.range(11).toDF("other"))
    assert_rows(joined_df, [(a, b) for a in range(4) for b in range(11)])


@pytest.mark.parametrize("tiles", [1, 4, 7])
def test_tile_matches_native_ntile(spark, tiles):
    df = spark.range(1, 20).selectExpr("id AS size", "explode(sequence(1, id)) AS n")
    native_ntile = F.ntile(tiles).over(Window.partitionBy("size").orderBy("n"))
    assert_rows(
        df.select(tile(F.col("n"), F.col("size"), tiles) == native_ntile).distinct(),
        [(True,)],
    )


def test_overlapping_pairs_from_small_input_are_distributed_across_partitions(spark):
    rows = [(n, 1, n, n + 9000) for n in range(3000)]
    sessions_df = create_dataframe(
        spark, "id long, owner long, opened long, closed long", rows
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = overlapping_pairs(
            sessions_df, Period("id", "opened", "closed"), ["owner"]
        )
        partition_sizes = [
            size
            for _, size in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 4_498_500
    assert max(partition_sizes) <= sum(partition_sizes) / 4
