"""Tests for foreign key and functional dependency discovery against hand-computed results."""

import pytest

from tablewright.operators.discovery import (
    find_foreign_key_candidates,
    find_functional_dependencies,
)
from tests.support import assert_rows, create_dataframe, get_query_plan


def test_foreign_key_requires_unique_parent_and_min_match_percent(spark):
    owners = [(1,), (2,), (3,), (None,), (None,)]
    pets = [(10, 1), (11, 1), (12, 2), (13, 9), (14, None)]
    tables = {
        "owners": create_dataframe(spark, "id bigint", owners),
        "pets": create_dataframe(spark, "id bigint, owner bigint", pets),
    }
    candidates_df = find_foreign_key_candidates(tables, min_percent=60)
    assert "Join" not in get_query_plan(candidates_df)
    assert_rows(candidates_df, [("pets.owner", "owners.id", 4, 1, 3, 2)])
    assert find_foreign_key_candidates(tables, min_percent=75).count() == 1
    assert find_foreign_key_candidates(tables, min_percent=76).isEmpty()


def test_dependency_violations_count_rows_outside_group_majority(spark):
    towns = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, "a"),
        (None, "c"),
        (None, "c"),
    ]
    result_df = find_functional_dependencies(
        create_dataframe(spark, "zip int, town string", towns), ["zip", "town"]
    )
    assert_rows(result_df, [("zip", "town", 5, 2, 1, 2), ("town", "zip", 6, 3, 1, 1)])


def test_task_count_scales_with_pairs_without_changing_dependencies(
    spark, either_layout, request
):
    df = spark.range(1_200).selectExpr(
        "greatest(id, 600) AS lot", "id % 2 AS row", "1 AS size"
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", request.node.name)
    try:
        result_df = find_functional_dependencies(df, df.columns, pairs_per_task=100)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    expected = [
        ("lot", "row", 1_200, 600, 1, 300),
        ("lot", "size", 1_200, 600, 0, 0),
        ("row", "lot", 1_200, 2, 2, 599),
        ("row", "size", 1_200, 2, 0, 0),
        ("size", "lot", 1_200, 1, 1, 599),
        ("size", "row", 1_200, 1, 1, 600),
    ]
    assert_rows(result_df, expected)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    assert sum(stage.numCompletedTasks >= 36 for stage in stages if stage) >= 3


@pytest.mark.parametrize("columns", [["id"], ["id", "id"]])
def test_dependencies_require_two_distinct_columns(spark, columns):
    with pytest.raises(ValueError, match="two or more"):
        find_functional_dependencies(spark.range(1), columns)
