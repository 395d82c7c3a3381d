"""Tests that changes to published tables are atomic."""

from datetime import date
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablewright.operators.changes import delete, update
from tablewright.plans.queries import query_store
from tablewright.plans.views import create_materialized_view, refresh_materialized_view
from tablewright.schemas import SchemaError
from tablewright.storage.files import SharedPath
from tablewright.storage.increments import load_increment
from tablewright.storage.journal import RETAINED_VERSIONS, ConcurrentWriteError, Journal
from tablewright.storage.scratch import shared_folder, stage
from tablewright.storage.store import Append, Replace, TableStore
from tests.support import assert_rows, create_dataframe, local_path, settings

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))
DATED_SCHEMA = "id int, day date"


def reopened(store: TableStore) -> TableStore:
    return TableStore(store.spark.newSession(), store.location)


def create_failing_dataframe(spark):
    return spark.range(4, numPartitions=4).selectExpr("1 DIV (id - 3) AS id")


def test_table_can_be_overwritten_from_itself(spark, store):
    original_df = store.replace("t", spark.range(3))
    store.replace("t", original_df.selectExpr("id * 10 AS id"))
    assert_rows(reopened(store).read("t"), [(0,), (10,), (20,)])
    assert_rows(original_df, [(0,), (1,), (2,)])


@pytest.mark.parametrize("change", [Append, Replace])
def test_failed_write_aborts_multi_table_commit(spark, store, change):
    store.publish(Replace("a", spark.range(1)), Replace("b", spark.range(1)))
    with pytest.raises(PySparkException):
        store.publish(
            change("a", spark.range(5)),
            change("b", create_failing_dataframe(spark)),
            notes={"n": 1},
        )
    reopened_store = reopened(store)
    assert (
        reopened_store.read("a").count(),
        reopened_store.read("b").count(),
        reopened_store.note("n"),
    ) == (1, 1, None)


def test_rejects_stale_writer(spark, store):
    stale_store = reopened(store)
    store.replace("t", spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_store.replace("t", spark.range(2))
    assert reopened(store).read("t").count() == 1


def test_journal_prunes_only_own_versions_and_still_rejects_stale_writer(
    spark, tmp_path
):
    journal_dir = SharedPath(spark, tmp_path)
    (tmp_path / "000000000001.json").write_text('{"batch": "of an earlier run"}')
    stale_journal = Journal(journal_dir)
    active_journal = Journal(journal_dir)
    for batch_id in range(RETAINED_VERSIONS + 3):
        active_journal.commit({"batch": batch_id})
    versions = sorted(int(file.stem) for file in tmp_path.glob("*.json"))
    assert versions == [1, *range(5, RETAINED_VERSIONS + 5)]
    with pytest.raises(ConcurrentWriteError):
        stale_journal.commit({"batch": "would be lost"})
    assert Journal(journal_dir).record == {"batch": RETAINED_VERSIONS + 2}


def test_append_matches_columns_by_name_and_validates_schema(spark, store):
    store.append("t", create_dataframe(spark, "a int, b string", [(1, "x")]))
    store.append("t", create_dataframe(spark, "b string, a int", [("y", 2)]))
    with pytest.raises(SchemaError, match="a is bigint, expected int; b is missing"):
        store.append("t", create_dataframe(spark, "a bigint", [(3,)]))
    assert_rows(store.read("t"), [(1, "x"), (2, "y")])


def test_rejects_path_traversal_and_unknown_table_names(spark, store):
    with pytest.raises(ValueError, match="must be a letter"):
        store.replace("../elsewhere", spark.range(1))
    with pytest.raises(LookupError, match="no table 'nothing'"):
        store.read("nothing")


def test_vacuum_removes_only_own_unreferenced_directories(spark, store):
    reopened(store).replace("t", spark.range(1))
    current_store = reopened(store)
    current_store.replace("t", spark.range(2))
    [other_writer_dir] = current_store.unused_folders()
    current_store.replace("t", spark.range(3))
    current_store.vacuum()
    assert current_store.unused_folders() == [other_writer_dir]
    assert current_store.read("t").count() == 3


def test_incremental_load_deduplicates_late_rows_without_rewriting_files(
    spark, store, either_layout
):
    load_increment(
        store,
        "t",
        create_dataframe(spark, DATED_SCHEMA, [(1, MONDAY), (2, TUESDAY)]),
        "id",
        "day",
    )
    initial_files = set(store.read("t").inputFiles())
    late_df = create_dataframe(
        spark, DATED_SCHEMA, [(2, TUESDAY), (3, TUESDAY), (3, TUESDAY), (4, None)]
    )
    load_increment(store, "t", late_df, "id", "day")
    files_before_replay = set(store.read("t").inputFiles())
    load_increment(store, "t", late_df, "id", "day")
    assert initial_files < files_before_replay == set(store.read("t").inputFiles())
    assert_rows(store.read("t"), [(1, MONDAY), (2, TUESDAY), (3, TUESDAY), (4, None)])


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, store):
    day = F.when(F.col("id") > 10, MONDAY).otherwise(TUESDAY)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        load_increment(
            store, "t", spark.range(400_000).withColumn("day", day), "id", "day"
        )
    assert len(store.read("t", [MONDAY]).inputFiles()) > 2
    assert len(store.read("t", [TUESDAY]).inputFiles()) == 1
    assert store.read("t").count() == 400_000


def test_date_filter_prunes_partitions(spark, store):
    store.replace(
        "t", create_dataframe(spark, DATED_SCHEMA, [(1, MONDAY), (2, TUESDAY)]), "day"
    )
    [tuesday_file] = store.read("t", [TUESDAY]).inputFiles()
    local_path(tuesday_file).write_text("made unreadable for the test")
    assert_rows(
        query_store(store, "SELECT id FROM t WHERE day = :day", {"day": MONDAY}), [(1,)]
    )


def test_partition_overwrite_preserves_other_partitions(spark, store):
    store.replace(
        "t",
        create_dataframe(
            spark, DATED_SCHEMA, [(1, MONDAY), (2, TUESDAY), (3, WEDNESDAY)]
        ),
        "day",
    )
    store.publish(
        Replace(
            "t",
            create_dataframe(spark, DATED_SCHEMA, [(9, TUESDAY)]),
            "day",
            {TUESDAY, WEDNESDAY},
        )
    )
    assert_rows(store.read("t"), [(1, MONDAY), (9, TUESDAY)])
    assert store.days("t") == {MONDAY, TUESDAY}


@pytest.mark.parametrize("day_column", [None, "day"])
def test_delete_rewrites_only_files_with_matching_rows(spark, tmp_path, day_column):
    store = TableStore(spark, tmp_path / "with space")
    day = F.date_add(F.lit(MONDAY), F.expr("int(id DIV 10)"))
    store.replace(
        "t", spark.range(40, numPartitions=4).withColumn("day", day), day_column
    )
    initial_files = set(store.read("t").inputFiles())
    for condition in ("id = 5", "id BETWEEN 10 AND 19", "id = 6", "id = 99"):
        store.rewrite("t", F.expr(condition), delete)
    assert len(initial_files & set(store.read("t").inputFiles())) == 2
    store.vacuum()
    remaining_ids = set(range(40)) - {5, 6, *range(10, 20)}
    assert_rows(reopened(store).read("t").select("id"), zip(remaining_ids))


def test_failed_update_preserves_existing_rows(spark, store):
    store.replace("t", spark.range(3))
    with pytest.raises(PySparkException):
        store.rewrite(
            "t", F.lit(True), partial(update, assignments={"id": F.expr("1 DIV id")})
        )
    assert_rows(reopened(store).read("t"), [(0,), (1,), (2,)])


def test_compaction_preserves_rows_in_unpartitioned_table(spark, store):
    for _ in range(3):
        store.append("t", spark.range(1))
    store.compact("t", max_writes=2)
    assert len(store.state("t")) == 1
    assert_rows(store.read("t"), [(0,)] * 3)


def test_compaction_rewrites_only_fragmented_partitions(spark, store):
    store.append(
        "t", create_dataframe(spark, DATED_SCHEMA, [(1, MONDAY), (2, TUESDAY)]), "day"
    )
    store.append("t", create_dataframe(spark, DATED_SCHEMA, [(3, TUESDAY)]), "day")
    monday_files = store.read("t", [MONDAY]).inputFiles()
    store.compact("t", max_writes=1)
    assert store.read("t", [MONDAY]).inputFiles() == monday_files
    assert len(store.read("t", [TUESDAY]).inputFiles()) == 1
    assert_rows(store.read("t"), [(1, MONDAY), (2, TUESDAY), (3, TUESDAY)])


def test_materialized_view_changes_only_on_successful_refresh(spark, store):
    store.replace("base", spark.range(1, 3))
    create_materialized_view(
        store, "summary", "SELECT sum(6 DIV id) AS total FROM base"
    )
    store.append("base", spark.range(3, 4))
    assert_rows(store.read("summary"), [(9,)])

    reopened_store = reopened(store)
    refresh_materialized_view(reopened_store, "summary")
    reopened_store.append("base", spark.range(1))
    with pytest.raises(PySparkException):
        refresh_materialized_view(reopened_store, "summary")
    assert_rows(query_store(reopened(store), "SELECT * FROM summary"), [(11,)])
    with pytest.raises(LookupError):
        refresh_materialized_view(reopened_store, "base")


def test_staged_data_remains_in_shared_directory_until_discarded(spark):
    staged = stage(spark.range(5), highest=F.max("id"))
    staging_dir = local_path(staged.folder)
    assert (staged.count, staged.measures) == (5, {"highest": 4})
    assert staging_dir.parent == local_path(shared_folder(spark))
    staged.discard()
    assert not staging_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_directory_on_cluster(master):
    mock_spark = Mock(conf={"spark.master": master})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_store_location_supports_spaces_and_quotes(spark, tmp_path: Path):
    store = TableStore(spark, tmp_path / "it's 100% mine")
    store.replace("t", create_dataframe(spark, DATED_SCHEMA, [(1, MONDAY)]), "day")
    assert_rows(reopened(store).read("t"), [(1, MONDAY)])


def test_incremental_view_refresh_recomputes_only_changed_partitions(spark, store):
    store.replace(
        "t",
        create_dataframe(
            spark, DATED_SCHEMA, [(1, MONDAY), (2, TUESDAY), (3, WEDNESDAY)]
        ),
        "day",
    )
    create_materialized_view(
        store, "v", "SELECT day, sum(id) AS n FROM t GROUP BY day", "t"
    )
    [monday_file] = store.read("t", [MONDAY]).inputFiles()
    local_path(monday_file).write_text("made unreadable for the test")
    for _ in range(2):
        store.append(
            "t",
            create_dataframe(spark, DATED_SCHEMA, [(10, TUESDAY), (5, None)]),
            "day",
        )
        refresh_materialized_view(store, "v")
    store.publish(
        Replace("t", create_dataframe(spark, DATED_SCHEMA, []), "day", [WEDNESDAY])
    )
    refresh_materialized_view(store, "v")
    assert_rows(store.read("v"), [(MONDAY, 1), (TUESDAY, 22), (None, 10)])
