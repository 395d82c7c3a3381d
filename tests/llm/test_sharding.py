"""Test weighted shard assignment, minimal movement on resharding, and contiguous slot numbering."""

import re
from collections import defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewright.llm import queries
from tablewright.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.support import (
    assert_same_rows,
    documents,
    make_edge_case_rows,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import get_query_plan, settings


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def get_shard_transition_fractions(spark, old_weights, new_weights):
    """Return the fraction of all keys for each (old shard, new shard) pair."""
    old, new = (
        rendezvous_shard(F.col("id"), weights) for weights in (old_weights, new_weights)
    )
    counts = spark.range(50_000).groupBy(old.alias("old"), new.alias("new")).count()
    return {(old, new): count / 50_000 for old, new, count in counts.collect()}


def test_shard_sizes_are_proportional_to_weights(spark):
    fractions = get_shard_transition_fractions(spark, [1, 0, 3, 6], [1, 0, 3, 6])
    assert fractions == pytest.approx({(0, 0): 0.1, (2, 2): 0.3, (3, 3): 0.6}, abs=0.01)


def test_keys_move_only_to_added_shards_or_from_removed_shards(spark):
    moved = {
        pair: n
        for pair, n in get_shard_transition_fractions(spark, [1] * 8, [1] * 9).items()
        if len(set(pair)) > 1
    }
    assert set(moved) == {(old, 8) for old in range(8)}
    assert sum(moved.values()) == pytest.approx(1 / 9, abs=0.01)
    assert set(get_shard_transition_fractions(spark, [1, 2, 1], [1, 0, 1])) == {
        (0, 0),
        (1, 0),
        (1, 2),
        (2, 2),
    }


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("id"), weights)


def test_assigns_slots_to_edge_case_rows_and_hot_keys(spark, either_layout):
    rows = [
        *make_edge_case_rows("x" * 300_000),
        *[(n, "a") for n in range(200)],
        *[(7, "hot")] * 150,
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "shard", "slot", "rank", "lot", "offset"
    )
    assigned = assign_shards(docs.repartition(5), "doc_id", [1, 2, 1]).collect()
    assert_same_rows([(row.doc_id, row.text) for row in assigned], rows)
    assert {row.rank for row in assigned} == {"extra"}
    assert len({(row.doc_id, row.shard) for row in assigned}) == len(dict(rows))
    assert_contiguous_slots(assigned)


def test_slots_are_independent_of_partitioning(spark):
    baseline = assign_shards(spark.range(500), "id", [1] * 3).collect()
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        assert_same_rows(
            assign_shards(spark.range(500).repartition(3), "id", [1] * 3).collect(),
            baseline,
        )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(300), "id", [1, 1]), tmp_path / "out")
    shard_sizes = []
    for shard_dir in (tmp_path / "out").glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
        shard_sizes.append(len(slots))
    assert len(shard_sizes) == 2 and sum(shard_sizes) == 300


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), "doc_id", [1]).isEmpty()


def test_report_covers_all_documents_without_python_udfs(spark, medium_dir):
    report = queries.shard_assignments(spark, medium_dir)
    rows = report.collect()
    texts = [
        (n, text.encode())
        for n, text in read_stored_rows(medium_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        [row[:4] for row in rows], [(n, len(t) + 1, crc32(t), "key") for n, t in texts]
    )
    assert {row.shard for row in rows} == set(range(8))
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    assert_contiguous_slots(rows)
    assert not re.search("Python|Arrow|SinglePartition", get_query_plan(report))
