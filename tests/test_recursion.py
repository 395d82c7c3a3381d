"""Tests that recursive operators handle depths beyond Spark's 100-level limit in few passes."""

from random import Random

import pytest

from tablewright.operators import recursion
from tests.support import assert_rows, create_dataframe

EDGE_SCHEMA = "a bigint, b bigint"
PATH_NODES = Random(3).sample(range(-1000, 1000), 130)


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record every intermediate table that the operators stage."""
    staged_tables = []
    original_stage = recursion.stage

    def stage_and_record(*args, **kwargs):
        staged_tables.append(original_stage(*args, **kwargs))
        return staged_tables[-1]

    monkeypatch.setattr(recursion, "stage", stage_and_record)
    return staged_tables


def test_find_roots_resolves_long_chain_and_detects_long_cycle(spark, passes):
    cycle = [(n, 2000 + (n + 1) % 500) for n in range(2000, 2500)]
    edges = [*zip(PATH_NODES, [None, *PATH_NODES]), *cycle]
    expected = [
        (node, "top", PATH_NODES[0], depth) for depth, node in enumerate(PATH_NODES)
    ]
    expected += [(node, "loop", None, None) for node, _ in cycle]
    assert_rows(
        recursion.find_roots(create_dataframe(spark, EDGE_SCHEMA, edges), "a", "b"),
        expected,
    )
    assert len(passes) <= 9
    assert not any(staged.folder.exists() for staged in passes[:-1])


def test_transitive_closure_of_long_cycle(spark, passes):
    edges_df = create_dataframe(
        spark, EDGE_SCHEMA, zip(PATH_NODES, PATH_NODES[1:] + PATH_NODES[:1])
    )
    expected = [
        (source, target, (end - start - 1) % len(PATH_NODES) + 1)
        for start, source in enumerate(PATH_NODES)
        for end, target in enumerate(PATH_NODES)
    ]
    assert_rows(recursion.transitive_closure(edges_df, "a", "b"), expected)
    assert len(passes) <= 9


def test_transitive_closure_of_wide_layered_graph(spark):
    pairs = [(a, b, b // 30 - a // 30) for a in range(210) for b in range(210)]
    edges_df = create_dataframe(
        spark, EDGE_SCHEMA, [(a, b) for a, b, distance in pairs if distance == 1]
    )
    assert_rows(
        recursion.transitive_closure(edges_df, "a", "b"), [p for p in pairs if p[2] > 0]
    )


def test_long_path_is_single_connected_component(spark, passes):
    components_df = recursion.connected_components(
        create_dataframe(spark, EDGE_SCHEMA, zip(PATH_NODES, PATH_NODES[1:])), "a", "b"
    )
    assert_rows(
        components_df, [(node, min(PATH_NODES), len(PATH_NODES)) for node in PATH_NODES]
    )
    assert len(passes) <= 20


def test_topological_levels_of_chains_diamonds_and_connected_cycles(spark, passes):
    chain = [(n + 1, n) for n in range(100, 400)]
    diamond = [(1, 2), (1, 3), (2, 4), (3, 5), (5, 4)]
    cycles = [
        (12, 11),
        (11, 13),
        (13, 12),
        (13, 1),
        (21, 20),
        (20, 21),
        (21, 11),
        (30, 30),
    ]
    edges = [*chain, *diamond, *cycles, (6, 20), (6, 4), (40, None)]
    expected = [(n, n - 100, None) for n in range(100, 401)]
    expected += [(4, 0, None), (2, 1, None), (5, 1, None), (3, 2, None), (1, 3, None)]
    expected += [(11, 4, 11), (12, 4, 11), (13, 4, 11), (20, 5, 20), (21, 5, 20)]
    expected += [(6, 6, None), (30, 0, 30), (40, 0, None)]
    assert_rows(
        recursion.topological_levels(
            create_dataframe(spark, EDGE_SCHEMA, edges), "a", "b"
        ),
        expected,
    )
    assert max(staged.count for staged in passes) <= 2 * len(expected)
    assert len(passes) <= 45
