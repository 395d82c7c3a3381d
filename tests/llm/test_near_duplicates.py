"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
import tracemalloc
from itertools import combinations

import numpy as np
import pytest

from tablewright.llm import near_duplicates, queries
from tablewright.llm.minhash import (
    SEED,
    UNIVERSE_BITS,
    CirculantMinHash,
    SimilarityConfig,
    shingle_set,
)
from tablewright.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.llm.support import (
    assert_same_rows,
    documents,
    make_edge_case_rows,
    generate_words,
    read_stored_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import list_staging_dirs

STRICT_SIMILARITY = SimilarityConfig(percent=85)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def find_near_duplicates_brute_force(rows, percent=85):
    shingle_sets = [shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    for (doc_id, _), doc_shingles, cluster in zip(rows, shingle_sets, clusters):
        min_doc_id = min(
            (rows[i][0] for i in cluster if rows[i][0] is not None), default=None
        )
        yield doc_id, len(doc_shingles), min_doc_id, doc_id == min_doc_id


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return words


def test_signature_is_the_minimum_under_each_circular_shift():
    minhash = CirculantMinHash(STRICT_SIMILARITY)
    hashes = shingle_set(generate_text(0, 600).encode(), 5)
    size = 1 << UNIVERSE_BITS
    second_perm = minhash.shifted[:, 0]
    for permutation in (minhash.scattered, second_perm):
        assert np.array_equal(np.sort(permutation), np.arange(size))
    indices = minhash.scattered[hashes >> np.uint64(64 - UNIVERSE_BITS)]
    expected = [
        second_perm[(indices + k) % size].min()
        for k in range(STRICT_SIMILARITY.bands * STRICT_SIMILARITY.band_rows)
    ]
    assert minhash.signature(hashes).tolist() == expected


def test_signatures_estimate_jaccard_similarity():
    minhash = CirculantMinHash(STRICT_SIMILARITY)
    estimates = []
    for seed in range(40):
        words = generate_words(seed, 254)
        first, second = (
            shingle_set(" ".join(w).encode(), 5) for w in (words[:204], words[50:])
        )
        estimates.append(np.mean(minhash.signature(first) == minhash.signature(second)))
    assert np.mean(estimates) == pytest.approx(150 / 250, abs=0.015)


def test_threshold_boundary_transitive_matches_and_edge_cases(spark):
    words = generate_words(1, 104)
    chain_words = generate_words(2, 400)
    long_doc = generate_words(3, 60_000)
    texts = [
        words,
        words[:89],
        words[16:],
        [w.upper() for w in words],
        long_doc,
        long_doc[500:],
    ]
    texts += [chain_words[start : start + 150] for start in range(0, 250, 10)]
    texts += [
        ["a", "b"],
        ["A", "\tb"],
        ["b", "a"],
        ["É"],
        ["é"],
        ["x"] * 5,
        ["x"] * 50,
        ["x"] * 4,
    ]
    rows = [
        *enumerate(map(" ".join, reversed(texts))),
        *make_edge_case_rows(generate_text(4, 30)),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "node", "digest", "component_id"
    )
    assert_same_rows(
        near_duplicate_classes(docs, STRICT_SIMILARITY).collect(),
        find_near_duplicates_brute_force(rows),
    )


def test_finds_cross_block_matches_in_large_cluster(spark, tiny_slices):
    rng = random.Random(0)
    original = generate_words(5, 200)
    variants = [apply_random_edits(original, rng, rng.randrange(7)) for _ in range(60)]
    texts = [
        *variants,
        *(
            apply_random_edits(variant, rng, rng.randrange(4))
            for variant in variants * 2
        ),
    ]
    rows = list(enumerate(map(" ".join, texts)))
    actual = near_duplicate_classes(
        documents(spark, rows), STRICT_SIMILARITY, block_shingles=1500
    ).collect()
    assert_same_rows(actual, find_near_duplicates_brute_force(rows))


def test_large_duplicate_cluster_and_shared_template_need_no_second_pass(
    spark, monkeypatch
):
    rng = random.Random(1)
    original = generate_words(6, 200)
    template = generate_text(7, 164)
    texts = [" ".join(apply_random_edits(original, rng, 1)) for _ in range(300)]
    texts += [f"{template} {generate_text(100 + seed, 20)}" for seed in range(300)]
    second_pass_counts = []
    original_func = near_duplicates._links_across_blocks

    def spy_links_across_blocks(members, *args):
        second_pass_counts.append(members.where("is_outside").count())
        return original_func(members, *args)

    monkeypatch.setattr(
        near_duplicates, "_links_across_blocks", spy_links_across_blocks
    )
    docs = documents(spark, list(enumerate(texts)))
    clusters_df = near_duplicate_classes(docs, STRICT_SIMILARITY, block_shingles=4000)
    assert sorted(row.doc_id for row in clusters_df.where("kept").collect()) == [
        0,
        *range(300, 600),
    ]
    assert second_pass_counts == [0]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    words = generate_words(8, 104)
    full_text = " ".join(words)
    prefix = " ".join(words[:84])
    rows = [
        (3, full_text),
        (2, prefix),
        (2, prefix),
        (None, full_text),
        (None, "b"),
        (None, "b"),
        (4, None),
    ]
    rows += [(5, ""), (6, "c"), (6, "C"), (6, "d")]
    docs = with_clashing_columns(documents(spark, rows), "stays", "first")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(2, prefix), (None, "b"), (4, None), (5, ""), (6, "c"), (6, "d")]
    assert_same_rows(
        deduplicated_df.selectExpr("doc_id", "lower(text)").collect(), expected
    )


def test_empty_table(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()


def test_report_matches_brute_force(spark, small_dir):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    staging_dirs_before = list_staging_dirs(spark)
    assert_same_rows(
        queries.near_copies(spark, small_dir).collect(),
        find_near_duplicates_brute_force(rows),
    )
    assert len(list_staging_dirs(spark) - staging_dirs_before) == 1


def test_permutations_are_generated_without_copying_arrays():
    rng = np.random.default_rng(SEED)
    first_perm, second_perm = (
        rng.permutation(1 << UNIVERSE_BITS).astype(np.int32) for _ in range(2)
    )
    tracemalloc.start()
    try:
        minhash = CirculantMinHash(STRICT_SIMILARITY)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(minhash.scattered, first_perm)
    assert np.array_equal(minhash.shifted[:, 0], second_perm)
    assert np.array_equal(
        minhash.shifted[-1], np.roll(second_perm, 1)[: minhash.shifted.shape[1]]
    )
    assert peak_bytes < 1.1 * (first_perm.nbytes + second_perm.nbytes)
