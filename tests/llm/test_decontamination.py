"""Test benchmark contamination detection against a brute-force sliding-window search."""

import random
import re

import pytest

from tablewright.llm import queries
from tablewright.llm.decontamination import (
    ContaminationRule,
    detect_contamination,
    drop_contaminated,
)
from tests.llm.support import (
    assert_same_rows,
    documents,
    make_edge_case_rows,
    generate_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, create_dataframe, get_query_plan

BENCHMARK_WORDS = generate_words(1, 30)
BENCHMARK_ITEMS = [
    (1, " ".join(BENCHMARK_WORDS)),
    (1, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS[10:])),
    (2, "Short; item"),
    (3, "one"),
    (4, "école"),
    (5, "ha " * 20),
    (6, None),
    (7, "?!"),
    (None, generate_text(2, 8)),
]


def words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def contains(candidate, window, rule):
    width = min(rule.shingle_words, len(window))
    offsets = range(len(window) - width + 1)
    tolerance = len(offsets) * (100 - rule.containment_percent) // 100
    if not tolerance:
        return candidate == window
    n_matches = sum(
        any(
            candidate[j : j + width] == window[i : i + width]
            for j in offsets
            if abs(i - j) <= tolerance
        )
        for i in offsets
    )
    return n_matches >= len(offsets) - tolerance


def find_contamination_brute_force(rows, items, rule):
    windows = {
        (item_id, tuple(words(text)[start : start + rule.window_words]))
        for item_id, text in items
        for start in range(max(1, len(words(text)) - rule.window_words + 1))
        if words(text)
    }
    for doc_id, text in rows:
        doc_words = tuple(words(text))
        hit_positions = set()
        matched_ids = set()
        for item_id, window in windows:
            for start in range(len(doc_words) - len(window) + 1):
                if contains(doc_words[start : start + len(window)], window, rule):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words)
        yield doc_id, len(doc_words), sorted(hit_positions), len(hit_positions), sorted(
            matched_ids - {None}
        ), contaminated


def check(spark, rows, items, rule=ContaminationRule()):
    docs = with_clashing_columns(
        documents(spark, rows), "words", "n_words", "window", "item_id"
    )
    benchmark = with_clashing_columns(
        create_dataframe(spark, "item_id bigint, text string", items), "start"
    )
    actual = [
        (doc_id, n_words, [i for start, end in spans for i in range(start, end)], *rest)
        for doc_id, n_words, spans, *rest in detect_contamination(
            docs, benchmark, rule
        ).collect()
    ]
    assert_same_rows(actual, find_contamination_brute_force(rows, items, rule))


def test_exact_matches_near_misses_and_edge_cases(spark, either_layout):
    excerpt = " ".join(BENCHMARK_WORDS[3:16])
    texts = [
        excerpt,
        " ".join(BENCHMARK_WORDS[3:15]),
        ", ".join(BENCHMARK_WORDS).upper(),
        " ".join(BENCHMARK_WORDS[:12] + ["changed"] + BENCHMARK_WORDS[13:]),
        f"{generate_text(3, 247)} {excerpt}",
        f"{excerpt} {generate_text(3, 248)}",
        f"{excerpt} {generate_text(4, 30_000)} {excerpt} short-item",
        "ha " * 12,
        "ha " * 40,
        f"x {generate_text(2, 8)}",
    ]
    near_duplicates = [(100 + i, f"{excerpt} {i}") for i in range(40)]
    check(
        spark,
        [*enumerate(texts), *near_duplicates, *make_edge_case_rows(excerpt)],
        BENCHMARK_ITEMS,
    )


@pytest.mark.parametrize("percent", [100, 60])
def test_prefix_and_position_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)

    def generate_random_text(word_limit):
        return " ".join(rng.choices("abc", k=rng.randrange(word_limit)))

    rows = [(i, generate_random_text(40)) for i in range(30)]
    items = [(i, "a b c " + generate_random_text(9)) for i in range(8)]
    check(spark, rows, items, ContaminationRule(7, 2, percent))


def test_empty_tables(spark):
    check(spark, [], BENCHMARK_ITEMS)
    check(spark, make_edge_case_rows("one"), [])


def test_drop_contaminated_preserves_clean_rows(spark):
    rows = [
        (1, " ".join(BENCHMARK_WORDS)),
        (1, "clean"),
        (None, "one"),
        (None, None),
        (2, "a"),
        (2, "a"),
    ]
    docs = with_clashing_columns(documents(spark, rows), "contaminated")
    clean_df = drop_contaminated(
        docs, create_dataframe(spark, "item_id bigint, text string", BENCHMARK_ITEMS)
    )
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text").collect(), [rows[1], *rows[3:]])


def test_report_matches_sql_and_uses_no_python_udfs(spark, medium_dir):
    report = queries.benchmark_overlap(spark, medium_dir)
    assert_matches_sql(report, queries.BENCHMARK_OVERLAP_SQL, medium_dir)
    assert not report.where("contaminated").isEmpty()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_query_plan(report))
