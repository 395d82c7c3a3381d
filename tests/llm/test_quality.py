"""Test quality metrics against plain Python, sketches against exact quantiles, and adaptive thresholds."""

import random
import re
from collections import Counter
from math import ceil

import pytest

from tablewright.llm import queries
from tablewright.llm.quality import assess_quality, drop_low_quality
from tablewright.llm.sketches import (
    RELATIVE_ERROR,
    merge_sketches,
    estimate_quantiles,
    sketch,
)
from tests.llm.support import (
    assert_same_rows,
    make_edge_case_rows,
    generate_words,
    read_stored_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string"
BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_metrics_brute_force(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def generate_text_with_symbols(seed):
    return " ".join(
        word + "#" * (i % 2) for i, word in enumerate(generate_words(seed, 80))
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab  \n\r#é", k=rng.randrange(400))) for _ in range(200)
    ]
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    texts += [
        generate_text(0, 49),
        generate_text(0, 50),
        half_repeated,
        "a a a a",
        generate_text(3, 100_000),
    ]
    rows = [
        (*row, None, None)
        for row in [*enumerate(texts), *make_edge_case_rows(generate_text(4, 60))]
    ]
    result = assess_quality(
        with_clashing_columns(
            create_dataframe(spark, SCHEMA, rows), *BASE_COLUMNS, "fences"
        )
    )
    expected = [
        (doc_id, *compute_metrics_brute_force(text)) for doc_id, text, _, _ in rows
    ]
    assert_same_rows(result.select("doc_id", *BASE_COLUMNS).collect(), expected)


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    rng = random.Random(1)
    values = [rng.lognormvariate(0, 3) * rng.choice([-1, 0, 1, 1]) for _ in range(4000)]
    rows = [(i % 7, value) for i, value in enumerate([*values, None])]
    df = create_dataframe(spark, "part int, value double", rows).selectExpr(
        "*", "'all' AS whole"
    )
    merged = merge_sketches(sketch(df, ["whole", "part"], "value"), ["whole"])
    assert_same_rows(merged.collect(), sketch(df, ["whole"], "value").collect())
    quantiles = {"low": 0.125, "zero": 0.375, "high": 0.75, "top": 1.0}
    estimates = estimate_quantiles(merged, ["whole"], **quantiles).first()
    assert estimates["count"] == len(values)
    for name, quantile in quantiles.items():
        exact = sorted(values)[ceil(quantile * len(values)) - 1]
        assert estimates[name] == pytest.approx(exact, rel=RELATIVE_ERROR * 1.01)


def test_quality_thresholds_are_computed_per_group(spark, either_layout):
    rows = [(n, generate_text(n, 80), "en", "news") for n in range(200)]
    rows += [(200 + n, generate_text_with_symbols(n), "en", "forum") for n in range(40)]
    rows += [(300 + n, generate_text_with_symbols(n), None, None) for n in range(31)]
    rows += [(400 + n, generate_text(n, 80), "de", f"small{n}") for n in range(100)]
    rows += [
        (7, generate_text_with_symbols(0), "en", "forum"),
        (None, generate_text_with_symbols(0), None, "tiny"),
    ] * 2
    rejected = [
        (7, generate_text_with_symbols(0), "en", "news"),
        (None, generate_text_with_symbols(0), "en", "tiny"),
        (900, generate_text_with_symbols(0), "rare", "tiny"),
        (901, generate_text(1, 80).upper(), "de", None),
        (902, generate_text(1, 49), "en", "news"),
        (903, None, "only", "null"),
    ]
    docs = with_clashing_columns(
        create_dataframe(spark, SCHEMA, rows + rejected), "outliers", "signal"
    )
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns
    assert_same_rows(
        filtered.select("doc_id", "text", "lang", "source").collect(), rows
    )


def test_empty_table(spark):
    assert assess_quality(create_dataframe(spark, SCHEMA, [])).isEmpty()


def test_report_agrees_with_held_out_labels(spark, large_dir):
    report = {
        row.doc_id: row
        for row in queries.quality_filter_results(spark, large_dir).collect()
    }
    assert not any(row.kept and row.base_failed for row in report.values())
    confusion_matrix = Counter(
        (quality, report[doc_id].kept)
        for doc_id, quality in read_stored_rows(
            large_dir, "labels", "doc_id", "quality"
        )
        if not report[doc_id].base_failed
    )
    assert confusion_matrix[1, False] <= 0.002 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.01 * confusion_matrix[0, False]
