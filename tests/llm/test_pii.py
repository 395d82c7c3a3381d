"""Test identifier detection against Python regexes, and disclosing terms on a synthetic corpus.

All names, addresses and numbers in these tests are fictitious.
"""

import random
import re
from hashlib import sha256
from math import log

import pytest
from pyspark.sql import functions as F

from tablewright.llm import queries
from tablewright.llm.identifiers import find_identifiers
from tablewright.llm.pii import find_personal_data, find_disclosing_terms, sanitise
from tests.llm.support import (
    assert_same_rows,
    documents,
    make_edge_case_rows,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import get_query_plan

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(pii_type, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and checksum % 10 == 0
    return pii_type == "email" or 9 <= len(digits) <= 15


def find_pii_brute_force(text):
    return [
        (pii_type, match.start(), match.end())
        for pii_type, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]


def collect_pii_spans(spark, texts):
    docs = documents(spark, list(enumerate(texts)))
    rows = sorted(docs.select("doc_id", find_identifiers(F.col("text"))).collect())
    return [[tuple(span)[:3] for span in spans] for _, spans in rows]


def test_identifiers_match_python_regexes(spark):
    fragments = [
        *"@@..- +()a1é😀\n",
        "a@b.c",
        "255",
        "256",
        "0007",
        "1.2.3.4",
        "+1 555",
        "9" * 11,
    ]
    fragments += ["4111 1111 1111 1111", "4222222222222", "+44 (20) 555-0100"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    texts += [
        None,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "300.1.2.3.4",
        "0" * 30 + "1.2.3.4",
    ]
    assert collect_pii_spans(spark, texts) == [
        find_pii_brute_force(text) for text in texts
    ]


def test_long_inputs_do_not_overflow_or_take_quadratic_time(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000 + ".1",
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
    ]
    assert collect_pii_spans(spark, texts) == [[], [], [], [("email", 0, 200_003)]]


def make_corpus_with_pii():
    """Build a corpus where Zorblat and Ωmega co-occur with one email and 'copied' is only in duplicates."""
    rows = [
        (n, f"zero people write to the mail of an example org, take {n}")
        for n in range(300)
    ]
    rows += [
        (400 + n, f"{n}: write to Zorblat Ωmega, mail@example.org") for n in range(12)
    ]
    rows += [(500 + n, "copied people mail 10.0.0.1") for n in range(30)]
    return rows + [(600, "😀 the ZORBLAT of people")]


def test_disclosure_scores_reflect_cooccurrence_counts(spark):
    rows_by_term = {
        row.term: row
        for row in find_disclosing_terms(
            documents(spark, make_corpus_with_pii())
        ).collect()
    }
    assert {term: row.replacement for term, row in rows_by_term.items()} == {
        "zorblat": "z*",
        "ωmega": "[REMOVED]",
    }
    assert rows_by_term["ωmega"].disclosure == 1
    assert rows_by_term["zorblat"].disclosure == pytest.approx(
        1 - log(12 / 13) / log(12 / 344)
    )


def test_sanitise_redacts_only_identifiers_and_disclosing_terms(spark, either_layout):
    overlapping = "😀 +4222222222222 or 1.2.3.4@x.y."
    long_text = "b@c.de é " * 20_000
    rows = [
        *make_corpus_with_pii(),
        (700, long_text),
        *make_edge_case_rows(overlapping),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "spans", "replacements", "term"
    )
    replacements = {
        "Zorblat Ωmega, mail@example.org": "z* [REMOVED], [EMAIL]",
        "ZORBLAT": "z*",
        "10.0.0.1": "[IP]",
        "b@c.de": "[EMAIL]",
        overlapping: "😀 [PHONE] or [EMAIL].",
    }
    pattern = "|".join(map(re.escape, replacements))
    expected = [
        (n, text and re.sub(pattern, lambda m: replacements[m[0]], text))
        for n, text in rows
    ]
    result = sanitise(docs)
    assert result.columns == docs.columns
    assert_same_rows(result.select("doc_id", "text").collect(), expected)


def test_terms_inside_identifiers_are_not_reported_twice(spark):
    rows = [(n, f"{n} quux@example.org") for n in range(5)] + [
        (n, "plain") for n in range(5, 50)
    ]
    spans = dict(find_personal_data(documents(spark, rows)).collect())
    assert list(map(tuple, spans[0])) == [("email", 2, 18, "[EMAIL]")]
    assert spans[5] == []


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_report_lists_all_identifiers_and_no_spans_for_clean_documents(
    spark, medium_dir
):
    report = queries.pii_spans(spark, medium_dir)
    rows_by_id = {row.doc_id: row for row in report.collect()}
    for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text"):
        row, expected = rows_by_id.pop(doc_id), find_pii_brute_force(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert row.base_sha256 == sha256(serialised_spans.encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in expected) for pii_type in PATTERNS
        )
        assert row.spans.startswith(serialised_spans) and (expected or not row.spans)
    assert not rows_by_id
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_query_plan(report))
