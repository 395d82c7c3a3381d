"""Test URL rules, hostname segmentation and the learned classifier. All hosts are fictitious."""

import random
from itertools import pairwise, product
from math import log

import pytest

from tablewright.llm import queries
from tablewright.llm.segmentation import UNKNOWN_LETTER_COST, segment_names, viterbi
from tablewright.llm.urls import classify_urls, build_page_vocabulary
from tests.llm.support import assert_same_rows, with_clashing_columns
from tests.support import create_dataframe

SPAM_WORDS = ["bonus", "lucky", "spin", "winner", "payout", "vegas"]
BENIGN_WORDS = [
    "garden",
    "library",
    "recipe",
    "museum",
    "school",
    "weather",
    "river",
    "daily",
]


def vocabulary(spark, words):
    return create_dataframe(
        spark, "word string, count bigint", [(word, 50) for word in words]
    )


def pages(spark, rows):
    return create_dataframe(spark, "page_id bigint, url string", rows)


def test_rule_matching_and_edge_case_urls(spark, either_layout):
    cases = {
        "http://A.Example.NET/en/x?q=/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/x#a?b": ("example.net", "/EN/x", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?u=http://b.net/": ("a.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "://example.com/de/"
        + "x"
        * 9000: (
            *("example.com", "/de/" + "x" * 9000),
            *("example.com/de/", "block"),
        ),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), *[(3, "x://net/")] * 20, (None, "x://net/")]
    input_df = with_clashing_columns(
        pages(spark, rows), "host", "path", "rule", "verdict"
    )
    classified = classify_urls(
        input_df, vocabulary(spark, BENIGN_WORDS), queries.URL_RULES
    )
    assert_same_rows(
        classified.drop("block_log_odds").collect(),
        [(n, *cases[url]) for n, url in rows],
    )


def test_viterbi_finds_minimum_cost_segmentation():
    rng = random.Random(0)
    counts = {"".join(word): rng.randrange(1, 90) for word in product("ab", repeat=3)}
    counts |= {"ab": 70, "ca": 5, "abca": 2}

    def compute_cost(words):
        return sum(
            (
                log(500 / counts[w])
                if w in counts
                else log(501) + UNKNOWN_LETTER_COST * len(w)
            )
            for w in words
        )

    for _ in range(60):
        name = "".join(rng.choices("aabbc", k=9))
        substrings = [
            (i, n, name[i : i + n]) for i in range(9) for n in range(1, 10 - i)
        ]
        segments = viterbi(
            name, [(i, n, counts[w]) for i, n, w in substrings if w in counts], 500
        )
        all_splits = [[i + 1 for i in range(8) if mask >> i & 1] for mask in range(256)]
        min_cost = min(
            compute_cost(name[a:b] for a, b in pairwise([0, *splits, 9]))
            for splits in all_splits
        )
        assert "".join(segments) == name
        assert compute_cost(segments) == pytest.approx(min_cost)


def test_names_are_segmented_using_page_vocabulary(spark):
    html = "<p class=gardenriver>The Garden, the river. © gardenriver.example</p>"
    words = build_page_vocabulary(
        create_dataframe(spark, "html string", [(html,), (None,)] * 3)
    )
    names = create_dataframe(
        spark, "name string", [("thegardenriver",), ("qqgarden",), ("",), (None,)]
    )
    assert dict(segment_names(names, words).collect()) == {
        "thegardenriver": ["the", "garden", "river"],
        "qqgarden": ["qq", "garden"],
    }


def test_classifies_hosts_without_seed_words(spark):
    seeded_spam = [
        f"{a}{seed}{b}"
        for a, b in product(SPAM_WORDS, SPAM_WORDS)
        for seed in ("casino", "poker")
    ]
    benign = [
        "".join(words)
        for words in product(BENIGN_WORDS, BENIGN_WORDS, ["", *BENIGN_WORDS])
    ]
    unseeded_spam = ["luckyspinbonus", "vegaspayout", "winnerbonus", "spinvegaswinner"]
    benign += ["luckygardenlibrary", "unheardof"]
    urls = [
        f"https://www.{name}.example/page/1"
        for name in seeded_spam + benign + unseeded_spam
    ]
    urls += [f"https://www.dailyriver.example/page/{number}" for number in range(400)]
    classified = classify_urls(
        pages(spark, list(enumerate(urls))),
        vocabulary(spark, SPAM_WORDS + BENIGN_WORDS),
    )
    blocked = {
        row.host.split(".")[1]
        for row in classified.where("verdict = 'block'").collect()
    }
    assert blocked == {*seeded_spam, *unseeded_spam}


def test_empty_tables(spark):
    assert classify_urls(pages(spark, []), vocabulary(spark, [])).isEmpty()


def test_report_blocks_only_spam_hosts_when_no_rule_matches(spark, medium_dir):
    report = queries.url_filter_results(spark, medium_dir).collect()
    assert len(report) == queries.read_table(spark, medium_dir, "pages").count()
    predictions = {("-" in row.host, row.verdict) for row in report if row.rule is None}
    assert predictions == {(True, "block"), (False, "allow")}
