"""Quality rules whose thresholds adapt to each language and source.

Typical values vary by group: German words are longer than English ones, and a programming forum
uses more symbols than a newspaper. Each signal therefore gets a quantile sketch per language and
source, and a document is rejected when it lies far outside its group's interquartile range (IQR).
Unlike a percentile cutoff, this drops nothing from a group that is entirely clean.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import map_bytes
from tablewright.llm.rows import materialise, row_key, exclude_rejected_docs
from tablewright.llm.sketches import estimate_quantiles, sketch
from tablewright.operators.skew import salted_join

GROUP = ["lang", "source"]
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_non_letters",
    "n_capitals",
)

_SYMBOLS = b"#*$%&|<>"
_NON_LETTERS = (digits + punctuation).encode()
_CAPITALS = ascii_uppercase.encode()
# ASCII whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


class Signal(NamedTuple):
    """A ratio of two counts. Only high values are outliers unless ``two_sided`` is set.

    Most clean documents score 0 on several signals, so ``min_spread`` sets a lower bound on the
    interquartile range.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.05),
    Signal("repeated_lines", "n_dup_lines", "n_lines", 0.2),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.15),
    Signal("non_letters", "n_non_letters", "word_chars", 0.1),
    Signal("capitals", "n_capitals", "word_chars", 0.1),
)


@dataclass(frozen=True)
class QualityRules:
    """Two base rules for every document, and Tukey fences for each language and source.

    Fences lie ``reach`` times the IQR beyond the quartiles. A group with fewer than
    ``min_group_docs`` documents falls back to its language's fences, or to the corpus-wide fences
    if the language is also too small.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    signals: Sequence[Signal] = SIGNALS
    reach: float = 3.0
    min_group_docs: int = 30


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Evaluate the quality rules for each row of ``docs`` (doc_id, text, lang, source).

    Returns ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``outliers`` (the names of the
    out-of-range signals) and ``kept``, which is true if the base rules pass and there are no
    outliers. Thresholds are inclusive.

    Null and blank texts have no words and fail the base rules. A null language or source forms
    its own group. Duplicate rows are each counted and evaluated. An empty table gives an
    empty result. Other columns are ignored.
    """
    results = _apply_quality_rules(docs, rules)
    return results.select(
        "key.doc_id", *COUNT_COLUMNS, "base_failed", "outliers", "kept"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns."""
    return exclude_rejected_docs(
        docs, _apply_quality_rules(docs, rules).where("NOT kept"), *GROUP
    )


def compute_adaptive_thresholds(
    counts: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``fences`` per ``lang`` and ``source``: each signal's ``low`` and ``high`` bounds."""
    signal_map = F.create_map(
        *[part for s in rules.signals for part in (F.lit(s.name), s.value())]
    )
    values = counts.select(*GROUP, F.explode(signal_map).alias("signal", "value"))
    sketches = materialise(sketch(values, [*GROUP, "signal"], "value")).rows

    def estimate_quartiles(name: str, keys: list[str], min_docs: int) -> DataFrame:
        estimates = estimate_quantiles(
            sketches, [*keys, "signal"], lower=0.25, upper=0.75
        )
        quartiles = F.when(F.col("count") >= min_docs, F.struct("lower", "upper"))
        return estimates.select(*keys, "signal", quartiles.alias(name))

    def compute_fences(signal: Signal) -> Column:
        lower = F.col("quartiles.lower")
        upper = F.col("quartiles.upper")
        margin = rules.reach * F.greatest(upper - lower, F.lit(signal.min_spread))
        low = lower - margin if signal.two_sided else F.lit(0.0)
        bounds = F.struct(low.alias("low"), (upper + margin).alias("high"))
        return F.when(F.col("signal") == signal.name, bounds)

    group_quartiles = estimate_quartiles("own", GROUP, rules.min_group_docs)
    lang_quartiles = estimate_quartiles("language", ["lang"], rules.min_group_docs)
    # Safe to broadcast: the corpus-wide quartiles have only one row per signal.
    corpus_quartiles = F.broadcast(estimate_quartiles("corpus", [], 0))
    return (
        salted_join(
            group_quartiles,
            lang_quartiles,
            ["lang", "signal"],
            "inner",
            identity=["source"],
            null_safe=True,
        )
        .join(corpus_quartiles, "signal")
        .withColumn("quartiles", F.coalesce("own", "language", "corpus"))
        .withColumn("fences", F.coalesce(*map(compute_fences, rules.signals)))
        .groupBy(*GROUP)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", "fences"))).alias(
                "fences"
            )
        )
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    keyed = docs.select(row_key(docs, *GROUP).alias("key"), *GROUP, "text")
    fields = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    counts = materialise(
        map_bytes(keyed, "text", lambda: _compute_text_counts, fields)
    ).rows
    thresholds = materialise(compute_adaptive_thresholds(counts, rules)).rows

    def flag_outlier(signal: Signal) -> Column:
        fences = F.try_element_at("fences", F.lit(signal.name))
        return F.when(
            ~signal.value().between(fences["low"], fences["high"]), signal.name
        )

    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        salted_join(counts, thresholds, GROUP, "left", null_safe=True)
        .withColumn("base_failed", (F.col("n_words") < rules.min_words) | is_repetitive)
        .withColumn(
            "outliers", F.array_compact(F.array(*map(flag_outlier, rules.signals)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
    )


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    """Compute the ``COUNT_COLUMNS`` values for a UTF-8 text.

    Words are split on ASCII whitespace, and blank lines are ignored.
    """

    def count_occurrences(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - count_occurrences(_NOT_WORD_CHARS),
        count_occurrences(_SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        count_occurrences(_NON_LETTERS),
        count_occurrences(_CAPITALS),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    n = len(words)
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, n)
    bigrams = word_ids[:-2] * n + word_ids[1:-1]
    if n**3 >= 2**63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * n + word_ids[2:]
    order = np.argsort(trigrams)
    duplicate_indices = np.flatnonzero(np.diff(trigrams[order]) == 0)
    covered = np.zeros(n, bool)
    covered[
        order[np.concatenate((duplicate_indices, duplicate_indices + 1))][:, None]
        + np.arange(3)
    ] = True
    return int(np.count_nonzero(covered))
