"""Word segmentation of concatenated names using a unigram model and the Viterbi algorithm.

The vocabulary is a table of any size. Each distinct name is exploded into substrings, which are
joined to the vocabulary so that only the small lattice of known words is sent to Python.
"""

from collections.abc import Iterator
from math import inf, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import (
    arrow_schema,
    split_batches_by_rows,
    to_batch,
    iter_rows,
)
from tablewright.llm.rows import discard, materialise, bloom_filter_rows
from tablewright.operators.skew import salted_join

MIN_WORD_LETTERS = 2
MAX_WORD_LETTERS = 24

# An out-of-vocabulary word costs as much as a word seen once, plus this penalty per letter.
UNKNOWN_LETTER_COST = log(10)

_SEGMENTATION_SCHEMA = "name string, words array<string>"


def segment_names(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Segment each distinct, non-empty ``name`` into its most likely sequence of ``words``.

    ``vocabulary`` has ``word`` and ``count`` columns; counts for duplicate words are summed.
    Out-of-vocabulary substrings are left unsplit.
    """
    names = materialise(names.select("name").where(F.length("name") > 0).distinct())
    max_length = F.least(F.length("name") - F.col("start"), F.lit(MAX_WORD_LETTERS))
    substrings = (
        names.rows.withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.length("name") - 1))
        )
        .withColumn("letters", F.explode(F.sequence(F.lit(1), max_length)))
        .where(F.col("letters") >= MIN_WORD_LETTERS)
        .withColumn("word", F.substring("name", F.col("start") + 1, F.col("letters")))
    )
    word_counts = materialise(
        vocabulary.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .where("count > 0"),
        total=F.sum("count"),
    )
    total_count = (word_counts.measures["total"] or 0) + 1
    candidate_words = bloom_filter_rows(word_counts.rows, substrings, "word")
    lattices = (
        salted_join(substrings, candidate_words, ["word"], "inner", identity=["name"])
        .groupBy("name")
        .agg(F.collect_list(F.array("start", "letters", "count")).alias("lattice"))
    )
    schema = arrow_schema(_SEGMENTATION_SCHEMA)

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches):
            rows = [
                (name, viterbi(name, lattice or [], total_count))
                for name, lattice in iter_rows([batch])
            ]
            yield to_batch(rows, schema)

    segmented = materialise(
        names.rows.join(lattices, "name", "left").mapInArrow(
            segment_batches, _SEGMENTATION_SCHEMA
        )
    )
    discard(names, word_counts)
    return segmented.rows


def viterbi(name: str, lattice: list[list[int]], total_count: int) -> list[str]:
    """Return the lowest-cost split of ``name``, given each known word's start, length and count."""
    word_costs = {
        (start, start + length): log(total_count / count)
        for start, length, count in lattice
    }
    best = [(0.0, 0)] + [(inf, 0)] * len(name)
    for end in range(1, len(name) + 1):
        for start in range(end):
            unknown_cost = log(total_count + 1) + UNKNOWN_LETTER_COST * (end - start)
            best[end] = min(
                best[end],
                (best[start][0] + word_costs.get((start, end), unknown_cost), start),
            )
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]
