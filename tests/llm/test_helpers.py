"""Test the expressions, filters and batch handling shared by the operators."""

import re
from itertools import accumulate
from operator import add

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.llm.batches import ARROW_BATCH_BYTES_KEY, map_batches
from tablewright.llm.expressions import (
    locate_all,
    merge_spans,
    prefix_scan,
    with_text_slicer,
)
from tablewright.llm.rows import bloom_filter_rows, row_key
from tests.llm.support import assert_same_rows
from tests.support import create_dataframe, settings


def test_prefix_scan_computes_running_totals_across_array_lengths(spark):
    arrays = [
        list(range(3, 3 + n)) for n in (0, 1, 2, 3, 4, 5, 7, 8, 9, 1023, 1024, 1025)
    ]
    df = create_dataframe(spark, "v array<int>", [(values,) for values in arrays])
    actual = df.select(prefix_scan(F.col("v"), add)).collect()
    assert_same_rows(actual, [(list(accumulate(values)),) for values in arrays])


def test_match_offsets_and_slices_use_code_points(spark):
    text = "😀ab 𝔘\ufeffcd\ufeff e"
    matches = locate_all(F.lit(text), r"\ufeff?[a-z]+")
    slices = with_text_slicer(
        F.lit(text),
        lambda slicer: F.transform(matches, lambda m: slicer(m["start"], m["end"])),
    )
    actual_matches, actual_slices = spark.range(1).select(matches, slices).first()
    expected = [(m[0], m.start(), m.end()) for m in re.finditer("\ufeff?[a-z]+", text)]
    assert list(map(tuple, actual_matches)) == expected
    assert actual_slices == ["ab", "\ufeffcd", "e"]


def test_merge_spans_handles_nested_adjacent_and_disjoint_spans(spark):
    spans = [
        {"start": a, "end": b} for a, b in [(20, 21), (0, 9), (2, 3), (9, 12), (13, 15)]
    ]
    df = create_dataframe(
        spark, "spans array<struct<start: int, end: int>>", [(spans,), ([],)]
    )
    actual = [
        list(map(tuple, row[0]))
        for row in df.select(merge_spans(F.col("spans"))).collect()
    ]
    assert sorted(actual) == [[], [(0, 12), (13, 15), (20, 21)]]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom_filter_rows(
        spark.range(200_000), spark.range(0, 200_000, 10), "id"
    )
    true_positives, total = filtered_df.agg(
        F.count_if(F.col("id") % 10 == 0), F.count("*")
    ).first()
    assert true_positives == 20_000
    assert total < 20_100


def test_row_key_distinguishes_null_positions(spark):
    rows = [(1, None, "x"), (1, "x", None), (1, "", "x"), (None, "x", None)]
    df = create_dataframe(spark, "doc_id bigint, text string, lang string", rows)
    assert df.select(row_key(df, "lang")).distinct().count() == 4


@pytest.mark.parametrize(
    ("chosen", "expected"), [(None, 2 << 20), (5_000_000, 5_000_000)]
)
def test_map_batches_limits_arrow_batch_size_for_long_texts(spark, chosen, expected):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    texts_df = spark.range(1_000, numPartitions=1).selectExpr(
        "lpad(id, 20000, 'x') AS text"
    )
    with settings(spark, {ARROW_BATCH_BYTES_KEY: chosen or 1}):
        if chosen is None:
            spark.conf.unset(ARROW_BATCH_BYTES_KEY)
        sizes_df = map_batches(texts_df, get_batch_sizes, "rows bigint, bytes bigint")
        total_rows, max_batch_bytes = sizes_df.agg(
            F.sum("rows"), F.max("bytes")
        ).first()
    assert total_rows == 1_000
    assert max_batch_bytes == pytest.approx(expected, abs=25_000)
