"""Test round trips of directly addressable codes and token files, with sequential and random access."""

from zlib import crc32

import numpy as np
import pytest

from tablewright.llm import queries
from tablewright.llm.dac import DirectlyAddressableCodes
from tablewright.llm.token_files import (
    TokenFile,
    read_token_files,
    read_tokens_at,
    write_token_files,
)
from tablewright.llm.tokenizer import load_tokenizer
from tests.llm.support import (
    assert_same_rows,
    documents,
    load_reference_tokenizer,
    make_edge_case_rows,
    read_stored_rows,
    generate_text,
    get_tokenizer_path,
    with_clashing_columns,
)
from tests.support import settings


def generate_skewed_token_ids(count, bits):
    rng = np.random.default_rng(count)
    return (2 ** (bits * rng.random(count) ** 3) - 1).astype(np.uint32)


@pytest.mark.parametrize("count", [0, 1, 63, 64, 448, 511, 512, 513, 70_001])
@pytest.mark.parametrize("bits", [0, 1, 16, 32])
def test_codes_round_trip(count, bits):
    values = generate_skewed_token_ids(count, bits)
    codes = DirectlyAddressableCodes.from_words(
        DirectlyAddressableCodes.encode(values).to_words()
    )
    positions = np.random.default_rng(0).permutation(count)
    assert np.array_equal(codes.take(positions), values[positions])
    assert np.array_equal(codes.between(count // 3, count), values[count // 3 :])
    with pytest.raises(IndexError):
        codes.take([count])


@pytest.mark.parametrize("kind", [np.uint16, np.uint32])
def test_max_values_are_encoded_in_one_level(kind):
    values = np.full(100, np.iinfo(kind).max, kind)
    codes = DirectlyAddressableCodes.from_words(
        DirectlyAddressableCodes.encode(values).to_words()
    )
    assert len(codes.levels) == 1
    assert np.array_equal(codes.between(0, 100), values)


def test_small_values_compress_and_random_access_skips_other_values():
    values = generate_skewed_token_ids(100_000, 16)
    values[-1] = 65_535
    codes = DirectlyAddressableCodes.encode(values)
    assert len(codes.levels) > 2
    assert codes.to_words().nbytes < len(values)
    for level in codes.levels:
        level.chunks[:-3] = 0
        level.bitmap[:-16] = 0
    assert codes.take([len(values) - 1]) == [65_535]


@pytest.mark.parametrize("vocabulary", [queries.VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_edge_case_rows_form_contiguous_stream_across_files(
    spark, tmp_path, vocabulary
):
    rows = [(n * 37 % 101 - 50, generate_text(n, n)) for n in range(101)]
    rows += [(200, generate_text(0, 60_000)), *make_edge_case_rows("twice")]
    docs = with_clashing_columns(documents(spark, rows), "content", "origin", "start")
    tokenizer = load_tokenizer(spark, get_tokenizer_path(vocabulary))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = write_token_files(
            docs, tokenizer, tmp_path, end_id=2, tokens_per_file=300
        )
    assert manifest.count() > 20

    actual = sorted(
        read_token_files(spark, tmp_path).collect(), key=lambda row: row.start
    )
    reference_tokenizer = load_reference_tokenizer(vocabulary)
    expected = [
        (n, [*reference_tokenizer.encode(t or "", add_special_tokens=False).ids, 2])
        for n, t in rows
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)
    doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [*doc_ids, None, None]
    stream = []
    for row in actual:
        assert (row.start, row.n_tokens) == (len(stream), len(row.ids))
        stream += row.ids
    positions = spark.range(-97, len(stream) + 500, 97).toDF("position")
    assert_same_rows(
        read_tokens_at(positions, tmp_path).collect(), list(enumerate(stream))[::97]
    )


def test_empty_table_and_invalid_token_file(spark, tmp_path):
    write_token_files(
        documents(spark, []), queries.load_word_tokenizer(spark), tmp_path, end_id=2
    )
    (tmp_path / "stray.dac").write_bytes(b"something else!!")
    assert read_token_files(spark, tmp_path).isEmpty()
    with pytest.raises(ValueError, match="not a token file"):
        TokenFile.open(str(tmp_path / "stray.dac"))


def test_report_matches_reference_tokenizer(spark, small_dir):
    reference_tokenizer = load_reference_tokenizer()
    expected = []
    start = 0
    for doc_id, text in sorted(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    ):
        token_ids = [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, start, len(token_ids), crc32(np.array(token_ids, "<u4")))
        )
        start += len(token_ids)
    assert_same_rows(queries.stored_tokens(spark, small_dir).collect(), expected)
