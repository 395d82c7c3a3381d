"""Test word-table encoding and join-based decoding against the reference tokenizer on full text."""

import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest

from tablewright.llm import bpe, queries, tokenizer
from tablewright.llm.tokenizer import WordEncoder, load_tokenizer
from tablewright.llm.words import split_words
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
from tests.support import create_dataframe, get_query_plan

# Reference regex for the words that the vectorised splitter must return.
WHITESPACE_CHARS = r" \t\n\x0B\f\r"
WORD_PATTERN = rf"[^{WHITESPACE_CHARS}][^{WHITESPACE_CHARS}.,]*+(?:[.,](?<![A-Za-z].)[^{WHITESPACE_CHARS}.,]*+)*+"


@pytest.fixture(scope="module")
def shared(spark):
    return load_tokenizer(spark, get_tokenizer_path())


@pytest.fixture(scope="module")
def whole_text_ids():
    ref_tokenizer = load_reference_tokenizer()
    return lambda text: ref_tokenizer.encode(text or "", add_special_tokens=False).ids


def generate_random_texts(count):
    fragments = [
        *"aZs..,,'! \n1éΣ",
        "\u0301",
        "\u00a0",
        "\x1c",
        "\v",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(count)
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


@pytest.mark.parametrize("budget", [0, 5_000, bpe.MAX_BROADCAST_BYTES])
def test_token_ids_are_independent_of_broadcast_budget(
    spark, shared, whole_text_ids, budget
):
    texts = [
        *generate_random_texts(500),
        "the cat " * 9_000 + generate_text(0, 9_000),
        "x" * 20_000,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows("the rarest qzxv of the words")]
    docs = with_clashing_columns(documents(spark, rows), "word", "ids", "position")
    actual = bpe.encode(docs, shared, budget).collect()
    assert_same_rows(actual, [(doc_id, whole_text_ids(text)) for doc_id, text in rows])


def test_word_table_has_one_row_per_distinct_word(spark, shared):
    table = bpe.build_word_table(
        documents(spark, [(1, "to be, or not to be."), (2, "be")]), shared
    )
    counts = [(row.word, row["count"]) for row in table.collect()]
    assert_same_rows(
        counts, {"to": 2, "be": 3, ",": 1, ".": 1, "or": 1, "not": 1}.items()
    )


def test_batch_lookup_does_not_index_entire_word_table(monkeypatch):
    index_sizes = []

    def make_spy(func):
        return lambda probes, values: index_sizes.append(len(values)) or func(
            probes, values
        )

    for name in ("index_in", "is_in"):
        monkeypatch.setattr(bpe.pc, name, make_spy(getattr(bpe.pc, name)))
    numbers = [b"%d" % n for n in range(10_000)]
    table = pa.table({"word": numbers, "ids": numbers[::-1]})
    actual = bpe._lookup_token_ids(pa.array([b"7", b"rare", b"0", b"7"]), table)
    assert actual.to_pylist() == [b"9992", None, b"9999", b"9992"]
    assert max(index_sizes) == 3


def test_decodes_edge_case_arrays_without_shuffle(spark, shared):
    ref_tokenizer = load_reference_tokenizer()
    arrays = [None, [], [49407, 0, 49406], [5, None, 10**6, 7], list(range(30_000))]
    df = create_dataframe(spark, "n int, ids array<int>", list(enumerate(arrays)))
    decoded_df = bpe.decode(
        with_clashing_columns(df, "id", "piece", "carried", "decoded"), shared
    )
    expected = [
        (
            n,
            ids,
            "extra",
            ref_tokenizer.decode([i for i in ids or [] if i is not None], False),
        )
        for n, ids in enumerate(arrays)
    ]
    assert_same_rows(
        decoded_df.select("n", "ids", "piece", "decoded").collect(), expected
    )
    assert "Exchange" not in get_query_plan(decoded_df)


def test_empty_table(spark, shared):
    assert bpe.decode(bpe.encode(documents(spark, []), shared), shared).isEmpty()


def test_rejects_tokenizer_that_encodes_spaces(spark):
    with pytest.raises(ValueError, match="independently"):
        bpe.encode(
            documents(spark, []),
            load_tokenizer(spark, get_tokenizer_path("byte_bpe_50k.json")),
        )


def test_word_cache_is_bounded_and_returns_correct_ids(monkeypatch, whole_text_ids):
    monkeypatch.setattr(tokenizer, "MAX_CACHED_WORDS", 50)
    encoder = WordEncoder(load_reference_tokenizer())
    for text in generate_random_texts(2000):
        [packed] = encoder.encode_texts([text.encode()])
        assert memoryview(packed).cast(encoder.id_type).tolist() == whole_text_ids(text)
    assert 0 < len(encoder._cache) <= 50


def test_batch_word_splitting_matches_per_text_regex():
    texts = [
        b"",
        *(text.encode() for text in generate_random_texts(3000)),
        b"a",
        b".",
        b"",
    ]
    assert split_words(texts).to_pylist() == [
        re.findall(WORD_PATTERN.encode(), text) for text in texts
    ]
    assert split_words([b""]).to_pylist() == [[]]


def test_unicode_word_encoding_matches_reference_tokenizer(whole_text_ids):
    encoder = WordEncoder(load_reference_tokenizer())
    rng = random.Random(1)
    letters = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
    for letter in letters * 5:
        word = "".join([*rng.choices(letters, k=2), letter, *rng.choices(letters, k=2)])
        packed = encoder.encode_word(word.encode())
        assert memoryview(packed).cast(encoder.id_type).tolist() == whole_text_ids(word)


def test_report_matches_reference_tokenizer(spark, small_dir, whole_text_ids):
    ref_tokenizer = load_reference_tokenizer()
    expected = []
    for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text"):
        ids = whole_text_ids(text)
        texts = " ".join(map(str, ids)), ref_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert_same_rows(queries.token_round_trip(spark, small_dir).collect(), expected)
