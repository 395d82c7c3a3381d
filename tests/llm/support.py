"""Test corpora and helpers. All text in this directory is synthetic."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm.queries import VOCABULARY_FILE
from tests.support import create_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ÉCOLE école E\u0301cole İstanbul ΟΔΟΣ. Straße ǅ ﬁn",
    "no\u00a0break\u2003space\u0085next\x1cfield\x00null \ufeffmark",
    "😀 astral 𝔘𝔫𝔦 中文字 \u0301stray",
    "don't WE'LL 12.5%, a.b,c... end.!, (x), <|endoftext|>y<|ENDOFTEXT|> <|startoftext|>.",
]


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words of three to seven letters. Duplicates are rare."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstu", k=3 + i % 5)) for i in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def make_edge_case_rows(duplicate_text: str) -> list[tuple]:
    """Return edge-case texts, a duplicate row, a duplicate ID and two null IDs (IDs >= 9000)."""
    rows = [(9000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (9100, duplicate_text),
        (9100, duplicate_text),
        (9100, generate_text(9100, 60)),
    ]
    return rows + [(None, duplicate_text), (None, generate_text(9101, 60))]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_dataframe(spark, "doc_id bigint, text string", rows)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with the operators' internal names, and one that needs quoting."""
    extra_columns = dict.fromkeys(
        ["key", "row", "count", "kept", "_salt", "_cell", "a.b", *names]
    )
    return df.select("*", *[F.lit("extra").alias(name) for name in extra_columns])


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*[table[name].to_pylist() for name in columns]))


def get_tokenizer_path(name: str = VOCABULARY_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_reference_tokenizer(name: str = VOCABULARY_FILE) -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(name)))


def assert_same_rows(actual, expected) -> None:
    """Assert that two row collections are equal, ignoring order. Values need not be sortable."""
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
