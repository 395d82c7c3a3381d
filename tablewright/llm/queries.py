"""Queries that run each corpus operator on a data directory and report one row per record.

Large outputs such as ids, texts and files are reported as digests so that runs can be compared.
"""

import os
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import bpe
from tablewright.llm.decontamination import detect_contamination
from tablewright.llm.expressions import or_empty
from tablewright.llm.identifiers import DETECTORS
from tablewright.llm.minhash import SimilarityConfig
from tablewright.llm.near_duplicates import near_duplicate_classes
from tablewright.llm.pii import TERM_KIND, find_personal_data
from tablewright.llm.quality import assess_quality
from tablewright.llm.rows import materialise
from tablewright.llm.sharding import assign_shards, rendezvous_shard
from tablewright.llm.token_files import read_token_files, write_token_files
from tablewright.llm.tokenizer import SharedTokenizer, load_tokenizer
from tablewright.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    build_page_vocabulary,
)
from tablewright.llm.warc import read_warc, write_warc
from tablewright.sources.parquet import table_path
from tablewright.storage.scratch import create_work_folder

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SHARD_WEIGHTS = (1.0,) * 8
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def load_word_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> SharedTokenizer:
    """Load the word-level BPE tokenizer from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return load_tokenizer(spark, f"{vocabulary_dir}/{VOCABULARY_FILE}")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    docs, items = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return detect_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item::VARCHAR)) AS items
    FROM (SELECT d.id, i.id AS item, unnest(range(d.start, d.start + d.size)) AS word
          FROM runs d JOIN runs i USING (run) WHERE i.is_item AND NOT d.is_item)
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of each document's identifiers and of the terms that disclose them."""
    kinds = [detector.kind for detector in DETECTORS]

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(*span_kinds: str) -> Column:
        spans = F.concat(*map(filter_spans, span_kinds))
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, kinds),
        F.sha2(format_spans(*kinds), 256).alias("base_sha256"),
        format_spans(*kinds, TERM_KIND).alias("spans"),
        count_spans(TERM_KIND),
    )


def url_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed, using its words when no rule matches."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, build_page_vocabulary(pages), URL_RULES)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate component at 85% similarity and whether it is kept."""
    return near_duplicate_classes(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""

    def hash_texts(texts: pa.StringArray) -> pa.StringArray:
        return pa.array(
            [sha256(text.as_buffer()).hexdigest() for text in texts], pa.string()
        )

    def compute_digests(ids: pa.ListArray, decoded: pa.StringArray) -> list[pa.Array]:
        joined_ids = pc.binary_join(ids.cast(pa.list_(pa.string())), " ")
        return [
            ids.value_lengths().cast(pa.int64()),
            hash_texts(joined_ids),
            hash_texts(decoded),
        ]

    docs = read_table(spark, data_dir, "documents")
    fields = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return bpe.map_round_trip(docs, load_word_tokenizer(spark), compute_digests, fields)


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts and whether it passes the rules for its language and source."""
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight equal shards, and report its shard if one is added."""
    text = or_empty("text").cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assignments = assign_shards(
        materialise(records).rows, "doc_id", SHARD_WEIGHTS, ["text_crc32"]
    )
    rebalanced_shard = rendezvous_shard(F.col("doc_id"), [*SHARD_WEIGHTS, 1.0])
    return assignments.withColumn("grown_shard", rebalanced_shard)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and report the records read back from them."""
    output_dir = create_work_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           CASE WHEN payload_bytes >= 1000
                THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and report the records read back from them."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = create_work_folder(spark, "tokens")
    write_token_files(docs, load_word_tokenizer(spark), output_dir, END_OF_DOCUMENT)
    return read_token_files(spark, output_dir, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
