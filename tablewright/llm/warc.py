"""Write web pages to dictionary-compressed WARC files and read them back."""

import re
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain, count, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.batches import MAX_BATCH_ROWS, arrow_schema, to_batch, iter_rows
from tablewright.llm.expressions import or_empty
from tablewright.llm.rows import materialise
from tablewright.llm.task_files import (
    create_output_folder,
    open_file,
    part_file_name,
    publishing,
)
from tablewright.llm.warc_format import (
    Record,
    read_frames,
    read_records,
    serialise,
    train_compressor,
)
from tablewright.operators.skew import salted_join, repartition_fixed
from tablewright.storage.files import Location, SharedPath
from tablewright.storage.scratch import temporary_tables

SUFFIX = ".warc.zst"
INDEX = "_index"
INDEX_SCHEMA = "page_id bigint, file string, offset bigint, length bigint"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, captured_at string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_LENGTH = re.compile(rb"\ncontent-length: *(\d+)", re.IGNORECASE)
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_READ_BATCH_BYTES = 8 << 20
# Requested records are assigned to tasks in file splits of this many bytes.
_READ_SPLIT_BYTES = 16 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive settings. Each file's dictionary is trained on its first ``training_bytes``, and
    files roll over at ``file_bytes``. Payloads under ``min_revisit_bytes`` are not deduplicated.
    """

    min_revisit_bytes: int = 1000
    training_bytes: int = 4 << 20
    file_bytes: int = 1 << 30
    level: int = 3


def write_warc(
    pages_df: DataFrame,
    folder: Location,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write one WARC record per row of ``pages_df`` (page_id, url, html) to an empty folder.

    Identical payloads are deduplicated: the page with the largest id is written as a response
    and the others as revisits of it. Rows tied for that id are all responses; null ids sort
    lowest. Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and
    invalid URI characters are percent-encoded. Other columns are ignored. Empty input produces
    no archives.

    Returns an index of record locations (``INDEX_SCHEMA``). The index is stored in the ``_index``
    subfolder and committed last, so it also serves as the archive's completion marker.
    """
    spark = pages_df.sparkSession
    output_path = create_output_folder(spark, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    schema = arrow_schema(INDEX_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (page[0], _build_record(*page, warc_date)) for page in iter_rows(batches)
        )
        index_entries = _write_files(records, output_path, layout)
        while chunk := list(islice(index_entries, MAX_BATCH_ROWS)):
            yield to_batch(chunk, schema)

    # Sort so that task retries are idempotent: each writes the same bytes to the same file names.
    sorted_df = _deduplicate_payloads(pages_df, layout).sortWithinPartitions(
        "page_id", "url", "payload"
    )
    sorted_df.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
        f"{output_path}/{INDEX}"
    )
    return read_index(spark, output_path)


def read_index(spark: SparkSession, folder: Location) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/{INDEX}/*.parquet")


def read_warc(spark: SparkSession, folder: Location) -> DataFrame:
    """Read each response and revisit in a folder's archives as a ``RECORD_SCHEMA`` row.

    ``payload_bytes`` and the hex SHA-1 ``payload_digest`` always describe the full payload. For
    a revisit, ``payload`` is null and ``refers_to`` identifies the page that stores it.
    Files are streamed, and a payload that does not match its digest raises an error.
    """
    schema = arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path,) in iter_rows(batches):
            with open_file(path) as file:
                yield from _iter_capture_batches(read_records(file), schema)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(str(folder))
    )
    return files_df.select("path").mapInArrow(read_partition, RECORD_SCHEMA)


def fetch_pages(requested_df: DataFrame, folder: Location) -> DataFrame:
    """Look up ``read_warc`` rows by each ``page_id`` in ``requested_df``, resolving revisit payloads.

    Uses the index from ``write_warc`` to seek directly to these records and their originals, so
    cost scales with the number of requested pages rather than archive size. Null and unknown
    ids return no rows. Duplicate ids and other columns are ignored.
    """
    join_keys = ["refers_to", "payload_digest"]
    with temporary_tables() as keep:
        records_df = materialise(
            _read_indexed_records(requested_df, "page_id", folder)
        ).rows
        originals_df = materialise(
            _read_indexed_records(records_df, "refers_to", folder)
            .where("record_type = 'response'")
            .selectExpr("page_id AS refers_to", "payload_digest", "payload AS original")
            .dropDuplicates(join_keys)
        ).rows
        resolved_df = salted_join(
            records_df, originals_df, join_keys, "left"
        ).withColumn("payload", F.coalesce("payload", "original"))
        return keep(materialise(resolved_df.select(records_df.columns))).rows


def _read_indexed_records(
    requested_df: DataFrame, id_col: str, folder: Location
) -> DataFrame:
    spark = requested_df.sparkSession
    source_path = str(SharedPath(spark, folder))
    schema = arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, entries in groupby(iter_rows(batches), itemgetter(0)):
            with open_file(f"{source_path}/{file_name}") as file:
                yield from _iter_capture_batches(
                    read_frames(file, (entry[1:] for entry in entries)), schema
                )

    ids_df = requested_df.select(
        F.col(id_col).cast("bigint").alias("page_id")
    ).distinct()
    entries_df = salted_join(
        read_index(spark, source_path), ids_df, ["page_id"], "left_semi"
    )
    splits_df = entries_df.withColumn(
        "stretch", F.floor(F.col("offset") / _READ_SPLIT_BYTES)
    )
    return (
        repartition_fixed(splits_df, ["file", "stretch"])
        .sortWithinPartitions("file", "offset")
        .select("file", "offset", "length")
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def _iter_capture_batches(
    records: Iterator[Record], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the response and revisit records as size-limited Arrow batches."""
    rows = (
        (_row(record), record.block)
        for record in records
        if record.fields.get("warc-type") in ("response", "revisit")
    )
    while chunk := _take_by_bytes(rows, _READ_BATCH_BYTES):
        yield to_batch([row for row, _ in chunk], schema)


def _deduplicate_payloads(pages_df: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return ``page_id``, ``url``, ``payload`` and, for revisits, the ``original`` id and URL."""
    content_hash = F.when(
        F.length("payload") >= layout.min_revisit_bytes, F.sha2("payload", 256)
    )
    payloads_df = pages_df.select(
        F.col("page_id").cast("bigint"),
        "url",
        or_empty("html").cast("binary").alias("payload"),
    )
    # Give small payloads evenly distributed join keys that never match, to avoid skew.
    keyed_df = payloads_df.withColumn(
        "content", F.coalesce(content_hash, F.hex(F.xxhash64("page_id", "url")))
    )
    originals = materialise(
        payloads_df.groupBy(content_hash.alias("content"))
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1 AND content IS NOT NULL")
    )
    is_revisit = ~F.col("original.page_id").eqNullSafe(F.col("page_id"))
    return salted_join(keyed_df, originals.rows, ["content"], "left").select(
        "page_id",
        "url",
        "payload",
        F.when(is_revisit, F.col("original")).alias("original"),
    )


def _write_files(
    records: Iterator[tuple[int, bytes]], folder: str, layout: ArchiveLayout
) -> Iterator[tuple]:
    """Write ``records`` to rolling part files, yielding an index entry for each record."""
    for part_number in count():
        if not (training_records := _take_by_bytes(records, layout.training_bytes)):
            return
        file_name = part_file_name(part_number, SUFFIX)
        dictionary, compressor = train_compressor(
            [record for _, record in training_records], layout.level
        )
        with publishing(folder, file_name) as file:
            offset = file.write(dictionary)
            for num_written, (page_id, record) in enumerate(
                chain(training_records, records), 1
            ):
                length = file.write(compressor.compress(record))
                yield page_id, file_name, offset, length
                offset += length
                if offset >= layout.file_bytes and num_written >= len(training_records):
                    break


def _take_by_bytes(
    pairs: Iterator[tuple[object, bytes]], byte_budget: int
) -> list[tuple[object, bytes]]:
    """Take pairs from the iterator until their total size reaches ``byte_budget``."""
    chunk = []
    while byte_budget > 0 and (pair := next(pairs, None)):
        chunk.append(pair)
        byte_budget -= len(pair[1])
    return chunk


def _build_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    warc_date: str,
) -> bytes:
    digest = _digest(payload)
    block = _HTTP_HEADER % len(payload) + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return serialise(fields, block)


def _row(record: Record) -> tuple:
    fields = record.fields
    http_header, _, payload = record.block.partition(b"\r\n\r\n")
    declared_digest = _parse_sha1_digest(fields.get("warc-payload-digest", ""))
    if fields["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(http_header)
        size = length_match and int(length_match[1])
        digest = declared_digest
        payload = None
    else:
        size = len(payload)
        digest = sha1(payload).hexdigest()
        if declared_digest not in (None, digest):
            raise ValueError(
                f"the payload of {fields.get('warc-record-id')} is damaged"
            )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    url = fields.get("warc-target-uri")
    warc_date = fields.get("warc-date")
    return (
        page_id,
        url,
        fields["warc-type"],
        warc_date,
        refers_to,
        size,
        digest,
        payload,
    )


def _digest(content: bytes) -> str:
    return f"sha1:{b32encode(sha1(content).digest()).decode()}"


def _parse_sha1_digest(digest_field: str) -> str | None:
    """Parse a base32 or base16 SHA-1 digest field to hex; return None for other algorithms."""
    algorithm, _, value = digest_field.lower().partition(":")
    if algorithm != "sha1":
        return None
    return b32decode(value.upper()).hex() if len(value) == 32 else value


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_CHARACTERS)


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"
