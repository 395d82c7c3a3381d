"""Store a tokenised corpus as files of directly addressable codes.

In file name order, the files form a single stream of token ids with documents sorted by ascending
``doc_id``. The ``_manifest`` Parquet table in the same folder records each file's start offset in
the stream. The manifest is written last, and only the files it lists are read.

Each file consists of little-endian 64-bit words: ``MAGIC``, the document count, the number of
non-null document ids, those ids, each document's start offset, the end offset, and the codes.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.batches import (
    arrow_schema,
    split_batches_by_bytes,
    to_batch,
    iter_rows,
)
from tablewright.llm.dac import WORD_DTYPE, DirectlyAddressableCodes
from tablewright.llm.expressions import or_empty
from tablewright.llm.rows import materialise
from tablewright.llm.task_files import (
    create_output_folder,
    open_file,
    part_file_name,
    publishing,
)
from tablewright.llm.tokenizer import SharedTokenizer
from tablewright.operators.ordering import asc
from tablewright.operators.ranges import range_join
from tablewright.operators.skew import repartition_fixed
from tablewright.operators.slicing import ordered_table, total
from tablewright.storage.files import Location, SharedPath

MAGIC = b"TOKDAC01"
SUFFIX = ".dac"
MANIFEST = "_manifest"
TOKENS_PER_FILE = 1 << 24

_MANIFEST_SCHEMA = "file string, n_docs bigint, n_tokens bigint"
_TOKENS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class TokenFile:
    """A single token file. Documents with a null id come last and have no ``doc_ids`` entry."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    codes: DirectlyAddressableCodes

    @classmethod
    def open(cls, location: str) -> TokenFile:
        with open_file(location) as file:
            content = file.read_buffer()
        if content[: len(MAGIC)].to_pybytes() != MAGIC:
            raise ValueError(f"{location} is not a token file")
        words = np.frombuffer(content, WORD_DTYPE)
        n_docs, n_ids = words[1:3].tolist()
        doc_ids, offsets, codes = np.split(words[3:], [n_ids, n_ids + n_docs + 1])
        return cls(
            doc_ids.view("<i8"),
            offsets.view("<i8"),
            DirectlyAddressableCodes.from_words(codes),
        )

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.offsets) - 1, len(self.doc_ids)], WORD_DTYPE)
        return b"".join(
            (MAGIC, sizes, self.doc_ids, self.offsets, self.codes.to_words())
        )


def write_token_files(
    docs_df: DataFrame,
    tokenizer: SharedTokenizer,
    folder: Location,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenise documents (doc_id, text), append ``end_id`` to each, and write to an empty folder.

    Files roll over at the first document boundary at or after ``tokens_per_file``. Null and empty
    texts encode to just ``end_id``. Every row is written: duplicate ids are ordered by a hash of
    their text, and null ids come last. Other columns are ignored. Empty input produces no token
    files.

    Returns the manifest: each ``file`` with its ``n_docs``, ``n_tokens`` and ``start``.
    """
    spark = docs_df.sparkSession
    output_path = create_output_folder(spark, folder)
    schema = arrow_schema(_MANIFEST_SCHEMA)
    id_type = tokenizer.encoder().id_type
    end_id_bytes = array(id_type, [end_id]).tobytes()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder().encode_texts
        encoded_docs = (
            (doc_id, ids + end_id_bytes)
            for batch in split_batches_by_bytes(batches, "text")
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())
            )
        )
        for file_index in count():
            if (
                token_file := _build_next_file(encoded_docs, id_type, tokens_per_file)
            ) is None:
                return
            file_name = part_file_name(file_index, SUFFIX)
            with publishing(output_path, file_name) as file:
                file.write(token_file.to_bytes())
            yield to_batch(
                [(file_name, len(token_file.offsets) - 1, len(token_file.codes))],
                schema,
            )

    # Order among duplicate rows is irrelevant, so salt by source partition id to reduce skew.
    sort_keys = [F.asc_nulls_last("doc_id"), "content", "origin"]
    file_stats = materialise(
        docs_df.select(
            F.col("doc_id").cast("bigint"),
            or_empty("text").cast("binary").alias("text"),
        )
        .withColumns({"content": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    sorted_files = ordered_table(file_stats.rows, [asc("file")], file_stats.count)
    manifest_df = sorted_files.with_running(end=total(F.col("n_tokens"))).rows()
    start = (F.col("end") - F.col("n_tokens")).alias("start")
    manifest_df.select(*file_stats.rows.columns, start).write.parquet(
        f"{output_path}/{MANIFEST}"
    )
    file_stats.discard()
    return read_manifest(spark, output_path)


def read_manifest(spark: SparkSession, folder: Location) -> DataFrame:
    return spark.read.parquet(f"{folder}/{MANIFEST}/*.parquet")


def read_token_files(
    spark: SparkSession, folder: Location, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is an array, or the bytes of little-endian unsigned 32-bit integers if ``packed``.
    """
    input_path = str(SharedPath(spark, folder))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, start in iter_rows(batches):
            yield from _iter_document_batches(
                TokenFile.open(f"{input_path}/{file_name}"), start, packed
            )

    files_df = repartition_fixed(
        read_manifest(spark, input_path).select("file", "start"), ["file"]
    )
    ids_type = "binary" if packed else "array<int>"
    return files_df.mapInArrow(
        read_partition, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )


def read_tokens_at(positions_df: DataFrame, folder: Location) -> DataFrame:
    """Look up the ``token_id`` at each distinct ``position`` within the stream's bounds.

    Tokens are read by random access, without decoding whole documents or blocks.
    """
    spark = positions_df.sparkSession
    input_path = str(SharedPath(spark, folder))

    def look_up_tokens(group: pa.Table) -> pa.Table:
        codes = TokenFile.open(f"{input_path}/{group['file'][0].as_py()}").codes
        ids = codes.take(group["position"].to_numpy() - group["start"][0].as_py())
        return pa.table(
            {"position": group["position"], "token_id": ids.astype(np.int32)}
        )

    matched_df = range_join(
        positions_df.select(F.col("position").cast("bigint")).distinct(),
        read_manifest(spark, input_path).selectExpr(
            "file", "start", "start + n_tokens - 1 AS last"
        ),
        point="position",
        first="start",
        last="last",
        point_id="position",
        range_id="file",
    )
    bucketed_df = matched_df.withColumn(
        "stretch", F.floor(F.col("position") / _TOKENS_PER_BATCH)
    )
    return bucketed_df.groupBy("file", "stretch").applyInArrow(
        look_up_tokens, "position long, token_id int"
    )


def _build_next_file(
    encoded_docs: Iterator[tuple[int | None, bytes]], id_type: str, tokens_per_file: int
) -> TokenFile | None:
    doc_ids = array("q")
    offsets = array("q", [0])
    token_ids = array(id_type)
    for doc_id, packed in encoded_docs:
        token_ids.frombytes(packed)
        offsets.append(len(token_ids))
        if doc_id is not None:
            doc_ids.append(doc_id)
        if len(token_ids) >= tokens_per_file:
            break
    if not token_ids:
        return None
    codes = DirectlyAddressableCodes.encode(np.asarray(token_ids))
    return TokenFile(np.asarray(doc_ids, "<i8"), np.asarray(offsets, "<i8"), codes)


def _iter_document_batches(
    token_file: TokenFile, start: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    n_docs = len(token_file.offsets) - 1
    null_ids = pa.nulls(n_docs - len(token_file.doc_ids), pa.int64())
    doc_ids = pa.concat_arrays([pa.array(token_file.doc_ids), null_ids])
    batch_starts = np.searchsorted(
        token_file.offsets, range(0, len(token_file.codes), _TOKENS_PER_BATCH)
    )
    for start_doc, end_doc in pairwise(sorted({*batch_starts.tolist(), n_docs})):
        offsets = token_file.offsets[start_doc : end_doc + 1]
        values = token_file.codes.between(offsets[0], offsets[-1]).astype("<i4")
        relative_offsets = (offsets - offsets[0]).astype(np.int32)
        if packed:
            buffers = [None, pa.py_buffer(relative_offsets * 4), pa.py_buffer(values)]
            ids = pa.Array.from_buffers(pa.binary(), end_doc - start_doc, buffers)
        else:
            ids = pa.ListArray.from_arrays(relative_offsets, values)
        columns = [
            doc_ids[start_doc:end_doc],
            start + offsets[:-1],
            np.diff(offsets),
            ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
