"""Byte-pair encoding via a distinct-word lookup table, and decoding via a token piece table.

Words repeat heavily in a corpus, so Spark splits and counts them, tokenizes each distinct word
once, and joins the token ids back to the word positions. The most frequent words are broadcast,
up to a fixed size limit. This removes all hot keys and nearly all word occurrences from the
shuffle join that handles the remaining words.

The broadcast joins for words and pieces probe their lookup tables with whole documents. Exploding
documents to one row per token and regrouping them costs more than all other steps combined.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.llm.batches import (
    BatchStep,
    map_batches,
    map_bytes,
    split_batches_by_bytes,
    split_batches_by_rows,
    iter_rows,
)
from tablewright.llm.expressions import or_empty
from tablewright.llm.rows import materialise, row_key
from tablewright.llm.tokenizer import SharedTokenizer
from tablewright.llm.words import replace_words, split_words

MAX_BROADCAST_BYTES = 64 << 20
_BROADCAST_ROW_OVERHEAD = 128
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def encode(
    docs_df: DataFrame,
    tokenizer: SharedTokenizer,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Tokenize each row of ``docs_df`` (doc_id, text), returning ``doc_id`` and ``ids``.

    The ids match tokenizing the full text without added special tokens, truncation or padding.
    Null and blank texts produce no ids. Rows with a null or duplicate ``doc_id`` are encoded
    independently. Other columns are ignored. Tokenizers that encode whitespace are rejected.
    """
    partial_df = _encode_partial_with_rare_ids(docs_df, tokenizer, max_broadcast_bytes)
    return map_batches(
        partial_df, _make_fill_step(tokenizer), _encoded_schema(docs_df)
    ).select("row.*")


def decode(encoded_df: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Decode the ``ids`` array, including special tokens, into a ``decoded`` column.

    Null and empty arrays decode to an empty string; null and unknown ids are skipped. Other
    columns pass through, but an existing ``decoded`` column is replaced.
    """
    nested_df = encoded_df.drop("decoded").select(F.struct("*").alias("row"))
    schema = StructType([*nested_df.schema]).add("decoded", "string")
    decode_step = _make_decode_step(encoded_df.sparkSession, tokenizer)
    return map_batches(nested_df, decode_step, schema).select("row.*", "decoded")


def encode_and_decode(docs_df: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Encode and then decode documents using one Python worker per task instead of two."""
    output_ddl = "ids array<int>, decoded string"
    return map_round_trip(
        docs_df, tokenizer, lambda ids, decoded: [ids, decoded], output_ddl
    )


def map_round_trip(
    docs_df: DataFrame,
    tokenizer: SharedTokenizer,
    transform: Callable[[pa.ListArray, pa.StringArray], list[pa.Array]],
    output_ddl: str,
) -> DataFrame:
    """Return ``doc_id`` and the fields that ``transform`` computes from the ids and decoded text.

    Together, the ids and decoded text are about four times the input size. ``transform`` runs on
    each batch in the worker that produces it, so only its output is transferred. Null, blank and
    duplicate rows are handled as in ``encode``.
    """
    partial_df = _encode_partial_with_rare_ids(docs_df, tokenizer, MAX_BROADCAST_BYTES)
    fill_step = _make_fill_step(tokenizer)
    decode_step = _make_decode_step(docs_df.sparkSession, tokenizer)
    schema = StructType([partial_df.schema["doc_id"], *StructType.fromDDL(output_ddl)])

    def run_round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in decode_step(fill_step(batches)):
            doc_ids, ids = batch["row"].flatten()
            yield pa.record_batch(
                [doc_ids, *transform(ids, batch["decoded"])], schema.names
            )

    return map_batches(partial_df, run_round_trip, schema)


def build_word_table(docs_df: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Return each distinct ``word`` in ``text`` with its ``count`` and packed token ``ids``."""

    def make_word_encoder():
        encoder = tokenizer.encoder()
        return lambda word: (encoder.encode_word(word),)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            word_counts = split_words(batch["text"].to_pylist()).values.value_counts()
            yield pa.record_batch(word_counts.flatten(), ["word", "count"])

    texts_df = docs_df.select(or_empty("text").cast("binary").alias("text"))
    counts_df = (
        map_batches(texts_df, count_words, "word binary, count bigint")
        .groupBy(F.col("word").cast("string").alias("word"))
        .agg(F.sum("count").alias("count"))
    )
    return map_bytes(
        counts_df.withColumn("spelling", F.col("word")),
        "spelling",
        make_word_encoder,
        "ids binary",
    )


def _encode_partial_with_rare_ids(
    docs_df: DataFrame, tokenizer: SharedTokenizer, max_broadcast_bytes: int
) -> DataFrame:
    if not tokenizer.encoder().works_by_word:
        raise ValueError(
            "this tokenizer does not encode words independently of each other"
        )
    texts_df = docs_df.select(
        row_key(docs_df).alias("key"), F.make_valid_utf8("text").alias("text")
    )
    word_table = materialise(build_word_table(texts_df, tokenizer))
    is_common = _frequency_bucket() >= _find_min_broadcast_bucket(
        word_table.rows, max_broadcast_bytes
    )
    common_words = (
        word_table.rows.where(is_common)
        .select(F.col("word").cast("binary"), "ids")
        .toArrow()
    )
    common_words_bc = docs_df.sparkSession.sparkContext.broadcast(
        common_words.combine_chunks()
    )
    partial_df = _encode_common_words(
        texts_df, common_words_bc, np.dtype(tokenizer.encoder().id_type)
    )
    if common_words.num_rows < word_table.count:
        rare_ids = materialise(
            _collect_rare_ids(
                texts_df, common_words_bc, word_table.rows.where(~is_common)
            )
        )
        partial_df = partial_df.join(rare_ids.rows, "key", "left")
    else:
        partial_df = partial_df.withColumn("rare", F.lit(None).cast("array<binary>"))
    word_table.discard()
    return partial_df.select("key.doc_id", "draft", "rare")


def _frequency_bucket() -> Column:
    """Bucket word counts on a log scale: eight buckets per doubling, at most about 500 in total."""
    return F.floor(8 * F.log2("count"))


def _find_min_broadcast_bucket(words_df: DataFrame, budget_bytes: int) -> float:
    """Find the lowest frequency bucket where all words at or above it fit in ``budget_bytes``."""
    row_bytes = F.octet_length("word") + F.octet_length("ids") + _BROADCAST_ROW_OVERHEAD
    bucket_sizes = words_df.groupBy(_frequency_bucket()).agg(F.sum(row_bytes)).collect()
    min_bucket = float("inf")
    for bucket, bucket_bytes in sorted(bucket_sizes, reverse=True):
        budget_bytes -= bucket_bytes
        if budget_bytes < 0:
            break
        min_bucket = bucket
    return min_bucket


def _join_common_words(
    texts_df: DataFrame,
    common_words_bc: Broadcast,
    transform: Callable[[pa.ListArray, pa.BinaryArray], pa.Array],
    output_ddl: str,
) -> DataFrame:
    """Left-join each text's words to the broadcast table, returning ``key`` and one output field.

    ``transform`` computes that field from the word lists and their ids (null for rare words).
    """
    schema = StructType([texts_df.schema["key"], *StructType.fromDDL(output_ddl)])

    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            words = split_words(batch["text"].to_pylist())
            result = transform(
                words, _lookup_token_ids(words.values, common_words_bc.value)
            )
            yield pa.record_batch([batch["key"], result], schema.names)

    return map_batches(
        texts_df.withColumn("text", or_empty("text").cast("binary")),
        join_batches,
        schema,
    )


def _lookup_token_ids(words: pa.BinaryArray, word_table: pa.Table) -> pa.BinaryArray:
    """Look up each word's ``ids`` in ``word_table``, returning null for unmatched words.

    The hash table is built over the batch's distinct words, which are by far the smaller side.
    """
    dict_encoded = words.dictionary_encode()
    matched = word_table.filter(pc.is_in(word_table["word"], dict_encoded.dictionary))
    ids = matched["ids"].take(pc.index_in(dict_encoded.dictionary, matched["word"]))
    return ids.combine_chunks().take(dict_encoded.indices)


def _collect_rare_ids(
    texts_df: DataFrame, common_words_bc: Broadcast, rare_words_df: DataFrame
) -> DataFrame:
    """For each ``key`` with rare words, collect their ids into ``rare``, ordered by position.

    The join spreads a text's words across partitions, so partial aggregation would gain little.
    Skew is not a concern: a heavily duplicated row makes all of its words common.
    """

    def get_unmatched_words(words: pa.ListArray, ids: pa.BinaryArray) -> pa.ListArray:
        indices = np.flatnonzero(ids.is_null())
        unmatched_words = words.values.take(indices).cast(pa.string())
        return pa.ListArray.from_arrays(
            np.searchsorted(indices, words.offsets), unmatched_words
        )

    sorted_entries = F.sort_array(F.collect_set(F.struct("position", "ids")))
    return (
        _join_common_words(
            texts_df, common_words_bc, get_unmatched_words, "words array<string>"
        )
        .select("key", F.posexplode("words").alias("position", "word"))
        .join(rare_words_df, "word")
        .repartition("key")
        .groupBy("key")
        .agg(sorted_entries["ids"].alias("rare"))
    )


def _encode_common_words(
    texts_df: DataFrame, common_words_bc: Broadcast, id_type: np.dtype
) -> DataFrame:
    """Encode each text with a placeholder id per rare word, and compress it for the shuffle."""

    def encode_partial(words: pa.ListArray, ids: pa.BinaryArray) -> pa.BinaryArray:
        partial_ids = replace_words(words, ids.fill_null(b"\xff" * id_type.itemsize))
        return pa.array(
            map(zstandard.ZstdCompressor(level=1).compress, partial_ids), pa.binary()
        )

    return _join_common_words(texts_df, common_words_bc, encode_partial, "draft binary")


def _encoded_schema(docs_df: DataFrame) -> StructType:
    doc_id_type = docs_df.select("doc_id").dtypes[0][1]
    return StructType.fromDDL(f"row struct<doc_id: {doc_id_type}, ids: array<int>>")


def _make_fill_step(tokenizer: SharedTokenizer) -> BatchStep:
    """Build a step that fills in rare-word ids and emits a ``row`` of ``doc_id`` and ``ids``."""
    id_type = np.dtype(tokenizer.encoder().id_type)

    def fill_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in split_batches_by_rows(batches):
            ids = [
                _fill_gaps(
                    np.frombuffer(decompressor.decompress(compressed_ids), id_type),
                    rare_ids or [],
                )
                for compressed_ids, rare_ids in iter_rows(
                    [batch.select(["draft", "rare"])]
                )
            ]
            columns = [batch["doc_id"], pa.array(ids, _TOKEN_IDS_TYPE)]
            yield pa.record_batch(
                {"row": pa.StructArray.from_arrays(columns, ["doc_id", "ids"])}
            )

    return fill_batches


def _make_decode_step(spark: SparkSession, tokenizer: SharedTokenizer) -> BatchStep:
    """Build a step that decodes ``row.ids`` and appends the result as a ``decoded`` column."""
    backend_tokenizer = tokenizer.encoder().tokenizer
    id_to_piece = {
        token_id: piece for piece, token_id in backend_tokenizer.get_vocab().items()
    }
    # The table size is bounded by the vocabulary file. All unknown ids map to its final null row.
    piece_table = pa.array(
        [id_to_piece.get(token_id) for token_id in range(max(id_to_piece) + 2)],
        pa.string(),
    )
    pieces_bc = spark.sparkContext.broadcast(piece_table)
    decoder = backend_tokenizer.decoder

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches):
            piece_lists = _lookup_token_pieces(
                batch["row"].field("ids"), pieces_bc.value
            )
            if decoder is None:
                texts = pc.binary_join(piece_lists, " ")
            else:
                texts = pa.array(
                    (decoder.decode(pieces.as_py()) for pieces in piece_lists),
                    pa.string(),
                )
            yield batch.append_column("decoded", texts)

    return decode_batches


def _fill_gaps(partial_ids: np.ndarray, rare_ids: list[bytes]) -> np.ndarray:
    is_placeholder = partial_ids == np.iinfo(partial_ids.dtype).max
    token_counts = np.ones(len(partial_ids), np.int64)
    token_counts[is_placeholder] = [
        len(word_ids) // partial_ids.itemsize for word_ids in rare_ids
    ]
    ids = np.repeat(partial_ids.astype(np.int32), token_counts)
    ids[np.repeat(is_placeholder, token_counts)] = np.frombuffer(
        b"".join(rare_ids), partial_ids.dtype
    )
    return ids


def _lookup_token_pieces(ids: pa.ListArray, pieces: pa.Array) -> pa.ListArray:
    """Look up each list of ids in ``pieces`` by index, in order, skipping null and unknown ids."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    matched = pieces.take(
        np.where((flat_ids >= 0) & (flat_ids < len(pieces)), flat_ids, len(pieces) - 1)
    )
    offsets = np.r_[0, np.cumsum(ids.value_lengths().fill_null(0))]
    if matched.null_count:
        offsets = np.r_[0, np.cumsum(matched.is_valid())][offsets]
        matched = matched.drop_null()
    return pa.ListArray.from_arrays(offsets, matched)
