"""Format conversations for training and compute their loss masks.

The chat template is compiled once and applied per turn, so arbitrarily long conversations can be
split across tasks. Control strings in messages are escaped so they cannot end or inject a turn.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import (
    MAX_BATCH_ROWS,
    arrow_schema,
    split_batches_by_rows,
    to_batch,
    iter_rows,
)
from tablewright.llm.expressions import or_empty
from tablewright.llm.template_compiler import compile_template
from tablewright.operators.ordering import asc
from tablewright.operators.slicing import (
    OrderedGroups,
    ordered_groups,
    row_count,
    total,
)

_SEGMENT_FIELDS = (
    "position bigint, text string, loss_spans array<struct<start: long, end: long>>"
)
_CHATML_TURN = r"(?s)<\|im_start\|>((?:[^\\\n]++|\\.)*+)\n(.*?)<\|im_end\|>\n"
# Long conversations are sliced by turn, role and a text prefix of this many characters.
_SORT_PREFIX_LENGTH = 32


@dataclass(frozen=True)
class ChatFormat:
    """A chat template and the control strings that must be escaped in messages."""

    template: str
    controls: Sequence[str]

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters and cannot hold a backslash"
            )

    def escaper(self) -> Callable[[str], str]:
        """Return a function that escapes backslashes and control strings.

        It doubles each backslash and inserts one after the first character of each control string.
        Matching is case-insensitive so that template filters cannot recreate a control string.
        """
        alternatives = "|".join(map(re.escape, ["\\", *self.controls]))
        escape_pattern = re.compile(f"(?={alternatives}).", re.IGNORECASE | re.DOTALL)
        return lambda text: escape_pattern.sub(r"\g<0>\\", text)


CHATML = ChatFormat(
    r"""
    {%- for message in messages -%}
        {{ '<|im_start|>' + message.role + '\n' }}
        {%- if message.role == 'assistant' -%}
            {% generation %}{{ message.content }}{% endgeneration %}
        {%- else -%}
            {{ message.content }}
        {%- endif -%}
        {{ '<|im_end|>' + '\n' }}
    {%- endfor -%}
    {%- if add_generation_prompt -%}
        {{ '<|im_start|>assistant\n' }}
    {%- endif -%}
    """,
    ("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)


def format_turns(
    turns: DataFrame, chat_format: ChatFormat = CHATML, **template_vars: object
) -> DataFrame:
    """Render each row of ``turns`` (conv_id, turn, role, text) as a segment of its conversation.

    Returns ``conv_id``, a zero-based ``position``, ``text`` and ``loss_spans`` (code point offsets
    into ``text``). Concatenating the segments by position gives the formatted conversation.
    ``template_vars`` are passed to the template; ``add_generation_prompt`` defaults to false.

    Null roles and texts are treated as empty strings. Rows are ordered by turn (nulls last), role
    and text, and duplicates are kept. Rows with a null id form a single conversation. Other
    columns are ignored.
    """
    return _render_segments(_order_turns(turns), chat_format, template_vars)


def join_segments(segments: DataFrame) -> DataFrame:
    """Concatenate segments into one row of ``text`` and ``loss_spans`` per conversation.

    Each conversation must fit in a single row.
    """
    length = F.length("text")
    ordered_segments = ordered_groups(segments, ["conv_id"], [asc("position")])
    offset = F.col("end") - length
    shifted = F.transform(
        "loss_spans",
        lambda span: F.struct(
            *[(span[name] + offset).alias(name) for name in ("start", "end")]
        ),
    )
    parts = F.sort_array(
        F.collect_list(F.struct("position", "text", shifted.alias("spans")))
    )
    return (
        ordered_segments.with_running(end=total(length))
        .rows()
        .groupBy("conv_id")
        .agg(parts.alias("parts"))
        .select(
            "conv_id",
            F.array_join("parts.text", "").alias("text"),
            F.flatten("parts.spans").alias("loss_spans"),
        )
    )


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_chatml(text: Column) -> Column:
    """Parse ``CHATML`` text into an array of messages with unescaped ``role`` and ``text``."""

    def build_message(role: Column, content: Column) -> Column:
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    roles, contents = (
        F.regexp_extract_all(text, F.lit(_CHATML_TURN), group) for group in (1, 2)
    )
    return F.zip_with(roles, contents, build_message)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate the text covered by the loss spans, without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substring(text, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` as ``CHATML``, parse the output and compute digests per conversation.

    ``turns_sha256`` hashes the newline-terminated role and text of all ``n_turns`` turns;
    ``loss_sha256`` hashes the ``loss_chars`` characters in the loss mask. Partial hashes cannot be
    merged, so each conversation streams through a single task in constant memory.
    """
    conversations = _order_turns(turns)
    segments = _render_segments(conversations, CHATML, {})
    # Row numbering has already co-located each unsliced conversation in a single partition.
    if conversations.is_sliced:
        segments = segments.repartition("conv_id")
    schema_ddl = (
        f"{_id_field(turns)}, n_turns bigint, turns_sha256 string, "
        "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    schema = arrow_schema(schema_ddl)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(iter_rows(batches), itemgetter(0))
        rows = ((conv_id, *_compute_digest(group)) for conv_id, group in conversations)
        while batch_rows := list(islice(rows, MAX_BATCH_ROWS)):
            yield to_batch(batch_rows, schema)

    text = F.col("text")
    return (
        segments.sortWithinPartitions("conv_id", "position")
        .select(
            "conv_id",
            parse_chatml(text).alias("messages"),
            extract_loss_text(text, F.col("loss_spans")).alias("learned"),
            F.length(text).alias("length"),
        )
        .mapInArrow(digest_partition, schema_ddl)
    )


def _order_turns(turns: DataFrame) -> OrderedGroups:
    normalized_turns = turns.select(
        "conv_id",
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    ).withColumn("prefix", F.left("text", F.lit(_SORT_PREFIX_LENGTH)))
    sort_keys = [asc("turn"), asc("role"), asc("prefix")]
    conversations = ordered_groups(normalized_turns, ["conv_id"], sort_keys)
    return replace(conversations, order=[*sort_keys, asc("text")])


def _render_segments(
    conversations: OrderedGroups, chat_format: ChatFormat, template_vars: dict
) -> DataFrame:
    render = compile_template(
        chat_format.template, **{"add_generation_prompt": False} | template_vars
    )
    escape = chat_format.escaper()
    schema_ddl = f"{_id_field(conversations.rows())}, {_SEGMENT_FIELDS}"
    schema = arrow_schema(schema_ddl)

    def render_turn(
        conv_id: object, role: str, text: str, position: int, is_last: bool
    ) -> tuple:
        escaped_role = escape(role).replace("\n", "\\\n")
        return conv_id, position, *render(escaped_role, escape(text), position, is_last)

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches):
            yield to_batch([render_turn(*turn) for turn in iter_rows([batch])], schema)

    return (
        conversations.with_running(number=row_count())
        .with_totals(turns=row_count())
        .rows()
        .selectExpr(
            "conv_id",
            "role",
            "text",
            "number - 1 AS position",
            "number = turns AS last",
        )
        .mapInArrow(render_partition, schema_ddl)
    )


def _id_field(df: DataFrame) -> str:
    return f"conv_id {dict(df.dtypes)['conv_id']}"


def _compute_digest(segments: Iterator[tuple]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, messages, loss_text, length in segments:
        for message in messages:
            turns_hash.update(f"{message['role']}\n{message['text']}\n".encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(messages)
        loss_chars += len(loss_text)
        formatted_chars += length
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
