"""Format conversations as training text, with a loss mask over the spans the model should generate."""

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.columns import null_safe_join_key
from rollbook.llm.templates import ChatTemplate, Turn, unescape
from rollbook.operators.joins import skew_join
from rollbook.operators.ranking import rank_first
from rollbook.sources.scratch import materialize

CONTROL_STRINGS = ("<turn>", "<text>", "</turn>")
TAGGED_TURNS_TEMPLATE = r"""
{%- for message in messages -%}
    <turn>{{ message.role | escape }}<text>
    {%- if message.role == trained_role -%}
        {% generation %}{{ message.content | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.content | escape }}
    {%- endif -%}
    </turn>{{ '\n' }}
{%- endfor -%}
{%- if add_generation_prompt -%}
    <turn>{{ trained_role | escape }}<text>
{%- endif -%}
"""

_TAGGED_TURN_PATTERN = re.compile("<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_BATCH_ROWS = 256


def build_tagged_turns_template(add_generation_prompt: bool = False) -> ChatTemplate:
    """Build the standard template, which round-trips exactly and trains on assistant messages."""
    return ChatTemplate(
        TAGGED_TURNS_TEMPLATE,
        CONTROL_STRINGS,
        trained_role="assistant",
        add_generation_prompt=add_generation_prompt,
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate, part_turns: int = 256
) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) as (conv_id, part, text, loss_spans).

    Conversations longer than ``part_turns`` turns are sorted and rendered across multiple tasks, in
    parts numbered from 0 that concatenate to the full text. ``loss_spans`` holds the [start, end)
    code point ranges of a part that lie inside generation markers.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows become duplicate turns. Rows with a null id form one conversation.
    A turn's text is never split or truncated. Other columns are ignored, and empty input gives
    empty output.
    """
    message = "struct(turn IS NULL, turn, coalesce(role, '') AS role, coalesce(text, '') AS text)"
    rows = turns.selectExpr(
        "bigint(conv_id)",
        f"{null_safe_join_key('conv_id')} AS key",
        f"{message} AS message",
    )
    oversized_keys = (
        rows.groupBy("key").count().where(f"count > {part_turns}").select("key")
    )
    oversized_keys = materialize(oversized_keys, "conversations")
    single_part = skew_join(rows, oversized_keys, ["key"], "left_anti").selectExpr(
        "conv_id", "0L AS part", "bigint(NULL) AS length", "message"
    )
    multi_part = rank_first(
        skew_join(rows, oversized_keys, ["key"], "left_semi"), "message", [], ["key"]
    )
    multi_part = multi_part.selectExpr(
        "conv_id", f"(rank - 1) div {part_turns}", "ranked", "message"
    )
    return (
        single_part.union(multi_part)
        .groupBy("conv_id", "part", "length")
        .agg(F.expr("sort_array(collect_list(message)) AS messages"))
        .selectExpr(
            "conv_id",
            "part",
            f"part * {part_turns} AS first",
            "coalesce(length, size(messages)) AS length",
            "messages.role AS roles",
            "messages.text AS texts",
        )
        .mapInArrow(
            partial(_render, template=template), from_arrow_schema(_FORMATTED_SCHEMA)
        )
    )


def digest_formatted_conversations(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation digests using only ``build_tagged_turns_template`` rendered output.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is sequential, so a
    conversation's parts stream through a single task, which keeps only a few in memory at a time.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(_digest_conversations, from_arrow_schema(_DIGEST_SCHEMA))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(offset, _BATCH_ROWS).to_pylist()


def _to_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk), schema.types)), schema=schema
        )


def _render(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    def render_part(row: dict) -> tuple:
        messages = enumerate(zip(row["roles"], row["texts"]), row["first"])
        turns = [
            Turn(role, text, index, row["length"]) for index, (role, text) in messages
        ]
        return row["conv_id"], row["part"], *template.render(turns)

    return _to_batches(map(render_part, _iter_rows(batches)), _FORMATTED_SCHEMA)


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    conversations = groupby(_iter_rows(batches), lambda part: part["conv_id"])
    return _to_batches(
        ((conv_id, *_digest_parts(parts)) for conv_id, parts in conversations),
        _DIGEST_SCHEMA,
    )


def _digest_parts(parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        for role, text in _TAGGED_TURN_PATTERN.findall(part["text"]):
            turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
