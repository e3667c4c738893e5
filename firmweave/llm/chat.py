"""Render a conversation once per participant, with that participant as the assistant to train on.

All other participants become named users, and system turns are unchanged. Rendering and the
character spans of the loss masks are column expressions; only the optional token ids need Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.llm import arrays
from firmweave.llm.frames import materialize_lookup, sanitize_text
from firmweave.llm.tokenizer_file import TokenizerFile
from firmweave.llm.word_cache import BATCH_BYTES

SYSTEM = "system"
ASSISTANT = "assistant"
USER = "user"
UNKNOWN = "unknown"


@dataclass(frozen=True)
class ChatFormat:
    """Chat template for a turn: ``{start}{role}[ name={name}]``, a newline, the text, ``{end}``.

    Attributes:
        start, end: Markers that delimit a turn, at least two characters each.
        part_turns: Turn numbers per part. Conversations are split into parts to bound row size.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    part_turns: int = 512

    def __post_init__(self) -> None:
        if min(len(self.start), len(self.end)) < 2 or self.part_turns < 1:
            raise ValueError(
                "markers need two characters, and part_turns must be positive"
            )

    def escaped(self, text: Column) -> Column:
        """Escape each marker in ``text`` by inserting a space, to prevent turn injection."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def render_perspectives(
    turns: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Render (``conv_id``, ``turn``, ``role``, ``text``) as one row per part and ``speaker``.

    ``role`` identifies the speaker; every role except ``system`` is a participant in the parts where
    it speaks. Each row has the role-mapped ``messages``, the rendered ``text`` and ``trained_spans``:
    the half-open character ranges of the speaker's own messages, each including its end marker.

    Null text is treated as empty, and a null or blank role as ``unknown``. Rows are deduplicated,
    and ties on turn number are ordered by role and text. Turns with a null number form the null
    ``part``, and those with a null ``conv_id`` form one conversation. A part that is oversized
    because of ties is split into hash buckets identified by ``share``. Empty input and parts with
    only system turns produce no rows. Text is never truncated.
    """
    parts = _split_conversations(turns, chat_format)
    speakers = F.array_remove(F.array_distinct("turns.role"), SYSTEM)

    def to_message(turn: Column) -> Column:
        is_other = (turn.role != SYSTEM) & (turn.role != F.col("speaker"))
        role = (
            F.when(is_other, USER)
            .when(turn.role == SYSTEM, SYSTEM)
            .otherwise(ASSISTANT)
        )
        name = F.when(is_other, turn.role)
        return F.struct(
            role.alias("role"), name.alias("name"), turn.text.alias("content")
        )

    def render_message(message: Column) -> Column:
        name = F.concat(F.lit("name="), F.translate(message["name"], "\r\n", "  "))
        role_label = F.concat_ws(" ", message.role, chat_format.escaped(name))
        header = F.concat(F.lit(chat_format.start), role_label, F.lit("\n"))
        body = F.concat(chat_format.escaped(message.content), F.lit(chat_format.end))
        return F.struct(
            header.alias("header"), body.alias("body"), message.role.alias("role")
        )

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.length + F.length(message.header)
        end = start + F.length(message.body)
        appended = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message.role == ASSISTANT, appended).otherwise(acc.spans)
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start:int,end:int>>")
    initial_acc = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    lines = F.transform(
        "pieces", lambda msg: F.concat(msg.header, msg.body, F.lit("\n"))
    )
    return (
        parts.withColumn("speaker", F.explode(speakers))
        .withColumn("messages", F.transform("turns", to_message))
        .withColumn("pieces", F.transform("messages", render_message))
        .withColumn("text", F.array_join(lines, ""))
        .withColumn(
            "trained_spans", F.aggregate("pieces", initial_acc, accumulate_spans).spans
        )
        .drop("turns", "pieces")
    )


def add_token_masks(rendered: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``input_ids`` and a ``loss_mask`` that is true for tokens inside ``trained_spans``.

    The text is split at span boundaries before encoding, so no token is partially masked and the
    ids decode to the original text.
    """
    tokenizer = TokenizerFile.load(tokenizer_path)
    rendered = rendered.drop("input_ids", "loss_mask")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in arrays.split_text_batches(batches, BATCH_BYTES):
            encoder = encoder or tokenizer.encoder()
            segments = pa.array(
                map(
                    _split_at_spans,
                    batch["text"].to_pylist(),
                    batch["trained_spans"].to_pylist(),
                ),
                pa.list_(pa.string()),
            )
            ids, id_offsets = encoder.ids(segments.values)
            offsets = segments.offsets.to_numpy()
            segment_indices = arrays.concat_ranges(
                np.zeros(batch.num_rows, int), np.diff(offsets)
            )
            mask = np.repeat(segment_indices % 2 == 1, np.diff(id_offsets))
            batch = batch.append_column(
                "input_ids", arrays.to_list_array(ids, id_offsets[offsets])
            )
            yield batch.append_column(
                "loss_mask", arrays.to_list_array(mask, id_offsets[offsets])
            )

    schema = (
        f"{rendered.schema.toDDL()}, input_ids array<int>, loss_mask array<boolean>"
    )
    return rendered.mapInArrow(encode_batches, schema)


def _split_at_spans(text: str, spans: list[dict]) -> list[str]:
    """Split ``text`` at span boundaries. The odd-indexed segments are the spans."""
    boundaries = [
        0,
        *(span[key] for span in spans for key in ("start", "end")),
        len(text),
    ]
    return [text[start:end] for start, end in zip(boundaries, boundaries[1:])]


def _split_conversations(turns: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Collect a sorted ``turns`` array of bounded size per (``conv_id``, ``part``, ``share``)."""
    role = F.coalesce(
        F.nullif(F.trim(F.make_valid_utf8("role")), F.lit("")), F.lit(UNKNOWN)
    )
    df = turns.select(
        "conv_id", F.col("turn").cast("long"), role.alias("role"), sanitize_text("text")
    )
    df = df.withColumn("part", F.floor(F.col("turn") / chat_format.part_turns))
    df = df.withColumn("key", F.xxhash64("conv_id", F.isnull("conv_id"), "part"))

    sizes = df.groupBy("key").agg(
        F.count_distinct(F.xxhash64("turn", "role", "text")).alias("n")
    )
    oversized_parts = sizes.filter(F.col("n") > 2 * chat_format.part_turns).select(
        "key", F.ceil(F.col("n") / chat_format.part_turns).alias("shares")
    )
    bucket = F.pmod(F.xxhash64("turn", "role", "text"), F.coalesce("shares", F.lit(1)))
    return (
        df.join(materialize_lookup(oversized_parts, "overlong"), "key", "left")
        .groupBy("conv_id", "part", bucket.alias("share"))
        .agg(
            F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns")
        )
    )
