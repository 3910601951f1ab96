"""Rebuild conversations from their event logs, and render them as training text with a loss mask.

A log has the columns ``conv_id``, ``turn`` (the message an event applies to), ``seq`` (the event order),
``kind``, ``role`` and ``text``. The event types in ``kind`` are:

- ``message`` starts a new message with a role and its initial text;
- ``delta`` appends streamed text to the turn's latest message;
- ``edit`` replaces that message's text;
- ``regenerate`` resets that message's text, with deltas to follow;
- ``delete`` removes that message.

A turn is rendered as ``<turn>role<text>text</turn>`` plus a newline. In roles and texts, backslashes are
doubled and a backslash is inserted after each delimiter's ``<``, so content cannot be parsed as a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, asc_nulls_last, col, count, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from panelsmith.llm.batches import CHUNK_BYTES, iter_text_chunks
from panelsmith.llm.tables import summary

EVENT_TYPES = ("message", "delta", "edit", "regenerate", "delete")
TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>"
NEEDS_ESCAPE = re.compile(r"\\|<(?=/?turn>|text>)")
ESCAPE_SEQUENCE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
TURN_PATTERN = re.compile(f"{TURN_START}(.*?){TEXT_START}(.*?){TURN_END}\n", re.DOTALL)

SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
TRANSCRIPT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": SPANS_TYPE,
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
DIGEST_OR_PART_SCHEMA = pa.unify_schemas([TRANSCRIPT_SCHEMA, DIGEST_SCHEMA])
# Estimated per-row overhead, excluding text, used to size output batches.
ROW_BYTES = 256


def format_conversations(
    events: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Replay an event log into transcripts: ``conv_id``, ``part``, ``whole``, ``text`` and ``loss_spans``.

    ``loss_spans`` holds end-exclusive code point offsets for the escaped text of each turn in ``loss_roles``.
    A conversation produces one row with ``whole`` set, unless it exceeds ``turns_per_part`` turns. It is then split
    across tasks, and concatenating its rows in ``part`` order (nulls last) gives the full transcript.

    Null roles and texts are treated as empty, and long texts are not truncated. Events with a null turn sort last in
    their conversation, and those with a null ``conv_id`` form one conversation. Within a turn, events apply in ``seq``
    order (nulls last), with duplicates dropped and ties broken by kind (in :data:`EVENT_TYPES` order), role and text.
    An event on a turn with no message starts one, and events with an unknown or null kind are dropped.
    Other columns are ignored, and an empty log gives an empty result.
    """
    valid_df = events.where(col("kind").isin(*EVENT_TYPES)).selectExpr(
        "bigint(conv_id) AS conv_id",
        f"bigint(turn) div {int(turns_per_part)} AS part",
        "turn",
        "seq",
        "kind",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    sort_keys = [
        "turn",
        asc_nulls_last("seq"),
        array_position(lit(list(EVENT_TYPES)), col("kind")),
        "role",
        "text",
    ]
    marked_df = valid_df.unionByName(
        _multipart_marker_rows(valid_df), allowMissingColumns=True
    )
    sorted_df = marked_df.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", *sort_keys
    )
    return sorted_df.mapInArrow(
        partial(_render_transcript_batches, frozenset(loss_roles)),
        from_arrow_schema(TRANSCRIPT_SCHEMA),
    )


def compute_transcript_digests(transcripts: DataFrame) -> DataFrame:
    """Parse rendered conversations and compute SHA-256 digests of their turns and loss span text.

    ``turns_sha256`` covers each turn's role, newline, text and newline; ``loss_chars`` and ``loss_sha256`` cover
    the unescaped text in the loss spans. Single-part conversations are hashed in one pass before the shuffle. A digest
    must be computed sequentially, so all parts of a multipart conversation are streamed through one task.
    """
    partial_df = transcripts.mapInArrow(
        _digest_single_part_conversations, from_arrow_schema(DIGEST_OR_PART_SCHEMA)
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("part")
    )
    return sorted_df.mapInArrow(
        _digest_multipart_conversations, from_arrow_schema(DIGEST_SCHEMA)
    )


def escape(text: str) -> str:
    """Escape backslashes and turn delimiters. :func:`unescape` restores the original text."""
    return NEEDS_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return ESCAPE_SEQUENCE_PATTERN.sub(r"\1", text)


def parse_transcript(text: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into one ``(role, text)`` pair per turn."""
    return [
        (unescape(role), unescape(body)) for role, body in TURN_PATTERN.findall(text)
    ]


@dataclass
class _Message:
    role: str
    pieces: list[str] = field(default_factory=list)
    deleted: bool = False


def _replay_events(events: Iterable[dict]) -> Iterator[tuple[str, str]]:
    """Yield the final role and text of each message. Events must be sorted by ``turn`` and ``seq``."""
    for _, turn_events in groupby(events, itemgetter("turn")):
        messages: list[_Message] = []
        for event, _duplicates in groupby(turn_events):
            if event["kind"] == "message" or not messages:
                messages.append(_Message(event["role"]))
            if event["kind"] == "delta":
                messages[-1].pieces.append(event["text"])
            else:
                messages[-1] = _Message(
                    messages[-1].role,
                    [event["text"]],
                    deleted=event["kind"] == "delete",
                )
        yield from (
            (message.role, "".join(message.pieces))
            for message in messages
            if not message.deleted
        )


def _render(messages: Iterable[tuple[str, str]], loss_roles: frozenset[str]) -> dict:
    segments, spans, offset = [], [], 0
    for role, text in messages:
        prefix = f"{TURN_START}{escape(role)}{TEXT_START}"
        body = escape(text)
        suffix = f"{TURN_END}\n"
        if role in loss_roles:
            spans.append((offset + len(prefix), offset + len(prefix) + len(body)))
        segments += [prefix, body, suffix]
        offset += len(prefix) + len(body) + len(suffix)
    return {"text": "".join(segments), "loss_spans": spans}


def _multipart_marker_rows(events: DataFrame) -> DataFrame:
    """Return ``(conv_id, part)`` markers for multipart conversations. Their ``kind`` is null after the union."""
    parts_df = events.select("conv_id", "part").distinct()
    multipart_df = (
        summary(parts_df, ["conv_id"], parts=count("*"))
        .where("parts > 1")
        .selectExpr("conv_id AS long_id")
    )
    return parts_df.join(multipart_df, expr("conv_id <=> long_id"), "semi")


def _render_transcript_batches(
    loss_roles: frozenset[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def render_part(conv_id: int | None, part: int | None, rows: list[dict]) -> dict:
        events = [row for row in rows if row["kind"]]
        return {
            "conv_id": conv_id,
            "part": part,
            "whole": len(events) == len(rows),
            **_render(_replay_events(events), loss_roles),
        }

    grouped_rows = groupby(_rows(batches), itemgetter("conv_id", "part"))
    return _rows_to_batches(
        (render_part(*key, list(rows)) for key, rows in grouped_rows), TRANSCRIPT_SCHEMA
    )


def _digest_single_part_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def digest_if_single_part(row: dict) -> dict:
        return (
            {"conv_id": row["conv_id"], "whole": True, **_compute_digest([row])}
            if row["whole"]
            else row
        )

    return _rows_to_batches(
        map(digest_if_single_part, _rows(batches)), DIGEST_OR_PART_SCHEMA
    )


def _digest_multipart_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        for (conv_id, is_single_part), rows in groupby(
            _rows(batches), itemgetter("conv_id", "whole")
        ):
            yield from (
                rows
                if is_single_part
                else [{"conv_id": conv_id, **_compute_digest(rows)}]
            )

    return _rows_to_batches(iter_digests(), DIGEST_SCHEMA)


def _compute_digest(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        messages = parse_transcript(part["text"])
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in messages).encode()
        )
        loss_hash.update(loss_text.encode())
        counts["n_turns"] += len(messages)
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(part["text"])
    return {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for chunk in iter_text_chunks(batches) for row in chunk.to_pylist())


def _rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += ROW_BYTES + len(row.get("text") or "")
        if buffer_size >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
