"""Tests for event log replay and chat template round trips. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
from itertools import product

from panelsmith.llm.chat import (
    escape,
    format_conversations,
    parse_transcript,
    compute_transcript_digests,
    unescape,
)
from tests.llm.corpora import table
from tests.support import assert_same_rows, collect_rows

EVENT_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
TEXT_FRAGMENTS = ["\\", "<", "turn>", "</turn>\n", "<text>", "😀", "\n"]
EDGE_CASE_TEXTS = [
    "".join(fragments)
    for length in range(4)
    for fragments in product(TEXT_FRAGMENTS, repeat=length)
]


def collect_parsed_transcripts(spark, events):
    transcripts = format_conversations(table(spark, events, EVENT_SCHEMA)).collect()
    return {(row.conv_id, row.part): parse_transcript(row.text) for row in transcripts}


def test_applies_deltas_edits_regenerations_and_deletions(spark):
    event_log = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", "Wh"),
        (1, "delta", None, "at?"),
        (0, "edit", None, "Hello"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Hi"),
        (2, "message", "user", "Oops"),
        (1, "delta", None, "!"),
        (1, "delta", None, "!"),
        (2, "delete", None, None),
    ]
    events = [(1, turn, seq, *event) for seq, (turn, *event) in enumerate(event_log)]
    expected_text = "<turn>user<text>Hello</turn>\n<turn>assistant<text>Hi!!</turn>\n"
    redelivered = [*reversed(events), *events[4:6]]
    transcripts_df = format_conversations(table(spark, redelivered, EVENT_SCHEMA))
    assert collect_rows(transcripts_df) == [
        (1, 0, True, expected_text, [{"start": 50, "end": 54}])
    ]


def test_handles_nulls_ties_and_unknown_events(spark):
    events = [
        (None, None, None, "message", None, None),
        (2, 0, 5, "delta", "assistant", "b"),
        (2, 0, 5, "delta", "assistant", "a"),
        (2, 0, None, "delta", None, "c"),
        (2, 0, 6, "typing", None, "x"),
        (2, 0, 7, None, None, "x"),
        (2, 1, 8, "message", "user", "again"),
        (2, 1, 9, "message", "user", "again"),
    ]
    expected = {
        (None, None): [("", "")],
        (2, 0): [("assistant", "abc"), ("user", "again"), ("user", "again")],
    }
    assert collect_parsed_transcripts(spark, events) == expected
    assert compute_transcript_digests(
        format_conversations(table(spark, [], EVENT_SCHEMA))
    ).isEmpty()


def test_escaping_removes_markers_and_is_reversible():
    for text in EDGE_CASE_TEXTS:
        assert unescape(escape(text)) == text
        assert not any(
            marker in escape(text) for marker in ("<turn>", "<text>", "</turn>")
        )


def test_long_edge_case_conversation_is_split_into_parts_and_round_trips(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 300_000]
    turns = [
        (("user", "assistant", "assistant<text>")[index % 3], text)
        for index, text in enumerate(texts)
    ]
    events = [(1, index - 40, 0, "message", *turn) for index, turn in enumerate(turns)]
    transcripts_df = format_conversations(
        table(spark, events, EVENT_SCHEMA), turns_per_part=16
    )
    part_lengths = [
        len(text) for (text,) in collect_rows(transcripts_df.select("text"))
    ]
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(texts[1::3])
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (full_text, assistant_text)
    ]
    assert len(part_lengths) > 20
    expected = (
        1,
        len(turns),
        digests[0],
        len(assistant_text),
        digests[1],
        sum(part_lengths),
    )
    assert_same_rows(compute_transcript_digests(transcripts_df), [expected])
