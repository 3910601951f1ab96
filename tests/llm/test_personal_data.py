"""Tests for detecting and redacting plain and obfuscated PII. All addresses and numbers here are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from panelsmith.llm import queries
from panelsmith.llm.personal_data import find_spans, redact_personal_data
from tests.llm.corpora import make_edge_case_rows, stored, table
from tests.support import assert_same_rows, physical_plan

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, text):
    digits = [int(digit) for digit in re.findall("[0-9]", text)]
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + index % 2)) for index, digit in enumerate(reversed(digits))
        )
        return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def find_pii_with_regex(text):
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_plain_spans_match_reference_regexes_on_random_text():
    rng, seen_kinds = random.Random(0), set()
    fragments = [*"a@._- +(07１é", "@b.c", "25.", "256", "4111", "0042 ", " dot "]
    for _ in range(20_000):
        text = "".join(
            rng.choices(
                fragments, [rng.random() ** 4 for _ in fragments], k=rng.randint(0, 24)
            )
        )
        expected = find_pii_with_regex(text)
        assert [span[:3] for span in find_spans(text) if not span[3]] == expected
        seen_kinds.update(kind for kind, *_ in expected)
    assert seen_kinds == set(PATTERNS)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jo.doe [at] example [dot] com"),
        ("email", "jo(AT)example(DOT)com"),
        ("email", "jo dot doe at mail dot example dot com"),
        ("email", "jo at example {.} com"),
        ("email", "jо＠exаmple．cοm"),
        ("email", "jo\u200b@exam\u00adple.com"),
        ("email", "ﬁ_at_example_dot_ﬁ"),
        ("email", "&#106;o&#x40;example&period;co&#109;"),
        ("email", "jo%40example%2Ecom"),
        ("email", "jo @ mail . example . com"),
        ("email", "jo AT example.com"),
        ("email", "j\u0336o\u0336@e\u0336xample.com"),
        ("ip", "l92.O.2.I7"),
        ("ip", "one ninety-two dot zero dot two dot seventeen"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot One Seven"),
        ("card", "four one one one 1111 １１１１ one-one-one-one"),
        ("card", "4l11 1111 11I1 111l"),
        ("card", "forty-one eleven double one eleven 1111 one triple one"),
        ("phone", "plus one triple five five fifty five oh one double nine"),
        ("phone", "+1 555 555 O199"),
        ("phone", "plus one (555) five five five dash ٠١٩٩"),
    ],
)
def test_obfuscated_identifier_maps_to_original_offsets(kind, disguised):
    text = f"😀 three ﬂags\u200b [at] é: {disguised}, and two more"
    spans = [
        (span_kind, text[start:end], is_obfuscated)
        for span_kind, start, end, is_obfuscated in find_spans(text)
    ]
    assert spans == [(kind, disguised, True)]


def test_ignores_prose_and_preserves_plain_spans():
    assert not find_spans(
        "Look at example.com at nine. One or two met at the dot on the map, at five plus six."
    )
    assert not find_spans(
        "Oh, LOOK AT example.com: 40% off, double or nothing, twenty-one lots @ ten . Go &#0; &#x1;"
    )
    assert find_spans("two: jo dot doe@example.com") == [
        ("email", 5, 27, True),
        ("email", 12, 27, False),
    ]
    assert find_spans("two: doe@example.com") == [("email", 5, 20, False)]


def test_spans_stay_in_bounds_on_random_obfuscated_text():
    rng, seen_kinds = random.Random(1), set()
    fragments = [
        *"aOl4 .+\u200b\u0336ﬁ",
        *" at | dot |com| AT | @ | . |&#64;|&#1;|%2e|oh |double |forty-|one ".split(
            "|"
        ),
    ]
    fragments += ["two dot ", "2O.", "4l11", "OO42 "]
    for _ in range(20_000):
        text = "".join(
            rng.choices(
                fragments, [rng.random() ** 4 for _ in fragments], k=rng.randint(0, 30)
            )
        )
        spans = find_spans(text)
        assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)
        assert [span[:3] for span in spans if not span[3]] == find_pii_with_regex(text)
        seen_kinds.update(kind for kind, *_, is_obfuscated in spans if is_obfuscated)
    assert seen_kinds == set(PATTERNS)


def test_scans_long_repetitive_text_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "a",
        "1",
        "1.",
        "a@",
        "+1(",
        " ",
        "one ",
        "\u200b",
        " at a",
        "l",
        "1l",
        "&#1",
        " @ a . ",
        "a AT a.",
    ):
        find_spans(fragment * 100_000)
    assert time.process_time() - start_time < 20


def test_redaction_keeps_every_row_and_merges_overlapping_spans(spark):
    pii_rows = [
        (90, "😀 jo [at] example [dot] com, 192.0.2.1@example.com or +1 555 555 0199.")
    ]
    docs_df = table(spark, [*make_edge_case_rows(), *pii_rows])
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [*make_edge_case_rows(), (90, "😀 [EMAIL], [IP] or [PHONE].")],
    )


def test_job_matches_reference_regexes_on_sample_data(spark, sample_tables):
    expected = []
    for doc_id, text in stored(sample_tables, "documents", "doc_id", "text"):
        spans = find_pii_with_regex(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
                serialised_spans,
                0,
            )
        )
    result_df = queries.personal_data(spark, sample_tables)
    assert physical_plan(result_df).count("find_personal_data(") == 1
    assert_same_rows(result_df, expected)
