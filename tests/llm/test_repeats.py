"""Tests for substring deduplication against a brute-force reference that tracks every window seen."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from panelsmith.llm import queries
from panelsmith.llm.phrases import PhraseParser
from panelsmith.llm.repeats import deduplicate_substrings, remove_repeats
from tests.llm.corpora import (
    resolve_documents_by_id,
    apply_random_edits,
    make_edge_case_rows,
    generate_random_text,
    stored,
    table,
)
from tests.support import assert_same_rows


def brute_force_repeats(docs, length):
    seen, rows = set(), []
    for doc_id, text in sorted(docs.items()):
        data = text.encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                mask[start : start + length] = b"x" * length
            seen.add(window)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte for byte, masked in zip(data, mask, strict=True) if not masked
                ),
            )
        )
    return rows


@pytest.mark.parametrize(
    ("length", "modulus", "bucket_size"),
    [(100, 64, 1000), (100, 64, 2), (24, 4, 3), (12, 1000, 1000), (1, 1, 9)],
)
def test_matches_brute_force_on_repetitive_texts(
    spark, as_if_huge, length, modulus, bucket_size
):
    rng = random.Random(length)
    original = generate_random_text(rng, 300)
    texts = [apply_random_edits(rng, original, rng.randint(0, 12)) for _ in range(30)]
    texts += [
        "".join(rng.choices("a\0é", [20, 2, 1], k=rng.randint(0, 900)))
        for _ in range(30)
    ]
    docs = dict(zip(rng.sample(range(-99, 99), len(texts)), texts, strict=True))
    result = remove_repeats(table(spark, docs.items()), length, modulus, bucket_size)
    assert_same_rows(result, brute_force_repeats(docs, length))


def test_handles_edge_case_rows_and_minimum_length_passages(spark):
    passage = generate_random_text(random.Random(5), 50)[:100]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [passage[:50], passage[50:], passage, f"[{passage[:99]}]", f"<{passage}>"],
            60,
        ),
    ]
    expected = brute_force_repeats(resolve_documents_by_id(rows), 100)
    assert [len(deduped) for doc_id, *_, deduped in expected if 62 <= doc_id <= 64] == [
        100,
        101,
        2,
    ]
    assert_same_rows(remove_repeats(table(spark, rows)), expected)


def test_job_matches_brute_force_on_sample_data(spark, sample_tables):
    rows = brute_force_repeats(
        resolve_documents_by_id(stored(sample_tables, "documents", "doc_id", "text")),
        100,
    )
    expected = [
        (doc_id, n, n - len(deduped), len(spans), hashlib.sha256(deduped).hexdigest())
        for doc_id, n, spans, deduped in rows
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_tables), expected)


def test_every_window_starts_in_exactly_one_phrase():
    texts = [
        generate_random_text(random.Random(size), size)
        for size in (0, 5, 30, 20_000, 100)
    ]
    chunks = list(PhraseParser(100, 64).parse(pa.array(texts)))
    rows, starts, windows = (
        np.concatenate([chunk[name] for chunk in chunks])
        for name in ("row", "start", "windows")
    )
    covered = [
        (row, start + offset)
        for row, start, n in zip(rows, starts, windows, strict=True)
        for offset in range(n)
    ]
    assert covered == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - 99)
    ]
    assert len(rows) < len(covered) / 25


def test_parsing_is_independent_of_preceding_texts():
    def get_last_text_contexts(*texts):
        chunks = PhraseParser(100, 64).parse(pa.array(texts))
        return np.concatenate(
            [chunk["context"][chunk["row"] == len(texts) - 1] for chunk in chunks]
        ).tolist()

    long_text = generate_random_text(random.Random(0), 20_000)
    assert get_last_text_contexts(long_text) == get_last_text_contexts(
        "short", "x" * 12_345, long_text
    )


def test_deduplication_preserves_character_boundaries_and_schema(spark):
    # In UTF-8, "é" and "ũ" share their last byte and "é" and "è" their first, so byte-level removal would leave "Ũ" in the second text.
    texts = {
        1: "é once upon a time é",
        2: "aũ once upon a time èb",
        3: "once upon a time",
        4: None,
        5: "",
        6: "time",
    }
    docs = table(
        spark, [*texts.items(), (6, "time"), (None, "no document"), (7, "z" * 50_000)]
    )
    deduped_df = deduplicate_substrings(docs, length=16)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"), (texts | {2: "ab", 3: "", 7: "z"}).items()
    )
    assert deduplicate_substrings(docs.limit(0)).isEmpty()
