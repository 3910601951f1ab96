"""Tests for Wu-Manber contamination search against a brute-force sliding-window reference."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from panelsmith.llm.contamination import drop_contaminated, find_contamination
from panelsmith.llm.wu_manber import PatternSet
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_rows,
    generate_random_text,
    table,
)
from tests.support import assert_same_rows, physical_plan

ITEM_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items, window_size):
    windows = {}
    for item_id, item_words in ((item_id, words(text)) for item_id, text in items):
        for start in range(max(len(item_words) - window_size + 1, bool(item_words))):
            windows.setdefault(
                tuple(item_words[start : start + window_size]), set()
            ).add(item_id)
    results = []
    for doc_id, text in rows:
        doc_words = words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, windows)):
            for start in range(len(doc_words) - length + 1):
                if item_ids := windows.get(tuple(doc_words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(doc_words),
                sorted(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


@pytest.mark.parametrize(("window", "part_bytes"), [(10, 1 << 20), (4, 900)])
def test_matches_brute_force_on_edge_cases_and_varied_item_lengths(
    spark, window, part_bytes
):
    rng = random.Random(window)
    items = [(length, generate_random_text(rng, length, 30)) for length in range(30)]
    items += [
        (None, "One, two"),
        (40, None),
        (41, "?!"),
        (29, "É"),
        (100, items[20][1]),
        (101, "ab " * 12),
        items[12],
    ]
    passages = [
        apply_random_edits(rng, text, rng.randint(0, 2)).upper().replace(" ", "-_")
        for _, text in items[3:30]
    ]
    rows = [
        *make_edge_case_rows(),
        *[
            (
                70,
                f"{generate_random_text(rng, 200, 30)} {passage}. {generate_random_text(rng, 9)}",
            )
            for passage in passages
        ],
    ]
    result_df = find_contamination(
        table(spark, rows), table(spark, items, ITEM_SCHEMA), window, part_bytes
    )
    expected = brute_force_contamination(rows, items, window)
    assert_same_rows(
        result_df.select("doc_id", "n_words", "hit_words", "item_ids"), expected
    )


def test_windows_do_not_span_documents_and_clean_rows_are_unchanged(spark):
    docs_df = (
        table(spark, [(1, "a b"), (2, "c d"), (3, "x a b c d")])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    clean_df = drop_contaminated(docs_df, table(spark, [(1, "a b c d")], ITEM_SCHEMA))
    assert clean_df.collect() == docs_df.filter("doc_id < 3").collect()
    assert drop_contaminated(docs_df, table(spark, [], ITEM_SCHEMA)).count() == 3


def test_searches_documents_once_without_shuffle(spark):
    result_df = find_contamination(
        spark.range(9).selectExpr("string(id) AS text"),
        table(spark, [(1, "7")], ITEM_SCHEMA),
    )
    assert physical_plan(result_df).count(
        "search_benchmark("
    ) == 1 and "Exchange" not in physical_plan(result_df)


def test_shift_table_skips_most_positions():
    random_ints = np.random.default_rng(0).integers
    assert (
        len(
            PatternSet.of(random_ints(1, 999, (2000, 10))).possible_ends(
                random_ints(1, 999, 100_000)
            )
        )
        < 1000
    )
