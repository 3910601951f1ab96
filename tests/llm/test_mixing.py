"""Tests for source mixing against target sizes computed with exact fractions."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from panelsmith.llm import queries
from panelsmith.llm.mixing import cycled_weights, named_weights, plan_mix
from tests.llm.corpora import (
    resolve_documents_by_id,
    make_edge_case_rows,
    generate_random_text,
    stored,
    table,
)
from tests.support import assert_same_rows, physical_plan, collect_rows, settings


def words(text):
    return len((text or "").encode().split())


def compute_target_sizes(sizes, weights):
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = Fraction(
            sum(sizes.values()) - sum(capped.values()),
            sum(weights[source] for source in uncapped),
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def assert_meets_targets(allocations):
    sizes, sampled_words = Counter(), Counter()
    for row in allocations:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    expected = compute_target_sizes(sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))))
    for row in allocations:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(expected[row.source])),
        )
        assert 0 <= row.taken <= 3 * row.size
    assert all(abs(sampled_words[source] - expected[source]) <= 0.5 for source in sizes)
    assert (
        max(
            Counter(
                row.source for row in allocations if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


def test_handles_edge_case_rows_and_caps_upsampling_of_small_sources(spark, as_if_huge):
    rng = random.Random(3)
    sources = ["hot"] * 30 + ["warm"] * 10 + ["", "Z", "～", "😀", None]
    rows = [
        (doc_id, generate_random_text(rng, rng.randint(0, 900)), rng.choice(sources))
        for doc_id in range(100, 400)
    ]
    rows += [
        *[(*row, "odd") for row in make_edge_case_rows()],
        (999, None, "without words"),
    ]
    docs_df = table(spark, rows, "doc_id long, text string, source string")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mix = plan_mix(docs_df, cycled_weights([5, 2, 1]))
    allocations = mix.shares().collect()
    texts = resolve_documents_by_id(row[:2] for row in rows)
    assert {row.doc_id: row.size for row in allocations} == {
        doc_id: words(text) for doc_id, text in texts.items()
    }
    assert_meets_targets(allocations)

    mixed_df = mix.documents()
    sampled_words = Counter()
    assert set(mixed_df.columns) == set(
        docs_df.columns
    ) and "Python" not in physical_plan(mixed_df)
    for doc_id, text in collect_rows(mixed_df.select("doc_id", "text")):
        assert texts[doc_id].startswith(text)
        sampled_words[doc_id] += words(text)
    assert sampled_words == {row.doc_id: row.taken for row in allocations if row.taken}


def test_applies_named_weights_with_reduced_budget(spark):
    rows = [(1, "a " * 100, "books"), (2, "b " * 100, None), (3, "c " * 200, "unnamed")]
    docs_df = table(spark, rows, "doc_id long, text string, source string")
    mix = plan_mix(docs_df, named_weights({"books": 3, None: 1}), 0.5)
    expected = [
        (1, 0, "a " * 100),
        (1, 1, ("a " * 50).strip()),
        (2, 0, ("b " * 50).strip()),
    ]
    assert_same_rows(mix.documents().select("doc_id", "epoch", "text"), expected)


def test_job_meets_targets_and_is_deterministic(spark, sample_tables):
    allocations = queries.source_mix(spark, sample_tables).collect()
    assert_meets_targets(allocations)
    texts = stored(sample_tables, "documents", "doc_id", "text")
    assert {row.doc_id: row.size for row in allocations} == {
        doc_id: words(text) for doc_id, text in texts
    }
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_same_rows(queries.source_mix(spark, sample_tables), allocations)
