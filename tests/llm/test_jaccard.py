"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from panelsmith.llm import jaccard, queries
from panelsmith.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from panelsmith.llm.parity import Similarity, build_bit_sketches
from tests.llm.corpora import (
    resolve_documents_by_id,
    apply_random_edits,
    make_edge_case_rows,
    generate_random_text,
    stored,
    table,
)
from tests.support import assert_same_rows


def shingles(text, shingle_size):
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_similar_pairs(shingle_sets, threshold_pct):
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        if 100 * (overlap := len(a & b)) >= threshold_pct * (len(a) + len(b) - overlap)
    ]


def brute_force_duplicate_groups(docs, shingle_size, threshold_pct):
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in docs.items()
    }
    groups = {doc_id: {doc_id} for doc_id in docs}
    for left_id, right_id in find_similar_pairs(shingle_sets, threshold_pct):
        if groups[left_id] is not groups[right_id]:
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return [(doc_id, len(shingle_sets[doc_id]), min(groups[doc_id])) for doc_id in docs]


def generate_near_duplicates(seed):
    """Generate groups of edited copies above and below the similarity threshold, sized near band boundaries."""
    rng = random.Random(seed)
    originals = [
        generate_random_text(rng, num_words) for num_words in (12, 18, 34, 66, 130, 258)
    ]
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 2 + len(text) // 200))
        for text in originals
        for _ in range(40)
    ]
    return dict(zip(rng.sample(range(1000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("words", "percent", "block_size"), [(3, 90, 3), (5, 80, 8), (1, 60, 256)]
)
def test_matches_brute_force_across_block_sizes(
    spark, as_if_huge, words, percent, block_size
):
    docs = generate_near_duplicates(percent)
    result_df = near_duplicate_groups(
        table(spark, docs.items()), words, percent / 100, block_size
    )
    assert_same_rows(result_df, brute_force_duplicate_groups(docs, words, percent))


def test_matches_brute_force_with_multiple_runs_per_task(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "CELLS_PER_RUN", 1000)
    docs = generate_near_duplicates(3)
    assert_same_rows(
        near_duplicate_groups(table(spark, docs.items())),
        brute_force_duplicate_groups(docs, 5, 80),
    )


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    words = [f"t{index}" for index in range(40)]
    rows = [
        *make_edge_case_rows(),
        *[(100 + size, " ".join(words[:size])) for size in (22, 20, 17, 32, 29)],
    ]
    expected = brute_force_duplicate_groups(resolve_documents_by_id(rows), 3, 90)
    assert {(122, 20, 120), (117, 15, 117), (132, 30, 129)} <= set(expected)
    assert_same_rows(near_duplicate_groups(table(spark, rows), 3, 0.9), expected)


def test_handles_large_duplicate_groups_with_shared_footer(spark):
    rng = random.Random(5)
    footer = generate_random_text(rng, 25)
    exact_text = generate_random_text(rng, 90)
    near_text = generate_random_text(rng, 150)
    bodies = [
        *[exact_text] * 150,
        *[apply_random_edits(rng, near_text, 1) for _ in range(150)],
        apply_random_edits(rng, exact_text, 1),
    ]
    bodies += [generate_random_text(rng, rng.randint(0, 60)) for _ in range(150)]
    docs = dict(
        zip(
            rng.sample(range(1000), len(bodies)),
            [f"{body} {footer}" for body in bodies],
            strict=True,
        )
    )
    assert_same_rows(
        near_duplicate_groups(table(spark, docs.items())),
        brute_force_duplicate_groups(docs, 5, 80),
    )


def test_counts_each_similar_pair_once_including_exact_duplicates(spark):
    docs = generate_near_duplicates(7) | {-1: "", -2: ""}
    pairs = find_similar_pairs(
        {doc_id: shingles(text, 3) for doc_id, text in docs.items()}, 80
    )
    link_counts = Counter(doc_id for pair in pairs for doc_id in pair)
    result_df = near_duplicate_groups(
        table(spark, docs.items()), 3, 0.8, block_size=8, count_links=True
    )
    assert_same_rows(
        result_df,
        [
            (*row, link_counts[row[0]])
            for row in brute_force_duplicate_groups(docs, 3, 80)
        ],
    )


def test_keeps_one_full_row_per_group(spark):
    docs_df = table(spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = {
        (min_id,)
        for *_, min_id in brute_force_duplicate_groups(
            resolve_documents_by_id(make_edge_case_rows()), 5, 80
        )
    }
    assert_same_rows(deduplicated_df.select("doc_id"), expected_ids)


def test_job_matches_brute_force_on_sample_data(spark, sample_tables):
    docs = resolve_documents_by_id(stored(sample_tables, "documents", "doc_id", "text"))
    assert_same_rows(
        queries.similar_documents(spark, sample_tables),
        brute_force_duplicate_groups(docs, 3, 90),
    )


def test_hamming_distances_never_exceed_symmetric_differences():
    shingle_sets = Similarity(3, Fraction(9, 10)).shingle_sets(
        pa.array(list(generate_near_duplicates(0).values())[::4])
    )
    for (set_a, sketch_a), (set_b, sketch_b) in combinations(
        zip(shingle_sets, build_bit_sketches(shingle_sets), strict=True), 2
    ):
        assert np.bitwise_count(sketch_a ^ sketch_b).sum() <= len(
            set(set_a) ^ set(set_b)
        )


def test_sketch_keys_include_empty_cells_when_too_few_are_occupied():
    similarity = Similarity(1, Fraction(9, 10))
    clustered_hashes = np.arange(1, 21, dtype=np.uint64)
    (keys, spare), (other_keys, _) = (
        similarity.sketch_keys(hashes, band=5)
        for hashes in (clustered_hashes, clustered_hashes[1:])
    )
    assert spare == 0 and set(keys) & set(other_keys)
