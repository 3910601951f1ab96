"""Tests for block-based exact deduplication against a reference that groups by the full text."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import product

from pyspark.sql.functions import lit

from panelsmith.llm import exact_copies
from panelsmith.llm.exact_copies import drop_exact_duplicates, exact_duplicate_groups
from tests.llm.corpora import resolve_documents_by_id, make_edge_case_rows, table
from tests.support import assert_same_rows


def compute_expected_duplicates(docs):
    groups = defaultdict(list)
    for doc_id, text in docs.items():
        groups[text.encode().lower()].append(doc_id)
    return [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


def test_groups_all_short_texts_with_small_block_size(spark, as_if_huge):
    docs = dict(
        enumerate(
            "".join(letters)
            for length in range(7)
            for letters in product("aAé", repeat=length)
        )
    )
    assert_same_rows(
        exact_duplicate_groups(table(spark, docs.items()), block_bytes=2),
        compute_expected_duplicates(docs),
    )


def test_handles_edge_case_rows(spark):
    assert_same_rows(
        exact_duplicate_groups(table(spark, make_edge_case_rows())),
        compute_expected_duplicates(resolve_documents_by_id(make_edge_case_rows())),
    )


def test_blocks_with_colliding_hashes_get_distinct_ids(spark, monkeypatch):
    original_address = exact_copies.block_address
    colliding_address = [lit(0).alias("high"), lit(0).alias("low")]
    monkeypatch.setattr(
        exact_copies,
        "block_address",
        lambda attempt: original_address(attempt) if attempt else colliding_address,
    )
    docs_df = table(spark, [(1, "a"), (2, "b"), (3, "A")])
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [(2, "b"), (3, "A")])
