"""Tests for the factorisation machine's forward pass, gradients and accuracy on held-out labels."""

from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelsmith.llm import queries
from panelsmith.llm.quality import (
    NUM_FEATURES,
    FactorisationMachine,
    TrainingConfig,
    extract_features,
    fit_quality_classifier,
)
from tests import made_up
from tests.llm.corpora import make_edge_case_rows, generate_random_text, stored, table
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def machine():
    normal = np.random.default_rng(0).normal
    parameters = (
        normal(size=1),
        normal(0, 0.1, NUM_FEATURES),
        normal(0, 0.1, (3, NUM_FEATURES)),
    )
    return FactorisationMachine(
        *parameters, np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES)
    )


@pytest.fixture
def features():
    return extract_features(
        pa.array(["A short text, a very short one!"]), pa.array([[7]])
    )


def test_sum_of_squares_identity_matches_pairwise_sum(machine, features):
    terms = list(zip(features.indices, features.values, strict=True))
    logit = machine.bias[0] + sum(machine.weights[i] * x for i, x in terms)
    logit += sum(
        machine.factors[:, i] @ machine.factors[:, j] * x * y
        for (i, x), (j, y) in combinations(terms, 2)
    )
    assert machine.forward(features)[0] == pytest.approx([1 / (1 + np.exp(-logit))])


def test_gradients_equal_finite_differences(machine, features):
    _, weight_grads, factor_grads = machine.gradients(features, np.ones(1), penalty=0)
    for parameters, gradient in (
        (machine.weights, weight_grads),
        (machine.factors[1], factor_grads[1]),
    ):
        for index in features.indices:
            loss_before = -np.log(machine.forward(features)[0][0])
            parameters[index] += 1e-7
            loss_after = -np.log(machine.forward(features)[0][0])
            assert (loss_after - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_learns_nonlinear_feature_interaction(spark):
    rng = random.Random(0)
    cases = [
        (doc_id, rng.choice("ab"), rng.choice(["shop", None])) for doc_id in range(600)
    ]
    rows = [
        (doc_id, f"{word} {word} {generate_random_text(rng, 3, 20)}", site)
        for doc_id, word, site in cases
    ]
    labels = [
        (doc_id, int((word == "a") == (site is None))) for doc_id, word, site in cases
    ]
    docs_df = table(spark, rows, "doc_id long, text string, site string")
    classifier = fit_quality_classifier(
        docs_df, table(spark, labels[:400], "doc_id long, label int"), ["site"]
    )
    scores = dict(collect_rows(docs_df.select("doc_id", classifier.score())))
    assert all(round(scores[doc_id]) == label for doc_id, label in labels[400:])


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1), (0, 0), (-3, 0), (8, 1), (50, 1), (None, 1), (6, None), (777, 0)]],
)
def test_scores_every_edge_case_row_from_text_only(spark, labels):
    docs_df = table(spark, make_edge_case_rows())
    labels_df = table(spark, labels, "doc_id long, label int")
    classifier = fit_quality_classifier(
        docs_df, labels_df, training=TrainingConfig(steps=9)
    )
    scored = collect_rows(docs_df.select("text", classifier.score()))
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert len({(text or "", score) for text, score in scored}) == len(
        {text or "" for text, _ in scored}
    )
    assert labels or {score for _, score in scored} == {1}


def test_predicts_held_out_labels_without_leakage(spark, sample_tables, tmp_path):
    scored = queries.quality_scores(spark, sample_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    labels = dict(stored(sample_tables, "labels", "doc_id", "quality"))
    held_out = {
        row.doc_id: row.predicted
        for row in scored
        if row.held_out and row.doc_id in labels
    }
    assert (
        np.mean([predicted == labels[doc_id] for doc_id, predicted in held_out.items()])
        >= 0.95
    )

    flipped_labels = {
        "doc_id": list(labels),
        "quality": [label ^ (doc_id in held_out) for doc_id, label in labels.items()],
    }
    tables = {
        "labels": pa.table(flipped_labels),
        "documents": pq.read_table(f"{sample_tables}/documents.parquet"),
    }
    assert_same_rows(
        queries.quality_scores(spark, made_up.write_tables(tables, tmp_path)), scored
    )
