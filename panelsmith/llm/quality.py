"""Score document quality with a factorisation machine (Rendle, 2010).

A document's features are its hashed words, structural statistics and hashed metadata.
Each feature has a weight and a latent vector, and each pairwise interaction adds the dot product of the
two vectors to the score. The sum over all pairs equals half of (square of sums - sum of squares), so
scoring is linear in the number of features. The model is fitted on a bounded sample of labelled
documents and has a fixed size; scoring requires no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from panelsmith.llm.batches import (
    to_list_array,
    concat_text_bytes,
    counts_to_group_indices,
    concat_ranges,
    find_run_starts,
    split_words,
    iter_text_chunks,
    slice_texts,
)

# Byte classes whose relative frequencies are used as features. All other bytes fall into one extra class.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".,;:'\"()-",
    b"!?",
)
SHORT_WORD_BYTES = 3
# One fraction per byte class (including the extra class), plus five word statistics.
NUM_STATISTICS = len(BYTE_CLASSES) + 1 + 5
METADATA_BUCKETS = 1 << 8
WORD_BUCKETS = 1 << 14
NUM_FEATURES = NUM_STATISTICS + METADATA_BUCKETS + WORD_BUCKETS


class SparseFeatures(NamedTuple):
    """A sparse feature matrix for ``count`` documents in COO format: row, feature index and value per entry."""

    rows: np.ndarray
    indices: np.ndarray
    values: np.ndarray
    count: int

    def totals(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms``, one per sparse entry, by document."""
        return np.bincount(self.rows, terms, self.count)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_rows`` labelled documents are sampled, using a seeded hash."""

    max_rows: int = 8000
    rank: int = 4
    steps: int = 400
    batch_rows: int = 128
    learning_rate: float = 0.03
    penalty: float = 0.003
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """A fitted model. Input features are standardised by subtracting ``centres`` and dividing by ``scales``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    centres: np.ndarray
    scales: np.ndarray

    def standardised(self, features: SparseFeatures) -> SparseFeatures:
        """Standardise the features and clip them to [-1, 1] so that no single statistic dominates the score."""
        values = (features.values - self.centres[features.indices]) / self.scales[
            features.indices
        ]
        return features._replace(values=values.clip(-1, 1))

    def forward(self, features: SparseFeatures) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the probability of label 1 and the sum of each factor per document, given standardised features."""
        _, indices, values, _ = features
        factor_sums = [
            features.totals(factor[indices] * values) for factor in self.factors
        ]
        sum_of_squares = features.totals(
            np.square(self.factors).sum(axis=0)[indices] * np.square(values)
        )
        interactions = (np.square(factor_sums).sum(axis=0) - sum_of_squares) / 2
        logits = (
            self.bias + features.totals(self.weights[indices] * values) + interactions
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums

    def gradients(
        self, features: SparseFeatures, labels: np.ndarray, penalty: float
    ) -> list[np.ndarray]:
        """Return the gradients of the L2-regularised mean log loss with respect to bias, weights and factors."""
        rows, indices, values, num_docs = features
        probabilities, factor_sums = self.forward(features)
        errors = (probabilities - labels) / num_docs
        weighted_errors = errors[rows] * values
        factor_sum_gradients = np.array(
            [
                np.bincount(indices, weighted_errors * factor_sum[rows], NUM_FEATURES)
                for factor_sum in factor_sums
            ]
        )
        return [
            errors.sum(keepdims=True),
            np.bincount(indices, weighted_errors, NUM_FEATURES)
            + penalty * self.weights,
            factor_sum_gradients
            + (penalty - np.bincount(indices, weighted_errors * values, NUM_FEATURES))
            * self.factors,
        ]


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model and the metadata columns it was trained with."""

    machine: FactorisationMachine
    metadata: Sequence[str | Column] = ()

    def score(self) -> Column:
        """Return a column with the probability, from 0 to 1, that the row's full ``text`` has label 1.

        Each row is scored independently, regardless of its id. Null text is treated as empty, and
        null metadata is treated as its own category.
        """
        model = self.machine

        @arrow_udf("double")
        def quality_score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            feature_chunks = (
                extract_features(texts[row_slice], metadata[row_slice])
                for row_slice in slice_texts(texts)
            )
            return pa.array(
                np.concatenate(
                    [
                        model.forward(model.standardised(chunk))[0]
                        for chunk in feature_chunks
                    ]
                )
            )

        return quality_score(
            col("text").cast("string"), _metadata_buckets(self.metadata)
        )


def fit_quality_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    metadata: Sequence[str | Column] = (),
    training: TrainingConfig | None = None,
) -> QualityClassifier:
    """Fit a classifier on the subset of ``docs_df`` labelled in ``labels_df`` (``doc_id`` and a 0 or 1 ``label``).

    ``metadata`` lists columns or expressions of ``docs_df`` to use as categorical features. Rows with a null id or
    label are dropped, and multiple labels for one id are averaged. With no labelled documents there is no
    basis for rejecting any, so every score is 1. Other columns are ignored.
    """
    training = training or TrainingConfig()
    mean_labels_df = (
        labels_df.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    random_order = [xxhash64(lit(training.seed), "doc_id"), "doc_id"]
    sampled_labels_df = (
        mean_labels_df.join(docs_df.select("doc_id"), "doc_id", "semi")
        .orderBy(*random_order)
        .limit(training.max_rows)
    )
    inputs_df = docs_df.select(
        "doc_id",
        col("text").cast("string"),
        _metadata_buckets(metadata).alias("metadata"),
    )
    schema = "doc_id long, label double, indices array<short>, values array<float>"
    examples_df = inputs_df.join(broadcast(sampled_labels_df), "doc_id").mapInArrow(
        _featurize_batches, schema
    )
    deduplicated_df = examples_df.groupBy("doc_id").agg(
        F.max(struct("label", "indices", "values")).alias("example")
    )
    return QualityClassifier(
        _fit(
            deduplicated_df.select("doc_id", "example.*").toArrow().sort_by("doc_id"),
            training,
        ),
        metadata,
    )


def extract_features(texts: pa.Array, metadata: pa.ListArray) -> SparseFeatures:
    """Extract structural statistics, hashed metadata and hashed word features for each full text."""
    num_docs, words = len(texts), split_words(texts)
    doc_indices = counts_to_group_indices(words.counts)
    hashes = words.hashes()
    inv_word_counts = 1 / np.maximum(words.counts, 1)
    flat_indices = np.sort(
        doc_indices * WORD_BUCKETS + (hashes % WORD_BUCKETS).view(np.int64)
    )
    run_starts = find_run_starts(flat_indices)
    rows, buckets = np.divmod(flat_indices[run_starts], WORD_BUCKETS)
    term_frequencies = (
        np.diff(run_starts, append=len(flat_indices)) * inv_word_counts[rows]
    )
    word_lengths = pc.binary_length(words.values).to_numpy()
    statistics = np.column_stack(
        [
            _byte_class_fractions(texts),
            np.log1p(words.counts),
            np.log1p(
                np.bincount(doc_indices, word_lengths, num_docs) * inv_word_counts
            ),
            np.bincount(doc_indices, word_lengths <= SHORT_WORD_BYTES, num_docs)
            * inv_word_counts,
            np.bincount(rows, minlength=num_docs)
            * np.maximum(inv_word_counts, 1 / WORD_BUCKETS),
            np.sqrt(
                np.bincount(
                    rows,
                    term_frequencies * (term_frequencies - inv_word_counts[rows]),
                    num_docs,
                )
            ),
        ]
    )
    categories = metadata.flatten().to_numpy()
    feature_blocks = [
        (*np.divmod(np.arange(statistics.size), NUM_STATISTICS), statistics.ravel()),
        (
            pc.list_parent_indices(metadata),
            NUM_STATISTICS + categories,
            np.ones(len(categories)),
        ),
        (rows, NUM_STATISTICS + METADATA_BUCKETS + buckets, np.sqrt(term_frequencies)),
    ]
    return SparseFeatures(
        *map(np.concatenate, zip(*feature_blocks, strict=True)), num_docs
    )


def _byte_class_fractions(texts: pa.Array) -> np.ndarray:
    data, offsets = concat_text_bytes(texts)
    sizes = np.diff(offsets)
    num_classes = len(BYTE_CLASSES) + 1
    class_by_byte = {
        byte: class_id
        for class_id, members in enumerate(BYTE_CLASSES)
        for byte in members
    }
    class_ids = np.frombuffer(
        data.translate(
            bytes(class_by_byte.get(byte, num_classes - 1) for byte in range(256))
        ),
        np.uint8,
    )
    counts = np.bincount(
        np.repeat(np.arange(len(sizes)) * num_classes, sizes) + class_ids,
        minlength=len(sizes) * num_classes,
    )
    return counts.reshape(-1, num_classes) / np.maximum(sizes, 1)[:, None]


def _metadata_buckets(metadata: Sequence[str | Column]) -> Column:
    buckets = [
        pmod(xxhash64(lit(index), value), lit(METADATA_BUCKETS))
        for index, value in enumerate(metadata)
    ]
    return array(*buckets).cast("array<long>")


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        rows, indices, values, num_docs = extract_features(
            chunk["text"], chunk["metadata"]
        )
        order = np.argsort(rows, kind="stable")
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].cast(pa.int64()),
                "label": chunk["label"],
                "indices": to_list_array(
                    indices[order].astype(np.int16), rows[order], num_docs
                ),
                "values": to_list_array(
                    values[order].astype(np.float32), rows[order], num_docs
                ),
            }
        )


def _fit(examples: pa.Table, training: TrainingConfig) -> FactorisationMachine:
    """Minimise the L2-regularised log loss with mini-batch Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(training.seed)
    factors = rng.normal(0, 0.01, (training.rank, NUM_FEATURES))
    bias = np.array([0.0 if len(examples) else np.inf])
    model = FactorisationMachine(
        bias,
        np.zeros(NUM_FEATURES),
        factors,
        np.zeros(NUM_FEATURES),
        np.ones(NUM_FEATURES),
    )
    if not len(examples):
        return model
    labels = examples["label"].to_numpy()
    sizes = pc.list_value_length(examples["indices"]).to_numpy()
    indices, values = (
        pc.list_flatten(examples[column]).to_numpy() for column in ("indices", "values")
    )
    offsets = np.cumsum(sizes) - sizes
    statistics = values[offsets[:, None] + np.arange(NUM_STATISTICS)]
    model.centres[:NUM_STATISTICS] = np.median(statistics, axis=0)
    model.scales[:NUM_STATISTICS] = 2 * np.maximum(statistics.std(axis=0), 0.02)

    parameters = (model.bias, model.weights, model.factors)
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    for step in range(1, training.steps + 1):
        batch = rng.integers(len(labels), size=training.batch_rows)
        entries = concat_ranges(offsets[batch], sizes[batch])
        features = SparseFeatures(
            counts_to_group_indices(sizes[batch]),
            indices[entries].astype(np.int64),
            values[entries],
            len(batch),
        )
        gradients = model.gradients(
            model.standardised(features), labels[batch], training.penalty
        )
        learning_rate = training.learning_rate * (1 - (step - 1) / training.steps)
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (np.square(gradient) - second_moment)
            parameter -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-3)
            )
    return model
