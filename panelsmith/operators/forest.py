"""Isolation forest outlier detection: rows isolated by only a few random splits are outliers.

Based on Liu, Ting and Zhou, "Isolation Forest", ICDM 2008. Trees are built on the executors from bounded samples;
the fitted forest is small, and is broadcast to score any number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, explode, expr, lit, sequence

from panelsmith.operators.joins import lookup_join
from panelsmith.operators.outliers import Scaling, fit_scaling
from panelsmith.operators.quantiles import describe
from panelsmith.operators.relational import cells, drop_null_rows
from panelsmith.operators.sampling import compute_sample_fraction, seeded_uniform
from panelsmith.operators.skew import compute_task_count
from panelsmith.storage import materialize, read_json, write_json


@dataclass(frozen=True)
class IsolationForestSettings:
    """Hyperparameters. ``contamination`` is the fraction of training rows that may score above the threshold."""

    contamination: float = 0.05
    trees: int = 100
    rows_per_tree: int = 256
    seed: int = 42


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest, with its feature scaling and the score threshold above which rows are outliers.

    Each tree is a complete binary tree stored in level order: the split features (``columns``) and split
    values (``cuts``) of its internal nodes, and the path ``lengths`` of its leaves.
    """

    scaling: list[Scaling]
    sample_size: int
    columns: list[list[int]]
    cuts: list[list[float]]
    lengths: list[list[float]]
    threshold: float | None = None

    def score(self, spark: SparkSession) -> Column:
        """Return the anomaly score in [0, 1] for rows with no null features, or null if the training set was empty."""
        if not self.lengths:
            return lit(None).cast("double")
        broadcast_trees = spark.sparkContext.broadcast(
            (np.array(self.columns, int), np.array(self.cuts), np.array(self.lengths))
        )
        expected_length = _expected_depth(self.sample_size)

        @arrow_udf("double")
        def anomaly_score(*features: pa.Array) -> pa.Array:
            mean_length = _mean_path_length(
                _to_feature_matrix(features), *broadcast_trees.value
            )
            return pa.array(
                np.exp2(-mean_length / expected_length)
                if expected_length
                else np.full(len(mean_length), 0.5)
            )

        return anomaly_score(*[scaling.apply() for scaling in self.scaling])

    def label(self, scored_df: DataFrame) -> DataFrame:
        """Add ``threshold`` and ``is_outlier`` to a DataFrame with a ``score`` column."""
        threshold = lit(self.threshold).cast("double")
        return scored_df.withColumns(
            {"threshold": threshold, "is_outlier": col("score") > threshold}
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the forest as one JSON document."""
        write_json(
            spark,
            location,
            {**vars(self), "scaling": [asdict(scaling) for scaling in self.scaling]},
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> IsolationForest:
        """Read a forest written by :meth:`save`."""
        payload = read_json(spark, location)
        return cls(
            **{
                **payload,
                "scaling": [Scaling(**scaling) for scaling in payload["scaling"]],
            }
        )


def fit_isolation_forest(
    df: DataFrame,
    columns: Sequence[str],
    row_id: str,
    settings: IsolationForestSettings,
) -> tuple[IsolationForest, DataFrame]:
    """Fit a forest deterministically on the rows with no nulls in ``columns``.

    Also returns each distinct feature vector with its row count (``copies``) and its ``score``.
    """
    training_df = drop_null_rows(df, columns)
    # Floating-point sums depend on row order, so round the statistics to keep the model deterministic.
    scalings = [
        replace(
            scaling,
            mean=_round_significant(scaling.mean, 0.0),
            deviation=_round_significant(scaling.deviation, 1.0),
        )
        for scaling in fit_scaling(training_df, columns)
    ]
    forest = _build_forest(training_df, scalings, row_id, settings)
    distinct_df = training_df.groupBy(*columns).agg(expr("count(*) AS copies"))
    # Scoring is CPU-bound, so Spark's size-based partition coalescing would leave too few tasks.
    repartitioned_df = distinct_df.repartition(
        compute_task_count(df.sparkSession, scalings[0].n), *columns
    )
    scored_df = materialize(
        repartitioned_df.withColumn("score", forest.score(df.sparkSession))
    )
    return (
        replace(
            forest, threshold=_score_quantile(scored_df, 1 - settings.contamination)
        ),
        scored_df,
    )


def label_outliers(
    df: DataFrame,
    columns: Sequence[str],
    row_id: str,
    settings: IsolationForestSettings,
) -> DataFrame:
    """Fit a forest and add ``score``, ``threshold`` and ``is_outlier``, dropping rows with nulls in ``columns``.

    Each distinct feature vector is scored once.
    """
    forest, scored_df = fit_isolation_forest(df, columns, row_id, settings)
    return forest.label(lookup_join(df, scored_df.drop("copies"), columns, "inner"))


def _score_quantile(scored_df: DataFrame, probability: float) -> float | None:
    scores_df = cells(scored_df, ["score"], keep=["copies"])
    score_counts_df = scores_df.groupBy("column_name", "value").agg(
        expr("sum(copies) AS copies")
    )
    rows = (
        describe(
            score_counts_df,
            ["column_name"],
            {"quantile": probability},
            spread_like=scores_df,
        )
        .select("quantile")
        .collect()
    )
    return rows[0].quantile if rows else None


def _round_significant(value: float | None, fallback: float) -> float:
    return (
        float(f"{value:.6g}")
        if value is not None and math.isfinite(value)
        else fallback
    )


def _build_forest(
    df: DataFrame,
    scalings: list[Scaling],
    row_id: str,
    settings: IsolationForestSettings,
) -> IsolationForest:
    """Build the trees from a sampled pool of about ``trees * rows_per_tree`` rows.

    Each row is assigned to as many trees as needed to fill their samples. Each tree is then
    fitted on its candidate rows with the lowest random sort keys (``ticket``).
    """
    row_count = scalings[0].n
    pool_size = min(row_count, settings.trees * settings.rows_per_tree)
    sample_size = min(row_count, settings.rows_per_tree)
    seed = settings.seed

    def fit_tree(candidates: pa.Table) -> pa.Table:
        tree_id = candidates["tree"][0].as_py()
        sample = candidates.sort_by(
            [("ticket", "ascending"), ("row_id", "ascending")]
        ).slice(0, sample_size)
        split_features, split_values, path_lengths = _build_tree(
            _to_feature_matrix(sample.columns[3:]),
            np.random.default_rng([seed, tree_id]),
        )
        return pa.table(
            {
                "tree": [tree_id],
                "columns": [split_features],
                "cuts": [split_values],
                "lengths": [path_lengths],
            }
        )

    features = [
        scaling.apply().alias(f"x{index}") for index, scaling in enumerate(scalings)
    ]
    trees_per_row = math.ceil(
        settings.trees * compute_sample_fraction(sample_size, pool_size)
    )
    first_tree_id = (seeded_uniform(seed + 1, row_id) * settings.trees).cast("int")
    trees = (
        df.filter(
            seeded_uniform(seed, row_id)
            <= compute_sample_fraction(pool_size, row_count)
        )
        .withColumn(
            "_tree",
            explode(sequence(first_tree_id, first_tree_id + (trees_per_row - 1))),
        )
        .select(
            (col("_tree") % settings.trees).alias("tree"),
            seeded_uniform(seed, row_id, "_tree").alias("ticket"),
            col(row_id).alias("row_id"),
            *features,
        )
        .repartition(
            min(settings.trees, df.sparkSession.sparkContext.defaultParallelism), "tree"
        )
        .groupBy("tree")
        .applyInArrow(
            fit_tree,
            "tree bigint, columns array<bigint>, cuts array<double>, lengths array<double>",
        )
        .toArrow()
        .sort_by("tree")
    )
    return IsolationForest(
        scalings, sample_size, **trees.drop_columns("tree").to_pydict()
    )


def _to_feature_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Build a matrix with one row per feature, replacing NaN with zero and clipping infinities to the finite range."""
    return np.nan_to_num(
        np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
    )


def _expected_depth(sample_size: int) -> float:
    """Return the average search path length in a random binary tree with ``sample_size`` leaves."""
    if sample_size <= 2:
        return float(max(sample_size - 1, 0))
    return (
        2 * (math.log(sample_size - 1) + np.euler_gamma)
        - 2 * (sample_size - 1) / sample_size
    )


def _build_tree(
    sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the sample at random until rows are isolated or the maximum depth is reached.

    When a node terminates early, all leaves below it store its path length.
    """
    max_depth = math.ceil(math.log2(max(sample.shape[1], 2)))
    leaf_count = 2**max_depth
    split_features = np.zeros(leaf_count, int)
    split_values = np.zeros(leaf_count)
    path_lengths = np.zeros(leaf_count)
    stack = [(1, sample)]
    while stack:
        node, points = stack.pop()
        depth = node.bit_length() - 1
        low = points.min(axis=1, initial=np.inf)
        high = points.max(axis=1, initial=-np.inf)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable_features):
            levels_below = max_depth - depth
            path_lengths[
                (node << levels_below)
                - leaf_count : ((node + 1) << levels_below)
                - leaf_count
            ] = depth + _expected_depth(points.shape[1])
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        fraction = rng.random()
        split_features[node], split_values[node] = (
            feature,
            low[feature] * (1 - fraction) + high[feature] * fraction,
        )
        right_mask = points[feature] > split_values[node]
        stack += [
            (2 * node, points[:, ~right_mask]),
            (2 * node + 1, points[:, right_mask]),
        ]
    return split_features, split_values, path_lengths


def _mean_path_length(
    points: np.ndarray,
    split_features: np.ndarray,
    split_values: np.ndarray,
    path_lengths: np.ndarray,
) -> np.ndarray:
    """Return each point's mean path length across the trees, using a vectorized level-by-level traversal."""
    point_count = points.shape[1]
    leaf_count = path_lengths.shape[1]
    flat_values = points.ravel()
    point_indices = np.arange(point_count)
    total_length = np.zeros(point_count)
    for feature_offsets, tree_splits, tree_lengths in zip(
        split_features * point_count, split_values, path_lengths, strict=True
    ):
        nodes = np.ones(point_count, int)
        for _ in range(leaf_count.bit_length() - 1):
            nodes += nodes + (
                flat_values[feature_offsets[nodes] + point_indices] > tree_splits[nodes]
            )
        total_length += tree_lengths[nodes - leaf_count]
    return total_length / len(path_lengths)
