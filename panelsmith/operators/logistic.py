"""Unpenalized logistic regression by Newton's method, with one Spark aggregation per step.

MLlib's solvers stop after a fixed number of iterations whether or not a maximum exists. The statistical tests
built on this module must distinguish these cases, so separated or collinear data raises :class:`FitError`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from panelsmith.functions.sql import identifier, literal
from panelsmith.operators.relational import drop_null_rows
from panelsmith.storage import materialize

# Iteration limit in case rounding prevents convergence. Fits take about ten steps; separation is detected within sixty.
MAX_STEPS = 500
MIN_DAMPING = 1e-30
# The likelihood is considered flat if a step still changes the coefficients but its predicted gain is below this.
NEGLIGIBLE_GAIN = 1e-20
# It is also considered flat if a step gains less than this and ends at a numerically singular information matrix.
FINAL_STEP_GAIN = 1e-6
# Warm-start from a fit on this many sampled cells, which saves most passes over the full data.
WARM_START_SAMPLE_SIZE = 5_000
# Convergence is quadratic: after a step of this relative size the error is about its square.
TOLERANCE = 1e-5
# Predictors are considered collinear if their correlation matrix has an eigenvalue below this.
MIN_EIGENVALUE = 1e-11
_SEPARATION_MESSAGE = (
    "The coefficients grow without bound: the predictors separate the outcomes."
)


class FitError(ArithmeticError):
    """The likelihood has no unique, finite maximum."""


class ConvergenceError(FitError):
    """The solver stopped without finding a maximum or establishing that none exists."""


class LinearPredictor(NamedTuple):
    """A linear model of the log-odds, with intercept ``weights[0]`` at ``centre`` and slopes ``weights[1:]``."""

    centre: np.ndarray
    weights: np.ndarray

    def around(self, centre: np.ndarray) -> LinearPredictor:
        """Return the equivalent linear predictor recentred on ``centre``."""
        intercept = self.weights[0] + self.weights[1:] @ (centre - self.centre)
        return LinearPredictor(centre, np.concatenate([[intercept], self.weights[1:]]))


class LikelihoodDerivatives(NamedTuple):
    """The log-likelihood of a linear predictor, its gradient, and its information matrix (negative Hessian)."""

    log_likelihood: float
    gradient: np.ndarray
    information: np.ndarray


@dataclass(frozen=True)
class Model:
    """A fitted linear predictor with its log-likelihood and that of the intercept-only model."""

    line: LinearPredictor
    log_likelihood: float
    null_log_likelihood: float

    @property
    def pseudo_r2(self) -> float:
        """McFadden's pseudo R-squared."""
        return 1 - self.log_likelihood / self.null_log_likelihood

    @property
    def aic(self) -> float:
        """Akaike's information criterion."""
        return 2 * len(self.line.weights) - 2 * self.log_likelihood

    def probability(self, predictors: Sequence[str]) -> Column:
        """Return the predicted event probability for each row."""
        return expr(
            f"1 / (1 + exp(-({_log_odds_sql(self.line, _design_terms_sql(self.line, predictors))})))"
        )


@dataclass(frozen=True)
class BinomialCounts:
    """``trials`` and ``events`` in total and per cell (a distinct combination of the predictors ``x0``, ``x1``, ...)."""

    cells: DataFrame
    cell_count: int
    trials: int
    events: int
    mean: np.ndarray
    span: np.ndarray

    @classmethod
    def count(
        cls, df: DataFrame, event: Column, predictors: Sequence[str]
    ) -> BinomialCounts:
        """Aggregate the rows with no null predictors into sufficient statistics for the likelihood."""
        names = [f"x{index}" for index in range(len(predictors))]
        predictor_exprs = [
            col(column).cast("double").alias(name)
            for column, name in zip(predictors, names, strict=True)
        ]
        cells_df = materialize(
            drop_null_rows(df, predictors)
            .groupBy(*predictor_exprs)
            .agg(*_binomial_aggregates(event))
        )
        *counts, mean, span = cells_df.selectExpr(
            "count(*)",
            "coalesce(sum(trials), 0)",
            "coalesce(sum(events), 0)",
            f"array({', '.join(f'sum({name} * trials) / sum(trials)' for name in names)})",
            f"array({', '.join(f'max({name}) - min({name})' for name in names)})",
        ).first()
        return cls(
            cells_df, *counts, np.array(mean, dtype=float), np.array(span, dtype=float)
        )

    def fit(self) -> Model:
        """Fit the maximum-likelihood model with an intercept."""
        return _maximize_likelihood(
            self._curvature,
            self.trials,
            self.events,
            self.mean,
            self.span,
            self._starting_line(),
        )

    def _starting_line(self) -> LinearPredictor | None:
        sample = self.cells.sample(
            min(1.0, WARM_START_SAMPLE_SIZE / max(self.cell_count, 1)), seed=0
        ).toArrow()
        try:
            with np.errstate(over="ignore", invalid="ignore"):
                return _fit_in_memory(sample.to_pandas()).line if len(sample) else None
        except FitError:
            return None

    def _curvature(self, estimate: LinearPredictor) -> LikelihoodDerivatives:
        terms = _design_terms_sql(estimate, self.cells.columns[:-2])
        # Use exp(-|log-odds|) for numerical stability at probabilities near both 0 and 1.
        scored_df = (
            self.cells.selectExpr("*", f"{_log_odds_sql(estimate, terms)} AS odds")
            .selectExpr(
                "*",
                "exp(-abs(odds)) AS small",
                "IF(odds >= 0, trials - events, events) AS surprises",
            )
            .selectExpr(
                "*",
                "IF(odds >= 0, 1, -1) * (trials * small / (1 + small) - surprises) AS residual",
                "trials * small / ((1 + small) * (1 + small)) AS weight",
            )
        )
        information_exprs = [
            [
                f"sum(weight * {min(row, column)} * {max(row, column)})"
                for column in terms
            ]
            for row in terms
        ]
        log_likelihood, gradient, *information = scored_df.selectExpr(
            "-sum(trials * log1p(small) + surprises * abs(odds))",
            f"array({', '.join(f'sum(residual * {term})' for term in terms)})",
            *[f"array({', '.join(row)})" for row in information_exprs],
        ).first()
        return LikelihoodDerivatives(
            log_likelihood, np.array(gradient), np.array(information)
        )


def fit_daily_trends(
    df: DataFrame, event: Column, day_column: str, group_column: str
) -> DataFrame:
    """Fit a logistic regression of ``event`` on the day number for each group.

    Returns ``trials``, ``events``, ``intercept``, ``slope`` and ``pseudo_r2`` per group. The last three are null
    if events and non-events do not overlap in time or the fit fails; other groups are unaffected.
    Rows are pre-aggregated by group and day, so each fit receives at most one row per calendar day.
    """

    def fit_group(daily_counts: pd.DataFrame) -> pd.DataFrame:
        days = daily_counts[day_column]
        fit_stats = [None, None, None]
        event_days = days[daily_counts["events"] > 0]
        non_event_days = days[daily_counts["events"] < daily_counts["trials"]]
        if (
            event_days.min() < non_event_days.max()
            and non_event_days.min() < event_days.max()
        ):
            with suppress(FitError):
                model = _fit_in_memory(daily_counts.drop(columns=group_column))
                fit_stats = [*model.line.around(np.zeros(1)).weights, model.pseudo_r2]
        return pd.DataFrame(
            [
                [
                    daily_counts[group_column].iloc[0],
                    daily_counts["trials"].sum(),
                    daily_counts["events"].sum(),
                    *fit_stats,
                ]
            ]
        )

    group_field = (
        f"{identifier(group_column)} {df.schema[group_column].dataType.simpleString()}"
    )
    schema = f"{group_field}, trials bigint, events bigint, intercept double, slope double, pseudo_r2 double"
    return (
        df.groupBy(group_column, day_column)
        .agg(*_binomial_aggregates(event))
        .groupBy(group_column)
        .applyInPandas(fit_group, schema)
    )


def _fit_in_memory(cells: pd.DataFrame) -> Model:
    """Fit a model on a small pandas DataFrame whose columns are the predictors, then trials and events."""
    data = cells.to_numpy(float)
    predictors = data[:, :-2]
    trials = data[:, -2]
    events = data[:, -1]

    def compute_derivatives(estimate: LinearPredictor) -> LikelihoodDerivatives:
        design = np.column_stack(
            [np.ones(len(predictors)), predictors - estimate.centre]
        )
        log_odds = design @ estimate.weights
        log_p = -np.logaddexp(0, -log_odds)
        log_1mp = -np.logaddexp(0, log_odds)
        residual = events * np.exp(log_1mp) - (trials - events) * np.exp(log_p)
        information = (design.T * (trials * np.exp(log_p + log_1mp))) @ design
        return LikelihoodDerivatives(
            float(events @ log_p + (trials - events) @ log_1mp),
            residual @ design,
            information,
        )

    mean = np.average(predictors, axis=0, weights=trials)
    return _maximize_likelihood(
        compute_derivatives,
        trials.sum(),
        events.sum(),
        mean,
        np.ptp(predictors, axis=0),
    )


def _maximize_likelihood(
    compute_derivatives: Callable[[LinearPredictor], LikelihoodDerivatives],
    trials: float,
    events: float,
    mean: np.ndarray,
    span: np.ndarray,
    start: LinearPredictor | None = None,
) -> Model:
    """Run Newton's method until the change in every row's log-odds is within tolerance.

    Iteration begins at ``start``, unless the intercept-only model fits better.
    """
    if not 0 < events < trials:
        raise FitError("The outcome is the same in every row.")
    if not (np.isfinite(mean).all() and np.isfinite(span).all() and (span > 0).all()):
        raise FitError("A predictor is constant or not finite.")
    event_rate = events / trials
    null_log_likelihood = events * math.log(event_rate) + (
        trials - events
    ) * math.log1p(-event_rate)
    estimate = start
    derivatives = start and compute_derivatives(start)
    if not (
        derivatives
        and derivatives.log_likelihood >= null_log_likelihood
        and _newton_step(derivatives) is not None
    ):
        # The intercept-only model weights all rows equally, so a singular information matrix implies collinearity.
        estimate = LinearPredictor(
            mean,
            np.concatenate(
                [[math.log(event_rate / (1 - event_rate))], np.zeros(len(mean))]
            ),
        )
        derivatives = compute_derivatives(estimate)
        if _newton_step(derivatives) is None:
            raise FitError("The predictors are collinear.")
    term_scales = np.concatenate([[1.0], span])
    for _ in range(MAX_STEPS):
        step = _newton_step(derivatives)
        predicted_gain = derivatives.gradient @ step / 2
        if (
            np.abs(step) * term_scales
            <= TOLERANCE * (1 + np.abs(estimate.weights) * term_scales)
        ).all():
            max_log_likelihood = float(derivatives.log_likelihood + predicted_gain)
            return Model(
                LinearPredictor(estimate.centre, estimate.weights + step),
                max_log_likelihood,
                null_log_likelihood,
            )
        if predicted_gain < NEGLIGIBLE_GAIN:
            raise FitError(_SEPARATION_MESSAGE)
        estimate, derivatives = _line_search(
            compute_derivatives, estimate, derivatives, step
        )
    raise ConvergenceError(f"The fit did not converge in {MAX_STEPS} steps.")


def _line_search(
    compute_derivatives: Callable[[LinearPredictor], LikelihoodDerivatives],
    estimate: LinearPredictor,
    derivatives: LikelihoodDerivatives,
    step: np.ndarray,
) -> tuple[LinearPredictor, LikelihoodDerivatives]:
    """Backtrack along ``step`` until the likelihood improves and the next Newton step can be computed.

    A full step can overshoot to an estimate that fits better but gives nearly all rows zero weight. That
    is not evidence of separation, so the step is damped.
    """
    # Recentre on the weighted mean of the predictors so that extreme values do not cause loss of precision.
    centre = (
        estimate.centre + derivatives.information[0, 1:] / derivatives.information[0, 0]
    )
    damping = 1.0
    while damping > MIN_DAMPING:
        candidate = LinearPredictor(
            estimate.centre, estimate.weights + damping * step
        ).around(centre)
        candidate_derivatives = compute_derivatives(candidate)
        # A likelihood above 0.5 requires every row to be classified correctly, which means complete separation.
        if candidate_derivatives.log_likelihood > math.log(0.5):
            raise FitError(_SEPARATION_MESSAGE)
        if candidate_derivatives.log_likelihood >= derivatives.log_likelihood * (
            1 + 1e-12
        ):
            if _newton_step(candidate_derivatives) is not None:
                return candidate, candidate_derivatives
            if derivatives.gradient @ step < FINAL_STEP_GAIN:
                raise FitError(_SEPARATION_MESSAGE)
        damping /= 4
    raise ConvergenceError("The fit did not converge: no step raises the likelihood.")


def _newton_step(derivatives: LikelihoodDerivatives) -> np.ndarray | None:
    """Return the step that maximizes the quadratic approximation, or ``None`` if it has no unique maximum."""
    scale = np.sqrt(np.diag(derivatives.information))
    if np.isfinite(derivatives.information).all() and (scale > 0).all():
        correlation = derivatives.information / scale / scale[:, None]
        if np.linalg.eigvalsh(correlation)[0] >= MIN_EIGENVALUE:
            return np.linalg.solve(correlation, derivatives.gradient / scale) / scale
    return None


def _binomial_aggregates(event: Column) -> list[Column]:
    return [F.count("*").alias("trials"), count_if(event).alias("events")]


def _design_terms_sql(
    estimate: LinearPredictor, predictors: Sequence[str]
) -> list[str]:
    """Build SQL expressions for a row of the design matrix: the constant and the centred predictors."""
    predictor_centres = zip(predictors, estimate.centre.tolist(), strict=True)
    return [
        "1D",
        *[
            f"({identifier(name)} - {literal(centre)})"
            for name, centre in predictor_centres
        ],
    ]


def _log_odds_sql(estimate: LinearPredictor, terms: Sequence[str]) -> str:
    return " + ".join(
        f"{literal(weight)} * {term}"
        for weight, term in zip(estimate.weights.tolist(), terms, strict=True)
    )
