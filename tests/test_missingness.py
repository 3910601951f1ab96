"""Tests for missingness analysis against closed-form results and an in-memory reference fit."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, lit, unix_date, when

from panelsmith.operators import logistic, mechanisms, missingness
from panelsmith.plans import missing
from panelsmith.plans.inputs import read_national_panel
from panelsmith.presets.columns import MEASURES
from panelsmith.session import create_small_df
from tests.support import assert_same_rows, collect_rows, run_sql


def make_df_with_nulls(spark, counts):
    """Build a DataFrame from a mapping of group to (null count, non-null count)."""
    rows = [
        (group, value)
        for group, (nulls, non_nulls) in counts.items()
        for value in [None] * nulls + [1.0] * non_nulls
    ]
    return create_small_df(spark, rows, "region string, target double")


def fit_logistic_regression(predictors, outcome):
    """Fit a logistic regression and return the fitted probabilities and log-likelihood."""
    design = np.column_stack(
        [
            np.ones(len(outcome)),
            (predictors - predictors.mean(axis=0)) / predictors.std(axis=0),
        ]
    )
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        weights += np.linalg.solve(
            (design.T * probs * (1 - probs)) @ design, design.T @ (outcome - probs)
        )
    return probs, np.log(np.where(outcome, probs, 1 - probs)).sum()


def pseudo_r2(log_likelihood, outcome):
    rate = outcome.mean()
    return 1 - log_likelihood / (
        len(outcome) * (rate * math.log(rate) + (1 - rate) * math.log(1 - rate))
    )


def conclusion(r2):
    return "MAR" if r2 > 0.05 else "MCAR or MNAR"


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        (
            {"a": (10, 10), "b": (5, 15), "c": (15, 5), None: (9, 0)},
            (60, 10.0, 2, round(math.exp(-5), 6), "MAR"),
        ),
        (
            {"a": (12, 8), "b": (8, 12)},
            (40, 0.9, 1, round(math.erfc(math.sqrt(0.45)), 6), "MCAR"),
        ),
        ({"a": (3, 3), "b": (3, 4)}, (13, 0.0, 1, 1.0, "MCAR")),
        ({"a": (3, 4)}, (7, 0.0, 0, 1.0, "MCAR")),
        ({"a": (3, 0), "b": (2, 0)}, (5, None, None, 1.0, "untestable")),
        ({}, (0, None, None, 1.0, "untestable")),
    ],
    ids=[
        "three groups",
        "continuity correction",
        "correction stops at 0",
        "one group",
        "all missing",
        "no rows",
    ],
)
def test_chi_square_matches_closed_form(spark, counts, expected):
    assert_same_rows(
        mechanisms.independence_test(
            make_df_with_nulls(spark, counts), ["target"], "region"
        ),
        [("target", *expected)],
    )


def test_t_test_matches_closed_form(spark):
    rows = [(None, 3.0 + i, 0.1, i or None) for i in range(5)]
    rows += [(1.0, float(i), 0.1, i) for i in range(5)]
    df = create_small_df(
        spark, rows, "target double, shifted double, constant double, scarce int"
    ).repartition(3)
    assert_same_rows(
        mechanisms.proxy_test(df, ["target"], ["shifted", "constant", "scarce"]).drop(
            "target"
        ),
        [
            ("shifted", 5, 5, 3.0, 0.017072, "MNAR suspected"),
            ("constant", 5, 5, None, None, "insufficient"),
            ("scarce", 4, 5, None, None, "insufficient"),
        ],
    )


def test_logit_on_lagged_totals_matches_in_memory_fit(spark, tables):
    lags_pdf = (
        run_sql("lag_totals", tables)
        .to_pandas()
        .dropna(subset=["total_cases_lag", "total_deaths_lag"])
    )
    pdf = lags_pdf.merge(
        read_national_panel(spark, tables, ["new_cases"]).toArrow().to_pandas(),
        on="row_no",
    )
    is_missing = pdf["new_cases"].isna().to_numpy()
    _, log_likelihood = fit_logistic_regression(
        pdf[["total_cases_lag", "total_deaths_lag"]].to_numpy(), is_missing
    )
    expected = (
        len(pdf),
        is_missing.sum(),
        round(pseudo_r2(log_likelihood, is_missing), 4),
        round(6 - 2 * log_likelihood, 2),
    )
    result = missing.missing_logit_test(spark, tables).first()
    assert tuple(result)[:4] == pytest.approx(expected, abs=1e-9)
    assert result.conclusion == conclusion(expected[2])


def test_propensity_scores_match_in_memory_fit(spark, tables):
    df = read_national_panel(spark, tables, ["gdp_per_capita", "new_tests"]).withColumn(
        "day", unix_date("date")
    )
    pdf = df.toArrow().to_pandas().dropna(subset=["gdp_per_capita", "day"])
    is_missing = pdf["new_tests"].isna().to_numpy()
    probs, _ = fit_logistic_regression(
        pdf[["gdp_per_capita", "day"]].to_numpy(), is_missing
    )
    expected = zip(
        pdf["row_no"].tolist(), is_missing.tolist(), probs.tolist(), strict=True
    )
    assert_same_rows(missing.missing_tests_propensity(spark, tables), expected)


def test_trends_by_continent_match_in_memory_fits(spark, odd_tables):
    pdf = duckdb.sql(f"""
        SELECT continent, date - DATE '2020-01-01' AS day, coalesce(isnan(stringency_index), true) AS gap
        FROM '{odd_tables}/daily_panel.parquet'
        WHERE NOT coalesce(starts_with(iso_code, 'OWID_'), false) AND date IS NOT NULL
    """).df()
    expected = []
    for continent, group in pdf.groupby("continent"):
        days = group["day"].to_numpy(float)
        is_missing = group["gap"].to_numpy()
        probs, log_likelihood = fit_logistic_regression(days[:, None], is_missing)
        slope, intercept = np.polyfit(days, np.log(probs / (1 - probs)), 1)
        r2 = pseudo_r2(log_likelihood, is_missing)
        expected.append(
            (
                continent,
                len(group),
                int(is_missing.sum()),
                intercept,
                slope,
                r2,
                conclusion(r2),
            )
        )
    assert_same_rows(missing.missing_logit_by_continent(spark, odd_tables), expected)


def test_fit_converges_when_later_values_are_almost_all_missing(spark):
    daily_counts = [(578, 2378, 0), (1186, 24, 24), (1644, 3, 3), (1742, 2, 1)]
    values = [
        (day, None if i < n_missing else 1)
        for day, n_rows, n_missing in daily_counts
        for i in range(n_rows)
    ]
    rows = [("north", wealth, *value) for value in values for wealth in (1000, 2000)]
    df = create_small_df(spark, rows, "region string, wealth int, day int, target int")
    overall_fit = mechanisms.predictability_test(
        df, "target", ["day", "wealth"]
    ).first()
    region_fit = mechanisms.trend_test(df, "target", "day", "region").first()
    assert {
        (round(fit.pseudo_r2, 4), fit.conclusion) for fit in (overall_fit, region_fit)
    } == {(0.9031, "MAR")}
    probs = [
        row.probability
        for row in mechanisms.with_propensity(df, "target", ["day", "wealth"]).collect()
    ]
    assert len(probs) == 4814 and sum(probs) == pytest.approx(56)


def test_fit_converges_for_nearly_separated_imbalanced_groups(spark):
    rng, groups = np.random.default_rng(11), {}
    for region in range(40):
        days = np.repeat(
            np.sort(rng.choice(1800, 4, replace=False)),
            [rng.integers(200, 3000), 20, 3, 2],
        )
        groups[region] = days, (days > days[0]) & (np.arange(len(days)) < len(days) - 1)
    rows = [
        (key, int(day), None if is_null else 1)
        for key in groups
        for day, is_null in zip(*groups[key], strict=True)
    ]
    fits_df = mechanisms.trend_test(
        create_small_df(spark, rows, "region int, day int, target int"),
        "target",
        "day",
        "region",
    )
    for fit in fits_df.collect():
        days, is_missing = groups.pop(fit.region)
        residuals = (
            is_missing
            - (1 + np.tanh((fit.intercept + fit.day_coefficient * days) / 2)) / 2
        )
        assert (residuals.sum(), residuals @ days / 1800) == pytest.approx(
            (0, 0), abs=1e-5
        )
        assert fit.conclusion == conclusion(fit.pseudo_r2)
    assert not groups


def test_iteration_limit_reports_non_convergence_not_separation(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_STEPS", 1)
    df = spark.range(100).selectExpr("id", "IF(id > 60 OR id = 3, NULL, 1) AS target")
    assert (
        "did not converge"
        in mechanisms.predictability_test(df, "target", ["id"]).first().error
    )


def test_trend_fit_requires_missing_and_observed_rows_to_overlap_in_time(spark):
    rows = [
        ("touching", day, value)
        for day, value in ((1, 1.0), (2, 1.0), (2, None), (3, None))
    ] + [("full", 1, 1.0)]
    result_df = mechanisms.trend_test(
        create_small_df(spark, rows, "region string, day int, target double"),
        "target",
        "day",
        "region",
    )
    assert_same_rows(
        result_df,
        [
            ("touching", 4, 2, None, None, None, "no fit"),
            ("full", 1, 0, None, None, None, "no fit"),
        ],
    )


@pytest.mark.parametrize(
    ("points", "error"),
    [
        ([(0, 0, False), (1, 3, False), (2, 1, True), (3, 2, True)], "separate"),
        (
            [
                (0, 0, False),
                (1, 0, False),
                (1, 0, True),
                (1, 1, False),
                (1, 1, True),
                (2, 1, True),
            ],
            "separate",
        ),
        ([(0, 0, False), (1, 2, True), (2, 4, False), (3, 6, True)], "collinear"),
        ([(0, 5, False), (1, 5, True), (2, 5, False)], "constant"),
        ([(0, 1, True), (1, 0, True)], "same in every row"),
    ],
)
def test_fit_without_unique_mle_reports_error(spark, points, error):
    df = create_small_df(
        spark,
        [(x, y, None if is_null else 1) for x, y, is_null in points],
        "x int, y int, target int",
    )
    result = mechanisms.predictability_test(df, "target", ["x", "y"]).first()
    assert (result.pseudo_r2, result.aic, result.conclusion) == (None, None, "failed")
    assert error in result.error


def test_fit_is_skipped_when_no_values_are_missing(spark):
    result_df = mechanisms.predictability_test(
        spark.range(5).withColumn("target", lit(1)), "target", ["id"]
    )
    assert collect_rows(result_df) == [(5, 0, 0.0, None, "no missing", None)]


def test_fit_is_scale_invariant_and_handles_extreme_outlier(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=200)
    is_missing = rng.random(200) < 1 / (1 + np.exp(-values))
    rows = [
        (x * 1e-6, None if is_null else 1)
        for x, is_null in zip(values.tolist(), is_missing, strict=True)
    ]
    rows.append((1e4, None))
    fitted_df = mechanisms.with_propensity(
        create_small_df(spark, rows, "x double, target int"), "target", ["x"]
    )
    expected, _ = fit_logistic_regression(values[:, None], is_missing)
    assert [row.probability for row in fitted_df.collect()] == pytest.approx(
        [*expected, 1.0], abs=1e-8
    )


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(50_000).withColumn("x", when(col("id") < 15_000, 1))
    sample = collect_rows(
        missingness.sample_presence_flags(df, ["x"], "id", 1000, seed=42)
    )
    assert len(set(sample)) == 1000
    assert sum(flag for _, flag in sample) == pytest.approx(300, abs=50)
    assert_same_rows(
        missingness.sample_presence_flags(
            df.repartition(5), ["x"], "id", 1000, seed=42
        ),
        sample,
    )
    assert (
        missingness.sample_presence_flags(
            df.where("id < 7"), ["x"], "id", 1000, seed=42
        ).count()
        == 7
    )


def test_sampled_presence_flags_match_national_rows(spark, odd_tables):
    national_rows = collect_rows(
        read_national_panel(spark, odd_tables, MEASURES).drop("iso_code", "date")
    )
    flags = {
        (row_no, *[value is not None for value in values])
        for row_no, *values in national_rows
    }
    assert set(collect_rows(missing.nullity_sample(spark, odd_tables))) == flags
    assert (
        len(
            flags.intersection(
                collect_rows(missing.nullity_sample(spark, odd_tables, size=100))
            )
        )
        == 100
    )
