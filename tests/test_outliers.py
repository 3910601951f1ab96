"""Tests for quantiles, IQR fences, approximate aggregates, histograms and the isolation forest."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, year

from panelsmith.operators import forest, outliers, profiling
from panelsmith.operators.quantiles import describe, compute_value_counts
from panelsmith.plans import outliers as jobs
from panelsmith.plans.inputs import read_national_panel
from panelsmith.plans.profiling import approx_cardinalities
from panelsmith.presets.columns import MEASURES
from panelsmith.session import create_small_df
from panelsmith.sources.tables import read_table
from tests.support import assert_same_rows, collect_rows


def make_single_column_df(spark, values):
    return create_small_df(spark, [(value,) for value in values], "x double")


def assert_near_rank(estimate, values, prob, rank_error):
    sorted_values = np.sort(values)
    count = len(values)
    min_rank = math.floor((prob - rank_error) * count)
    max_rank = math.ceil((prob + rank_error) * count) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, count) - 1]
    )


@pytest.fixture(scope="module")
def national_rows(spark, tables):
    panel_df = read_national_panel(spark, tables, ["continent", *MEASURES])
    return panel_df.withColumn("year", year("date")).toArrow().to_pandas()


def test_quantiles_of_partitioned_column_match_numpy(spark, as_if_huge):
    values = [*np.random.default_rng(0).lognormal(size=2000).tolist(), *[0.0] * 1001]
    probs = {"least": 0.0, "third": 1 / 3, "high": 0.98, "most": 1.0}
    stats_df = describe(
        compute_value_counts(make_single_column_df(spark, [*values, None]), ["x"]),
        ["column_name"],
        probs,
    )
    assert_same_rows(
        stats_df,
        [
            (
                "x",
                len(values),
                np.mean(values),
                np.std(values),
                *np.quantile(values, list(probs.values())),
            )
        ],
    )


def test_box_plot_statistics_for_four_values(spark):
    assert collect_rows(
        outliers.box_plot_statistics(make_single_column_df(spark, [1, 2, 3, 10]), ["x"])
    ) == [("x", 4, 1.75, 2.5, 4.75, 1.0, 4.75, 0, 1)]


def test_constant_column_has_no_outliers_zero_variance_and_one_populated_bin(spark):
    df = make_single_column_df(spark, [0.1] * 7).repartition(3)
    assert collect_rows(
        outliers.outlier_counts(df, ["x"], outliers.OutlierThresholds())
    ) == [("x", 7, 0.1, 0.1, 0, 0)]
    assert set(collect_rows(df.select(outliers.fit_scaling(df, ["x"])[0].apply()))) == {
        (0.0,)
    }
    assert_same_rows(
        profiling.histogram(df, col("x"), 2), [(0, -0.4, 0.1, 0), (1, 0.1, 0.6, 7)]
    )


def test_z_score_at_threshold_is_not_an_outlier(spark):
    thresholds = outliers.OutlierThresholds(z=4.0, z_tolerance=1e-9)
    counts = outliers.outlier_counts(
        make_single_column_df(spark, [0.0] * 16 + [0.3]), ["x"], thresholds
    ).first()
    assert (counts.iqr_outliers, counts.z_outliers) == (1, 0)


def test_approx_fences_are_within_rank_error_and_counts_are_exact(
    spark, tables, national_rows
):
    result_rows = jobs.approx_outlier_fences(spark, tables).collect()
    assert sorted(row.column_name for row in result_rows) == sorted(MEASURES)
    for row in result_rows:
        values = national_rows[row.column_name].dropna()
        assert_near_rank(row.q1, values, 0.25, 0.001)
        assert_near_rank(row.q3, values, 0.75, 0.001)
        assert (row.low, row.high) == (
            row.q1 - 3 * (row.q3 - row.q1),
            row.q3 + 3 * (row.q3 - row.q1),
        )
        assert (row.n, row.n_outliers) == (
            len(values),
            (~values.between(row.low, row.high)).sum(),
        )


def test_approx_quartiles_by_group_are_within_rank_error(spark, tables, national_rows):
    groups = national_rows.dropna(subset="new_cases").groupby(["continent", "year"])[
        "new_cases"
    ]
    result_rows = jobs.approx_quartiles_by_group(spark, tables).collect()
    assert len(result_rows) == groups.ngroups
    for row in result_rows:
        values = groups.get_group((row.continent, row.year))
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, prob in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_near_rank(estimate, values, prob, 0.005)


def test_approx_cardinalities_are_within_five_percent(spark, tables):
    panel_pdf = (
        read_table(spark, tables, "daily_panel").drop("row_no").toArrow().to_pandas()
    )
    result_rows = approx_cardinalities(spark, tables).collect()
    assert [row.column_name for row in result_rows] == [
        *panel_pdf.columns,
        "iso_code,date",
    ]
    for row in result_rows:
        non_null_pdf = panel_pdf[row.column_name.split(",")].dropna()
        assert row.filled_count == len(non_null_pdf)
        assert row.approx_distinct == pytest.approx(
            len(non_null_pdf.drop_duplicates()), rel=0.05, abs=2
        )


def test_outlier_report_counts_match_numpy(spark, tables, national_rows):
    pdf = national_rows.dropna(subset=["iso_code", "date", "new_cases", "new_deaths"])
    report = {
        (row.method, row.column_name): row
        for row in jobs.outlier_report(spark, tables).collect()
    }
    for name in ("new_cases", "new_deaths"):
        values = pdf[name]
        q1, q3 = values.quantile([0.25, 0.75])
        low, high = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
        iqr_count = (~values.between(low, high)).sum()
        z_count = (abs(values - values.mean()) > 4 * values.std(ddof=0)).sum()
        assert report["IQR", name][2:] == (
            len(pdf),
            iqr_count,
            round(iqr_count / len(pdf) * 100, 2),
            low,
            high,
            None,
        )
        assert report["Z-score", name][2:] == (
            len(pdf),
            z_count,
            round(z_count / len(pdf) * 100, 2),
            None,
            None,
            4.0,
        )
    forest_row = report["Isolation Forest", "new_cases,new_deaths"]
    assert len(report) == 5 and forest_row.n_rows == len(pdf)
    assert 0.019 * len(pdf) <= forest_row.n_outliers <= math.ceil(0.02 * len(pdf))


def test_isolation_forest_detects_injected_outliers_regardless_of_partitioning(spark):
    injected_outliers = [
        [9.0, 9.0],
        [-9.0, 8.0],
        [8.0, -9.0],
        [-8.0, -8.0],
        [float("inf"), 7.0],
    ]
    points = [
        *injected_outliers,
        *np.random.default_rng(5).normal(size=(995, 2)).tolist(),
        [None, 50.0],
    ]
    df = create_small_df(
        spark,
        [(index, *point) for index, point in enumerate(points)],
        "id int, x double, y double",
    )
    settings = forest.IsolationForestSettings(contamination=0.01)
    labelled_rows = (
        forest.label_outliers(df, ["x", "y"], "id", settings)
        .select("id", "score", "is_outlier")
        .collect()
    )
    outlier_ids = {row.id for row in labelled_rows if row.is_outlier}
    assert len(labelled_rows) == 1000 and all(
        0 < row.score < 1 for row in labelled_rows
    )
    assert len(outlier_ids) == 10 and outlier_ids >= set(range(len(injected_outliers)))
    rerun_df = forest.label_outliers(
        df.repartition(7), ["x", "y"], "id", settings
    ).select("id", "score", "is_outlier")
    assert sorted(rerun_df.collect()) == sorted(labelled_rows)


def test_saved_isolation_forest_scores_feed_and_history_consistently(
    spark, odd_tables, tmp_path
):
    history = {
        (row.new_cases, row.new_deaths): row
        for row in jobs.isolation_forest_labels(spark, odd_tables).collect()
    }
    reports = jobs.isolation_forest_score_feed(spark, odd_tables, tmp_path).collect()
    assert len({report.report_id for report in reports}) == len(reports)
    assert {report.threshold for report in reports} == {
        forest.IsolationForest.load(spark, f"{tmp_path}/forest.json").threshold
    }
    matches = [
        (report, history[key])
        for report in reports
        if (key := (report.new_cases, report.new_deaths)) in history
    ]
    assert matches and all(
        (report.score, report.is_outlier) == (row.score, row.is_outlier)
        for report, row in matches
    )
