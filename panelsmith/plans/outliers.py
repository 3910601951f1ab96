"""Jobs that detect outliers in national daily measures. Spikes are often real, so outliers are never removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from panelsmith.operators import outliers
from panelsmith.operators.forest import (
    IsolationForest,
    IsolationForestSettings,
    fit_isolation_forest,
    label_outliers,
)
from panelsmith.operators.outlier_methods import compare_methods
from panelsmith.operators.relational import drop_null_rows
from panelsmith.plans.inputs import (
    national,
    read_national_panel,
    resolve_output_folder,
    report_feed,
)
from panelsmith.presets.columns import DAY, EPIDEMIC_FLOWS, KEY, MEASURES, PLACE, ROW_ID

# Outbreaks make daily counts highly skewed, so the default thresholds would flag too many rows.
WIDE_LIMITS = outliers.OutlierThresholds(fence=3.0, z=4.0)
# Short time series often produce a z-score exactly on the threshold, so allow a small tolerance.
PLACE_LIMITS = outliers.OutlierThresholds(
    WIDE_LIMITS.fence, WIDE_LIMITS.z, z_tolerance=1e-9
)
FOREST_SETTINGS = IsolationForestSettings(contamination=0.02)


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in daily cases and deaths using IQR fences, z-scores and an isolation forest.

    The methods are compared on the same rows: those with non-null location code, date, cases and deaths.
    """
    reports = drop_null_rows(_read_cases_and_deaths(spark, data_dir), KEY)
    return compare_methods(
        reports, EPIDEMIC_FLOWS, ROW_ID, WIDE_LIMITS, FOREST_SETTINGS
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily case and death counts outside the default IQR fences or z-score threshold."""
    panel = read_national_panel(spark, data_dir, EPIDEMIC_FLOWS)
    outliers_df = outliers.find_outlier_cells(
        panel, EPIDEMIC_FLOWS, outliers.OutlierThresholds(), keep=[ROW_ID, *KEY]
    )
    return outliers_df.select(
        ROW_ID, "column_name", *KEY, "value", "z", "by_iqr", "by_zscore"
    )


def outliers_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers within each location's time series, so large locations do not skew the thresholds for small ones."""
    panel = read_national_panel(spark, data_dir, EPIDEMIC_FLOWS)
    return outliers.outlier_counts(panel, EPIDEMIC_FLOWS, PLACE_LIMITS, by=[PLACE])


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for daily cases and deaths."""
    return outliers.box_plot_statistics(
        _read_cases_and_deaths(spark, data_dir), EPIDEMIC_FLOWS
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences and outlier counts for all measures using approximate quantiles."""
    panel = read_national_panel(spark, data_dir, MEASURES)
    return outliers.approximate_fences(
        panel, MEASURES, WIDE_LIMITS.fence, rank_error=0.001
    )


def approx_quartiles_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for daily cases by continent and year using approximate quartiles."""
    panel = read_national_panel(spark, data_dir, ["continent", "new_cases"]).withColumn(
        "year", year(DAY)
    )
    return outliers.approximate_quartiles(
        panel, "new_cases", ["continent", "year"], rank_error=0.005
    )


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize daily cases and deaths to zero mean and unit variance so they are comparable."""
    reports = _read_cases_and_deaths(spark, data_dir)
    cases_scaler, deaths_scaler = outliers.fit_scaling(reports, EPIDEMIC_FLOWS)
    return reports.select(
        ROW_ID,
        cases_scaler.apply().alias("cases_z"),
        deaths_scaler.apply().alias("deaths_z"),
    )


def isolation_forest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each daily report as an inlier or outlier using an isolation forest on cases and deaths.

    Detects multivariate outliers, whose values are plausible individually but not in combination. The 2% with
    the highest anomaly ``score`` are outliers. Scores are deterministic across runs.
    """
    labelled_df = label_outliers(
        _read_cases_and_deaths(spark, data_dir), EPIDEMIC_FLOWS, ROW_ID, FOREST_SETTINGS
    )
    return labelled_df.select(ROW_ID, *EPIDEMIC_FLOWS, "score", "is_outlier")


def isolation_forest_score_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an isolation forest on historical data, save it as ``forest.json``, and score the feed with the saved model."""
    model_path = (
        f"{resolve_output_folder(spark, output_dir, 'isolation_forest')}/forest.json"
    )
    fitted_model, _ = fit_isolation_forest(
        _read_cases_and_deaths(spark, data_dir), EPIDEMIC_FLOWS, ROW_ID, FOREST_SETTINGS
    )
    fitted_model.save(spark, model_path)
    loaded_model = IsolationForest.load(spark, model_path)
    feed = national(report_feed(spark, data_dir, EPIDEMIC_FLOWS))
    reports = (
        drop_null_rows(feed, EPIDEMIC_FLOWS)
        .select("report_id", *EPIDEMIC_FLOWS)
        .distinct()
    )
    return loaded_model.label(reports.withColumn("score", loaded_model.score(spark)))


def _read_cases_and_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_null_rows(
        read_national_panel(spark, data_dir, EPIDEMIC_FLOWS), EPIDEMIC_FLOWS
    )
