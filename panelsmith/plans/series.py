"""Order-dependent jobs: lags, forward fills, cumulative total repairs, deduplication and a sorted export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, negative, year

from panelsmith.operators.duplicates import deduplicate_by_policies
from panelsmith.operators.relational import drop_null_rows, unpivot_differences
from panelsmith.operators.series import (
    SeriesScanPlan,
    forward_fill,
    number_rows,
    with_running_max,
    with_lag_columns,
)
from panelsmith.plans.inputs import (
    read_national_panel,
    resolve_output_folder,
    raw_panel,
)
from panelsmith.presets.columns import (
    DAY,
    EPIDEMIC_MEASURES,
    EPIDEMIC_TOTALS,
    KEY,
    PLACE,
    ROW_ID,
    TOTALS,
)
from panelsmith.presets.recipes import CARRIED_WHEN_DENSE, DENSE_RECIPE
from panelsmith.sources.tables import TableFolder

# Cumulative totals that are reported only intermittently.
SPARSE_TOTALS = (
    "total_tests",
    "total_vaccinations",
    "people_fully_vaccinated",
    "total_boosters",
)


def lag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lag columns to each national report with the totals from that place's previous report by date."""
    lag_columns = {f"{name}_lag": name for name in EPIDEMIC_TOTALS}
    return with_lag_columns(
        read_national_panel(spark, data_dir, EPIDEMIC_TOTALS),
        PLACE,
        [DAY, ROW_ID],
        lag_columns,
    )


def forward_fill_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward fill sparse cumulative totals per place in file order, and count the filled cells in each row."""
    panel_df = read_national_panel(spark, data_dir, SPARSE_TOTALS)
    fill_columns = {f"filled_{name}": name for name in SPARSE_TOTALS}
    fill_count_expr = " + ".join(
        f"int({name} IS NULL AND {filled_name} IS NOT NULL)"
        for filled_name, name in fill_columns.items()
    )
    filled_df = forward_fill(
        panel_df, SeriesScanPlan.plan(panel_df, [PLACE], [ROW_ID]), fill_columns
    )
    return filled_df.selectExpr(
        ROW_ID, *KEY, *fill_columns, f"{fill_count_expr} AS filled_cells"
    ).withColumnsRenamed(fill_columns)


def cumulative_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cumulative total that falls below its place's running maximum, along with the repaired value."""
    panel_df = drop_null_rows(read_national_panel(spark, data_dir, TOTALS), KEY)
    scan_plan = SeriesScanPlan.plan(panel_df, [PLACE], [DAY, ROW_ID])
    running_max_df = with_running_max(
        panel_df, scan_plan, {f"peak_{name}": name for name in TOTALS}
    )
    column_pairs = {name: (name, f"peak_{name}") for name in TOTALS}
    repairs_df = unpivot_differences(
        running_max_df, column_pairs, ("before_value", "after_value")
    )
    return repairs_df.select(ROW_ID, "column_name", *KEY, "before_value", "after_value")


def compare_cleaning_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse values that differ between the audited and dense cleaning profiles.

    Both profiles keep the same rows and fill vaccinations identically, so only the dense recipe is run.
    Unfilled copies of the measures are passed through it and used to derive the audited values.
    """
    unfilled_columns = {
        f"audited_{name}": col(name) for name in (*EPIDEMIC_TOTALS, "stringency_index")
    }
    panel_df = drop_null_rows(
        read_national_panel(spark, data_dir, CARRIED_WHEN_DENSE), KEY
    ).withColumns(unfilled_columns)
    clean_df = (
        DENSE_RECIPE.clip([f"audited_{name}" for name in EPIDEMIC_TOTALS])
        .apply(panel_df, ROW_ID)
        .clean()
    )
    repair_columns = {
        f"audited_{name}": f"audited_{name}" if name in EPIDEMIC_TOTALS else name
        for name in TOTALS
    }
    # With one row per place and day, no series is large enough to need splitting into blocks.
    comparison_df = with_running_max(
        clean_df, SeriesScanPlan((PLACE,), (DAY,)), repair_columns
    )
    column_pairs = {name: (f"audited_{name}", name) for name in CARRIED_WHEN_DENSE}
    value_columns = ("audited_value", "dense_value")
    return unpivot_differences(comparison_df, column_pairs, value_columns).select(
        *KEY, "column_name", *value_columns
    )


def deduplicate_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on (place, date) under each of three policies: keep first, keep last and keep none."""
    return deduplicate_by_policies(
        raw_panel(spark, data_dir, EPIDEMIC_MEASURES),
        KEY,
        [ROW_ID],
        ["first", "last", "none"],
    )


def sorted_panel_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export national reports sorted by year, then new cases descending, as CSV files named in ``position`` order."""
    panel_df = read_national_panel(spark, data_dir, ["new_cases"])
    sortable_df = panel_df.select(
        ROW_ID,
        *KEY,
        year(DAY).alias("year"),
        "new_cases",
        negative("new_cases").alias("fewest"),
    )
    ranked_df = number_rows(sortable_df, ["year", "fewest", ROW_ID], "position").drop(
        "fewest"
    )
    return TableFolder(
        spark, resolve_output_folder(spark, output_dir, "sorted_panel"), "csv"
    ).store("sorted_panel", ranked_df)
