"""Profiling jobs that compute summary statistics and chart data for the raw and staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log1p

from panelsmith.operators import profiling
from panelsmith.operators.relational import drop_null_rows, union_all, union_labelled
from panelsmith.plans.inputs import (
    RAW_PANEL,
    STAGED_TABLES,
    read_national_panel,
    places,
    raw_panel,
    staged,
)
from panelsmith.presets.columns import (
    DAILY_MEASURES,
    DAY,
    EPIDEMIC,
    EPIDEMIC_FLOWS,
    KEY,
    PLACE,
    PLACE_LEVELS,
    PREVENTION,
    ROW_ID,
)
from panelsmith.session import run_concurrently
from panelsmith.sources.tables import TableFolder, read_table
from panelsmith.storage import materialize

# Measures used to rank places, mapped to their source tables.
RANKED_MEASURES = {"total_cases": EPIDEMIC, "people_vaccinated": PREVENTION}


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, place count and date range of the raw table and both staged daily tables."""
    source = TableFolder(spark, data_dir)
    table_names = (RAW_PANEL, STAGED_TABLES[EPIDEMIC], STAGED_TABLES[PREVENTION])
    summaries = {
        name: profiling.summarize_panel(source.read(name).drop(ROW_ID), PLACE, DAY)
        for name in table_names
    }
    return union_labelled(summaries, "table_name").withColumnRenamed(
        "entities", "places"
    )


def places_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count places per continent in descending order, using each place's first raw row."""
    return profiling.value_counts(
        places(raw_panel(spark, data_dir, ["continent"])), "continent", "places"
    )


def distinct_place_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct combinations of code, name, continent and population to reveal attribute changes."""
    columns = [*PLACE_LEVELS, "population"]
    return read_national_panel(spark, data_dir, columns).select(*columns).distinct()


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return worldwide daily totals of new cases and people vaccinated.

    Staged rows are summed as stored, without forward filling.
    """
    reports_df = union_all(staged(spark, data_dir, EPIDEMIC, PREVENTION).values())
    return profiling.totals_by(reports_df, [DAY], ["new_cases", "people_vaccinated"])


def top_places(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` places by peak total cases and, separately, by peak people vaccinated."""
    tables = staged(spark, data_dir, *RANKED_MEASURES.values())
    rankings = {
        measure: profiling.top_entities_by_peak(
            tables[table_name], PLACE, measure, count
        )
        for measure, table_name in RANKED_MEASURES.items()
    }
    return union_labelled(rankings, "measure")


def measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged measure's count, max and mean with and without zeros, since cleaning imputes zeros."""
    tables = staged(spark, data_dir, *DAILY_MEASURES)
    stats_dfs = [
        profiling.measure_statistics(tables[name], measures)
        for name, measures in DAILY_MEASURES.items()
    ]
    return union_all(stats_dfs).withColumnRenamed("column_name", "measure")


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of GDP per capita across places and the stringency index across staged daily rows."""

    def build_gdp_histogram() -> DataFrame:
        places_df = materialize(places(raw_panel(spark, data_dir, ["gdp_per_capita"])))
        return profiling.histogram(places_df, col("gdp_per_capita"), bins=30)

    def build_stringency_histogram() -> DataFrame:
        return profiling.histogram(
            staged(spark, data_dir, PREVENTION)[PREVENTION],
            col("stringency_index"),
            bins=50,
        )

    histograms = zip(
        ("gdp_per_capita", "stringency_index"),
        run_concurrently(spark, build_gdp_histogram, build_stringency_histogram),
        strict=True,
    )
    return union_labelled(dict(histograms), "column_name")


def log_histogram_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of ln(1 + new cases) for national rows with positive cases and non-null deaths."""
    non_null_df = drop_null_rows(
        read_national_panel(spark, data_dir, EPIDEMIC_FLOWS), EPIDEMIC_FLOWS
    )
    return profiling.histogram(
        non_null_df.filter("new_cases > 0"), log1p("new_cases"), bins=50
    )


def approx_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column and the composite key to find candidate keys and hierarchy levels."""
    return profiling.estimate_cardinalities(
        read_table(spark, data_dir, RAW_PANEL).drop(ROW_ID), [KEY]
    )
