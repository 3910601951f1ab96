"""Reporting rollups over the loaded warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from panelsmith.operators import rollups
from panelsmith.operators.context import compute_entity_rates, fit_pairwise_regressions
from panelsmith.plans.inputs import read_loaded_star, resolve_output_folder, read_tables
from panelsmith.presets.star import LOADED_STAR
from panelsmith.sources.manifest import MANIFEST, update_manifest
from panelsmith.sources.tables import TableFolder


def star_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum new cases by continent and year, ranked by year and then by case count.

    Like all rollups in this module, this uses fact rows that match both dimensions, including duplicates.
    """
    return rollups.rank_by_year(
        read_loaded_star(spark, data_dir), LOADED_STAR, "continent", "new_cases"
    )


def additivity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each measure per continent by month, quarter and year according to its declared additivity.

    Additive measures are summed. Cumulative totals are summed across places per day, and each period takes
    the maximum daily sum, since summing across days would double count. The stringency index is averaged.
    """
    return rollups.rollup_by_period(
        read_loaded_star(spark, data_dir),
        LOADED_STAR,
        "continent",
        ("month", "quarter", "year"),
    )


def place_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly aggregates and peak per-capita rates for each place, for use in BI tools."""
    return rollups.rollup_by_entity_and_month(
        read_loaded_star(spark, data_dir), LOADED_STAR
    )


def continent_rates_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continent's daily per-capita rates and fatality ratio, recomputed from sums rather than averaged."""
    rates_df = rollups.compute_daily_pooled_rates(
        read_loaded_star(spark, data_dir), LOADED_STAR, "continent"
    )
    return rates_df.withColumnRenamed("entities", "places")


def carried_totals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cumulative totals per continent, forward filling the days on which a place did not report."""
    totals_df = rollups.sum_forward_filled_totals(
        read_loaded_star(spark, data_dir), LOADED_STAR, "continent"
    )
    return totals_df.withColumnRenamed("entities", "places")


def rates_by_context(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress the five place-level rates on population density, GDP per capita, median age, hospital beds and HDI.

    Writes ``place_rates`` and a ``manifest.json`` with all units and each rate's aggregation rule.
    Returns the correlation and least-squares slope per (rate, attribute) pair, over places where both are non-null.
    """
    star = LOADED_STAR
    table_names = [LOADED_STAR.entity.name, LOADED_STAR.fact]
    tables = dict(
        zip(table_names, read_tables(spark, data_dir, table_names), strict=True)
    )
    target = TableFolder(spark, resolve_output_folder(spark, output_dir, "place_rates"))
    place_rates_df = target.store("place_rates", compute_entity_rates(tables, star))
    update_manifest(spark, f"{target.folder}/{MANIFEST}", star.describe())

    def lookup_rate_metadata(field: str) -> Column:
        return coalesce(
            *[
                when(col("rate") == rate.name, getattr(rate, field))
                for rate in star.rates
            ]
        ).alias(field)

    predictors = [name for name in star.entity.units if name not in star.populations]
    regressions_df = fit_pairwise_regressions(
        place_rates_df, [rate.name for rate in star.rates], predictors
    )
    renamed_df = regressions_df.withColumnsRenamed(
        {"outcome": "rate", "predictor": "attribute", "n": "places"}
    )
    return renamed_df.select(
        "rate",
        "attribute",
        *map(lookup_rate_metadata, ["unit", "aggregation"]),
        "places",
        "correlation",
        "slope",
    )
