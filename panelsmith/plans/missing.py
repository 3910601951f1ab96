"""Jobs that profile missing values in the raw file's national rows and test missingness mechanisms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelsmith.functions.dates import days_since
from panelsmith.operators import mechanisms, missingness
from panelsmith.operators.series import with_lag_columns
from panelsmith.plans.inputs import read_national_panel, places
from panelsmith.presets.columns import (
    DAY,
    EPIDEMIC,
    EPIDEMIC_TOTALS,
    EPOCH,
    EXTRA_ATTRIBUTES,
    KEY,
    LOCATIONS,
    MEASURES,
    PLACE,
    PLACE_COLUMNS,
    PREVENTION,
    PREVENTION_MEASURES,
    ROW_ID,
    WIDE_MEASURES,
)

# Proxy variables for wealth, development and outbreak size.
PROXY_COLUMNS = (
    "gdp_per_capita",
    "human_development_index",
    "new_cases",
    "total_cases",
)


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count and completeness of each warehouse measure."""
    return missingness.completeness(
        read_national_panel(spark, data_dir, MEASURES), MEASURES
    )


def missingness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with missing values in each of the two wide daily tables, highest missing rate first."""
    columns_by_table = {
        name: (*KEY, *measures) for name, measures in WIDE_MEASURES.items()
    }
    return missingness.missingness_by_table(
        _read_wide_panel(spark, data_dir), columns_by_table
    )


def place_attribute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attributes with missing values, using the first row per location, highest missing rate first."""
    columns = (*PLACE_COLUMNS, *EXTRA_ATTRIBUTES)
    return missingness.missingness_by_table(
        places(read_national_panel(spark, data_dir, columns), columns),
        {LOCATIONS: columns},
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges in which a location has no case count, due to either nulls or missing rows.

    Null counts do not detect missing rows, and cleaning treats both kinds of gap as days with zero cases.
    """
    non_null_df = read_national_panel(spark, data_dir, ["new_cases"]).filter(
        "new_cases IS NOT NULL"
    )
    return missingness.find_date_gaps(non_null_df, PLACE, DAY)


def compare_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the missing percentages of the two wide daily tables by column name."""
    columns_by_table = {
        "epidemic_pct": WIDE_MEASURES[EPIDEMIC],
        "prevention_pct": WIDE_MEASURES[PREVENTION],
    }
    return missingness.gaps_side_by_side(
        _read_wide_panel(spark, data_dir), columns_by_table
    )


def missing_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missingness in cases, vaccinations and the policy index by month and by year."""
    columns = ("new_cases", "people_vaccinated", "stringency_index")
    return missingness.missingness_by_period(
        read_national_panel(spark, data_dir, columns), columns, DAY, ("month", "year")
    )


def nullity_sample(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = 42
) -> DataFrame:
    """Draw a reproducible sample of rows with a presence flag per measure, for a nullity matrix."""
    return missingness.sample_presence_flags(
        read_national_panel(spark, data_dir, MEASURES), MEASURES, ROW_ID, size, seed
    )


def nullity_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each combination of missing measures, without sampling."""
    patterns = missingness.missingness_patterns(
        read_national_panel(spark, data_dir, MEASURES), MEASURES, PLACE, DAY
    )
    return patterns.withColumnRenamed("entities", "places")


def missing_chi2_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each measure's missingness depends on continent, taken from the location's first row.

    A chi-square test concludes ``MAR`` if it does, ``MCAR`` if not, and ``untestable`` if the measure
    is missing in all rows or in none.
    """
    panel = read_national_panel(spark, data_dir, ["continent", *MEASURES])
    return mechanisms.independence_test_by_entity(
        panel, MEASURES, "continent", PLACE, ROW_ID
    )


def missing_proxy_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether rows missing a prevention measure differ in wealth, development or outbreak size.

    A significant t-test means the missingness is informative, so imputation would introduce bias.
    """
    panel = read_national_panel(spark, data_dir, [*PREVENTION_MEASURES, *PROXY_COLUMNS])
    return mechanisms.proxy_test(panel, PREVENTION_MEASURES, PROXY_COLUMNS)


def missing_logit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the totals in a location's previous report predict missingness in case counts.

    If the fit fails, the error is logged and the result is reported as ``failed``.
    """
    lag_columns = {f"{total}_lag": total for total in EPIDEMIC_TOTALS}
    lagged_df = with_lag_columns(
        read_national_panel(spark, data_dir, ["new_cases", *EPIDEMIC_TOTALS]),
        PLACE,
        [DAY, ROW_ID],
        lag_columns,
    )
    return mechanisms.predictability_test(
        lagged_df, "new_cases", list(lag_columns)
    ).drop("error")


def missing_logit_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression per continent to test for a time trend in policy index missingness."""
    panel = read_national_panel(
        spark, data_dir, ["continent", "stringency_index"]
    ).withColumn("day", days_since(DAY, EPOCH))
    return mechanisms.trend_test(panel, "stringency_index", "day", "continent")


def missing_tests_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a propensity model for missing test counts on GDP per capita and date, and score every report."""
    panel = read_national_panel(
        spark, data_dir, ["gdp_per_capita", "new_tests"]
    ).withColumn("day", days_since(DAY, EPOCH))
    scored_df = mechanisms.with_propensity(
        panel, "new_tests", ["gdp_per_capita", "day"]
    )
    return scored_df.select(ROW_ID, "is_missing", "probability")


def _read_wide_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_national_panel(
        spark, data_dir, [*WIDE_MEASURES[EPIDEMIC], *WIDE_MEASURES[PREVENTION]]
    )
