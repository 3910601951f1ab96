"""Column definitions for the raw file and the tables derived from it."""

import datetime as dt

from panelsmith.sources.deliveries import FileSchema

ROW_ID = "row_no"
PLACE = "iso_code"
DAY = "date"
KEY = (PLACE, DAY)

# Codes with this prefix identify aggregates of other places, such as continents.
AGGREGATE_PREFIX = "OWID_"
# Day 0 of the reporting period.
EPOCH = dt.date(2020, 1, 1)

# Measures and attributes loaded into the warehouse.
EPIDEMIC_FLOWS = ("new_cases", "new_deaths")
EPIDEMIC_TOTALS = ("total_cases", "total_deaths")
EPIDEMIC_MEASURES = ("new_cases", "total_cases", "new_deaths", "total_deaths")
PREVENTION_MEASURES = ("people_vaccinated", "new_tests", "stringency_index")
MEASURES = (*EPIDEMIC_MEASURES, *PREVENTION_MEASURES)
FLOWS = (*EPIDEMIC_FLOWS, "new_tests")
TOTALS = (*EPIDEMIC_TOTALS, "people_vaccinated")
PLACE_LEVELS = (PLACE, "location", "continent")
TIME_LEVELS = (DAY, "month", "quarter", "year")
ATTRIBUTES = (
    "population",
    "population_density",
    "gdp_per_capita",
    "median_age",
    "hospital_beds_per_thousand",
    "human_development_index",
)
INPUT_COLUMNS = (*PLACE_LEVELS, DAY, *MEASURES, *ATTRIBUTES)

# The three tables of the reconciled layer.
LOCATIONS = "Locations"
EPIDEMIC = "Epidemic_Trend"
PREVENTION = "Prevention_Measures"
PLACE_COLUMNS = (*PLACE_LEVELS, *ATTRIBUTES)
DAILY_MEASURES = {EPIDEMIC: EPIDEMIC_MEASURES, PREVENTION: PREVENTION_MEASURES}

# Extended measure sets for missing-value analysis, and attributes excluded from the warehouse.
WIDE_MEASURES = {
    EPIDEMIC: (
        *EPIDEMIC_MEASURES,
        "new_cases_per_million",
        "new_deaths_per_million",
        "new_tests",
        "total_tests",
        "positive_rate",
        "reproduction_rate",
        "icu_patients",
        "hosp_patients",
    ),
    PREVENTION: (
        "stringency_index",
        "new_vaccinations",
        "total_vaccinations",
        "people_vaccinated",
        "people_fully_vaccinated",
        "total_boosters",
        "people_vaccinated_per_hundred",
        "people_fully_vaccinated_per_hundred",
    ),
}
EXTRA_ATTRIBUTES = (
    "aged_65_older",
    "extreme_poverty",
    "cardiovasc_death_rate",
    "diabetes_prevalence",
    "life_expectancy",
)

# The report feed's table name, and the DDL for the columns that precede its measures.
FEED = "report_feed"
FEED_COLUMNS = (
    f"report_id bigint, received_at timestamp_ntz, {PLACE} string, {DAY} date"
)


def _build_file_schema(*numeric_columns: str) -> FileSchema:
    column_types = {
        **dict.fromkeys(PLACE_LEVELS, "string"),
        DAY: "date",
        **dict.fromkeys(numeric_columns, "double"),
    }
    return FileSchema(column_types, required=KEY)


# Schemas for incoming files: only the columns the warehouse needs, or every column read by any job.
INPUT_FILE_SCHEMA = _build_file_schema(*MEASURES, *ATTRIBUTES)
FULL_FILE_SCHEMA = _build_file_schema(
    *MEASURES,
    *ATTRIBUTES,
    *WIDE_MEASURES[EPIDEMIC],
    *WIDE_MEASURES[PREVENTION],
    *EXTRA_ATTRIBUTES,
)
