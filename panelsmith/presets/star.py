"""Star schema for daily health reports, with one fact row per location and date."""

from dataclasses import replace

from panelsmith.functions.rates import Percentage, PerHead
from panelsmith.operators.star import Additivity, Dimension, Measure, Star
from panelsmith.presets.columns import ATTRIBUTES, EPOCH, PLACE_LEVELS, TIME_LEVELS

ATTRIBUTE_UNITS = {
    "population": "inhabitants",
    "population_density": "inhabitants per square kilometre",
    "gdp_per_capita": "US dollars per inhabitant",
    "median_age": "years",
    "hospital_beds_per_thousand": "beds per thousand inhabitants",
    "human_development_index": "index from 0 to 1",
}
PLACE_DIMENSION = Dimension(
    "Dim_Location_Context",
    "location_sk",
    PLACE_LEVELS,
    ATTRIBUTES,
    units=ATTRIBUTE_UNITS,
)
TIME_DIMENSION = Dimension("Dim_Time", "time_sk", TIME_LEVELS, epoch=EPOCH)

STAR = Star(
    fact="Fact_Trend",
    surrogate_key="fact_sk",
    dimensions=(PLACE_DIMENSION, TIME_DIMENSION),
    measures=(
        Measure(
            "new_cases", Additivity.ADDITIVE, "Cases confirmed on the day", "cases"
        ),
        Measure(
            "total_cases",
            Additivity.SEMI_ADDITIVE,
            "Cases confirmed up to the day",
            "cases",
        ),
        Measure(
            "new_deaths", Additivity.ADDITIVE, "Deaths reported on the day", "deaths"
        ),
        Measure(
            "total_deaths",
            Additivity.SEMI_ADDITIVE,
            "Deaths reported up to the day",
            "deaths",
        ),
        Measure(
            "people_vaccinated",
            Additivity.SEMI_ADDITIVE,
            "People with at least one dose by the day",
            "people",
        ),
        Measure(
            "new_tests", Additivity.ADDITIVE, "Tests carried out on the day", "tests"
        ),
        Measure(
            "stringency_index",
            Additivity.NON_ADDITIVE,
            "Strictness of containment",
            "index from 0 to 100",
        ),
    ),
    rates=(
        PerHead(
            "cases_per_million",
            "total_cases",
            scale=1_000_000,
            decimals=2,
            unit="per million inhabitants",
        ),
        PerHead(
            "deaths_per_million",
            "total_deaths",
            scale=1_000_000,
            decimals=2,
            unit="per million inhabitants",
        ),
        PerHead(
            "tests_per_thousand",
            "new_tests",
            scale=1_000,
            decimals=4,
            unit="per thousand inhabitants",
        ),
        PerHead(
            "vaccination_coverage_pct",
            "people_vaccinated",
            scale=100,
            decimals=2,
            unit="percent of population",
        ),
        Percentage(
            "cfr_pct",
            "total_deaths",
            "total_cases",
            min_whole=100,
            decimals=3,
            unit="percent of cases",
        ),
    ),
)

# The same star schema, using the table names of the existing warehouse.
LOADED_STAR = replace(
    STAR,
    fact="dw_fact",
    dimensions=(
        replace(PLACE_DIMENSION, name="dw_location"),
        replace(TIME_DIMENSION, name="dw_time"),
    ),
)

# Maximum lengths of the location code and name, in characters, as guaranteed to reporting tools.
MAX_LENGTHS = {"iso_code": 10, "location": 100}

COLUMN_COMMENTS = {
    "iso_code": "Code of the place",
    "location": "Name of the place",
    "continent": "Continent of the place",
    "population": "Inhabitants",
    "population_density": "Inhabitants per square kilometre",
    "gdp_per_capita": "Gross domestic product per inhabitant, in US dollars",
    "median_age": "Median age of the inhabitants",
    "hospital_beds_per_thousand": "Hospital beds per 1,000 inhabitants",
    "human_development_index": "Human development index, from 0 to 1",
    "date": "Calendar day",
    "day_of_week": "Day of the week, from 0 for Monday",
    "is_weekend": "Whether the day is a Saturday or a Sunday",
    "days_since_start": f"Days since {EPOCH}",
}
