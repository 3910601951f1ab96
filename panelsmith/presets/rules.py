"""Data quality rules and expectations for daily reports and place attributes."""

import datetime as dt
from dataclasses import replace

from panelsmith.functions import rules
from panelsmith.operators.quality import Expectations, Freshness
from panelsmith.presets.columns import (
    AGGREGATE_PREFIX,
    DAY,
    EPIDEMIC_MEASURES,
    KEY,
    PLACE,
    PLACE_LEVELS,
)

# Allowed continents, the national code format, and the plausible range of hospital beds.
CONTINENTS = ("Africa", "Asia", "Europe", "North America", "South America", "Oceania")
NATIONAL_CODE_PATTERN = r"[A-Z]{3}\z"
BEDS_PER_THOUSAND_RANGE = (0, 30)
# The as-of date for scoring the raw file, and the freshness thresholds for raw rows and incoming reports.
ASSESSMENT_DATE = dt.date(2025, 3, 1)
MAX_HISTORY_DAYS = 1825
MAX_DELAY_DAYS = 730

IS_NATIONAL_CODE = rules.matches("national_code", PLACE, NATIONAL_CODE_PATTERN)
IS_NOT_AGGREGATE = rules.matches(
    "no_aggregate", PLACE, f"(?!{AGGREGATE_PREFIX})"
).or_null()
CODE_FORMAT = rules.matches(
    "code_format", PLACE, f"{NATIONAL_CODE_PATTERN}|{AGGREGATE_PREFIX}"
)
DATE_PRESENT = rules.is_date("date_present", DAY)
NON_NEGATIVE_RULES = tuple(
    rules.not_negative(f"{name}_not_negative", name).or_null()
    for name in EPIDEMIC_MEASURES
)
WITHIN_TOTAL_RULES = (
    rules.column_at_least("cases_within_total", "total_cases", "new_cases"),
    rules.column_at_least("deaths_within_total", "total_deaths", "new_deaths"),
)
CONTINENT_KNOWN = rules.one_of("continent_known", "continent", CONTINENTS)
ATTRIBUTE_RANGE_RULES = (
    rules.positive("population_positive", "population"),
    rules.positive("gdp_positive", "gdp_per_capita").or_null(),
    rules.within(
        "beds_in_range", "hospital_beds_per_thousand", *BEDS_PER_THOUSAND_RANGE
    ).or_null(),
)
NAME_CONSISTENCY_RULES = (
    rules.required_when("code_implies_continent", IS_NATIONAL_CODE, "continent"),
    rules.both_or_neither("code_and_name_together", PLACE, "location"),
)
ALL_RULES = (
    CODE_FORMAT,
    DATE_PRESENT,
    *NON_NEGATIVE_RULES,
    *WITHIN_TOTAL_RULES,
    CONTINENT_KNOWN,
    *ATTRIBUTE_RANGE_RULES,
    *NAME_CONSISTENCY_RULES,
)

DAILY_EXPECTATIONS = Expectations(
    filled=(*KEY, *EPIDEMIC_MEASURES),
    key=KEY,
    validity=(CODE_FORMAT, DATE_PRESENT, *NON_NEGATIVE_RULES),
    consistency=WITHIN_TOTAL_RULES,
    freshness=Freshness(DAY, ASSESSMENT_DATE, MAX_HISTORY_DAYS),
)
# Corrections intentionally reuse a key, so incoming reports are not scored for uniqueness.
FEED_EXPECTATIONS = replace(
    DAILY_EXPECTATIONS, key=(), freshness=Freshness(DAY, "arrival_date", MAX_DELAY_DAYS)
)

PLACE_EXPECTATIONS = Expectations(
    filled=(
        *PLACE_LEVELS,
        "population",
        "gdp_per_capita",
        "hospital_beds_per_thousand",
    ),
    key=(PLACE,),
    validity=(CODE_FORMAT, CONTINENT_KNOWN, *ATTRIBUTE_RANGE_RULES),
    consistency=NAME_CONSISTENCY_RULES,
)
# A null continent already counts against completeness, so this variant does not also count it against validity.
NULL_TOLERANT_PLACE_EXPECTATIONS = replace(
    PLACE_EXPECTATIONS,
    validity=(CODE_FORMAT, CONTINENT_KNOWN.or_null(), *ATTRIBUTE_RANGE_RULES),
)

# Rejection reasons mapped to the rules a raw row must pass to be accepted, in evaluation order.
QUALITY_GATES = {
    "aggregate": (IS_NOT_AGGREGATE,),
    "bad_code": (IS_NATIONAL_CODE,),
    "no_date": (DATE_PRESENT,),
    "negative": NON_NEGATIVE_RULES,
    "inconsistent": WITHIN_TOTAL_RULES,
}
