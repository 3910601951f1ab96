"""Strict date parsing and calendar attributes, all independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    datediff,
    expr,
    inline,
    left,
    length,
    lit,
    quarter,
    regexp_extract,
    struct,
    weekday,
    year,
)

ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def date_literal(day: dt.date) -> Column:
    """Convert a Python date to a Spark date literal, exact even before the Gregorian cutover."""
    return expr(f"DATE '{day.isoformat()}'")


def parse_iso_date(column: str) -> Column:
    """Parse a string column strictly as ``yyyy-MM-dd``, returning null for malformed or invalid dates."""
    return regexp_extract(column, rf"\A({ISO_DATE_PATTERN})\z", 1).try_cast("date")


def parse_iso_date_lenient(column: str) -> Column:
    """Parse like :func:`parse_iso_date`, but ignore surrounding spaces and a trailing time component."""
    return regexp_extract(
        column, rf"\A *({ISO_DATE_PATTERN})(?:[ T]{TIME_PATTERN})? *\z", 1
    ).try_cast("date")


def month_label(day: str) -> Column:
    """Format a date column as a month label, such as ``2021-03``."""
    date_str = col(day).cast("string")
    return left(date_str, length(date_str) - 3)


def quarter_label(day: str) -> Column:
    """Format a date column as a quarter label, such as ``2021Q1``."""
    return concat(year_label(day), lit("Q"), quarter(day).cast("string"))


def year_label(day: str) -> Column:
    """Format a date column as a year label, such as ``2021``."""
    return year(day).cast("string")


PERIOD_LABELS = {"month": month_label, "quarter": quarter_label, "year": year_label}


def explode_periods(day: str, grains: tuple[str, ...]) -> Column:
    """Explode a date column into one ``(grain, period)`` row per grain."""
    periods = [
        struct(lit(grain).alias("grain"), PERIOD_LABELS[grain](day).alias("period"))
        for grain in grains
    ]
    return inline(array(*periods))


def days_since(day: str, epoch: dt.date) -> Column:
    """Return the number of days from ``epoch`` to a date column, negative for earlier dates."""
    return datediff(day, date_literal(epoch))


def calendar_levels(day: str) -> dict[str, Column]:
    """Return the month, quarter and year hierarchy levels for a date column."""
    return {"month": month_label(day), "quarter": quarter_label(day), "year": year(day)}


def calendar_attributes(day: str, epoch: dt.date) -> dict[str, Column]:
    """Return the date dimension attributes for a date column. Monday is weekday 0."""
    return {
        **calendar_levels(day),
        "day_of_week": weekday(day),
        "is_weekend": weekday(day) >= 5,
        "days_since_start": days_since(day, epoch),
    }
