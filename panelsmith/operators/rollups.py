"""Star schema rollups that aggregate each measure according to its additivity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    sequence,
    transform,
    try_divide,
    when,
    year,
)

from panelsmith.functions.dates import month_label, explode_periods
from panelsmith.functions.numbers import sum_or_zero
from panelsmith.functions.rates import PerHead
from panelsmith.operators.dimensions import Calendar
from panelsmith.operators.joins import lookup_join
from panelsmith.operators.profiling import totals_by, with_position
from panelsmith.operators.relational import drop_null_rows, union_all
from panelsmith.operators.star import Additivity, Star
from panelsmith.storage import materialize

Tables = Mapping[str, DataFrame]
_TIME_AGGREGATIONS = {
    Additivity.ADDITIVE: sum_or_zero,
    Additivity.SEMI_ADDITIVE: F.max,
    Additivity.NON_ADDITIVE: avg,
}


def flatten(tables: Tables, star: Star) -> DataFrame:
    """Denormalize the star schema by inner-joining the fact table to every dimension."""
    joined_df = tables[star.fact]
    for dimension in reversed(star.dimensions):
        joined_df = lookup_join(
            joined_df,
            tables[dimension.name],
            [dimension.surrogate_key],
            "inner",
            keys_like=tables[star.fact],
        )
    return joined_df


def rank_by_year(tables: Tables, star: Star, level: str, measure: str) -> DataFrame:
    """Sum an additive measure by entity ``level`` and ``year``, adding ``position`` by year, then descending total."""
    key = star.entity.surrogate_key
    entity_totals_df = totals_by(
        _join_date_dimension(tables, star, year=year(star.calendar.natural_key)),
        [key, "year"],
        [measure],
    )
    level_totals_df = totals_by(
        entity_totals_df.join(_select_entities(tables, star, level), key),
        [level, "year"],
        [measure],
    )
    return with_position(level_totals_df, "year", desc(measure), level)


def rollup_by_period(
    tables: Tables, star: Star, level: str, grains: tuple[str, ...]
) -> DataFrame:
    """Aggregate all measures by entity ``level``, ``grain`` and ``period``.

    A semi-additive measure is summed across entities within each day, and the period takes its
    maximum daily sum. A non-additive measure is the mean over all rows, not a mean of daily means.
    """
    date_column = star.calendar.natural_key
    non_additive = star.measure_names(Additivity.NON_ADDITIVE)
    sums = [F.sum(name).alias(name) for name in star.measure_names()]
    counts = [count(name).alias(f"_n_{name}") for name in non_additive]
    daily_df = (
        _join_date_and_entity(tables, star, level)
        .groupBy(level, date_column)
        .agg(*sums, *counts)
    )

    def aggregate_measure(name: str, additivity: Additivity) -> Column:
        return (
            try_divide(F.sum(name), F.sum(f"_n_{name}"))
            if name in non_additive
            else _TIME_AGGREGATIONS[additivity](name)
        )

    return (
        daily_df.select("*", explode_periods(date_column, grains))
        .groupBy(level, "grain", "period")
        .agg(
            *[
                aggregate_measure(measure.name, measure.additivity).alias(measure.name)
                for measure in star.measures
            ]
        )
    )


def rollup_by_entity_and_month(tables: Tables, star: Star) -> DataFrame:
    """Compute ``fact_rows``, all measures and the maximum of each per-capita rate by entity and ``month``."""
    entity = star.entity
    rates = [rate for rate in star.rates if isinstance(rate, PerHead)]
    monthly_df = (
        _join_date_dimension(tables, star, month=month_label(star.calendar.natural_key))
        .groupBy(entity.surrogate_key, "month")
        .agg(
            expr("count(*) AS fact_rows"),
            *[
                _TIME_AGGREGATIONS[measure.additivity](measure.name).alias(measure.name)
                for measure in star.measures
            ],
            *[F.max(rate.measure).alias(rate.name) for rate in rates],
        )
    )
    entities_df = tables[entity.name].select(
        entity.surrogate_key, entity.natural_key, *star.populations
    )
    return monthly_df.join(entities_df, entity.surrogate_key).select(
        entity.surrogate_key,
        "month",
        entity.natural_key,
        "fact_rows",
        *star.measure_names(),
        *[rate.of(rate.name, rate.population).alias(rate.name) for rate in rates],
    )


def compute_daily_pooled_rates(tables: Tables, star: Star, level: str) -> DataFrame:
    """Count ``entities`` and recompute rates from summed numerators and denominators, by entity ``level`` and day."""
    return (
        _join_date_and_entity(tables, star, level, star.populations)
        .groupBy(level, star.calendar.natural_key)
        .agg(
            count_distinct(star.entity.surrogate_key).alias("entities"),
            *[rate.pooled().alias(rate.name) for rate in star.rates],
        )
    )


def sum_forward_filled_totals(tables: Tables, star: Star, level: str) -> DataFrame:
    """Count the ``entities`` seen to date and sum their running maximum totals, by entity ``level`` and calendar day.

    Forward-filling every entity for every day would inflate the fact table. Instead, each report contributes
    only its increase over the entity's previous maximum, and a running sum per level accumulates these deltas.
    Both windows run after a daily aggregation, so no window partition has more rows than the calendar has days.
    """
    key = star.entity.surrogate_key
    date_column = star.calendar.natural_key
    semi_additive = star.measure_names(Additivity.SEMI_ADDITIVE)
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(date_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def compute_delta(name: str) -> Column:
        previous_max = F.max(name).over(preceding_window)
        return (
            when(previous_max.isNull(), col(name))
            .when(col(name) > previous_max, col(name) - previous_max)
            .alias(name)
        )

    deltas_df = (
        _join_date_and_entity(tables, star, level)
        .groupBy(key, level, date_column)
        .agg(*[F.max(name).alias(name) for name in semi_additive])
        .select(
            level,
            date_column,
            (count("*").over(preceding_window) == 0).cast("long").alias("entities"),
            *map(compute_delta, semi_additive),
        )
    )
    metrics = ["entities", *semi_additive]
    daily_df = materialize(totals_by(deltas_df, [level, date_column], metrics))
    calendar = Calendar.spanning(daily_df, date_column)
    dates = transform(sequence(lit(1), lit(calendar.days)), calendar.day)
    date_spine_df = (
        daily_df.select(level).distinct().withColumn(date_column, explode(dates))
    )
    running_window = (
        Window.partitionBy(level)
        .orderBy(date_column)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return totals_by(
        union_all([daily_df, date_spine_df]), [level, date_column], metrics
    ).withColumns({name: F.sum(name).over(running_window) for name in metrics})


def _join_date_and_entity(
    tables: Tables, star: Star, level: str, attributes: Sequence[str] = ()
) -> DataFrame:
    """Join the date and entity ``level`` onto the fact table, dropping rows where either is missing."""
    return lookup_join(
        _join_date_dimension(tables, star),
        _select_entities(tables, star, level, attributes),
        [star.entity.surrogate_key],
        "inner",
    )


def _join_date_dimension(tables: Tables, star: Star, **levels: Column) -> DataFrame:
    """Join the date and ``levels`` (computed once per date) onto the fact table, dropping rows without a date."""
    key = star.calendar.surrogate_key
    date_column = star.calendar.natural_key
    dates_df = (
        drop_null_rows(tables[star.calendar.name], [date_column])
        .select(key, date_column)
        .withColumns(levels)
    )
    return lookup_join(tables[star.fact], dates_df, [key], "inner")


def _select_entities(
    tables: Tables, star: Star, level: str, attributes: Sequence[str] = ()
) -> DataFrame:
    return drop_null_rows(tables[star.entity.name], [level]).select(
        star.entity.surrogate_key, level, *attributes
    )
