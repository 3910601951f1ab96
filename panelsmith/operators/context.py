"""Compute all-time rates per entity and correlate them with entity attributes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from panelsmith.operators.relational import drop_null_rows, union_all
from panelsmith.operators.star import Star
from panelsmith.session import create_small_df


def compute_entity_rates(tables: Mapping[str, DataFrame], star: Star) -> DataFrame:
    """Add the star schema's unrounded rates to the entity dimension, using each measure's maximum per entity."""
    join_key = star.entity.surrogate_key
    entities = tables[star.entity.name]
    measures = dict.fromkeys(name for rate in star.rates for name in rate.measures)
    max_measures_df = (
        tables[star.fact]
        .groupBy(join_key)
        .agg(*[F.max(name).alias(name) for name in measures])
    )
    rates = [rate.per_row().alias(rate.name) for rate in star.rates]
    return entities.join(max_measures_df, join_key, "left").select(
        *entities.columns, *rates
    )


def fit_pairwise_regressions(
    df: DataFrame, outcomes: Sequence[str], predictors: Sequence[str]
) -> DataFrame:
    """Compute the Pearson ``correlation`` and regression ``slope`` for each ``outcome`` and ``predictor`` pair.

    ``n`` counts the rows where both are non-null. Correlation and slope are null unless both vary over those rows.
    """
    pairs = list(product(outcomes, predictors))
    points = [
        struct(*[lit(name) for name in pair], *[col(name) * 1.0 for name in pair])
        for pair in pairs
    ]
    long_df = drop_null_rows(
        df.select(inline(array(*points))).toDF("outcome", "predictor", "y", "x"),
        ["y", "x"],
    )
    all_pairs_df = create_small_df(
        df.sparkSession, pairs, "outcome string, predictor string"
    )
    covariance = "IF(min(x) < max(x) AND min(y) < max(y), covar_pop(x, y), NULL)"
    return (
        union_all([long_df, all_pairs_df])
        .groupBy("outcome", "predictor")
        .agg(
            expr("count(x) AS n"),
            expr(
                f"try_divide({covariance}, stddev_pop(x) * stddev_pop(y)) AS correlation"
            ),
            expr(f"try_divide({covariance}, var_pop(x)) AS slope"),
        )
    )
