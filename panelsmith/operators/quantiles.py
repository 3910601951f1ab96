"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module computes
value counts first, then uses their cumulative sum to find the values at the required ranks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from panelsmith.functions.sql import identifier, literal
from panelsmith.operators.relational import cells
from panelsmith.operators.series import SeriesScanPlan, total
from panelsmith.storage import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def compute_value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return materialized counts (``copies``) of each non-null ``value`` per group and ``column_name``."""
    return materialize(
        cells(df, columns, by)
        .groupBy(*by, "column_name", "value")
        .agg(expr("count(*) AS copies"))
    )


def describe(
    counts_df: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Compute ``n``, ``mean``, ``deviation`` and quantiles per group from value counts (``value``, ``copies``).

    The quantile for probability p is interpolated linearly at position (n - 1) * p of the sorted values.
    ``deviation`` is the population standard deviation, and exactly 0 for a constant. If ``counts_df`` is
    expensive to compute, pass a cheaper DataFrame as ``spread_like`` to plan the scan from.
    """
    count_agg = total(col("copies"))
    group_aggs = {"_n": count_agg, "_sum": total(expr("double(value) * copies"))}
    scan_plan = SeriesScanPlan.plan(
        counts_df if spread_like is None else spread_like, by, ["value"]
    )
    ranked_df = scan_plan.scan(counts_df, {"_smaller": count_agg}, group_aggs)

    def build_value_at_sql(position: str) -> str:
        return f"max(IF(coalesce(_smaller, 0) <= {position}, value, NULL))"

    def build_quantile_sql(probability: float) -> str:
        position = f"(_n - 1) * {literal(probability)}"
        low = build_value_at_sql(f"floor({position})")
        high = build_value_at_sql(f"ceil({position})")
        return (
            f"IF({low} = {high}, {low}, {low} + ({high} - {low}) * max({position} % 1))"
        )

    return ranked_df.groupBy(*by).agg(
        expr("sum(copies) AS n"),
        expr("max(_sum / _n) AS mean"),
        expr(
            "IF(count(*) = 1, 0D, sqrt(sum(copies * pow(value - _sum / _n, 2)) / sum(copies))) AS deviation"
        ),
        *[
            expr(f"{build_quantile_sql(float(p))} AS {identifier(name)}")
            for name, p in probabilities.items()
        ],
    )
