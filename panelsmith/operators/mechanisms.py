"""Statistical tests for missing-data mechanisms.

Values can be missing completely at random (MCAR), at random given other columns (MAR), or depending
on the unobserved value itself (MNAR). The mechanism determines whether and how they can be imputed.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, min_by, when

from panelsmith.functions.numbers import round_half_even
from panelsmith.functions.sql import identifier, literal
from panelsmith.functions.tails import chi_square_p_value, student_t_two_sided_p_value
from panelsmith.operators import logistic
from panelsmith.operators.missingness import null_counts
from panelsmith.operators.relational import aggregate_columns, drop_null_rows
from panelsmith.session import create_small_df

log = logging.getLogger(__name__)

SIGNIFICANCE_LEVEL = 0.05
# Missingness is considered predictable when McFadden's pseudo R-squared exceeds this threshold.
MAR_R2_THRESHOLD = 0.05
MIN_VALUES_PER_CLASS = 5


def independence_test(
    df: DataFrame, targets: Sequence[str], group_col: str
) -> DataFrame:
    """Run Pearson's chi-square test of each target's missingness against ``group_col``, ignoring null groups."""
    return _chi_square(null_counts(df, targets, [group_col]), group_col, targets)


def independence_test_by_entity(
    df: DataFrame,
    targets: Sequence[str],
    group_col: str,
    entity_col: str,
    row_id_col: str,
) -> DataFrame:
    """Run :func:`independence_test` with all rows of an entity assigned to the group of its first row.

    Rows are aggregated per entity before the group is resolved, which avoids joining the large table.
    """
    agg_templates = {
        "row_count": "count(*)",
        "missing_count": "count(*) - count({0})",
        "_first": f"min({identifier(row_id_col)})",
    }
    sum_exprs = [
        expr("sum(row_count) AS row_count"),
        expr("sum(missing_count) AS missing_count"),
    ]
    counts_df = (
        aggregate_columns(df, targets, agg_templates, [entity_col, group_col])
        .groupBy("column_name", entity_col)
        .agg(min_by(group_col, "_first").alias(group_col), *sum_exprs)
        .groupBy("column_name", group_col)
        .agg(*sum_exprs)
    )
    return _chi_square(counts_df, group_col, targets)


def _chi_square(
    counts_df: DataFrame, group_col: str, targets: Sequence[str]
) -> DataFrame:
    """Compute the test from row and null counts per target and group, with Yates' correction for two groups."""
    targets_df = create_small_df(
        counts_df.sparkSession, [(target,) for target in targets], "column_name string"
    )
    totals_df = (
        drop_null_rows(counts_df, [group_col])
        .selectExpr(
            "column_name",
            "row_count",
            "double(row_count) AS size",
            "double(missing_count) AS gaps",
        )
        .unionByName(targets_df, allowMissingColumns=True)
        .groupBy(col("column_name").alias("target"))
        .agg(
            expr("coalesce(sum(row_count), 0) AS n_rows"),
            expr("int(count(size)) - 1 AS dof"),
            expr("sum(gaps) / sum(size) AS rate"),
            expr("sum(gaps * (size - gaps) / size) AS variation_within"),
            expr("min(IF(size IS NULL, NULL, struct(size, gaps))) AS one"),
        )
    )
    # In a 2 x 2 contingency table, |observed - expected| is the same for all cells, so one group suffices.
    chi2_sql = """
        CASE WHEN rate IS NULL OR rate IN (0, 1) THEN NULL
             WHEN dof = 0 THEN 0D
             WHEN dof = 1 THEN pow(greatest(abs(one.gaps - one.size * rate) - 0.5, 0), 2)
                               * n_rows / (one.size * (n_rows - one.size) * rate * (1 - rate))
             ELSE greatest(n_rows - variation_within / (rate * (1 - rate)), 0) END AS chi2"""
    chi2, p_value = col("chi2"), col("p_value")
    results_df = totals_df.selectExpr("*", chi2_sql).withColumn(
        "p_value", when(chi2 > 0, chi_square_p_value(chi2, col("dof"))).otherwise(1.0)
    )
    return results_df.select(
        "target",
        "n_rows",
        round_half_even(chi2, 4).alias("chi2"),
        expr("IF(chi2 IS NULL, NULL, dof) AS dof"),
        round_half_even(p_value, 6).alias("p_value"),
        when(chi2.isNull(), "untestable")
        .when(p_value < SIGNIFICANCE_LEVEL, "MAR")
        .otherwise("MCAR")
        .alias("conclusion"),
    )


def proxy_test(
    df: DataFrame, targets: Sequence[str], proxies: Sequence[str]
) -> DataFrame:
    """Run a pooled-variance t-test per target and proxy, comparing rows with a null target to the rest."""
    stack_args = ", ".join(
        f"{literal(target)}, {identifier(target)} IS NULL" for target in targets
    )
    stacked_df = df.selectExpr(
        *map(identifier, proxies),
        f"stack({len(targets)}, {stack_args}) AS (target, _lacking)",
    )
    agg_templates = {
        "n": "count({0})",
        "mean": "avg({0})",
        "squares": "IF(min({0}) = max({0}), 0D, var_pop({0}) * count({0}))",
    }
    # Placeholder rows ensure that every test is reported even when the input is empty.
    pairs_df = create_small_df(
        df.sparkSession,
        itertools.product(targets, proxies),
        "target string, column_name string",
    )
    stats_df = (
        aggregate_columns(stacked_df, proxies, agg_templates, ["target", "_lacking"])
        .unionByName(pairs_df, allowMissingColumns=True)
        .groupBy("target", col("column_name").alias("proxy"))
        .agg(
            expr("sum(IF(_lacking, n, 0)) AS n_missing"),
            expr("sum(IF(NOT _lacking, n, 0)) AS n_present"),
            expr("sum(IF(_lacking, mean, -mean)) AS difference"),
            expr("sum(squares) AS squares"),
            expr("sum(n) - 2 AS dof"),
        )
    )
    is_testable_sql = (
        f"least(n_missing, n_present) >= {MIN_VALUES_PER_CLASS} AND squares > 0"
    )
    t_stat_sql = "nanvl(try_divide(difference, sqrt(squares / dof * (1 / n_missing + 1 / n_present))), NULL)"
    t_stat = col("t_stat")
    p_value = col("p_value")
    results_df = stats_df.selectExpr(
        "*", f"IF({is_testable_sql}, {t_stat_sql}, NULL) AS t_stat"
    ).withColumn("p_value", student_t_two_sided_p_value(t_stat, col("dof")))
    conclusion = when(t_stat.isNull(), "insufficient").when(
        p_value < SIGNIFICANCE_LEVEL, "MNAR suspected"
    )
    return results_df.select(
        "target",
        "proxy",
        "n_missing",
        "n_present",
        round_half_even(t_stat, 4).alias("t_stat"),
        round_half_even(p_value, 6).alias("p_value"),
        conclusion.otherwise("no difference").alias("conclusion"),
    )


def predictability_test(
    df: DataFrame, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Test whether logistic regression can predict missingness, using rows with no null predictors.

    Returns one row with McFadden's ``pseudo_r2``, ``aic`` and ``conclusion``. A failed fit is reported
    in the ``error`` column instead of being raised.
    """
    binomial_counts = logistic.BinomialCounts.count(df, isnull(target), predictors)
    pseudo_r2, aic, error = 0.0, None, None
    conclusion = lit("no missing")
    if binomial_counts.events:
        try:
            model = binomial_counts.fit()
            pseudo_r2, aic, conclusion = (
                model.pseudo_r2,
                model.aic,
                _classify_mechanism(lit(model.pseudo_r2)),
            )
        except logistic.FitError as exc:
            log.warning("No logistic model for missing %s: %s", target, exc)
            pseudo_r2, error, conclusion = None, str(exc), lit("failed")
    return binomial_counts.cells.select(
        expr("coalesce(sum(trials), 0) AS n_rows"),
        expr("coalesce(sum(events), 0) AS n_missing"),
        round_half_even(lit(pseudo_r2).cast("double"), 4).alias("pseudo_r2"),
        round_half_even(lit(aic).cast("double"), 2).alias("aic"),
        conclusion.alias("conclusion"),
        lit(error).cast("string").alias("error"),
    )


def trend_test(df: DataFrame, target: str, day_col: str, group_col: str) -> DataFrame:
    """Fit a logistic regression of missingness on the day number for each non-null group."""
    models_df = logistic.fit_daily_trends(
        drop_null_rows(df, [group_col, day_col]), isnull(target), day_col, group_col
    )
    conclusion = when(isnull("pseudo_r2"), "no fit").otherwise(
        _classify_mechanism(col("pseudo_r2"))
    )
    column_renames = {
        "trials": "n_rows",
        "events": "n_missing",
        "slope": "day_coefficient",
    }
    return models_df.withColumnsRenamed(column_renames).withColumn(
        "conclusion", conclusion
    )


def with_propensity(df: DataFrame, target: str, predictors: Sequence[str]) -> DataFrame:
    """Drop rows with null predictors and add ``is_missing`` and its fitted ``probability`` (null if the fit fails)."""
    try:
        probability = (
            logistic.BinomialCounts.count(df, isnull(target), predictors)
            .fit()
            .probability(predictors)
        )
    except logistic.FitError as exc:
        log.warning("No logistic model for missing %s: %s", target, exc)
        probability = lit(None).cast("double")
    return drop_null_rows(df, predictors).withColumns(
        {"is_missing": isnull(target), "probability": probability}
    )


def _classify_mechanism(pseudo_r2: Column) -> Column:
    return when(pseudo_r2 > MAR_R2_THRESHOLD, "MAR").otherwise("MCAR or MNAR")
