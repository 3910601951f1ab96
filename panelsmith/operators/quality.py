"""Data quality scoring for completeness, uniqueness, validity, consistency and timeliness.

All row-level checks run in a single aggregation. Only uniqueness requires a shuffle, of the key columns.
"""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    count_if,
    current_date,
    datediff,
    format_string,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from panelsmith.functions.dates import date_literal
from panelsmith.functions.numbers import round_half_even
from panelsmith.functions.rules import Rule, applicable_rules
from panelsmith.functions.sql import identifier, literal
from panelsmith.operators.duplicates import duplicate_counts, flag_duplicates
from panelsmith.operators.relational import (
    all_not_null,
    get_existing_columns,
    nan_to_null,
    union_all,
    union_labelled,
)
from panelsmith.operators.series import SeriesScanPlan, largest
from panelsmith.storage import materialize

# Minimum scores for the "target" and "warning" bands; anything lower is "failing".
TARGET_SCORE = 0.95
WARNING_SCORE = 0.80
# A score that changes by no more than this is treated as unchanged.
DEAD_BAND = 0.001
SCORE_DECIMALS = 4


@dataclass(frozen=True)
class Freshness:
    """Requires dates to fall between ``max_age_days`` before ``as_of`` and ``as_of``, inclusive. Null dates pass.

    ``as_of`` is a date or the name of a date column, and defaults to the current date.
    """

    column: str
    as_of: dt.date | str | None = None
    max_age_days: int = 730

    def age(self) -> Column:
        """Return the number of days from the date to ``as_of``."""
        as_of = (
            date_literal(self.as_of)
            if isinstance(self.as_of, dt.date)
            else self.as_of or current_date()
        )
        return datediff(as_of, col(self.column).try_cast("date"))


@dataclass(frozen=True)
class Expectations:
    """Data quality expectations for a table. A dimension without expectations is not scored.

    ``filled`` lists the columns that must be non-null; if it is empty, all columns are checked.
    Rules and listed columns that do not apply to the table's schema are skipped.
    """

    filled: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    validity: tuple[Rule, ...] = ()
    consistency: tuple[Rule, ...] = ()
    freshness: Freshness | None = None

    @property
    def dimensions(self) -> list[str]:
        """The scored dimensions, in report order."""
        optional = {
            "Uniqueness": self.key,
            "Validity": self.validity,
            "Consistency": self.consistency,
            "Timeliness": self.freshness,
        }
        return [
            "Completeness",
            *[dimension for dimension, expectation in optional.items() if expectation],
        ]


@dataclass(frozen=True)
class _RowCheck:
    """A row-level check for one dimension: its violation predicate and the labelled conditions it combines."""

    dimension: str
    flag: str
    offends: Column
    findings: Mapping[str, Column]
    counts_cells: bool = False

    def result(self) -> Column:
        """Return an aggregate struct: dimension, ``issues``, ``chances`` (possible issues per row) and ``details``."""
        counts = [count_if(condition) for condition in self.findings.values()]
        issue_count = (
            sum(counts, F.expr("0L")) if self.counts_cells else count_if(self.offends)
        )
        template = "; ".join(
            f"%d {label.replace('%', '%%')}" for label in self.findings
        )
        return struct(
            lit(self.dimension).alias("dimension"),
            issue_count.alias("issues"),
            lit(len(counts) if self.counts_cells else 1).alias("chances"),
            format_string(template, *counts).alias("details"),
        )


def _build_row_checks(df: DataFrame, expectations: Expectations) -> list[_RowCheck]:
    required_cols = get_existing_columns(df, expectations.filled or df.columns)
    null_checks = {f"null in {column}": isnull(column) for column in required_cols}
    checks = [
        _RowCheck(
            "Completeness",
            "incomplete",
            ~all_not_null(required_cols),
            null_checks,
            counts_cells=True,
        )
    ]
    for dimension, flag, rules in (
        ("Validity", "invalid", expectations.validity),
        (
            "Consistency",
            "inconsistent",
            [rule.or_null() for rule in expectations.consistency],
        ),
    ):
        if rules:
            active_rules = applicable_rules(rules, df.columns)
            failures = {
                f"{flag} in {', '.join(rule.columns)} ({rule.name})": rule.fails()
                for rule in active_rules
            }
            checks.append(_RowCheck(dimension, flag, _any(failures.values()), failures))
    if expectations.freshness:
        age = expectations.freshness.age()
        age_checks = {
            "stale": age > expectations.freshness.max_age_days,
            "future": age < 0,
        }
        checks.append(
            _RowCheck(
                "Timeliness",
                "untimely",
                coalesce(_any(age_checks.values()), lit(False)),
                age_checks,
            )
        )
    return checks


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def _score_dimensions(
    df: DataFrame, expectations: Expectations, by: Sequence[str]
) -> DataFrame:
    """Return ``row_count``, ``issues``, the unrounded ``score`` and ``details`` per group and ``dimension``."""
    check_results = array(
        *[check.result() for check in _build_row_checks(df, expectations)]
    )
    counts_df = df.groupBy(*by).agg(
        F.expr("count(*) AS row_count"), check_results.alias("_results")
    )
    result_dfs = [counts_df.select(*by, "row_count", inline("_results"))]
    if expectations.key:
        uniqueness_df = duplicate_counts(df, expectations.key, by).selectExpr(
            *map(identifier, by),
            "row_count",
            "'Uniqueness' AS dimension",
            "rows_in_groups AS issues",
            "1 AS chances",
            f"rows_in_groups || ' rows repeat ' || {literal(', '.join(expectations.key))} AS details",
        )
        result_dfs.append(uniqueness_df)
    return union_all(result_dfs).selectExpr(
        "*", "1 - try_divide(issues, chances * row_count) AS score"
    )


def build_scorecard(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Return one row per dimension with rounded ``score``, ``issues``, ``band``, ``overall_score`` and ``details``.

    Completeness counts cells and the other dimensions count rows; every row with a duplicated key is an
    issue. ``overall_score`` is the mean of the rounded scores. Scores are null for an empty table.
    """
    position = array_position(lit(expectations.dimensions), col("dimension")).alias(
        "position"
    )
    sorted_rows = array_sort(
        collect_list(struct(position, "dimension", "score", "issues", "details"))
    )
    return (
        _score_dimensions(df, expectations, by=())
        .withColumn("score", _round_score(col("score")))
        .agg(sorted_rows.alias("lines"), F.expr("avg(score) AS overall_score"))
        .selectExpr("inline(lines)", "overall_score")
        .select(
            "dimension",
            "score",
            "issues",
            classify_score(col("score")).alias("band"),
            "overall_score",
            "details",
        )
    )


def classify_score(score: Column) -> Column:
    """Classify a score as ``target``, ``warning`` or ``failing``."""
    return (
        when(score >= TARGET_SCORE, "target")
        .when(score >= WARNING_SCORE, "warning")
        .otherwise("failing")
    )


def compute_scores_by_group(
    df: DataFrame, expectations: Expectations, by: Sequence[str]
) -> DataFrame:
    """Return each group's ``row_count``, one unrounded score column per dimension, and their mean ``overall_score``."""
    score_exprs = [
        F.expr(f"max(IF(dimension = '{name}', score, NULL)) AS {name.lower()}")
        for name in expectations.dimensions
    ]
    grouped = _score_dimensions(df, expectations, by).groupBy(*by)
    return grouped.agg(
        F.expr("max(row_count) AS row_count"),
        *score_exprs,
        F.expr("avg(score) AS overall_score"),
    )


def pivot_scorecards(scorecards: Mapping[str, DataFrame]) -> DataFrame:
    """Pivot to one row per dimension and one score column per scorecard; null where a dimension was not scored."""
    combined_df = union_labelled(scorecards, "_card")
    score_exprs = [
        F.max(when(col("_card") == name, col("score"))).alias(name)
        for name in scorecards
    ]
    return combined_df.groupBy("dimension").agg(*score_exprs)


def flag_row_violations(
    df: DataFrame, expectations: Expectations, row_id_col: str
) -> DataFrame:
    """Return each row's ID and one violation flag per dimension."""
    checks = _build_row_checks(df, expectations)
    flag_cols = [check.flag for check in checks]
    flagged_df = df.select(
        row_id_col,
        *expectations.key,
        *[check.offends.alias(check.flag) for check in checks],
    )
    if expectations.key:
        flagged_df = flag_duplicates(
            flagged_df, expectations.key, row_id_col, "duplicated"
        )
        flag_cols.insert(1, "duplicated")
    return flagged_df.select(row_id_col, *flag_cols)


def count_rule_failures(
    df: DataFrame, rules: Sequence[Rule], entity_col: str, row_id_col: str
) -> DataFrame:
    """Return ``failing_rows``, distinct ``failing_entities`` and the lowest ``first_row_id`` per applicable rule."""
    rules = applicable_rules(rules, df.columns)
    rule_names = lit([rule.name for rule in rules]).cast("array<string>")
    failure_flags = array(*[rule.fails() for rule in rules]).cast("array<boolean>")
    failures_df = (
        df.select(
            col(entity_col).alias("entity"),
            col(row_id_col).alias("row_id"),
            posexplode(failure_flags),
        )
        .filter("col")
        .groupBy("pos", "entity")
        .agg(F.expr("count(*) AS hits"), F.expr("min(row_id) AS row_id"))
    )
    all_rules_df = df.sparkSession.range(len(rules), numPartitions=1).selectExpr(
        "CAST(id AS INT) AS pos", "0L AS hits"
    )
    return (
        union_all([failures_df, all_rules_df])
        .groupBy("pos")
        .agg(
            F.expr("sum(hits) AS failing_rows"),
            F.expr("count(entity) AS failing_entities"),
            F.expr("min(row_id) AS first_row_id"),
        )
        .select(
            get(rule_names, "pos").alias("rule"),
            "failing_rows",
            "failing_entities",
            "first_row_id",
        )
    )


def split_valid_and_rejected(
    df: DataFrame,
    rule_sets: Mapping[str, Sequence[Rule]],
    key_cols: Sequence[str],
    row_id_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Split a table into valid rows and rejected rows with a ``verdict``. All values are preserved, including NaN.

    The verdict names the first rule set that the row fails. Rows that pass all rule sets are deduplicated:
    the first per key is kept and the rest are rejected as ``repeat``. Only passing rows are shuffled, once.
    """

    def fails_any_rule(rules: Sequence[Rule]) -> Column:
        return _any(rule.fails() for rule in applicable_rules(rules, df.columns))

    reject_reason = coalesce(
        *[when(fails_any_rule(rules), name) for name, rules in rule_sets.items()],
        lit(None).cast("string"),
    )
    checked_df = nan_to_null(df.withColumn("_original", struct("*"))).select(
        "_original.*", reject_reason.alias("verdict")
    )
    passing_df = checked_df.filter("verdict IS NULL").drop("verdict")
    flagged_df = materialize(
        SeriesScanPlan.plan(passing_df, key_cols, [row_id_col]).scan(
            passing_df, {"verdict": largest(lit("repeat"))}
        )
    )
    return flagged_df.filter("verdict IS NULL").drop("verdict"), checked_df.unionByName(
        flagged_df
    ).filter("verdict IS NOT NULL")


def compute_basic_scores(
    df: DataFrame, key_cols: Sequence[str] = (), non_negative_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute three rounded scores that require no rules, one row per ``dimension``.

    Completeness is the fraction of non-null cells (0 for an empty table), uniqueness is the ratio of distinct
    keys to rows, and validity is the fraction of ``non_negative_cols`` cells that are not negative.
    """
    non_negative_cols = get_existing_columns(df, non_negative_cols)
    non_null_sql = " + ".join(
        f"nvl2({identifier(column)}, 1D, 0D)" for column in df.columns
    )
    negative_sql = " + ".join(
        [
            "0D",
            *[f"IF({identifier(column)} < 0, 1D, 0D)" for column in non_negative_cols],
        ]
    )
    counts_df = df.groupBy(*key_cols).agg(
        F.expr("count(*) AS _rows"),
        F.expr(f"sum({non_null_sql}) AS _filled"),
        F.expr(f"sum({negative_sql}) AS _negative"),
    )
    score_exprs = {
        "Completeness": f"coalesce(try_divide(sum(_filled), sum(_rows) * {len(df.columns)}), 0D)",
        "Uniqueness": "try_divide(count(*), sum(_rows))" if key_cols else "1D",
        "Validity": (
            f"1 - try_divide(sum(_negative), sum(_rows) * {len(non_negative_cols)})"
            if non_negative_cols
            else "1D"
        ),
    }
    scores_df = counts_df.select(
        *[
            _round_score(F.expr(expr)).alias(dimension)
            for dimension, expr in score_exprs.items()
        ]
    )
    return scores_df.unpivot([], None, "dimension", "score")


def compare_scores(
    before_df: DataFrame, after_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare scores per group and dimension, returning both scores, their ``delta`` and its ``direction``."""
    score_dfs = [
        before_df.withColumnRenamed("score", "score_before"),
        after_df.withColumnRenamed("score", "score_after"),
    ]
    delta = col("delta")
    return (
        union_all(score_dfs)
        .groupBy(*by, "dimension")
        .agg(
            F.expr("max(score_before) AS score_before"),
            F.expr("max(score_after) AS score_after"),
        )
        .withColumn("delta", _round_score(F.expr("score_after - score_before")))
        .withColumn(
            "direction",
            when(delta > DEAD_BAND, "up")
            .when(delta < -DEAD_BAND, "down")
            .otherwise("flat"),
        )
    )


def _round_score(score: Column) -> Column:
    return round_half_even(score, SCORE_DECIMALS)
