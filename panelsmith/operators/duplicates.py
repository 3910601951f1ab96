"""Duplicate key detection and deduplication. Null keys compare as equal throughout.

Deduplication is an aggregation, so each task combines its own duplicates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from panelsmith.functions.sql import identifier, literal
from panelsmith.operators.series import SeriesScanPlan, total

KeepPolicy = Literal["first", "last", "none"]
_AGGREGATE_BY_POLICY = {"first": "min_by", "last": "max_by", "none": "min_by"}


def deduplicate(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    keep: KeepPolicy = "first",
) -> DataFrame:
    """Keep the ``first`` or ``last`` row per key by ``order_by``; with ``none``, drop all rows of duplicate keys.

    The ``order_by`` columns must be non-null, and rows that tie on them must be exact duplicates.
    """
    aggregated_df, exprs_by_policy = _select_rows_per_key(
        df, key_columns, order_by, [keep]
    )
    deduplicated_df = (
        aggregated_df.filter("_copies = 1") if keep == "none" else aggregated_df
    )
    return deduplicated_df.selectExpr(*exprs_by_policy[keep])


def deduplicate_by_policies(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    policies: Sequence[KeepPolicy],
) -> DataFrame:
    """Return the result of :func:`deduplicate` for each policy, labelled by ``policy``, using a single shuffle."""
    aggregated_df, exprs_by_policy = _select_rows_per_key(
        df, key_columns, order_by, policies
    )
    structs_sql = ", ".join(
        f"struct({literal(policy)} AS policy, {', '.join(exprs_by_policy[policy])})"
        for policy in policies
    )
    labelled_df = aggregated_df.selectExpr("_copies", f"inline(array({structs_sql}))")
    return labelled_df.filter("policy != 'none' OR _copies = 1").drop("_copies")


def first_per_entity(df: DataFrame, entity_key: str, row_id: str) -> DataFrame:
    """Return each entity's row with the lowest ``row_id``, optimized for attributes that repeat on most of its rows.

    Identical rows are first collapsed with a hash aggregation, which avoids sorting all rows to select string values.
    """
    attributes = [column for column in df.columns if column != row_id]
    distinct_df = (
        df.groupBy(*attributes).agg(F.min(row_id).alias(row_id)).select(*df.columns)
    )
    return deduplicate(distinct_df, [entity_key], [row_id])


def flag_duplicates(
    df: DataFrame, key_columns: Sequence[str], row_id: str, output_column: str
) -> DataFrame:
    """Add a boolean ``output_column`` that is true if any other row has the same key."""
    counted_df = SeriesScanPlan.plan(df, key_columns, [row_id]).scan(
        df, overall={output_column: total(lit(1))}
    )
    return counted_df.withColumn(output_column, col(output_column) > 1)


def duplicate_counts(
    df: DataFrame, key_columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count total rows, duplicate keys, rows with a duplicate key, surplus rows and distinct keys per group."""
    return summarize_duplicates(
        df.groupBy(*dict.fromkeys([*group_by, *key_columns])).agg(
            count("*").alias("copies")
        ),
        group_by,
    )


def summarize_duplicates(
    key_counts_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`duplicate_counts` from a DataFrame with one row per key and its row count in ``copies``."""
    return key_counts_df.groupBy(*group_by).agg(
        expr("coalesce(sum(copies), 0) AS row_count"),
        expr("count_if(copies > 1) AS repeated_keys"),
        expr("coalesce(sum(IF(copies > 1, copies, 0)), 0) AS rows_in_groups"),
        expr("coalesce(sum(copies - 1), 0) AS surplus_rows"),
        expr("count(copies) AS rows_left"),
    )


def _select_rows_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    policies: Sequence[KeepPolicy],
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return one row per key with its selected rows as structs, and per-policy expressions that restore the columns.

    With a single ordering column each value is aggregated separately, which keeps the aggregation
    hash-based. The values still come from the same row because the ordering has no ties.
    """
    unknown_policies = set(policies) - set(_AGGREGATE_BY_POLICY)
    if unknown_policies:
        raise ValueError(
            f"keep must be one of {', '.join(_AGGREGATE_BY_POLICY)}, not {', '.join(map(str, unknown_policies))}."
        )
    value_columns = [
        identifier(column) for column in df.columns if column not in key_columns
    ]
    order_sql = ", ".join(map(identifier, order_by))

    def build_row_sql(agg_func: str) -> str:
        if len(order_by) == 1:
            return f"struct({', '.join(f'{agg_func}({column}, {order_sql}) AS {column}' for column in value_columns)})"
        return f"{agg_func}(struct({', '.join(value_columns)}), struct({order_sql}))"

    agg_exprs = [
        expr(f"{build_row_sql(agg_func)} AS _{agg_func}")
        for agg_func in sorted({_AGGREGATE_BY_POLICY[policy] for policy in policies})
    ]
    exprs_by_policy = {
        policy: [
            (
                f"_{_AGGREGATE_BY_POLICY[policy]}.{name} AS {name}"
                if name in value_columns
                else name
            )
            for name in map(identifier, df.columns)
        ]
        for policy in policies
    }
    return (
        df.groupBy(*key_columns).agg(expr("count(*) AS _copies"), *agg_exprs),
        exprs_by_policy,
    )
