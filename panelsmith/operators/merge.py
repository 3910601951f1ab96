"""Upsert incremental batches into a star schema while preserving existing surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from panelsmith.functions.sql import identifier
from panelsmith.operators.joins import lookup_join
from panelsmith.operators.series import number_rows
from panelsmith.operators.star import Dimension
from panelsmith.session import run_concurrently
from panelsmith.storage import materialize


def with_surrogate_key(
    df: DataFrame, dim_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add the surrogate key for each row's natural key: the lowest if several match, null if none do."""
    keys_df = dim_df.groupBy(dimension.natural_key).agg(
        F.min(dimension.surrogate_key).alias(dimension.surrogate_key)
    )
    return lookup_join(df, keys_df, [dimension.natural_key])


def upsert(
    target: DataFrame,
    source: DataFrame,
    merge_keys: Sequence[str],
    surrogate_key: str,
    order: Sequence[str],
) -> DataFrame:
    """Merge ``source``, which must be unique on ``merge_keys``, into ``target`` and add an ``action`` column.

    Matched target rows are ``updated`` with all source values, including nulls, and the others are
    ``kept``. Unmatched source rows are ``inserted`` in ``order``, with surrogate keys after the current maximum.
    """
    source, (max_key,) = run_concurrently(
        target.sparkSession,
        lambda: materialize(source),
        target.select(F.max(surrogate_key)).first,
    )
    update_cols = [
        column
        for column in target.columns
        if column not in (surrogate_key, *merge_keys)
    ]
    select_exprs = [
        (
            f"IF(_delivered IS NULL, {name}, _delivered.{name}) AS {name}"
            if column in update_cols
            else name
        )
        for column, name in zip(
            target.columns, map(identifier, target.columns), strict=True
        )
    ]
    existing_df = lookup_join(
        target,
        source.select(*merge_keys, struct(*update_cols).alias("_delivered")),
        merge_keys,
    ).selectExpr(*select_exprs, "IF(_delivered IS NULL, 'kept', 'updated') AS action")
    # Semi-join first so that only the target keys present in the source are deduplicated.
    matched_keys_df = lookup_join(
        target.select(*merge_keys), source.select(*merge_keys), merge_keys, "left_semi"
    ).distinct()
    unmatched_df = materialize(
        source.join(matched_keys_df, list(merge_keys), "left_anti")
    )
    inserted_df = number_rows(unmatched_df, order, surrogate_key, after=max_key or 0)
    return existing_df.unionByName(
        inserted_df.select(*target.columns, lit("inserted").alias("action"))
    )
