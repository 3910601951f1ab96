"""Equi-joins that handle skewed join keys.

A table is broadcast only if its estimated size is within ``spark.sql.autoBroadcastJoinThreshold``.
Otherwise both sides are shuffled, and hot keys are detected by sampling and then salted.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, count, explode, expr

from panelsmith.functions.sql import identifier
from panelsmith.operators.skew import (
    HotKeys,
    estimate_size_bytes,
    get_shuffle_task_count,
)
from panelsmith.session import get_setting_bytes

JoinType = Literal["left", "inner", "left_semi", "left_anti"]
HOT_KEY_MATCH_THRESHOLD = 1000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: JoinType = "left",
    nulls_match: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    If ``df`` is expensive to compute, pass a cheaper DataFrame as ``keys_like`` to sample for its hot keys.
    """
    if _fits_broadcast(lookup_df):
        return _join(df, broadcast(lookup_df), on, how, nulls_match)
    hot_keys = HotKeys.find(df if keys_like is None else keys_like, on)
    if not hot_keys:
        return _join(df, lookup_df, on, how, nulls_match)
    df, lookup_df = _salt_hot_keys(df, lookup_df, on, hot_keys)
    return _join(df, lookup_df, [*on, "_salt"], how, nulls_match).drop("_salt")


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left join where both sides may have duplicate keys, producing a row per matching pair."""
    if _fits_broadcast(right):
        if (
            not right.groupBy(*on)
            .count()
            .filter(col("count") > HOT_KEY_MATCH_THRESHOLD)
            .isEmpty()
        ):
            # Repartition so that a hot key's fan-out is not concentrated in the few tasks that scan its left rows.
            left = left.repartition(get_shuffle_task_count(left.sparkSession))
        return _join(left, broadcast(right), on, "left", nulls_match=True)
    join_keys = list(on)
    left_hot_keys = HotKeys.find(left, on)
    right_hot_keys = HotKeys.find(right, on)
    if right_hot_keys:
        # Replicate each left row only to salt buckets that contain its key, to avoid spurious unmatched rows.
        # The bucket list is safe to broadcast: it has one row per hot key, and there are fewer hot keys than tasks.
        right = right.withColumn("_piece", right_hot_keys.salt(right, on))
        buckets_df = (
            right.filter(right_hot_keys.holds(on))
            .groupBy(*on)
            .agg(collect_set("_piece").alias("_pieces"))
        )
        left = _join(left, broadcast(buckets_df), on, "left", nulls_match=True)
        left = left.withColumn(
            "_piece", expr("explode(coalesce(_pieces, array(0)))")
        ).drop("_pieces")
        join_keys.append("_piece")
    if left_hot_keys:
        left, right = _salt_hot_keys(left, right, on, left_hot_keys)
        join_keys.append("_salt")
    return _join(left, right, join_keys, "left", nulls_match=True).drop(
        "_piece", "_salt"
    )


def with_join_row_count(
    left: DataFrame, right: DataFrame, on: Sequence[str], output_column: str
) -> DataFrame:
    """Add ``output_column`` with the number of rows :func:`join_many_to_many` would produce for each left row.

    The many-to-many join itself is not computed.
    """
    match_counts_df = right.groupBy(*on).agg(count("*").alias(output_column))
    return lookup_join(left, match_counts_df, on, nulls_match=True).fillna(
        {output_column: 1}
    )


def _salt_hot_keys(
    skewed_df: DataFrame, other_df: DataFrame, on: Sequence[str], hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``skewed_df`` and replicate the matching rows of ``other_df`` for every salt value."""
    salted_df = skewed_df.withColumn("_salt", hot_keys.salt(skewed_df, on))
    return salted_df, other_df.withColumn("_salt", explode(hot_keys.every_salt(on)))


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: JoinType,
    nulls_match: bool,
) -> DataFrame:
    """Join two DataFrames, returning the left columns in order followed by the right non-key columns."""
    right_aliases = {key: f"_right_{key}" for key in on}
    equality_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{identifier(key)} {equality_op} {identifier(alias)}"
        for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def _fits_broadcast(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= get_setting_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
