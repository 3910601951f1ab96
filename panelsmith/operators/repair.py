"""Repair a star schema that was loaded without constraint enforcement."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from panelsmith.operators.facts import KeyedRows, reported, with_coherent_measures
from panelsmith.operators.joins import lookup_join
from panelsmith.operators.merge import with_surrogate_key
from panelsmith.operators.relational import (
    unpivot_differences,
    union_all,
    union_labelled,
)
from panelsmith.operators.star import Dimension, Star
from panelsmith.session import run_concurrently
from panelsmith.storage import materialize


@dataclass(frozen=True)
class RepairedStar:
    """The repaired ``tables``, a ``quarantine`` of unmodified orphan fact rows, and an audit ``log``.

    Each log entry records the ``table_name``, ``row_key`` (the original surrogate key), ``action`` and affected
    ``row_count``. Entries for changed values also include ``column_name``, ``old_value`` and ``new_value``.
    """

    tables: dict[str, DataFrame]
    quarantine: DataFrame
    log: DataFrame


def repair_star(tables: Mapping[str, DataFrame], star: Star) -> RepairedStar:
    """Idempotently restore key integrity, grain and measure consistency in an entity-by-day star schema.

    Dimension rows with a null natural key are dropped, and the rest are deduplicated by natural key, keeping
    the lowest surrogate key. Foreign keys are remapped to the surviving rows, and orphan facts are quarantined.
    Facts are deduplicated per entity and day, keeping the lowest surrogate key and breaking ties by the lowest
    measures, nulls last. The fact table gets new surrogate keys, retains the original key in an ``old_``-prefixed
    column, and records the number of source rows in ``merged_rows``.
    """
    fact_df = tables[star.fact].select(
        star.surrogate_key, *star.foreign_keys, *star.measure_names()
    )
    mapped_dimensions = run_concurrently(
        fact_df.sparkSession,
        *[
            partial(_with_surviving_key, tables[dim.name], dim)
            for dim in star.dimensions
        ],
    )
    repaired_tables, logs = {}, {}
    remapped_df = fact_df.withColumnsRenamed(
        {key: reported(key) for key in star.foreign_keys}
    )
    for dimension, dimension_df in zip(star.dimensions, mapped_dimensions, strict=True):
        key, old_key = dimension.surrogate_key, reported(dimension.surrogate_key)
        date_columns = [dimension.natural_key] if dimension == star.calendar else []
        referenced_keys_df = fact_df.select(key).toDF(old_key)
        remapped_df = lookup_join(
            remapped_df,
            dimension_df.select(old_key, key, *date_columns),
            [old_key],
            keys_like=referenced_keys_df,
        )
        repaired_tables[dimension.name] = dimension_df.filter(
            col(key) == col(old_key)
        ).select(tables[dimension.name].columns)
        action = when(isnull(key), "removed").otherwise("merged")
        logs[dimension.name] = _build_change_log(dimension_df, old_key, [key], action)

    keyed_rows = KeyedRows.of(remapped_df, star.foreign_keys, [star.surrogate_key])
    valid_df = keyed_rows.admitted("drop")
    old_fact_key = f"old_{star.surrogate_key}"
    deduplicated_df = materialize(
        _deduplicate_by_grain(valid_df, star).withColumnRenamed(
            star.surrogate_key, old_fact_key
        )
    )
    corrected_df = materialize(
        with_coherent_measures(deduplicated_df, star, [star.calendar.natural_key])
    )
    columns = [
        star.surrogate_key,
        old_fact_key,
        *star.foreign_keys,
        "merged_rows",
        *star.measure_names(),
    ]
    repaired_tables[star.fact] = corrected_df.select(*columns)
    logs[star.fact] = union_all(
        [
            _build_change_log(
                valid_df, star.surrogate_key, star.foreign_keys, lit("moved")
            ),
            _build_change_log(
                corrected_df, old_fact_key, star.measure_names(), lit("changed")
            ),
            _entries(
                keyed_rows.orphans(), star.surrogate_key, lit("quarantined"), lit(1)
            ),
            _build_duplicate_fact_log(valid_df, deduplicated_df, star, old_fact_key),
        ]
    )
    quarantine_df = keyed_rows.orphans().withColumns(
        {key: col(reported(key)) for key in star.foreign_keys}
    )
    return RepairedStar(
        repaired_tables,
        quarantine_df.select(fact_df.columns),
        union_labelled(logs, "table_name"),
    )


def _with_surviving_key(table: DataFrame, dimension: Dimension) -> DataFrame:
    """Add the surviving surrogate key, if any, to each dimension row alongside its original key."""
    renamed_df = table.withColumnRenamed(
        dimension.surrogate_key, reported(dimension.surrogate_key)
    )
    return materialize(with_surrogate_key(renamed_df, table, dimension))


def _deduplicate_by_grain(fact_df: DataFrame, star: Star) -> DataFrame:
    tiebreakers = [
        expr for name in star.measure_names() for expr in (isnull(name), col(name))
    ]
    grain = [*star.foreign_keys, star.calendar.natural_key]
    first_row = F.min(struct(star.surrogate_key, *tiebreakers)).alias("_first")
    value_columns = [
        col("_first")[name].alias(name)
        for name in (star.surrogate_key, *star.measure_names())
    ]
    return (
        fact_df.groupBy(*grain)
        .agg(first_row, count("*").alias("merged_rows"))
        .select(*grain, "merged_rows", *value_columns)
    )


def _build_duplicate_fact_log(
    fact_df: DataFrame, deduplicated_df: DataFrame, star: Star, old_key: str
) -> DataFrame:
    """Build log entries for dropped duplicate facts. Rows with the same grain and surrogate key share an entry."""
    survivors_df = deduplicated_df.filter("merged_rows > 1").select(
        *star.foreign_keys, old_key
    )
    duplicates_df = lookup_join(fact_df, survivors_df, star.foreign_keys, "inner")
    key_counts_df = duplicates_df.groupBy(
        *star.foreign_keys, star.surrogate_key, old_key
    ).count()
    removed_count = col("count") - (col(star.surrogate_key) == col(old_key)).cast("int")
    return _entries(
        key_counts_df.filter(removed_count > 0),
        star.surrogate_key,
        lit("removed"),
        removed_count,
    )


def _build_change_log(
    df: DataFrame, row_key: str, columns: Sequence[str], action: Column
) -> DataFrame:
    changes_df = unpivot_differences(
        df,
        {name: (reported(name), name) for name in columns},
        ("old_value", "new_value"),
    )
    detail_columns = [
        col(name).cast("string") for name in ("column_name", "old_value", "new_value")
    ]
    return _entries(changes_df, row_key, action, lit(1), *detail_columns)


def _entries(
    df: DataFrame,
    row_key: str,
    action: Column,
    row_count: Column,
    *detail_columns: Column,
) -> DataFrame:
    key = col(row_key).alias("row_key")
    row_count = row_count.cast("long").alias("row_count")
    return df.select(key, action.alias("action"), *detail_columns, row_count)
