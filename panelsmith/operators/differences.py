"""Change detection between a delivery and the data already loaded in the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    when,
    zeroifnull,
)

from panelsmith.operators.relational import drop_null_rows, union_all


def diff_against_loaded(
    delivered_dfs: Sequence[DataFrame],
    loaded_df: DataFrame,
    key_columns: Sequence[str],
    row_id: str,
    delta_measure: str,
) -> DataFrame:
    """Return one row per key that differs between a delivery and ``loaded_df``, ignoring keys that contain nulls.

    The first of ``delivered_dfs`` defines the delivered keys, and the others add measures. Each is deduplicated
    by key, keeping the lowest ``row_id``. ``change`` is the first match among ``added``, ``withdrawn``,
    ``revised`` and ``repeated``. The result also includes the key's ``loaded_rows`` count, the ``changed_columns``
    of a revision, and ``delta``: the delivered value of ``delta_measure`` minus the sum of its loaded values.

    All inputs go through one aggregation, which avoids a join and combines duplicate keys before the shuffle.
    """
    tagged_dfs = [
        df.withColumn("_side", lit(index)) for index, df in enumerate(delivered_dfs)
    ]
    side_by_measure = {
        name: index
        for index, df in enumerate(delivered_dfs)
        for name in df.drop(row_id, *key_columns).columns
    }
    is_loaded = isnull("_side")
    loaded_count = count_if(is_loaded)

    def delivered_value(name: str) -> Column:
        return min_by(name, when(col("_side") == side_by_measure[name], col(row_id)))

    def loaded_value(name: str) -> Column:
        return when(is_loaded, col(name))

    def has_changed(name: str) -> Column:
        matches_min_max = delivered_value(name).eqNullSafe(
            F.min(loaded_value(name))
        ) & delivered_value(name).eqNullSafe(F.max(loaded_value(name)))
        return ~matches_min_max | count(loaded_value(name)).between(1, loaded_count - 1)

    changed_measures = concat_ws(
        ",", *[when(has_changed(name), name) for name in sorted(side_by_measure)]
    )
    comparison_df = (
        drop_null_rows(union_all([*tagged_dfs, loaded_df]), key_columns)
        .groupBy(*key_columns)
        .agg(
            (count_if(col("_side") == 0) > 0).alias("delivered"),
            loaded_count.alias("loaded_rows"),
            changed_measures.alias("differing"),
            (
                zeroifnull(delivered_value(delta_measure))
                - zeroifnull(F.sum(loaded_value(delta_measure)))
            ).alias("delta"),
        )
    )
    change_type_sql = """
        CASE WHEN loaded_rows = 0 THEN IF(delivered, 'added', NULL) WHEN NOT delivered THEN 'withdrawn'
             WHEN differing != '' THEN 'revised' WHEN loaded_rows > 1 THEN 'repeated' END"""
    changes_df = comparison_df.withColumn("change", expr(change_type_sql)).filter(
        "change IS NOT NULL"
    )
    changed_columns = expr("IF(change = 'revised', differing, NULL) AS changed_columns")
    return changes_df.select(
        *key_columns, "change", "loaded_rows", changed_columns, "delta"
    )
