"""Functional dependencies between single columns, and the hierarchies that they support.

X determines Y if, among the rows where both are non-null, each X value maps to at most one Y value.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, try_divide

from panelsmith.functions.numbers import round_half_even
from panelsmith.functions.sql import identifier, literal
from panelsmith.operators.relational import union_all
from panelsmith.session import create_small_df

# Sample size for pruning candidate pairs. This is only an optimization: remaining pairs are checked on all rows.
SCREENING_ROWS = 2_000


def check_dependencies(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Check each (``determinant``, ``dependent``) column pair against the full dataset.

    Returns the columns' distinct counts (``card_x``, ``card_y``), the number of determinant values that violate
    the dependency (``violating_values``) and their row count (``violating_rows``).
    Every column is also paired with itself.
    """
    pairs = list(pairs)
    all_pairs = sorted(
        {*pairs, *[(column, column) for pair in pairs for column in pair]}
    )

    def count_value_pairs(
        column_set: tuple[str, ...], column_pairs: list[tuple[str, str]]
    ) -> DataFrame:
        stack_args = [
            f"{literal(x)}, {literal(y)}, {identifier(x)}, {identifier(y)}"
            for x, y in column_pairs
        ]
        return (
            df.groupBy(*column_set)
            .agg(expr("count(*) AS _rows"))
            .selectExpr(
                "_rows",
                *[f"string({name}) AS {name}" for name in map(identifier, column_set)],
            )
            .selectExpr(
                "_rows",
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (determinant, dependent, x, y)",
            )
        )

    per_value_df = (
        union_all(
            itertools.starmap(
                count_value_pairs, _group_pairs_by_column_set(all_pairs).items()
            )
        )
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("determinant", "dependent", "x")
        .agg(expr("IF(min(y) = max(y), NULL, sum(_rows)) AS violating"))
    )
    cardinality = F.max(expr("IF(determinant = dependent, paired_values, NULL)"))
    return (
        union_all(
            [
                per_value_df,
                create_small_df(
                    df.sparkSession, all_pairs, "determinant string, dependent string"
                ),
            ]
        )
        .groupBy("determinant", "dependent")
        .agg(
            expr("count(x) AS paired_values"),
            expr("count(violating) AS violating_values"),
            expr("coalesce(sum(violating), 0) AS violating_rows"),
        )
        .withColumn("card_x", cardinality.over(Window.partitionBy("determinant")))
        .withColumn("card_y", cardinality.over(Window.partitionBy("dependent")))
        .drop("paired_values")
    )


def find_dependencies(
    df: DataFrame,
    determinants: Sequence[str],
    dependents: Sequence[str],
    min_cardinality: int = 2,
) -> DataFrame:
    """Find dependencies between different columns whose determinant has at least ``min_cardinality`` distinct values."""
    pairs = _screen_candidate_pairs(df, determinants, dependents) or [
        (determinants[0], determinants[0])
    ]
    dependencies_df = check_dependencies(df, pairs).filter(
        _dependency_holds_sql(min_cardinality)
    )
    ratio = round_half_even(try_divide("card_y", "card_x"), 4)
    return dependencies_df.select(
        "determinant", "dependent", "card_x", "card_y", ratio.alias("ratio")
    )


def check_hierarchies(
    df: DataFrame, hierarchies: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per hierarchy edge with its depth, cardinalities, violation counts and ``holds`` flag."""
    edges = [
        (name, from_level, to_level, depth)
        for name, levels in hierarchies.items()
        for depth, (from_level, to_level) in enumerate(
            itertools.pairwise(levels), start=2
        )
    ]
    edges_df = create_small_df(
        df.sparkSession,
        edges,
        "hierarchy string, determinant string, dependent string, depth int",
    )
    results_df = check_dependencies(df, [edge[1:3] for edge in edges]).join(
        broadcast(edges_df), ["determinant", "dependent"]
    )
    return results_df.selectExpr(
        "hierarchy",
        "determinant AS from_level",
        "dependent AS to_level",
        "depth",
        "card_x AS card_from",
        "card_y AS card_to",
        "violating_values",
        "violating_rows",
        "violating_values = 0 AS holds",
    )


def derive_attribute_tree(
    df: DataFrame,
    keys: Sequence[str],
    determinants: Sequence[str],
    attributes: Sequence[str],
    root: str = "fact",
) -> DataFrame:
    """Build an attribute tree from the functional dependencies in ``df``.

    Attributes are added in descending order of cardinality, each under the lowest-cardinality node that determines it.
    The ``keys`` are children of ``root`` and name the branches. An attribute that no node determines has a null parent.
    """
    names = list(dict.fromkeys([*keys, *attributes]))
    pairs = _screen_candidate_pairs(df, determinants, attributes) + [
        (name, name) for name in names
    ]
    results = (
        check_dependencies(df, pairs)
        .selectExpr("*", f"{_dependency_holds_sql(2)} AS holds")
        .collect()
    )
    cardinality = {row.dependent: row.card_y for row in results}
    dependencies = {(row.determinant, row.dependent) for row in results if row.holds}
    tree = {key: (root, 1, key) for key in keys}
    for attribute in sorted(
        set(attributes) - set(keys), key=lambda name: (-cardinality[name], name)
    ):
        candidate_parents = [
            (cardinality[parent], parent)
            for parent in tree
            if (parent, attribute) in dependencies
        ]
        if candidate_parents:
            _, parent = min(candidate_parents)
            _, depth, branch = tree[parent]
            tree[attribute] = (parent, depth + 1, branch)
    orphan_entry = (None, None, None)
    nodes = [(name, cardinality[name], *tree.get(name, orphan_entry)) for name in names]
    schema = (
        "attribute string, cardinality bigint, parent string, depth int, branch string"
    )
    return create_small_df(df.sparkSession, nodes, schema)


def _group_pairs_by_column_set(
    pairs: Sequence[tuple[str, str]],
) -> dict[tuple[str, ...], list[tuple[str, str]]]:
    """Group pairs by the largest transitive closure of a single column that contains their determinant.

    When the dependencies nearly hold, a closure has few distinct rows, so map-side aggregation keeps the shuffle small.
    """
    closures = {x: {x} for x, _ in pairs}
    for _ in closures:
        for x, y in pairs:
            closures[x] |= closures[y]
    pairs_by_column_set = defaultdict(list)
    for x, y in pairs:
        largest_closure = max(
            (columns for columns in closures.values() if x in columns), key=len
        )
        pairs_by_column_set[tuple(sorted(largest_closure))].append((x, y))
    return pairs_by_column_set


def _dependency_holds_sql(min_cardinality: int) -> str:
    return f"(determinant != dependent AND violating_values = 0 AND card_x >= {min_cardinality})"


def _screen_candidate_pairs(
    df: DataFrame, determinants: Sequence[str], dependents: Sequence[str]
) -> list[tuple[str, str]]:
    """Return the pairs of different columns that have no dependency violation in a small sample.

    A sampled violation is conclusive: equal strings imply equal determinants, and different hashes
    imply different dependents.
    """
    string_exprs = [f"string({name})" for name in map(identifier, determinants)]
    hash_exprs = [
        f"nvl2({name}, hash({name}), NULL)" for name in map(identifier, dependents)
    ]
    sample = _screening_sample(
        df.selectExpr(
            f"array({', '.join(string_exprs)}) AS xs",
            f"array({', '.join(hash_exprs)}) AS ys",
        )
    )

    def has_violation(x: int, y: int) -> bool:
        value_pairs = {
            (xs[x], ys[y])
            for xs, ys in sample
            if xs[x] is not None and ys[y] is not None
        }
        return len(value_pairs) > len(dict(value_pairs))

    return [
        (determinant, dependent)
        for x, determinant in enumerate(determinants)
        for y, dependent in enumerate(dependents)
        if determinant != dependent and not has_violation(x, y)
    ]


def _screening_sample(rows: DataFrame) -> list[Row]:
    """Collect a random sample, plus rows matching a few values of each determinant that is nearly unique in it."""
    sample = rows.sample(
        min(1.0, SCREENING_ROWS / max(rows.count(), 1)), seed=0
    ).collect()
    extra_rows = []
    for index, column in enumerate(zip(*[row.xs for row in sample], strict=True)):
        values = [value for value in column if value is not None]
        if len(set(values)) > 0.9 * len(values):
            extra_rows += rows.filter(col("xs")[index].isin(values[:10])).take(
                SCREENING_ROWS
            )
    return sample + extra_rows
