"""Tests for functional dependencies and the attribute tree, using a table small enough to verify by hand."""

from __future__ import annotations

import pytest

from panelsmith.operators import dependencies
from panelsmith.plans.modeling import attribute_tree_from_data
from panelsmith.session import create_small_df
from tests.support import assert_same_rows, collect_rows, run_sql

COLUMNS = ["shop", "town", "land", "unknown", "noise"]


@pytest.fixture
def shops(spark):
    rows = [
        (1, "a", "X", None, 1.0),
        (1, None, "X", None, 2.0),
        (2, "a", "X", None, 1.0),
        (3, "b", "X", None, 0.0),
        (4, "c", "Y", None, -0.0),
        (4, "c", "Y", None, 0.0),
    ]
    return create_small_df(
        spark, rows, "shop int, town string, land string, unknown string, noise double"
    )


@pytest.mark.parametrize("screening_rows", [0, 100])
def test_dependencies_ignore_nulls_and_do_not_depend_on_screening(
    shops, monkeypatch, screening_rows
):
    monkeypatch.setattr(dependencies, "SCREENING_ROWS", screening_rows)
    assert_same_rows(
        dependencies.find_dependencies(shops, COLUMNS[:4], COLUMNS),
        [
            ("shop", "town", 4, 3, 0.75),
            ("shop", "land", 4, 2, 0.5),
            ("town", "land", 3, 2, 0.6667),
            ("town", "noise", 3, 3, 1.0),
            *[
                (name, "unknown", cardinality, 0, 0.0)
                for name, cardinality in (("shop", 4), ("town", 3), ("land", 2))
            ],
        ],
    )


def test_returns_empty_result_when_no_dependency_holds(shops):
    assert dependencies.find_dependencies(shops, ["land"], ["shop", "town"]).isEmpty()


def test_high_cardinality_determinant_is_screened_and_verified(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "SCREENING_ROWS", 50)
    df = spark.range(40_000).selectExpr(
        "id DIV 2 AS pair", "id", "id DIV 4 AS quad", "id = 777 AS one_exception"
    )
    result = dependencies.find_dependencies(
        df, ["pair"], ["id", "quad", "one_exception"]
    )
    assert_same_rows(result, [("pair", "quad", 20_000, 10_000, 0.5)])


def test_attribute_parent_is_lowest_cardinality_determinant(shops):
    assert_same_rows(
        dependencies.derive_attribute_tree(shops, ["shop"], COLUMNS[:3], COLUMNS),
        [
            ("shop", 4, "fact", 1, "shop"),
            ("town", 3, "shop", 2, "shop"),
            ("land", 2, "town", 3, "shop"),
            ("unknown", 0, "land", 4, "shop"),
            ("noise", 3, None, None, None),
        ],
    )


def test_raw_file_attribute_tree_matches_reference_sql_dependencies(spark, tables):
    tree = {
        row.attribute: row for row in attribute_tree_from_data(spark, tables).collect()
    }
    dependency_pairs = {
        row[:2] for row in collect_rows(run_sql("discover_dependencies", tables))
    }
    parents = {"iso_code": "fact", "date": "fact"}
    for name in sorted(
        tree.keys() - parents.keys(), key=lambda name: (-tree[name].cardinality, name)
    ):
        candidates = [
            attr
            for attr in sorted(parents)
            if parents[attr] and (attr, name) in dependency_pairs
        ]
        parents[name] = min(
            candidates, key=lambda attr: tree[attr].cardinality, default=None
        )
    assert {name: node.parent for name, node in tree.items()} == parents
    assert len(tree) == 13 and (tree["year"].depth, tree["year"].branch) == (4, "date")
