"""Tests for projections, sorting, deduplication and joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from panelsmith.operators import duplicates, relational
from panelsmith.operators.joins import (
    lookup_join,
    join_many_to_many,
    with_join_row_count,
)
from panelsmith.operators.skew import HotKeys
from panelsmith.session import create_small_df
from tests.support import assert_same_rows, collect_rows


def test_select_skips_or_raises_on_missing_columns(spark):
    df = create_small_df(spark, [(1, 2)], "a int, b int")
    assert relational.select_existing(df, ["b", "c", "a"]).columns == ["b", "a"]
    with pytest.raises(relational.MissingColumnsError, match="c, d"):
        relational.select_required(df, ["a", "c", "d"])


def test_exclude_prefix_matches_exactly_and_preserves_nulls(spark):
    df = create_small_df(
        spark, [("OWID_A",), ("OWIDX",), ("owid_a",), (None,)], "code string"
    )
    assert collect_rows(relational.exclude_prefix(df, "code", "OWID_")) == [
        ("OWIDX",),
        ("owid_a",),
        (None,),
    ]


def test_nulls_sort_last_in_both_directions(spark):
    sorted_rows = [(1, 9), (1, 2), (1, None), (2, 5), (None, 7)]
    df = create_small_df(spark, reversed(sorted_rows), "a int, b int")
    assert (
        collect_rows(relational.sort_rows(df, ["a", "b"], descending=["b"]))
        == sorted_rows
    )
    assert collect_rows(relational.head(df, 2, ["b"])) == [(1, 2), (2, 5)]


@pytest.mark.parametrize(
    ("keep", "kept"), [("first", [1, 4, 6]), ("last", [3, 5, 6]), ("none", [6])]
)
def test_deduplicate_keeps_selected_rows_intact(spark, keep, kept):
    rows = [
        (1, "A", None, "x"),
        (2, "A", 2.0, None),
        (3, "A", 3.0, "z"),
        (4, None, 4.0, None),
        (5, None, None, "y"),
        (6, "B", 6.0, ""),
    ]
    df = create_small_df(
        spark, rows, "id int, code string, figure double, text string"
    ).repartition(3)
    assert_same_rows(
        duplicates.deduplicate(df, ["code"], ["id"], keep),
        [row for row in rows if row[0] in kept],
    )


def test_deduplicate_rejects_invalid_keep_option(spark):
    with pytest.raises(ValueError, match="middle"):
        duplicates.deduplicate(spark.range(1), [], ["id"], "middle")


def test_salting_distributes_identical_rows(spark, as_if_huge):
    skewed_df = spark.range(4000, numPartitions=16).select(lit("HOT").alias("code"))
    salt = HotKeys.find(skewed_df, ["code"]).salt(skewed_df, ["code"])
    assert skewed_df.groupBy(salt).count().agg(F.max("count")).first()[0] <= 1000


@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_join_with_hot_keys_does_not_drop_or_duplicate_rows(
    spark, as_if_huge, nulls_match
):
    rows = list(enumerate(["HOT", None, "GONE"] * 300 + ["A", "B"]))
    lookup = {"HOT": 1, None: 2, "A": 3, "UNUSED": 4}
    left_df = create_small_df(spark, rows, "id int, code string")
    right_df = create_small_df(spark, lookup.items(), "code string, found int")
    expected = [
        (row_id, code, lookup.get(code) if code or nulls_match else None)
        for row_id, code in rows
    ]
    assert_same_rows(
        lookup_join(left_df, right_df, ["code"], nulls_match=nulls_match), expected
    )


def test_many_to_many_join_returns_all_matches_with_skew_on_either_side(
    spark, as_if_huge
):
    left_rows = list(
        enumerate(["LEFT"] * 100 + [None] * 80 + ["RIGHT", "RIGHT", "A", "ALONE"])
    )
    right_rows = list(
        enumerate(["RIGHT"] * 100 + [None] * 80 + ["UNUSED"] * 80 + ["LEFT", "A", "A"])
    )
    expected = []
    for left_id, left_key in left_rows:
        matching_ids = [
            right_id for right_id, right_key in right_rows if right_key == left_key
        ]
        expected += [
            (left_id, left_key, right_id) for right_id in matching_ids or [None]
        ]
    dfs = create_small_df(spark, left_rows, "l int, code string"), create_small_df(
        spark, right_rows, "r int, code string"
    )
    assert_same_rows(join_many_to_many(*dfs, ["code"]), expected)
    assert sum(
        row.pairs for row in with_join_row_count(*dfs, ["code"], "pairs").collect()
    ) == len(expected)
