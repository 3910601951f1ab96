"""Tests for ordered scans and row numbering against a Python reference, with skewed groups split into blocks."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from panelsmith.operators import series
from panelsmith.session import create_small_df
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_huge")
SCHEMA = "code string, day int, id bigint, value double"


@pytest.fixture(params=["HOT", None], ids=["hot code", "hot null"])
def reports(request) -> list[tuple]:
    """Return sorted rows: half share a code, a third also share a day, and sparse values leave some blocks all null."""
    rng = random.Random(1)
    rows = [
        (
            request.param if index < 1500 else rng.choice([*"ABCDEFGHIJKLMNOP", None]),
            5 if index < 1000 else rng.choice([*range(10), None]),
            row_id,
            float(rng.randrange(-50, 50)) if rng.random() < 0.01 else None,
        )
        for index, row_id in enumerate(rng.sample(range(-(2**61), 2**61), 3000))
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row[:3]])


def make_shuffled_df(spark, rows):
    return create_small_df(spark, random.Random(2).sample(rows, len(rows)), SCHEMA)


def with_history(rows):
    """Yield each row with the preceding values in its group and all values in its group."""
    for _, group in itertools.groupby(rows, key=lambda row: row[0]):
        group_rows = list(group)
        values = [row[3] for row in group_rows]
        for position, row in enumerate(group_rows):
            yield row, values[:position], values


def drop_nulls(values):
    return [value for value in values if value is not None]


def test_scan_aggregates_match_python_reference(spark, reports):
    df = make_shuffled_df(spark, reports)
    value_col = col("value")
    plan = series.SeriesScanPlan.plan(df, ["code"], ["day", "id"])
    aggs = {
        "last": series.last_non_null(value_col),
        "peak": series.largest(value_col),
        "sum": series.total(value_col),
    }
    scanned_df = plan.scan(
        df, aggs, {f"overall_{name}": agg for name, agg in aggs.items()}
    )

    def aggregate(values):
        return (values[-1], max(values), sum(values)) if values else (None, None, None)

    assert len(plan.cuts) > 8
    expected = [
        (*row, *aggregate(drop_nulls(preceding)), *aggregate(drop_nulls(group)))
        for row, preceding, group in with_history(reports)
    ]
    assert_same_rows(scanned_df, expected)


def test_block_size_does_not_exceed_rows_per_task(spark, reports):
    df = make_shuffled_df(spark, reports)
    plan = series.SeriesScanPlan.plan(df, ["code"], ["day", "id"])
    max_block_size = (
        plan.with_blocks(df)
        .groupBy("code", plan.block)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_block_size <= len(reports) / 8


def test_lag_crosses_block_boundaries_and_preserves_nulls(spark, reports):
    rows = [
        (*row[:3], None if index % 3 == 0 else float(index))
        for index, row in enumerate(reports)
    ]
    lagged_df = series.with_lag_columns(
        make_shuffled_df(spark, rows), "code", ["day", "id"], {"lag": "value"}
    )
    assert_same_rows(
        lagged_df,
        [
            (*row, preceding[-1] if preceding and row[0] else None)
            for row, preceding, _ in with_history(rows)
        ],
    )


def test_row_numbers_are_consecutive_across_balanced_partitions(spark, reports):
    numbered_df = series.number_rows(
        make_shuffled_df(spark, reports), ["code", "day", "id"], "number", after=10
    )
    assert collect_rows(numbered_df) == [
        (number, *row) for number, row in enumerate(reports, 11)
    ]
    partition_sizes = [
        size for _, size in numbered_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= len(reports) / 4


def test_row_numbering_and_scan_can_share_blocks(spark, reports):
    df = make_shuffled_df(spark, reports)
    plan = series.RowNumberPlan.plan(df, ["code"], ["day", "id"])
    running_max_df = series.with_running_max(df, plan, {"value": "value"})
    expected = [
        (
            number,
            (
                max(drop_nulls([*preceding, row[3]]))
                if row[0] and row[3] is not None
                else None
            ),
        )
        for number, (row, preceding, _) in enumerate(with_history(reports), 1)
    ]
    assert_same_rows(running_max_df.select("number", "value"), expected)


def test_row_numbers_are_stable_after_filtering_and_repartitioning(spark, reports):
    numbered_df = series.number_rows(
        make_shuffled_df(spark, reports), ["code", "day", "id"], "number"
    )
    expected = [(number, *row) for number, row in enumerate(reports, 1) if row[1] == 3]
    assert_same_rows(numbered_df.coalesce(2).filter("day = 3"), expected)
    assert_same_rows(
        numbered_df.select("number").repartition(3),
        [(number,) for number in range(1, len(reports) + 1)],
    )


def test_row_numbering_and_lag_handle_empty_input(spark):
    empty_df = create_small_df(spark, [], SCHEMA)
    assert series.number_rows(empty_df, ["id"], "number").isEmpty()
    assert series.with_lag_columns(empty_df, "code", ["id"], {"lag": "value"}).isEmpty()
