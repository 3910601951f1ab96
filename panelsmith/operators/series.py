"""Skew-aware window operations: lag, forward fill, running maximum and row numbering.

A standard window sends each group to a single task. Here, a group too large for one task is split
into consecutive ranges called *blocks*. Each block is its own window partition, and its results are
merged with those of preceding blocks using a table with one summary row per block.
"""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from panelsmith.operators import skew
from panelsmith.operators.relational import all_not_null, nulls_last


@dataclass(frozen=True)
class BlockAggregate:
    """An aggregate that can be computed block by block.

    ``accumulate`` aggregates values in window order, ``summarize`` aggregates them given their
    sort keys, and ``merge`` combines the partial results of an earlier and a later range of rows.
    """

    value: Column
    accumulate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def last_non_null(value: Column) -> BlockAggregate:
    """Build an aggregate for the last non-null value. For a struct, this is the last row, even if fields are null."""
    return BlockAggregate(
        value,
        accumulate=lambda values: last(values, ignorenulls=True),
        summarize=lambda values, key: max_by(values, when(values.isNotNull(), key)),
        merge=lambda earlier, later: coalesce(later, earlier),
    )


def largest(value: Column) -> BlockAggregate:
    """Build an aggregate for the maximum value."""
    return BlockAggregate(
        value,
        accumulate=F.max,
        summarize=lambda values, key: F.max(values),
        merge=greatest,
    )


def total(value: Column) -> BlockAggregate:
    """Build an aggregate for the sum of the values."""
    return BlockAggregate(
        value,
        accumulate=F.sum,
        summarize=lambda values, key: F.sum(values),
        merge=lambda earlier, later: coalesce(earlier + later, earlier, later),
    )


@dataclass(frozen=True)
class SeriesScanPlan:
    """A plan for scanning each ``group`` in ``order`` (ascending, nulls last). The ordering must have no ties.

    ``cuts`` holds the block boundaries as the sort keys at which blocks start, and ``split`` holds
    the hashes of the groups being split. A plan gives correct results on any DataFrame with these
    columns, but tasks are balanced for the DataFrame it was built from.
    """

    group: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[str, ...] = ()
    split: frozenset[int] = frozenset()
    block: str = field(default_factory=lambda: f"_block_{uuid.uuid4().hex[:8]}")

    @classmethod
    def plan(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> SeriesScanPlan:
        """Build a plan that splits only the hot groups of ``df``."""
        step = skew.SAMPLES_PER_SPLIT
        boundaries = [
            key
            for keys in skew.sample_hot_groups(df, group_by, order_by)
            for key in keys[step::step]
        ]
        return cls._cut_at(group_by, order_by, boundaries)

    @classmethod
    def _cut_at(
        cls,
        group_by: Sequence[str],
        order_by: Sequence[str],
        boundaries: Sequence[skew.SampledKey],
    ) -> Self:
        return cls(
            tuple(group_by),
            tuple(order_by),
            tuple(bound.key for bound in boundaries),
            frozenset(bound.group for bound in boundaries),
        )

    def with_blocks(self, df: DataFrame) -> DataFrame:
        """Add the block ID column if missing. Scans of a DataFrame that already has it share one shuffle."""
        return (
            df
            if self.block in df.columns
            else skew.with_range_bucket(df, self.block, self._sort_key(df), self.cuts)
        )

    def scan(
        self,
        df: DataFrame,
        earlier: Mapping[str, BlockAggregate] | None = None,
        overall: Mapping[str, BlockAggregate] | None = None,
    ) -> DataFrame:
        """Add aggregates over each row's preceding rows in its group (``earlier``) or the whole group (``overall``).

        An aggregate over no values is null.
        """
        earlier, overall = earlier or {}, overall or {}
        aggregates = {name: (agg, -1) for name, agg in earlier.items()}
        aggregates |= {
            name: (agg, Window.unboundedFollowing) for name, agg in overall.items()
        }
        bucketed_df = self.with_blocks(df)
        partition_columns = (*self.group, self.block) if self.cuts else self.group
        window = Window.partitionBy(*partition_columns).orderBy(*nulls_last(self.order))
        window_columns = {
            name: _over_running_window(agg.accumulate(agg.value), window, end)
            for name, (agg, end) in aggregates.items()
        }
        scanned_df = self._arranged(bucketed_df).withColumns(window_columns)
        if self.cuts:
            merged_columns = {
                name: agg.merge(col("_carried")[name], col(name))
                for name, agg in earlier.items()
            }
            merged_columns |= {
                name: coalesce(col("_carried")[name], col(name)) for name in overall
            }
            join_key = when(
                skew.in_groups(self.group, self.split), struct(self.block, *self.group)
            )
            scanned_df = (
                scanned_df.withColumn("_place", join_key)
                .join(
                    broadcast(self._carried(bucketed_df, aggregates)), "_place", "left"
                )
                .withColumns(merged_columns)
                .drop("_place", "_carried")
            )
        return scanned_df if self.block in df.columns else scanned_df.drop(self.block)

    def _sort_key(self, df: DataFrame) -> Column:
        """Build the key compared with block boundaries. It is null for unsplit groups, which puts them in block 0."""
        return when(
            skew.in_groups(self.group, self.split),
            skew.build_sort_key(df, self.order, within=self.group),
        )

    def _arranged(self, bucketed_df: DataFrame) -> DataFrame:
        """Prepare the window input. The base implementation is a no-op and leaves the shuffle to the window."""
        return bucketed_df

    def _carried(
        self,
        bucketed_df: DataFrame,
        aggregates: Mapping[str, tuple[BlockAggregate, int]],
    ) -> DataFrame:
        """Aggregate over preceding or all blocks for each block of a split group (at most two rows per boundary)."""
        sort_key = skew.build_sort_key(bucketed_df, self.order)
        summaries_df = (
            bucketed_df.filter(skew.in_groups(self.group, self.split))
            .groupBy(self.block, *self.group)
            .agg(
                *[
                    agg.summarize(agg.value, sort_key).alias(name)
                    for name, (agg, _) in aggregates.items()
                ]
            )
        )
        block_window = Window.partitionBy(*self.group).orderBy(self.block)
        carry_columns = [
            _over_running_window(agg.accumulate(col(name)), block_window, end).alias(
                name
            )
            for name, (agg, end) in aggregates.items()
        ]
        return summaries_df.select(
            struct(self.block, *self.group).alias("_place"),
            struct(*carry_columns).alias("_carried"),
        )


@dataclass(frozen=True)
class RowNumberPlan(SeriesScanPlan):
    """A plan for assigning consecutive global row numbers, sorted by ``group`` and then ``order``.

    The DataFrame is range-partitioned into one block per task, and ``offsets`` holds each block's row
    number offset, so the plan is only valid for the rows it was built from. Its scans also add the row
    numbers, as column ``name``, in the same shuffle.
    """

    name: str = "number"
    offsets: tuple[int, ...] = (0,)

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        name: str = "number",
        after: int = 0,
        row_count: int | None = None,
    ) -> RowNumberPlan:
        """Plan numbering from ``after + 1``. Reads the sort columns twice, plus a count if ``row_count`` is omitted."""
        row_count = df.count() if row_count is None else row_count
        block_count = skew.compute_task_count(df.sparkSession, row_count)
        sample = (
            skew.sample_keys(
                df, group_by, skew.build_sort_key(df, [*group_by, *order_by]), row_count
            )
            if block_count > 1
            else []
        )
        plan = cls._cut_at(
            group_by,
            order_by,
            [
                sample[len(sample) * index // block_count]
                for index in range(1, block_count)
                if sample
            ],
        )
        block_sizes = (
            dict(plan.with_blocks(df).groupBy(plan.block).count().collect())
            if plan.cuts
            else {}
        )
        offsets = itertools.accumulate(
            (block_sizes.get(block, 0) for block in range(len(plan.cuts))),
            initial=after,
        )
        return replace(plan, name=name, offsets=tuple(offsets))

    def apply(self, df: DataFrame) -> DataFrame:
        """Prepend the row number column. The result is sorted by row number across and within partitions."""
        return self._arranged(self.with_blocks(df)).drop(self.block)

    def _sort_key(self, df: DataFrame) -> Column:
        return skew.build_sort_key(df, self.group + self.order)

    def _arranged(self, bucketed_df: DataFrame) -> DataFrame:
        """Sort each block in its own partition and number rows from the low 33 bits of ``monotonically_increasing_id``.

        The boundaries determine each partition's rows and the ordering has no ties, so task retries are deterministic.
        """
        partitioned_df = bucketed_df.repartitionById(len(self.offsets), self.block)
        sorted_df = partitioned_df.sortWithinPartitions(
            *nulls_last(self.group + self.order)
        )
        offset = get(
            from_json(lit(json.dumps(self.offsets)), "array<bigint>"), self.block
        )
        position = monotonically_increasing_id().bitwiseAND(2**33 - 1)
        return sorted_df.select((offset + position + 1).alias(self.name), "*")


def number_rows(
    df: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given order. Reads ``df`` four times, so materialize expensive inputs."""
    return RowNumberPlan.plan(df, (), order_by, name, after).apply(df)


def with_lag_columns(
    df: DataFrame,
    entity_column: str,
    order_by: Sequence[str],
    column_map: Mapping[str, str],
) -> DataFrame:
    """Add values from each entity's previous row; ``column_map`` maps output columns to source columns.

    Rows with a null entity belong to no series and get null.
    """
    previous_row = last_non_null(struct(*dict.fromkeys(column_map.values())))
    scanned_df = SeriesScanPlan.plan(df, [entity_column], order_by).scan(
        df, {"_previous": previous_row}
    )
    lag_columns = {
        name: when(isnotnull(entity_column), col("_previous")[column])
        for name, column in column_map.items()
    }
    return scanned_df.withColumns(lag_columns).drop("_previous")


def forward_fill(
    df: DataFrame,
    plan: SeriesScanPlan,
    column_map: Mapping[str, str],
    **extra_aggregates: BlockAggregate,
) -> DataFrame:
    """Forward-fill nulls within each group; ``column_map`` maps output columns to source columns.

    Rows with a null in any group column belong to no series and get null in every filled column.
    Any ``extra_aggregates`` are computed over the preceding rows in the same scan.
    """
    aggregates = {
        f"_last_{name}": last_non_null(col(column))
        for name, column in column_map.items()
    }
    filled_columns = {
        name: coalesce(column, f"_last_{name}") for name, column in column_map.items()
    }
    return _with_series_columns(
        plan, plan.scan(df, aggregates | extra_aggregates), filled_columns
    ).drop(*aggregates)


def with_running_max(
    df: DataFrame, plan: SeriesScanPlan, column_map: Mapping[str, str]
) -> DataFrame:
    """Add the running maximum within each group; ``column_map`` maps output columns to source columns.

    Nulls stay null and do not reset the maximum. Rows with a null in any group column get null.
    """
    aggregates = {
        f"_max_{name}": largest(col(column)) for name, column in column_map.items()
    }
    max_columns = {
        name: when(isnotnull(column), greatest(column, f"_max_{name}"))
        for name, column in column_map.items()
    }
    return _with_series_columns(plan, plan.scan(df, aggregates), max_columns).drop(
        *aggregates
    )


def _with_series_columns(
    plan: SeriesScanPlan, df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    has_group_key = all_not_null(plan.group)
    return df.withColumns(
        {name: when(has_group_key, value) for name, value in columns.items()}
    )


def _over_running_window(
    aggregate: Column, window: WindowSpec, frame_end: int
) -> Column:
    return aggregate.over(window.rowsBetween(Window.unboundedPreceding, frame_end))
