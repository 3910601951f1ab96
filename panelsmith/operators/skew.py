"""Detect key skew so that rows can be distributed evenly across tasks.

The *target task size* is the number of rows each shuffle task would get under an even distribution.
A sorted sample of about :data:`SAMPLES_PER_TASK` keys per task shows which groups are too large for
one task and where to split them. The sample size depends on the task count, not the row count.
Sampling only affects load balancing; results never depend on it.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    from_json,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from panelsmith.functions.sql import identifier

MIN_ROWS_PER_TASK_SETTING = "spark.panelsmith.minRowsPerTask"
DEFAULT_MIN_ROWS_PER_TASK = 25_000
# When the work is being distributed anyway, tasks may be as small as this fraction of the minimum task size.
MIN_TASK_FRACTION = 0.25
MAX_TASKS = 16_384
SAMPLES_PER_TASK = 64
# A group is hot above a quarter of the target task size, where it starts to cause a straggler task.
HOT_KEY_SAMPLE_THRESHOLD = SAMPLES_PER_TASK // 4
# Splits of a hot group are well below that threshold, so hash partitioning distributes them evenly.
SAMPLES_PER_SPLIT = HOT_KEY_SAMPLE_THRESHOLD // 4
# Sampled keys are serialized as JSON, and the default timestamp formats would drop microseconds.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# SQL templates by data type that replace null with a sentinel larger than any other value.
_COALESCE_MAX_BIGINT = f"coalesce(bigint({{0}}), {2**63 - 1})"
_SORT_KEY_TEMPLATES = {
    "int": _COALESCE_MAX_BIGINT,
    "date": _COALESCE_MAX_BIGINT.format("unix_date({0})"),
}
# In the last sort column, null can safely tie with the largest possible value.
_LAST_SORT_KEY_TEMPLATES = {
    **_SORT_KEY_TEMPLATES,
    "bigint": _COALESCE_MAX_BIGINT,
    "double": "coalesce({0}, double('NaN'))",
}


class SampledKey(NamedTuple):
    """A sampled row's group hash and its full sort key serialized as JSON."""

    group: int
    key: str


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the number of shuffle tasks to plan for."""
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", default_partitions
    )
    return min(max(int(partitions), spark.sparkContext.defaultParallelism), MAX_TASKS)


def get_min_rows_per_task(spark: SparkSession) -> int:
    """Return the minimum task size in rows, below which the overhead of splitting outweighs the benefit."""
    return int(
        spark.conf.get(MIN_ROWS_PER_TASK_SETTING, str(DEFAULT_MIN_ROWS_PER_TASK))
    )


def compute_rows_per_task(spark: SparkSession, row_count: int) -> float:
    """Return the target task size for a table with ``row_count`` rows."""
    return max(row_count / get_shuffle_task_count(spark), get_min_rows_per_task(spark))


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle task count for ``row_count`` rows, reduced if tasks would be too small."""
    return min(
        get_shuffle_task_count(spark),
        1 + int(row_count / (MIN_TASK_FRACTION * get_min_rows_per_task(spark))),
    )


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to at most the shuffle task count, as each partition sends a full sketch to the final merge."""
    return df.coalesce(get_shuffle_task_count(df.sparkSession))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a plain scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def build_sort_key(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> Column:
    """Build a struct that sorts like the ``order_by`` columns, ascending with nulls last.

    If ``within`` is given, the key starts with the hash of those columns to keep groups together. Comparisons
    are a major cost of range bucketing, so a null sentinel replaces the separate null flag where the type allows.
    """
    dtypes = dict(df.dtypes)
    fields = [_group_hash(within)] if within else []
    for column in order_by:
        sentinel_templates = (
            _LAST_SORT_KEY_TEMPLATES if column == order_by[-1] else _SORT_KEY_TEMPLATES
        )
        templates = (
            [sentinel_templates[dtypes[column]]]
            if dtypes[column] in sentinel_templates
            else ["{0} IS NULL", "{0}"]
        )
        fields += [template.format(identifier(column)) for template in templates]
    return expr(
        f"struct({', '.join(f'{field} AS f{index}' for index, field in enumerate(fields))})"
    )


def in_groups(group_by: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return a predicate testing whether a row's group hash is in ``hashes``. A collision only adds an extra group."""
    in_list = ", ".join(map(str, sorted(hashes)))
    return expr(f"{_group_hash(group_by)} IN ({in_list})" if in_list else "false")


def sample_keys(
    df: DataFrame, group_by: Sequence[str], sort_key: Column, row_count: int
) -> list[SampledKey]:
    """Collect a sample of keys, ordered by ``sort_key``, from a DataFrame with ``row_count`` rows."""
    spark = df.sparkSession
    fraction = min(1.0, SAMPLES_PER_TASK / compute_rows_per_task(spark, row_count))
    keys_df = df.select(expr(f"{_group_hash(group_by)} AS hash"), sort_key.alias("key"))
    sample_df = (
        keys_df.sample(fraction, seed=0)
        .orderBy("key")
        .limit(2 * SAMPLES_PER_TASK * get_shuffle_task_count(spark))
    )
    return [
        SampledKey(*row)
        for row in sample_df.select("hash", to_json("key", JSON_OPTIONS)).collect()
    ]


def sample_hot_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> list[list[SampledKey]]:
    """Return the sorted key sample of each hot group. Groups below the minimum task size are not considered hot."""
    spark, row_count = df.sparkSession, df.count()
    if row_count <= get_min_rows_per_task(spark):
        return []
    threshold = max(
        HOT_KEY_SAMPLE_THRESHOLD,
        SAMPLES_PER_TASK
        * get_min_rows_per_task(spark)
        / compute_rows_per_task(spark, row_count),
    )
    sample = sample_keys(
        df, group_by, build_sort_key(df, order_by, within=group_by), row_count
    )
    groups = itertools.groupby(sample, key=lambda sampled_key: sampled_key.group)
    return [
        keys
        for _, group_sample in groups
        if len(keys := list(group_sample)) > threshold
    ]


def with_range_bucket(
    df: DataFrame, name: str, sort_key: Column, boundaries: Sequence[str]
) -> DataFrame:
    """Add bucket index column ``name``: the number of ``boundaries`` (ascending, as JSON) at or below ``sort_key``.

    Uses a binary search with one projection per level, so it stays within whole-stage code generation.
    """
    if not boundaries:
        return df.withColumn(name, lit(0))
    # Boundary fields parsed from JSON are all nullable. The key's schema must match to avoid a cast at each level.
    boundaries_type = ArrayType(df.select(sort_key).schema[0].dataType).toNullable()
    bucketed_df = df.withColumns(
        {name: lit(0), "_sought": sort_key.cast(boundaries_type.elementType)}
    )
    next_index = expr(
        f"shiftleft({identifier(name)}, 1) | IF(get(_level, {identifier(name)}) <= _sought, 1, 0)"
    )
    for depth in reversed(range(len(boundaries).bit_length())):
        stride = 1 << depth
        pivots = from_json(
            lit(f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]"),
            boundaries_type,
            JSON_OPTIONS,
        )
        bucketed_df = bucketed_df.withColumn("_level", pivots).withColumn(
            name, next_index
        )
    return bucketed_df.drop("_sought", "_level")


@dataclass(frozen=True)
class HotKeys:
    """The hashes of keys with too many rows for one task, and the number of salt buckets (``pieces``) to use."""

    hashes: frozenset[int] = frozenset()
    pieces: int = 1

    @classmethod
    def find(cls, df: DataFrame, key_columns: Sequence[str]) -> HotKeys:
        """Detect hot values of ``key_columns``. Null counts as a value."""
        hot_groups = sample_hot_groups(df, key_columns, ())
        max_sample_count = max(map(len, hot_groups), default=SAMPLES_PER_SPLIT)
        return cls(
            frozenset(keys[0].group for keys in hot_groups),
            max_sample_count // SAMPLES_PER_SPLIT,
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def holds(self, key_columns: Sequence[str]) -> Column:
        """Return a predicate testing whether a row's key is hot."""
        return in_groups(key_columns, self.hashes)

    def salt(self, df: DataFrame, key_columns: Sequence[str]) -> Column:
        """Return the salt for each row of ``df``, or 0 if its key is not hot.

        The salt hashes the input partition ID and the first non-key column, usually a row ID.
        This distributes even duplicate rows and gives each row the same salt when a task is retried.
        """
        id_columns = [column for column in df.columns if column not in key_columns][:1]
        salt_value = pmod(
            xxhash64(spark_partition_id(), *id_columns), lit(self.pieces)
        ).cast("int")
        return when(self.holds(key_columns), salt_value).otherwise(0)

    def every_salt(self, key_columns: Sequence[str]) -> Column:
        """Return an array of all possible salt values for a row's key."""
        return sequence(
            lit(0), when(self.holds(key_columns), self.pieces - 1).otherwise(0)
        )


def _group_hash(group_by: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(identifier, group_by))})" if group_by else "0L"
