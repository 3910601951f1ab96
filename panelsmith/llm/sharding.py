"""Shuffle records into shards with equal row counts, using a two-pass external shuffle in built-in functions.

The first pass uses a seeded hash to assign records to buckets that fit in memory. The second loads
each bucket, applies a Fisher-Yates shuffle and writes it. Concatenating the buckets gives a uniformly
random permutation of all records, which is then split into shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from panelsmith.functions.sql import identifier
from panelsmith.llm.tables import (
    lean_writes,
    row_hash,
    checkpoint_table,
    with_exclusive_prefix_sum,
)

MIN_BUCKETS = 1024
BUCKETS_PER_TASK = 32
COPIES_PER_TASK = 10_000
# Estimated memory per record, excluding its variable-length fields.
RECORD_OVERHEAD_BYTES = 256


def shuffle_into_shards(
    records: DataFrame,
    shards: int,
    seed: int = 0,
    key: str = "doc_id",
    bucket_bytes: int = 2 << 20,
) -> DataFrame:
    """Assign each record a zero-based ``shard`` and a zero-based, contiguous ``slot`` within that shard.

    Shard row counts differ by at most one. The order depends only on the records, ``seed`` and ``bucket_bytes``,
    not on the cluster or input file layout, unless a ``key`` occurs more than :data:`COPIES_PER_TASK` times.

    All rows are kept, including those with null or large values. Rows with duplicate or null keys are shuffled
    independently. Existing ``shard`` and ``slot`` columns are replaced. Empty input produces an empty result.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    records = records.drop("shard", "slot")
    key_stats = records.groupBy(col(key).alias("key")).agg(
        count("*").alias("n"), F.sum(_estimate_record_bytes(records)).alias("size")
    )
    total_rows, total_bytes, max_rows_per_key = (
        value or 0
        for value in key_stats.agg(F.sum("n"), F.sum("size"), F.max("n")).first()
    )
    num_buckets = max(MIN_BUCKETS, math.ceil(total_bytes / bucket_bytes))

    bucket = pmod(xxhash64(lit(seed), "ticket"), lit(num_buckets))
    bucketed_df = _with_unique_keys(records, key, max_rows_per_key).withColumn(
        "bucket", bucket
    )
    offsets = with_exclusive_prefix_sum(
        checkpoint_table(bucketed_df.groupBy("bucket").count()), "count", ["bucket"]
    ).drop("count")
    collected_df = _collect_buckets(
        bucketed_df.unionByName(offsets, allowMissingColumns=True),
        num_buckets,
        total_bytes / bucket_bytes,
    )

    positions = fisher_yates(
        F.size("held"), lambda step: xxhash64(lit(seed), "bucket", step)
    )
    rows = collected_df.select(
        "before", inline(arrays_zip("held", positions.alias("place")))
    )
    ranked_df = rows.selectExpr("held.record", "before + place AS rank")
    sharded_df = ranked_df.withColumn(
        "shard", expr(f"int(rank * {shards} div {max(total_rows, 1)})")
    )
    slot = expr(f"rank - (shard * {total_rows}L + {shards - 1}) div {shards}")
    return sharded_df.select("record.*", "shard", slot.alias("slot"))


def write_shards(
    records: DataFrame, output_dir: str, shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Write the result of :func:`shuffle_into_shards` as Parquet to ``output_dir/shard=N`` and read it back.

    ``output_dir`` must not already exist. Each file contains consecutive slots in order.
    """
    spark = records.sparkSession
    sharded_df = shuffle_into_shards(records, shards, seed, key)
    with lean_writes(spark):
        sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(output_dir)
    return (
        spark.read.schema(sharded_df.schema)
        .parquet(output_dir)
        .select(*map(identifier, sharded_df.columns))
    )


def fisher_yates(size: Column, random: Callable[[Column], Column]) -> Column:
    """Return the final positions of ``size`` items when step ``i`` swaps positions ``i`` and ``random(i) mod (i + 1)``.

    SQL arrays are immutable, so the swaps are traced rather than applied in place (Shun et al., 2015).
    Item ``i`` moves to the position drawn at step ``i``. Whenever a later step ``j`` draws its current position, it
    moves to ``j``. Sorting the accesses to each position finds these moves, and pointer jumping resolves the chains.
    """
    steps = sequence(lit(0), size - 1)

    def make_access(position: Column, step: Column, is_drawn: bool) -> Column:
        return struct(
            position.cast("int").alias("place"),
            step.alias("step"),
            lit(is_drawn).alias("drawn"),
        )

    def build_moves(accesses: Column) -> Column:
        def make_move(access: Column, index: Column) -> Column:
            next_access = get(accesses, index + 1)
            target = when(next_access["place"] == access["place"], next_access["step"])
            return struct(
                *[access[field].alias(field) for field in ("drawn", "step", "place")],
                target.alias("to"),
            )

        return sort_array(transform(accesses, make_move))

    def resolve_position(
        chain_ends: Column, first_move: Column, position: Column
    ) -> Column:
        return coalesce(get(chain_ends, first_move), position)

    def compute_final_positions(moves: Column) -> Column:
        successors = transform(
            F.slice(moves, 1, size), lambda move: coalesce(move["to"], move["place"])
        )
        rounds = sequence(lit(0), ceil(log2(size)))
        chain_ends = aggregate(
            rounds,
            successors,
            lambda pointers, _: transform(
                pointers, lambda position: get(pointers, position)
            ),
        )
        drawn_moves = F.slice(moves, size + 1, size)
        return _let(
            chain_ends,
            lambda ends: zip_with(
                drawn_moves["to"], drawn_moves["place"], partial(resolve_position, ends)
            ),
        )

    self_accesses = transform(steps, lambda step: make_access(step, step, False))
    drawn_accesses = transform(
        steps, lambda step: make_access(pmod(random(step), step + 1), step, True)
    )
    return _let(
        _let(sort_array(concat(self_accesses, drawn_accesses)), build_moves),
        compute_final_positions,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if lambdas in ``body`` reuse it."""
    return transform(array(value), body)[0]


def _estimate_record_bytes(records: DataFrame) -> Column:
    sizes = [lit(RECORD_OVERHEAD_BYTES).cast("long")]
    for name, dtype in records.dtypes:
        if dtype in ("string", "binary") or "<" in dtype:
            value = to_json(identifier(name)) if "<" in dtype else col(identifier(name))
            sizes.append(coalesce(octet_length(value), lit(0)))
    return sum(sizes[1:], sizes[0])


def _with_unique_keys(records: DataFrame, key: str, max_rows_per_key: int) -> DataFrame:
    """Pair each ``record`` with a unique ``ticket``: its key, plus a salt and row number if any key is duplicated."""
    rows = records.select(
        struct("*").alias("record"),
        col(key).alias("key"),
        row_hash(records).alias("content"),
    )
    if max_rows_per_key <= 1:
        return rows.select("record", struct("key").alias("ticket"))
    num_salts = math.ceil(max_rows_per_key / COPIES_PER_TASK)
    if num_salts > 1:
        rows = checkpoint_table(
            rows.withColumn(
                "lane", pmod(xxhash64(monotonically_increasing_id()), lit(num_salts))
            )
        )
    else:
        rows = rows.withColumn("lane", lit(0))
    row_number = F.row_number().over(
        Window.partitionBy("key", "lane").orderBy("content")
    )
    return rows.select(
        "record", struct("key", "lane", row_number.alias("copy")).alias("ticket")
    )


def _collect_buckets(
    rows: DataFrame, num_buckets: int, num_full_buckets: float
) -> DataFrame:
    """Return one row per bucket with ``held`` (records sorted by ``ticket``) and ``before`` (its starting row offset).

    Each task receives consecutive buckets so that it writes to only a few shards.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(
        min(shuffle_partitions, num_buckets),
        math.ceil(num_full_buckets / BUCKETS_PER_TASK),
    )
    partitioned_df = rows.withColumn(
        "task", expr(f"int(bucket * {num_tasks} div {num_buckets})")
    ).repartitionById(num_tasks, "task")
    bucket_records = collect_list(
        when(col("before").isNull(), struct("ticket", "record"))
    )

    def compare_keys(left: Column, right: Column) -> Column:
        return (
            when(left["ticket"] < right["ticket"], -1)
            .when(left["ticket"] > right["ticket"], 1)
            .otherwise(0)
        )

    sorted_records = array_sort(bucket_records, compare_keys)
    return partitioned_df.groupBy("task", "bucket").agg(
        sorted_records.alias("held"), F.max("before").alias("before")
    )
