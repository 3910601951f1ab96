"""Tests for the external shuffle: Fisher-Yates correctness, balanced shards and no data loss."""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, sequence, transform, xxhash64

from panelsmith.llm import queries, sharding
from panelsmith.llm.sharding import fisher_yates, shuffle_into_shards
from tests.llm.corpora import make_edge_case_rows, stored, table
from tests.support import assert_same_rows, physical_plan, collect_rows, settings


def assert_balanced_and_contiguous(assignments, shards):
    counts = [
        sum(shard == shard_id for shard, _ in assignments) for shard_id in range(shards)
    ]
    assert max(counts) - min(counts) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, count in enumerate(counts) for slot in range(count)
    ]


def test_fisher_yates_matches_in_place_shuffle(spark):
    size = col("id").cast("int")
    draws = transform(sequence(lit(0), size - 1), lambda step: xxhash64("id", step))
    permutations_df = spark.range(1, 150).select(
        draws, fisher_yates(size, lambda step: xxhash64("id", step))
    )
    for random_values, positions in permutations_df.collect():
        items = list(range(len(random_values)))
        for step, value in enumerate(random_values):
            items[step], items[value % (step + 1)] = (
                items[value % (step + 1)],
                items[step],
            )
        assert positions == [items.index(item) for item in range(len(items))]


def test_permutations_are_uniformly_distributed(spark):
    counts = (
        spark.range(24_000)
        .groupBy(fisher_yates(lit(4), lambda step: xxhash64("id", step)))
        .count()
        .collect()
    )
    assert len(counts) == 24 and all(880 < row["count"] < 1120 for row in counts)


@pytest.mark.parametrize("shards", [1, 5, 100])
def test_assigns_shard_and_slot_to_every_edge_case_row(spark, shards):
    df = table(spark, make_edge_case_rows())
    sharded_df = shuffle_into_shards(df, shards)
    assert set(sharded_df.columns) == set(df.columns) and "Python" not in physical_plan(
        sharded_df
    )
    rows = collect_rows(sharded_df.select("doc_id", "text", "shard", "slot"))
    assert Counter(row[:2] for row in rows) == Counter(make_edge_case_rows())
    assert_balanced_and_contiguous([row[2:] for row in rows], shards)


def test_hot_key_rows_are_distributed_across_all_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "COPIES_PER_TASK", 100)
    rows = collect_rows(
        shuffle_into_shards(
            spark.range(6000).selectExpr("IF(id % 3 = 0, NULL, id) AS doc_id"), 4
        )
    )
    assert_balanced_and_contiguous([row[1:] for row in rows], 4)
    assert all(
        420 < count < 580
        for count in Counter(shard for key, shard, _ in rows if key is None).values()
    )


def test_order_depends_on_seed_not_partitioning(spark):
    df = spark.range(3000).toDF("doc_id")
    baseline = collect_rows(shuffle_into_shards(df, 7))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(shuffle_into_shards(df.repartition(5), 7), baseline)
    assert (
        len(set(collect_rows(shuffle_into_shards(df, 7, seed=1))) & set(baseline)) < 10
    )


def test_job_writes_every_document_in_slot_order(spark, sample_tables, tmp_path):
    manifest_df = queries.shuffled_shards(spark, sample_tables, tmp_path)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in stored(sample_tables, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_same_rows(manifest_df.drop("shard", "slot"), expected)
    assert_balanced_and_contiguous(
        collect_rows(manifest_df.select("shard", "slot")), 24
    )
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[0] + len(slots)))
