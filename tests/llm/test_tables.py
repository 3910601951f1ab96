"""Tests for shared utilities: prefix sums, connected components, checkpoints and word splitting."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelsmith.llm import tables
from panelsmith.llm.batches import split_words
from panelsmith.llm.components import connected_components
from panelsmith.llm.tables import (
    SHUFFLE_CLEANUP_SETTING,
    checkpoint_table,
    checkpoint_result,
    summary,
    with_exclusive_prefix_sum,
)
from panelsmith.session import create_small_df
from panelsmith.storage import exists
from tests.support import assert_same_rows, physical_plan, settings


def test_prefix_sums_accumulate_across_range_partitions(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), position, rng.randint(0, 9))
        for position in range(500)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = with_exclusive_prefix_sum(
            create_small_df(spark, rows, "g string, place int, n long"),
            "n",
            ["place"],
            ["g"],
        )
    assert_same_rows(
        result,
        [(*row, sum(n for g, _, n in rows[: row[1]] if g == row[0])) for row in rows],
    )


def test_connected_components_on_long_shuffled_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(2000, leaf) for leaf in range(1000, 1050)],
        (7000, 7000),
    ]
    components = connected_components(create_small_df(spark, edges, "a long, b long"))
    roots = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1050), 2000], 1000
    )
    assert_same_rows(components, roots.items())


def test_summary_join_uses_skew_join_for_hot_key(spark, as_if_huge):
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    size_settings = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    conf = {f"spark.sql.adaptive.{name}": "1k" for name in size_settings}
    with settings(
        spark, {**conf, "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    ):
        joined_df = df.join(summary(df, ["key"], last=F.max("id")), "key")
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in physical_plan(joined_df)


@pytest.mark.parametrize(("bound", "broadcast"), [(3, True), (2, False)])
def test_ids_are_broadcast_only_up_to_threshold(spark, monkeypatch, bound, broadcast):
    monkeypatch.setattr(tables, "MAX_BROADCAST_IDS", bound)
    docs = spark.range(5).toDF("doc_id")
    excluded_ids = spark.range(3).toDF("doc_id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        filtered_df = tables.filter_by_doc_ids(docs, excluded_ids, "anti")
        assert ("Broadcast" in physical_plan(filtered_df)) == broadcast
        assert_same_rows(filtered_df, [(3,), (4,)])


def test_checkpoint_result_deletes_intermediate_checkpoints(spark):
    intermediate_files = []

    def build():
        intermediate_df = checkpoint_table(spark.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert checkpoint_result(spark, build).count() == 3
    assert intermediate_files and not any(
        exists(spark, file) for file in intermediate_files
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_checkpoint_limits_arrow_batch_bytes_and_restores_session_conf(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})
            for batch in batches
        )

    original_limit = spark.conf.get(tables.BATCH_BYTES_SETTING)
    texts_df = spark.range(0, 200, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batch_sizes_df = checkpoint_table(
        texts_df.mapInArrow(measure_batches, "rows long, bytes long")
    )
    total_rows, max_bytes = batch_sizes_df.agg(F.sum("rows"), F.max("bytes")).first()
    assert total_rows == 200 and max_bytes < 1.1 * tables.MAX_BATCH_BYTES
    assert spark.conf.get(tables.BATCH_BYTES_SETTING) == original_limit


def test_split_words_respects_text_boundaries_and_lowercases_only_ascii():
    words = split_words(
        pa.array(["skipped", "Ab É", "Cd", None, "", " \t", "x\u00a0y\x0bZ"])[1:]
    )
    assert [word.decode() for word in words.values.to_pylist()] == [
        "ab",
        "É",
        "cd",
        "x\u00a0y",
        "z",
    ]
    assert words.counts.tolist() == [2, 1, 0, 0, 0, 2]
    assert split_words(pa.array([None], pa.string())).hashes().size == 0
