"""Tests that operators return the same results after shuffle file loss. All texts are synthetic."""

from __future__ import annotations

import random
import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from panelsmith.llm.chat import format_conversations
from panelsmith.llm.exact_copies import exact_duplicate_groups
from panelsmith.llm.jaccard import near_duplicate_groups
from panelsmith.llm.mixing import named_weights, plan_mix
from panelsmith.llm.repeats import remove_repeats
from panelsmith.llm.sharding import shuffle_into_shards
from panelsmith.llm.tables import checkpoint_table
from panelsmith.session import create_small_df
from tests.llm.corpora import apply_random_edits, generate_random_text
from tests.support import assert_same_rows, collect_rows, settings


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate executor loss by unregistering all shuffle outputs once per job.

    Yields a set that is populated with the IDs of the retried stages when the block exits.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    affected_jobs = set()
    retried_stages = set()
    stop_event = threading.Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.005):
            if (
                active_jobs := status_tracker.getActiveJobsIds()
            ) and affected_jobs.isdisjoint(active_jobs):
                affected_jobs.update(active_jobs)
                map_output_tracker.removeOutputsOnExecutor(
                    spark.sparkContext.getConf().get("spark.executor.id")
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield retried_stages
        finally:
            stop_event.set()
    future.result()
    stages = [
        status_tracker.getStageInfo(stage)
        for job in affected_jobs
        for stage in status_tracker.getJobInfo(job).stageIds
    ]
    retried_stages.update(
        stage.stageId for stage in stages if stage and stage.currentAttemptId
    )


def mixed(docs: DataFrame) -> DataFrame:
    return plan_mix(docs, named_weights({"a": 5, "b": 1})).documents()


def transcripts(docs: DataFrame) -> DataFrame:
    columns = [
        "doc_id % 7 AS conv_id",
        "doc_id % 5 AS turn",
        "doc_id AS seq",
        "'delta' AS kind",
        "source AS role",
    ]
    return format_conversations(
        docs.selectExpr(*columns, "text"), ["a"], turns_per_part=2
    )


OPERATORS = {
    "near duplicates": near_duplicate_groups,
    "exact duplicates": partial(exact_duplicate_groups, block_bytes=400),
    "repeated passages": remove_repeats,
    "sharding": partial(shuffle_into_shards, shards=5),
    "mixing": mixed,
    "chat": transcripts,
}


@pytest.fixture(scope="module")
def docs(spark) -> DataFrame:
    rng = random.Random(0)
    originals = [generate_random_text(rng, 120) for _ in range(20)]
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 1))
        for _ in range(100)
    ]
    rows = [(doc_id, text, rng.choice("ab")) for doc_id, text in enumerate(texts)]
    return checkpoint_table(
        create_small_df(
            spark, rows, "doc_id long, text string, source string"
        ).repartition(3)
    )


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_result_is_unchanged_after_shuffle_file_loss(spark, docs, operator):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        expected = collect_rows(operator(docs))
        # Losing files that were already read triggers no stage retry, so a fast operator may need several attempts.
        for _ in range(5):
            with losing_shuffle_files(spark) as retried_stages:
                result = checkpoint_table(operator(docs))
            assert_same_rows(result, expected)
            if retried_stages:
                break
    assert retried_stages
