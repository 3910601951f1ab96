"""Turn raw documents into shuffled training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. See each operator for how it handles null and
empty texts, duplicate rows and empty tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from panelsmith.llm.contamination import drop_contaminated
from panelsmith.llm.jaccard import drop_near_duplicates
from panelsmith.llm.mixing import cycled_weights, plan_mix
from panelsmith.llm.queries import (
    MIN_QUALITY,
    NUM_SHARDS,
    SOURCE_WEIGHTS,
    quality_classifier,
)
from panelsmith.llm.sharding import shuffle_into_shards
from panelsmith.llm.tables import checkpoint_result
from panelsmith.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return docs.filter(quality_classifier(spark, sf_dir).score() >= MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (five-word shingles, Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their IDs."""
    packed_df = docs.select("doc_id", "source", "text", struct("*").alias("original"))
    mixed_df = plan_mix(packed_df, cycled_weights(SOURCE_WEIGHTS)).documents()
    document = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars", expr("if(text = original.text, original.n_chars, length(text))")
        )
    return mixed_df.select(document.alias("document")).select("document.*")


def shuffle_and_shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard using a seeded shuffle."""
    return shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", shuffle_and_shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each result to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
