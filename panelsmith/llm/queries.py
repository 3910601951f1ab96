"""Corpus jobs: each applies one operator to full tables in a data directory and returns per-row results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from panelsmith.llm.contamination import find_contamination
from panelsmith.llm.exact_copies import exact_duplicate_groups
from panelsmith.llm.html_examples import generate_example_pages
from panelsmith.llm.html_text import extract_main_text, fit_block_classifier
from panelsmith.llm.jaccard import near_duplicate_groups
from panelsmith.llm.mixing import cycled_weights, plan_mix
from panelsmith.llm.personal_data import DETECTORS, personal_data_spans
from panelsmith.llm.quality import QualityClassifier, fit_quality_classifier
from panelsmith.llm.repeats import remove_repeats
from panelsmith.llm.sharding import write_shards
from panelsmith.sources.tables import read_table
from panelsmith.storage import create_scratch_folder

MIN_QUALITY = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 24


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), words=3, threshold=0.9
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the 25% holdout set used to measure accuracy."""
    score = quality_classifier(spark, data_dir).score()
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit a quality classifier on the training split, with the text size bucket as its only metadata feature."""
    labels_df = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    size_bucket = expr("floor(log2(1 + coalesce(octet_length(text), 0)))")
    return fit_quality_classifier(
        read_table(spark, data_dir, "documents"), labels_df, metadata=[size_bucket]
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier 100-byte substrings, and hash the remaining bytes."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents in random order to 24 shards with equal row counts, and return a manifest of their rows."""
    shards_dir = f"{output_dir or create_scratch_folder(spark)}/shards"
    return write_shards(
        read_table(spark, data_dir, "documents"), shards_dir, NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix with round-robin source weights of 5, 2 and 1."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), cycled_weights(SOURCE_WEIGHTS)
    ).shares()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items they match."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(
        docs_df.select("doc_id", "text"), benchmark_df, window=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case. The largest id in each group is the one to keep."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted_df = extract_main_text(
        read_table(spark, data_dir, "pages"),
        fit_block_classifier(generate_example_pages(spark)),
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document. The per-kind counts and the hash exclude obfuscated spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_plain_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    spans_df = read_table(spark, data_dir, "documents").select(
        "doc_id", personal_data_spans(col("text")).alias("found")
    )
    plain_spans = F.filter("found", lambda span: ~span["disguised"])
    return spans_df.select(
        "doc_id",
        *map(count_plain_spans, DETECTORS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
        (size("found") - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 4 <=> 2").alias("held_out")
