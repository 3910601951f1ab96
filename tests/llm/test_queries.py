"""Tests for the corpus jobs and the end-to-end pipeline: reference SQL, edge cases and empty inputs."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from panelsmith.llm import queries, sql
from panelsmith.llm.tables import checkpoint_table
from tests import made_up
from tests.llm.corpora import COLLIDING_COLUMN_NAMES, make_edge_case_rows, stored
from tests.llm.test_contamination import brute_force_contamination
from tests.llm.test_jaccard import brute_force_duplicate_groups
from tests.support import assert_same_rows, collect_rows

JOBS = [
    queries.similar_documents,
    queries.quality_scores,
    queries.repeated_passages,
    queries.shuffled_shards,
    queries.source_mix,
    queries.benchmark_overlap,
    queries.exact_duplicates,
    queries.page_texts,
    queries.personal_data,
    corpus_pipeline.run,
]


def build_edge_case_corpus() -> dict[str, pa.Table]:
    ids, texts = zip(*make_edge_case_rows(), strict=True)
    sources = [("a", "b", None)[index % 3] for index in range(len(ids))]
    documents = {
        "doc_id": ids,
        "text": texts,
        "source": sources,
        **dict.fromkeys(["n_chars", *COLLIDING_COLUMN_NAMES], ids),
    }
    return {
        "documents": pa.table(documents),
        "labels": pa.table({"doc_id": [0, 6, 7, None], "quality": [1, 1, None, 0]}),
        "benchmark": pa.table(
            {"item_id": [1, None, 2], "text": ["one two", "É", None]}
        ),
        "pages": pa.table(
            {"page_id": [1], "url": ["https://example.com/"], "html": ["<p>"]}
        ),
    }


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.similar_documents, sql.SIMILAR_DOCUMENTS_SQL),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP_SQL),
        (queries.exact_duplicates, sql.EXACT_DUPLICATES_SQL),
    ],
    ids=["similar documents", "benchmark overlap", "exact duplicates"],
)
def test_job_matches_reference_sql(spark, sample_tables, job, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(f"{sample_tables}/{name}.parquet"))
        expected = connection.sql(statement).to_arrow_table()
    result = job(spark, sample_tables)
    assert result.columns == expected.column_names
    assert_same_rows(result, collect_rows(expected))


def test_empty_tables_give_empty_results(spark, tmp_path):
    input_dir = made_up.write_tables(
        {name: table.slice(0, 0) for name, table in build_edge_case_corpus().items()},
        tmp_path,
    )
    with ThreadPoolExecutor(5) as pool:
        assert not any(
            pool.map(lambda job: job(spark.newSession(), input_dir).collect(), JOBS)
        )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, made_up.write_tables(build_edge_case_corpus(), tmp_path)
    )
    assert set(result.columns) == set(
        build_edge_case_corpus()["documents"].column_names
    )
    ids = {doc_id for (doc_id,) in collect_rows(result.select("doc_id"))}
    # The pipeline drops texts with no words, near duplicates, the two texts in the benchmark, and rows with a null ID.
    assert ids and ids <= {-(2**63), 0, 4, 5, 8, 10, 11, 51}


def test_each_stage_processes_full_output_of_previous_stage(spark, sample_tables):
    stage_dfs = [spark.read.parquet(f"{sample_tables}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(checkpoint_table(stage(spark, stage_dfs[-1], sample_tables)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, deduped, decontaminated, mixed, sharded = (
        collect_rows(df.select("doc_id", "text")) for df in stage_dfs
    )

    labels = stored(sample_tables, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in dict(filtered)) == label for doc_id, label in labels
    ) >= 0.98 * len(labels)
    assert set(dict(deduped)) == {
        canonical_id
        for *_, canonical_id in brute_force_duplicate_groups(dict(filtered), 5, 80)
    }
    contamination = brute_force_contamination(
        deduped, stored(sample_tables, "benchmark", "item_id", "text"), 10
    )
    assert set(dict(decontaminated)) == {
        doc_id for doc_id, _, hit, _ in contamination if not hit
    }
    assert len(filtered) > len(deduped) > len(decontaminated) > len(dict(mixed))
    assert max(Counter(doc_id for doc_id, _ in mixed).values()) in (2, 3)
    assert stage_dfs[4].filter("n_chars != length(text)").isEmpty()
    assert Counter(sharded) == Counter(mixed)
