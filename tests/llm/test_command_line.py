"""Tests for the corpus jobs CLI."""

from __future__ import annotations

import pyarrow as pa

from panelsmith import cli
from panelsmith.llm.__main__ import main
from tests import made_up
from tests.llm.corpora import stored


def test_list_shows_jobs_and_excludes_helpers(capsys):
    main(["list"])
    job_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert len(job_names) == 9
    assert "quality_scores" in job_names
    assert "quality_classifier" not in job_names


def test_run_writes_result_to_output_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = made_up.write_tables(
        {"documents": pa.table({"doc_id": [1, 2, 3], "text": ["a", "A", "b"]})},
        tmp_path,
    )
    main(["run", "exact_duplicates", data_dir, "--output-dir", f"{data_dir}/out"])
    assert sorted(
        stored(f"{data_dir}/out", "exact_duplicates", "doc_id", "keep_id")
    ) == [(1, 2), (2, 2), (3, 3)]
