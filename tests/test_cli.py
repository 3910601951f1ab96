"""Tests for the CLI, from importing a source file to running diagnostics."""

from __future__ import annotations

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from panelsmith import cli
from panelsmith.plans import diagnosis, jobs
from tests import made_up


def test_lists_every_job_with_description(capsys):
    cli.main(["list"])
    job_entries = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [words[0] for words in job_entries if len(words) > 3] == list(jobs())


def test_imports_and_diagnoses_csv_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    pyarrow.csv.write_csv(made_up.build_worked_example(), tmp_path / "reports.csv")
    cli.main(["import", str(tmp_path), "--csv", f"{tmp_path}/reports.csv"])
    cli.main(
        ["run", "diagnose_raw_file", str(tmp_path), "--output-dir", f"{tmp_path}/out"]
    )

    findings = pq.read_table(tmp_path / "out/diagnose_raw_file.parquet").to_pylist()
    assert {finding["section"] for finding in findings} == {
        section.name for section in diagnosis.SECTIONS
    }
    null_finding = next(
        finding
        for finding in findings
        if finding["subject"] == "Epidemic_Trend.total_cases"
    )
    assert (
        null_finding["row_count"],
        null_finding["value"],
        null_finding["conclusion"],
    ) == (7, 28.57, "2 missing")


def test_rejects_policy_option_for_job_without_orphan_policy(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "star_rollup", "anywhere", "--policy", "fail"])
    assert "has no orphan policy" in capsys.readouterr().err
