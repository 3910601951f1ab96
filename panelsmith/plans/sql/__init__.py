"""Reference DuckDB queries for the jobs, written against views named after the input tables.

The queries favor simplicity over scalability. Tests compare each job's output with its reference query.
"""

from __future__ import annotations

from importlib import resources

_SQL_DIR = resources.files(__name__)

# These queries omit columns that SQL cannot reproduce: free text, wall-clock times, paths and p-values.
PARTIAL = (
    "etl_step_log",
    "measure_glossary",
    "missing_chi2_test",
    "missing_proxy_ttest",
    "quality_report_epidemic",
    "quality_report_locations",
    "warehouse_manifest",
)


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    filenames = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in filenames
        if name.endswith(".sql") and not name.startswith("_")
    )


def statement(job_name: str) -> str:
    """Return a job's self-contained reference query, with the shared SQL prepended."""
    shared_sql, job_sql = (
        (_SQL_DIR / f"{stem}.sql").read_text(encoding="utf-8")
        for stem in ("_shared", job_name)
    )
    return f"{shared_sql}SELECT * FROM (\n{job_sql})"
