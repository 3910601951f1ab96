"""Single entry point for running all diagnostics on a raw file."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelsmith.operators.relational import union_all
from panelsmith.plans import missing, outliers
from panelsmith.plans.inputs import resolve_output_folder
from panelsmith.session import run_concurrently
from panelsmith.sources.tables import TableFolder


@dataclass(frozen=True)
class DiagnosisSection:
    """A diagnostic job and the SQL expressions that map its output to the findings schema."""

    name: str
    job: Callable[[SparkSession, str], DataFrame]
    subject: str
    statistic: str
    row_count: str = "n_rows"
    p_value: str = "NULL"
    conclusion: str = "conclusion"

    def findings(self, report: DataFrame) -> DataFrame:
        """Project the job's report onto the findings schema shared by all sections."""
        return report.selectExpr(
            f"'{self.name}' AS section",
            f"{self.subject} AS subject",
            f"{self.row_count} AS row_count",
            f"'{self.statistic}' AS statistic",
            f"{self.statistic} AS value",
            f"double({self.p_value}) AS p_value",
            f"{self.conclusion} AS conclusion",
        )


_missingness_section = partial(
    DiagnosisSection,
    subject="table_name || '.' || column_name",
    statistic="missing_pct",
    row_count="missing_count + present_count",
    conclusion="missing_count || ' missing'",
)
SECTIONS = (
    _missingness_section("daily_gaps", missing.missingness_report),
    _missingness_section("place_gaps", missing.place_attribute_gaps),
    DiagnosisSection(
        "continent_test",
        missing.missing_chi2_test,
        subject="target",
        statistic="chi2",
        p_value="p_value",
    ),
    DiagnosisSection(
        "history_test",
        missing.missing_logit_test,
        subject="'new_cases'",
        statistic="pseudo_r2",
    ),
    DiagnosisSection(
        "proxy_test",
        missing.missing_proxy_ttest,
        subject="target || ' by ' || proxy",
        statistic="t_stat",
        row_count="n_missing + n_present",
        p_value="p_value",
    ),
    DiagnosisSection(
        "outliers",
        outliers.outlier_report,
        subject="column_name || ' by ' || method",
        statistic="pct",
        conclusion="n_outliers || ' outliers'",
    ),
)


def diagnose_raw_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile missing values in the raw file's three tables, test missingness mechanisms, and count outliers.

    Each section's full report is written as CSV. The result has one row per finding: its
    ``section`` and ``subject``, the underlying ``row_count``, a named ``statistic`` with its
    ``value``, a ``p_value`` where applicable, and a ``conclusion``.
    """
    target = TableFolder(
        spark, resolve_output_folder(spark, output_dir, "diagnosis"), "csv"
    )

    def run_section(section: DiagnosisSection) -> DataFrame:
        return section.findings(
            target.store(section.name, section.job(spark, data_dir))
        )

    return union_all(
        run_concurrently(
            spark, *[partial(run_section, section) for section in SECTIONS]
        )
    )
