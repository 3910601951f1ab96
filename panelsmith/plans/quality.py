"""Data quality jobs for the raw file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, isnotnull, lit, when

from panelsmith.functions.rules import Rule
from panelsmith.operators import quality
from panelsmith.operators.duplicates import summarize_duplicates
from panelsmith.operators.relational import has_prefix, union_all, union_labelled
from panelsmith.plans.inputs import (
    QUARANTINE,
    RAW_PANEL,
    resolve_output_folder,
    places,
    raw_panel,
)
from panelsmith.presets.columns import (
    AGGREGATE_PREFIX,
    KEY,
    INPUT_COLUMNS,
    PLACE,
    ROW_ID,
)
from panelsmith.presets.rules import (
    ALL_RULES,
    DAILY_EXPECTATIONS,
    QUALITY_GATES,
    NULL_TOLERANT_PLACE_EXPECTATIONS,
    PLACE_EXPECTATIONS,
)
from panelsmith.session import create_small_df
from panelsmith.sources.tables import TableFolder, read_table
from panelsmith.storage import materialize


def quality_report_epidemic(
    spark: SparkSession,
    data_dir: str,
    expectations: quality.Expectations = DAILY_EXPECTATIONS,
) -> DataFrame:
    """Score the raw daily cases and deaths on five data quality dimensions.

    All rows are scored, including aggregates and duplicates. Returns one row per dimension with its
    score, issues and band, the overall score, and per-column counts in ``details``. ``expectations``
    defines the columns, key, rules, as-of date and maximum age.
    """
    return quality.build_scorecard(read_table(spark, data_dir, RAW_PANEL), expectations)


def quality_report_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score place attributes against the strict and null-tolerant expectations.

    The null-tolerant variant does not count a null continent against validity. Uses the first raw
    row for each place code, including aggregates. Returns one row per variant and dimension.
    """
    places_df = _materialize_places(
        raw_panel(spark, data_dir, PLACE_EXPECTATIONS.filled)
    )
    variants = {
        "strict": PLACE_EXPECTATIONS,
        "null_tolerant": NULL_TOLERANT_PLACE_EXPECTATIONS,
    }
    scorecards = {
        variant: quality.build_scorecard(places_df, expectations)
        for variant, expectations in variants.items()
    }
    return union_labelled(scorecards, "variant").drop("band")


def quality_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the daily and place tables and write the scores side by side as CSV.

    The place table has no dates, so its timeliness score is null.
    """
    panel_df = raw_panel(spark, data_dir, INPUT_COLUMNS)
    scorecards = {
        "epidemic_trend": quality.build_scorecard(panel_df, DAILY_EXPECTATIONS),
        "locations": quality.build_scorecard(
            _materialize_places(panel_df), PLACE_EXPECTATIONS
        ),
    }
    target = TableFolder(
        spark, resolve_output_folder(spark, output_dir, "quality_comparison"), "csv"
    )
    return target.store("quality_comparison", quality.pivot_scorecards(scorecards))


def quality_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded scores per place to identify those with the lowest data quality."""
    panel_df = raw_panel(spark, data_dir, DAILY_EXPECTATIONS.filled)
    return quality.compute_scores_by_group(
        panel_df.filter(isnotnull(PLACE)), DAILY_EXPECTATIONS, [PLACE]
    )


def quality_row_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each raw row's violations by data quality dimension."""
    return quality.flag_row_violations(
        raw_panel(spark, data_dir, DAILY_EXPECTATIONS.filled),
        DAILY_EXPECTATIONS,
        ROW_ID,
    )


def quality_rule_counts(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = ALL_RULES
) -> DataFrame:
    """Count the raw rows and places that fail each rule, and report the first failing row number."""
    failures_df = quality.count_rule_failures(
        read_table(spark, data_dir, RAW_PANEL), rules, PLACE, ROW_ID
    )
    return failures_df.withColumnsRenamed(
        {"failing_entities": "failing_places", "first_row_id": "first_row_no"}
    )


def quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route each raw row, unchanged, to the ``accepted`` table or to ``quarantine`` with a rejection reason.

    The reason is the first match among ``aggregate``, ``bad_code``, ``no_date``, ``negative``,
    ``inconsistent`` and ``repeat``. Returns each row's ``verdict``, read back from the two tables.
    """
    accepted_df, rejected_df = quality.split_valid_and_rejected(
        TableFolder(spark, data_dir).read(RAW_PANEL), QUALITY_GATES, KEY, ROW_ID
    )
    tables = {"accepted": accepted_df, QUARANTINE: rejected_df}
    target = TableFolder(
        spark, resolve_output_folder(spark, output_dir, "quality_gate")
    )
    target.write_all(tables)
    written_df = union_all(target.read(name, df.schema) for name, df in tables.items())
    return written_df.select(ROW_ID, *KEY, "verdict").fillna({"verdict": "accepted"})


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate (place, date) keys across all raw rows and across national rows only.

    Use this to preview how many rows deduplication will remove and retain.
    """
    key_counts_df = (
        raw_panel(spark, data_dir, ()).groupBy(*KEY).agg(count("*").alias("copies"))
    )
    scopes = when(has_prefix(PLACE, AGGREGATE_PREFIX), lit(["raw"])).otherwise(
        lit(["raw", "national"])
    )
    all_scopes_df = create_small_df(spark, [("raw",), ("national",)], "scope string")
    scoped_counts_df = key_counts_df.select(explode(scopes).alias("scope"), "copies")
    return summarize_duplicates(union_all([scoped_counts_df, all_scopes_df]), ["scope"])


def _materialize_places(panel_df: DataFrame) -> DataFrame:
    return materialize(places(panel_df, PLACE_EXPECTATIONS.filled))
