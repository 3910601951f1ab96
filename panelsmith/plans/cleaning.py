"""Jobs that clean the raw file into the reconciled layer and record every change in an audit log."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr

from panelsmith.operators.cleaning import CleaningState, CleaningPipeline
from panelsmith.operators.missingness import null_counts
from panelsmith.operators.quality import compute_basic_scores, compare_scores
from panelsmith.operators.relational import (
    coerce_numbers,
    get_existing_columns,
    union_labelled,
)
from panelsmith.plans.inputs import resolve_output_folder, raw_panel, split_panel
from panelsmith.presets.columns import (
    DAILY_MEASURES,
    DAY,
    EPIDEMIC,
    FLOWS,
    KEY,
    LOCATIONS,
    MEASURES,
    INPUT_COLUMNS,
    PLACE,
    PREVENTION,
    ROW_ID,
)
from panelsmith.presets.recipes import AUDITED_RECIPES
from panelsmith.session import run_concurrently, create_small_df
from panelsmith.sources.tables import TableFolder, read_table
from panelsmith.storage import materialize

log = logging.getLogger(__name__)

T = TypeVar("T")


def clean_epidemic_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean daily cases and deaths to one row per location and date, and write the table and its audit log.

    Drops aggregate rows, clips negative values to 0 and fills null daily counts with 0. Null totals stay
    null. Deduplication keeps the entire first row. Spikes and decreasing totals are left unchanged.
    """
    return _clean_table(spark, data_dir, output_dir, EPIDEMIC)


def clean_prevention_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean vaccinations, tests and the policy index to one row per location and date, and write it with its audit log.

    Drops aggregate rows and sets negative or null test counts to 0. Vaccination totals are forward-filled
    per location, with leading nulls set to 0. Deduplication keeps the first row.
    """
    return _clean_table(spark, data_dir, output_dir, PREVENTION)


def clean_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the locations table from the first row per country code, and write it with its audit log."""
    return _clean_table(spark, data_dir, output_dir, LOCATIONS)


def clean_reconciled_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipes: Mapping[str, CleaningPipeline] = AUDITED_RECIPES,
) -> DataFrame:
    """Split the raw file into three tables, then clean, audit and write each as CSV.

    ``recipes`` maps table names to cleaning pipelines. Returns each table's counts of input rows,
    output rows, steps and audit entries.
    """
    target = TableFolder(
        spark, resolve_output_folder(spark, output_dir, "reconciled_layer"), "csv"
    )
    states = clean_and_save(raw_panel(spark, data_dir, INPUT_COLUMNS), recipes, target)
    return union_labelled(
        {name: state.summary() for name, state in states.items()}, "table_name"
    )


def clean_and_save(
    panel: DataFrame, recipes: Mapping[str, CleaningPipeline], target: TableFolder
) -> dict[str, CleaningState]:
    """Clean and write the tables listed in ``recipes`` concurrently.

    Each cleaned table is written to ``target`` along with ``<name>_audit``, ``<name>_audit_summary``
    and ``<name>_nulls``. The last holds the remaining null count per column, including null dates.
    """

    def write_outputs(name: str, state: CleaningState) -> CleaningState:
        state = state.materialized()
        cleaned_df = state.clean()
        run_concurrently(
            target.spark,
            partial(target.write, name, cleaned_df),
            partial(target.write, f"{name}_audit", _build_timestamped_audit_log(state)),
            partial(target.write, f"{name}_audit_summary", state.audit_summary()),
            partial(_write_null_counts, name, cleaned_df, target),
        )
        return state

    return _for_each_table(panel, recipes, write_outputs)


def audit_log_epidemic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the audit log of changed cells and dropped rows for cases and deaths."""
    return _save_audit_log(spark, data_dir, output_dir, EPIDEMIC)


def audit_log_prevention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the audit log of changed or imputed cells and dropped rows for vaccinations and tests."""
    return _save_audit_log(spark, data_dir, output_dir, PREVENTION)


def audit_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the change count and affected columns of each cleaning step, per daily table."""
    target = TableFolder(
        spark, resolve_output_folder(spark, output_dir, "audit_summary"), "csv"
    )
    summaries = _for_each_table(
        raw_panel(spark, data_dir, MEASURES),
        _get_recipes(DAILY_MEASURES),
        lambda name, state: target.store(
            f"{name}_audit_summary", state.audit_summary()
        ),
    )
    return union_labelled(summaries, "table_name")


def audit_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cleaning of cases and deaths per location code, as feedback for data providers."""
    state = AUDITED_RECIPES[EPIDEMIC].apply(
        raw_panel(spark, data_dir, DAILY_MEASURES[EPIDEMIC]), ROW_ID
    )
    return state.summary(by=[PLACE]).drop("steps_run")


def quality_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the completeness, uniqueness and validity of the three tables before and after cleaning."""

    def compute_scores(table: DataFrame) -> DataFrame:
        return compute_basic_scores(
            table.drop(ROW_ID), get_existing_columns(table, KEY), FLOWS
        )

    panel = raw_panel(spark, data_dir, INPUT_COLUMNS)
    states = _for_each_table(panel, AUDITED_RECIPES, lambda name, state: state)
    before = union_labelled(
        {name: compute_scores(state.source) for name, state in states.items()},
        "table_name",
    )
    after = union_labelled(
        {name: compute_scores(state.clean()) for name, state in states.items()},
        "table_name",
    )
    return compare_scores(before, after, ["table_name"])


def parse_dates_audited(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse date strings, set invalid dates to null, and flag and audit every changed cell."""
    reports = read_table(spark, data_dir, "untyped_reports").select(
        ROW_ID, col(DAY).alias("date_text"), DAY
    )
    state = CleaningPipeline().parse_dates(DAY).apply(reports, ROW_ID)
    target = TableFolder(
        spark, resolve_output_folder(spark, output_dir, "parsed_dates"), "csv"
    )
    run_concurrently(
        spark,
        partial(target.write, "dates_audit", _build_timestamped_audit_log(state)),
        partial(_write_null_counts, "dates", state.clean().select(DAY), target),
    )
    return state.clean(flag="changed")


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast string measures to numbers, set unparseable values to null, and count the nulled cells per row."""
    non_null_count = expr(
        " + ".join(f"int({measure} IS NOT NULL)" for measure in MEASURES)
    )
    reports = read_table(
        spark, data_dir, "untyped_reports", [ROW_ID, PLACE, *MEASURES]
    ).withColumn("texts", non_null_count)
    return (
        coerce_numbers(reports, MEASURES)
        .withColumn("nulled_cells", col("texts") - non_null_count)
        .drop("texts")
    )


def _clean_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    target = TableFolder(spark, resolve_output_folder(spark, output_dir, name), "csv")
    return clean_and_save(
        raw_panel(spark, data_dir, INPUT_COLUMNS), _get_recipes([name]), target
    )[name].clean()


def _save_audit_log(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    state = AUDITED_RECIPES[name].apply(
        raw_panel(spark, data_dir, DAILY_MEASURES[name]), ROW_ID
    )
    target = TableFolder(
        spark, resolve_output_folder(spark, output_dir, "audit_log"), "csv"
    )
    return target.store(f"{name}_audit", _build_timestamped_audit_log(state)).drop(
        "before_text", "after_text", "logged_at"
    )


def _for_each_table(
    panel: DataFrame,
    recipes: Mapping[str, CleaningPipeline],
    func: Callable[[str, CleaningState], T],
) -> dict[str, T]:
    """Split the panel, then concurrently apply each table's recipe and call ``func`` with its name and cleaning state."""
    tables = split_panel(panel)

    def process_table(name: str) -> T:
        table = materialize(tables[name]) if name == LOCATIONS else tables[name]
        return func(name, recipes[name].apply(table, ROW_ID))

    return dict(
        zip(
            recipes,
            run_concurrently(
                panel.sparkSession, *[partial(process_table, name) for name in recipes]
            ),
            strict=True,
        )
    )


def _get_recipes(names: Iterable[str]) -> dict[str, CleaningPipeline]:
    return {name: AUDITED_RECIPES[name] for name in names}


def _build_timestamped_audit_log(state: CleaningState) -> DataFrame:
    return state.audit_log().withColumn("logged_at", current_timestamp())


def _write_null_counts(name: str, table: DataFrame, target: TableFolder) -> None:
    counts_df = null_counts(
        table, [column for column in table.columns if column != ROW_ID]
    )
    count_rows = counts_df.collect()
    log.info(
        "Nulls left in %s: %s",
        name,
        {row.column_name: row.missing_count for row in count_rows},
    )
    target.write(
        f"{name}_nulls", create_small_df(target.spark, count_rows, counts_df.schema)
    )
