"""Jobs that maintain the loaded warehouse without a full rebuild: diff, upsert and repair.

A merge publishes its result as a new version of a :class:`VersionedTable`, so the inputs and
earlier versions stay readable even if it fails, and a rerun completes the merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelsmith.operators.cleaning import CleaningPipeline
from panelsmith.operators.differences import diff_against_loaded
from panelsmith.operators.dimensions import LOAD_STAMP, members, stamped
from panelsmith.operators.duplicates import deduplicate
from panelsmith.operators.integrity import require_constraints
from panelsmith.operators.merge import upsert, with_surrogate_key
from panelsmith.operators.relational import all_not_null
from panelsmith.operators.repair import repair_star
from panelsmith.operators.rollups import flatten
from panelsmith.plans.inputs import (
    QUARANTINE,
    STAGED_TABLES,
    read_loaded_star,
    national,
    resolve_output_folder,
    read_tables,
    report_feed,
    staged,
)
from panelsmith.presets.columns import (
    DAILY_MEASURES,
    FLOWS,
    KEY,
    LOCATIONS,
    MEASURES,
    PLACE,
    ROW_ID,
)
from panelsmith.presets.star import LOADED_STAR, STAR
from panelsmith.session import run_concurrently
from panelsmith.sources.tables import TableFolder, compact_partitions
from panelsmith.sources.versions import VersionedTable


def upsert_fact_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected reports into the loaded fact table, and return it with each row's ``action``.

    The latest report per location and date overwrites all measures of the matching fact rows, or is inserted.
    Its null or negative flow measures are set to 0. Reports with unresolved keys are written to ``quarantine``.
    """
    star = LOADED_STAR
    tables = read_loaded_star(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "merged_fact")
    reports = national(report_feed(spark, data_dir, MEASURES))
    for dimension in star.dimensions:
        reports = with_surrogate_key(reports, tables[dimension.name], dimension)
    has_all_keys = all_not_null(star.foreign_keys)
    valid_df = reports.filter(has_all_keys).drop(*KEY)
    latest_df = deduplicate(
        valid_df, star.foreign_keys, ["received_at", "report_id"], keep="last"
    )
    updates_df = (
        CleaningPipeline()
        .clip(FLOWS)
        .zero_impute(FLOWS)
        .apply(latest_df, "report_id")
        .clean()
    )
    merged_df, _ = run_concurrently(
        spark,
        lambda: upsert(
            tables[star.fact],
            updates_df,
            star.foreign_keys,
            star.surrogate_key,
            order=star.foreign_keys,
        ),
        lambda: TableFolder(spark, folder).write(
            QUARANTINE, reports.filter(~has_all_keys).distinct()
        ),
    )
    return VersionedTable(spark, f"{folder}/{star.fact}").publish(merged_df)


def extend_dim_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the staged locations into the location dimension, preserving existing surrogate keys.

    Existing codes have their name and attributes overwritten (SCD Type 1) and new codes get the next keys,
    so the fact table's foreign keys stay valid. Returns the dimension with each row's ``action``.
    """
    dimension = LOADED_STAR.entity
    loaded_df, staged_df = read_tables(
        spark, data_dir, [dimension.name, STAGED_TABLES[LOCATIONS]]
    )
    merged_df = upsert(
        loaded_df,
        members(staged_df, dimension, ROW_ID),
        [PLACE],
        dimension.surrogate_key,
        order=[ROW_ID],
    )
    table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'merged_places')}/{dimension.name}",
    )
    return table.publish(stamped(merged_df)).drop(LOAD_STAMP)


def diff_staged_vs_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each location and date that the staged data adds, removes or updates, or that was loaded more than once.

    ``cases_delta`` sums to the difference in new cases between the staged and loaded data.
    """
    tables = staged(spark, data_dir, *DAILY_MEASURES)
    staged_dfs = [
        tables[name].select(ROW_ID, *KEY, *measures)
        for name, measures in DAILY_MEASURES.items()
    ]
    loaded_df = flatten(read_loaded_star(spark, data_dir), LOADED_STAR).select(
        *KEY, *MEASURES
    )
    return diff_against_loaded(
        staged_dfs, loaded_df, KEY, ROW_ID, "new_cases"
    ).withColumnRenamed("delta", "cases_delta")


def repair_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the loaded star schema with valid keys and consistent measures, and return its fact table.

    Merges duplicate dimension rows, deduplicates facts and writes orphans to ``quarantine``; ``repair_log``
    records every change. The written tables are then validated against all constraints.
    """
    repaired = repair_star(
        dict(zip(STAR.keys(), read_loaded_star(spark, data_dir).values(), strict=True)),
        STAR,
    )
    target = TableFolder(
        spark, resolve_output_folder(spark, output_dir, "repaired_star")
    )
    loaded_at = dt.datetime.now(dt.UTC)
    tables = {
        name: stamped(table, loaded_at) for name, table in repaired.tables.items()
    }
    fact_df = tables.pop(STAR.fact)
    target.write_all(
        {
            **tables,
            QUARANTINE: compact_partitions(repaired.quarantine),
            "repair_log": compact_partitions(repaired.log),
        }
    )
    target.write(STAR.fact, fact_df)
    written_tables = target.read_all(STAR.keys())
    require_constraints(written_tables, STAR.keys())
    return written_tables[STAR.fact].drop(LOAD_STAMP)
