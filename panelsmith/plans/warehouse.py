"""Jobs that load the star schema from clean tables, plus the end-to-end audited pipeline from the raw file."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from panelsmith.operators.dimensions import (
    LOAD_STAMP,
    Calendar,
    build_dimension,
    stamped,
)
from panelsmith.operators.facts import (
    KeyedRows,
    OrphanError,
    OrphanPolicy,
    plain_fact,
    repaired_fact,
    resolve_keys,
)
from panelsmith.operators.integrity import require_integrity
from panelsmith.operators.joins import (
    lookup_join,
    join_many_to_many,
    with_join_row_count,
)
from panelsmith.operators.relational import (
    all_not_null,
    drop_null_rows,
    union_all,
    union_labelled,
)
from panelsmith.operators.rollups import rank_by_year
from panelsmith.operators.star import Star
from panelsmith.plans.cleaning import clean_and_save
from panelsmith.plans.inputs import (
    QUARANTINE,
    RAW_PANEL,
    resolve_output_folder,
    places,
    raw_panel,
    staged,
)
from panelsmith.presets.columns import (
    EPIDEMIC,
    KEY,
    LOCATIONS,
    MEASURES,
    INPUT_COLUMNS,
    PLACE,
    PREVENTION,
    ROW_ID,
)
from panelsmith.presets.recipes import AUDITED_RECIPES
from panelsmith.presets.star import TIME_DIMENSION, PLACE_DIMENSION, STAR
from panelsmith.runs import StepLogEntry, StepLog, run_stages, fingerprint_files
from panelsmith.session import run_concurrently, observe_sums
from panelsmith.sources.manifest import MANIFEST, update_manifest, build_table_entries
from panelsmith.sources.tables import TableFolder, compact_partitions
from panelsmith.storage import materialize, read_json

STEP_LOG = "step_log"
KEYLESS_PREVENTION = "keyless_prevention"
# A joined row is identified by the row numbers of its two source rows.
JOINED_ROW_ID = ("epidemic_row_no", "prevention_row_no")


def join_daily_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the staged epidemic table to the prevention table and look up each place's continent.

    The joins are null-safe. Duplicate keys produce one row per matching pair, identified by both row numbers.
    """
    tables = staged(spark, data_dir)
    continents_df = places(tables[LOCATIONS], ["continent"]).drop(ROW_ID)
    joined_df = join_many_to_many(*_get_daily_tables(tables), KEY)
    enriched_df = lookup_join(
        joined_df, continents_df, [PLACE], nulls_match=True, keys_like=tables[EPIDEMIC]
    )
    return enriched_df.select(*JOINED_ROW_ID, *KEY, "continent", *MEASURES)


def model_star_lenient(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an initial star schema from the staged tables, dropping orphan rows, and return the fact table.

    No values are repaired. The tables are written as CSV and the schema is recorded in ``manifest.json``.
    """
    tables = staged(spark, data_dir)
    calendar, entity_dim_df = run_concurrently(
        spark,
        lambda: Calendar.spanning(tables[EPIDEMIC], TIME_DIMENSION.natural_key),
        lambda: materialize(
            build_dimension(tables[LOCATIONS], PLACE_DIMENSION, ROW_ID)
        ),
    )
    keyed_rows = _join_measures_with_keys(tables, STAR, entity_dim_df, calendar)
    fact_df = plain_fact(
        keyed_rows.admitted("drop"), STAR, JOINED_ROW_ID, keyed_rows.admitted_count
    )

    target = TableFolder(
        spark, resolve_output_folder(spark, output_dir, "star_model"), "csv"
    )
    target.write_all(
        {
            TIME_DIMENSION.name: calendar.table(spark, TIME_DIMENSION),
            PLACE_DIMENSION.name: entity_dim_df,
            STAR.fact: fact_df,
        }
    )
    row_counts = {
        TIME_DIMENSION.name: calendar.days,
        PLACE_DIMENSION.name: entity_dim_df.count(),
        STAR.fact: keyed_rows.admitted_count,
    }
    update_manifest(
        spark,
        f"{target.folder}/{MANIFEST}",
        STAR.describe(),
        build_table_entries(target, row_counts),
    )
    return target.read(STAR.fact, fact_df.schema)


def load_star_audited(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: OrphanPolicy = "drop",
) -> DataFrame:
    """Load the staged tables into a CSV warehouse with repaired totals and five rates, and return the fact table.

    See :func:`load_warehouse` for the outputs and the orphan ``policy``.
    """
    target = TableFolder(
        spark, resolve_output_folder(spark, output_dir, "warehouse"), "csv"
    )
    return load_warehouse(staged(spark, data_dir), target, policy)


def etl_step_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the warehouse load under both orphan policies and return each step's row counts, status and timing.

    The runs write to the ``fail`` and ``drop`` folders. If there are orphans, the ``fail`` run stops at the fact step.
    """
    tables = staged(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "step_log")

    def load_and_read_log(policy: OrphanPolicy) -> DataFrame:
        target = TableFolder(spark, f"{folder}/{policy}", "csv")
        with suppress(OrphanError):
            load_warehouse(tables, target, policy)
        return target.read(STEP_LOG, StructType.fromDDL(StepLogEntry.SCHEMA))

    fail_log_df, drop_log_df = run_concurrently(
        spark, partial(load_and_read_log, "fail"), partial(load_and_read_log, "drop")
    )
    return union_labelled({"fail": fail_log_df, "drop": drop_log_df}, "policy")


def raw_to_rollup_audited(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw file, load the star schema from the clean tables, and sum new cases by continent and year.

    The stages write Parquet to ``clean`` and ``warehouse``. When rerun with the same ``output_dir``
    and an unchanged raw file, the job resumes after the last completed stage.
    """
    folder = resolve_output_folder(spark, output_dir, "audited_chain")
    clean_folder = TableFolder(spark, f"{folder}/clean")
    warehouse_folder = TableFolder(spark, f"{folder}/warehouse")
    stages = {
        "clean": lambda: clean_and_save(
            raw_panel(spark, data_dir, INPUT_COLUMNS), AUDITED_RECIPES, clean_folder
        ),
        "warehouse": lambda: load_warehouse(
            clean_folder.read_all(AUDITED_RECIPES), warehouse_folder, "drop"
        ),
    }
    raw_fingerprint = fingerprint_files(
        spark, TableFolder(spark, data_dir).path(RAW_PANEL)
    )
    run_stages(spark, f"{folder}/progress.json", raw_fingerprint, stages)
    return rank_by_year(
        warehouse_folder.read_all(STAR.keys()), STAR, "continent", "new_cases"
    )


def load_warehouse(
    clean: Mapping[str, DataFrame], target: TableFolder, policy: OrphanPolicy
) -> DataFrame:
    """Build and validate the star schema from the three clean tables, write it to ``target`` and return the fact table.

    Key names, measures and rates come from the target's ``manifest.json``, which is created if missing
    and updated after the load. With the ``drop`` policy, orphan rows go to ``quarantine``, where ``pairs``
    sums to the logged orphan count, and prevention rows with a null place code or date go to
    ``keyless_prevention``. With ``fail``, orphans raise :class:`OrphanError` before any table is written.
    The step log is written as CSV under both policies.
    """
    spark = target.spark
    manifest_path = f"{target.folder}/{MANIFEST}"
    steps = StepLog()
    if "fact" not in read_json(spark, manifest_path):
        update_manifest(spark, manifest_path, STAR.describe())
    star = Star.from_description(read_json(spark, manifest_path))
    try:
        tables, rejected_tables = _build_star(clean, star, policy, steps)
        transform_steps = {
            entry.step: entry for entry in steps.steps if entry.kind == "transform"
        }
        row_counts = {name: entry.rows_out for name, entry in transform_steps.items()}
        fact_df, get_repair_counts = observe_sums(tables[star.fact], col("repairs"))
        tables[star.fact] = fact_df.drop("repairs")
        with steps.timed("all tables", "load") as step:
            step.rows_in = step.rows_out = sum(row_counts.values())
            loaded_at = dt.datetime.now(dt.UTC)
            output_tables = {
                name: stamped(df, loaded_at) for name, df in tables.items()
            }
            target.write_all(
                output_tables
                | {name: compact_partitions(df) for name, df in rejected_tables.items()}
            )
            step.note = f"{len(tables)} tables written to {target.folder}"
            transform_steps[star.fact].note = (
                f"{get_repair_counts()[0]} cumulative values repaired; {transform_steps[star.fact].note}"
            )
    finally:
        TableFolder(spark, target.folder, "csv").write(STEP_LOG, steps.table(spark))
    update_manifest(spark, manifest_path, build_table_entries(target, row_counts))
    return target.read(star.fact, output_tables[star.fact].schema).drop(LOAD_STAMP)


def _build_star(
    clean: Mapping[str, DataFrame], star: Star, policy: OrphanPolicy, steps: StepLog
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Return the validated star schema tables and the rejected-row tables. The fact table includes ``repairs``."""
    spark = clean[EPIDEMIC].sparkSession
    row_counts = {}
    tables = {}
    for name in (LOCATIONS, EPIDEMIC, PREVENTION):
        with steps.timed(name, "extract") as step:
            step.rows_in = step.rows_out = row_counts[name] = clean[name].count()
            step.note = f"{len(clean[name].columns)} columns"

    with steps.timed(star.calendar.name, "transform") as step:
        calendar = Calendar.spanning(clean[EPIDEMIC], star.calendar.natural_key)
        tables[star.calendar.name] = calendar.table(spark, star.calendar)
        step.rows_in, step.rows_out = row_counts[EPIDEMIC], calendar.days
        step.note = "one row per calendar day"

    with steps.timed(star.entity.name, "transform") as step:
        entity_dim_df = tables[star.entity.name] = materialize(
            build_dimension(clean[LOCATIONS], star.entity, ROW_ID)
        )
        step.rows_in, step.rows_out = row_counts[LOCATIONS], entity_dim_df.count()
        step.note = f"one row per {star.entity.natural_key}"

    with steps.timed(star.fact, "transform") as step:
        keyed_rows = _join_measures_with_keys(clean, star, entity_dim_df, calendar)
        step.rows_in, step.orphan_rows = keyed_rows.count, keyed_rows.orphan_count
        matched_df, step.rows_out = (
            keyed_rows.admitted(policy),
            keyed_rows.admitted_count,
        )
        tables[star.fact], _ = run_concurrently(
            spark,
            partial(
                repaired_fact,
                matched_df,
                star,
                JOINED_ROW_ID,
                keyed_rows.admitted_count,
            ),
            partial(require_integrity, {**tables, star.fact: matched_df}, star),
        )
        step.note = "all keys found in their dimensions"
    null_key_df = clean[PREVENTION].filter(
        ~all_not_null([star.entity.natural_key, star.calendar.natural_key])
    )
    return tables, {QUARANTINE: keyed_rows.orphans(), KEYLESS_PREVENTION: null_key_df}


def _join_measures_with_keys(
    tables: Mapping[str, DataFrame],
    star: Star,
    entity_dim_df: DataFrame,
    calendar: Calendar,
) -> KeyedRows:
    """Join the two daily tables and resolve their foreign keys.

    Rows with a null place code or date are always orphans, and joining them would grow the output quadratically.
    Instead, each such epidemic row appears once, with ``pairs`` holding the number of rows its join would produce.
    """
    join_keys = [star.entity.natural_key, star.calendar.natural_key]
    epidemic_df, prevention_df = (
        drop_null_rows(df, join_keys) for df in _get_daily_tables(tables)
    )
    null_key_dfs = [
        df.filter(~all_not_null(join_keys)) for df in _get_daily_tables(tables)
    ]
    joined_df = resolve_keys(
        join_many_to_many(epidemic_df, prevention_df, join_keys),
        star,
        entity_dim_df,
        calendar,
        keys_like=epidemic_df,
    )
    weighted_df = union_all(
        [
            joined_df.withColumn("pairs", lit(1)),
            with_join_row_count(*null_key_dfs, join_keys, "pairs"),
        ]
    )
    return KeyedRows.of(weighted_df, star.foreign_keys, JOINED_ROW_ID, weight="pairs")


def _get_daily_tables(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    row_id_columns = zip((EPIDEMIC, PREVENTION), JOINED_ROW_ID, strict=True)
    return [
        tables[name].withColumnRenamed(ROW_ID, row_id)
        for name, row_id in row_id_columns
    ]
