"""Jobs that check referential integrity and constraints before and after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from panelsmith.operators import integrity
from panelsmith.operators.facts import KeyedRows, OrphanPolicy
from panelsmith.operators.joins import lookup_join
from panelsmith.plans.inputs import read_loaded_star, resolve_output_folder, staged
from panelsmith.presets.columns import DAY, EPIDEMIC, KEY, LOCATIONS, PLACE, ROW_ID
from panelsmith.presets.star import LOADED_STAR, MAX_LENGTHS
from panelsmith.sources.tables import TableFolder


def orphan_guard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: OrphanPolicy | None = None,
) -> DataFrame:
    """Return the staged epidemic rows whose location or date key would not resolve during a load.

    With the ``fail`` policy, any orphan raises ``OrphanError`` with the orphan count and three examples.
    With ``drop``, the valid rows are written to the ``admitted`` table in ``output_dir``.
    """
    tables = staged(spark, data_dir, LOCATIONS, EPIDEMIC)
    known_locations = (
        tables[LOCATIONS].select(PLACE).distinct().withColumn("known_place", lit(True))
    )
    keyed_rows = KeyedRows.counted(
        lookup_join(tables[EPIDEMIC], known_locations, [PLACE]),
        ["known_place", DAY],
        [ROW_ID],
    )
    if policy:
        valid_df = keyed_rows.admitted(policy).drop("known_place")
        TableFolder(
            spark, resolve_output_folder(spark, output_dir, "orphan_guard")
        ).write("admitted", valid_df)
    return keyed_rows.orphans().select(
        ROW_ID,
        *KEY,
        isnull("known_place").alias("no_location"),
        isnull(DAY).alias("no_time"),
        lit(keyed_rows.orphan_count).cast("long").alias("orphan_count"),
        col(ROW_ID)
        .isin([example[ROW_ID] for example in keyed_rows.examples()])
        .alias("is_example"),
    )


def orphan_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows in the loaded fact table per foreign key, and warn if there are any."""
    return integrity.warn_of_orphans(read_loaded_star(spark, data_dir), LOADED_STAR)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct foreign key values in the loaded fact table that have no matching dimension row."""
    return integrity.unknown_keys(read_loaded_star(spark, data_dir), LOADED_STAR)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the loaded warehouse's key, not-null, grain, string length and foreign key constraints."""
    return integrity.constraint_violations(
        read_loaded_star(spark, data_dir), LOADED_STAR.keys(), MAX_LENGTHS
    )
