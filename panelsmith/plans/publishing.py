"""Jobs that publish the loaded warehouse: manifest, glossary, catalog tables and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, when

from panelsmith.operators.relational import (
    aggregate_columns,
    get_existing_columns,
    union_labelled,
)
from panelsmith.operators.rollups import flatten
from panelsmith.operators.star import GlossaryEntry
from panelsmith.plans.inputs import read_loaded_star, resolve_output_folder
from panelsmith.presets.columns import DAY, MEASURES, PLACE_LEVELS
from panelsmith.presets.star import COLUMN_COMMENTS, LOADED_STAR
from panelsmith.session import create_small_df
from panelsmith.sources.catalog import describe_published, publish_star
from panelsmith.sources.manifest import (
    MANIFEST,
    read_manifest_table,
    update_manifest,
    build_table_entries,
)
from panelsmith.sources.tables import TableFolder, read_table
from panelsmith.storage import read_json


def warehouse_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh ``manifest.json`` with each table's row count, distinct grain and path, and return what it then says.

    Its other entries stay as they are; those that it lacks are taken from the star's declaration.
    """
    tables = read_loaded_star(spark, data_dir)
    count_dfs = {
        name: tables[name].select(
            count("*").alias("rows"), count_distinct(*keys.grain).alias("grains")
        )
        for name, keys in LOADED_STAR.keys().items()
    }
    table_stats = union_labelled(count_dfs, "name").collect()
    manifest_path = f"{resolve_output_folder(spark, output_dir, 'manifest')}/{MANIFEST}"
    update_manifest(
        spark,
        manifest_path,
        LOADED_STAR.describe(),
        read_json(spark, manifest_path),
        build_table_entries(
            TableFolder(spark, data_dir),
            {stats.name: stats.rows for stats in table_stats},
        ),
        {
            "tables": {
                stats.name: {"grain_count": stats.grains} for stats in table_stats
            }
        },
    )
    return read_manifest_table(spark, manifest_path)


def measure_glossary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a CSV glossary with the definition, unit, aggregation and value range of each measure and rate.

    The range is null for rates that are not stored in the fact table.
    """
    entries_df = create_small_df(
        spark,
        LOADED_STAR.glossary(),
        ", ".join(f"{name} string" for name in GlossaryEntry._fields),
    )
    agg_templates = {
        "filled_share": "try_divide(count({0}), count(*))",
        "min_value": "min({0})",
        "max_value": "max({0})",
    }
    fact_df = read_table(spark, data_dir, LOADED_STAR.fact)
    stored_columns = get_existing_columns(
        fact_df, [entry.column_name for entry in LOADED_STAR.glossary()]
    )
    glossary_df = entries_df.join(
        aggregate_columns(fact_df, stored_columns, agg_templates), "column_name", "left"
    )
    target = TableFolder(
        spark, resolve_output_folder(spark, output_dir, "glossary"), "csv"
    )
    return target.store(
        "glossary", glossary_df.withColumnRenamed("column_name", "measure")
    )


def publish_star_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "health_warehouse",
) -> DataFrame:
    """Publish the star schema as catalog tables with comments and a load timestamp, and return column metadata."""
    folder = resolve_output_folder(spark, output_dir, database)
    publish_star(
        read_loaded_star(spark, data_dir),
        LOADED_STAR,
        database,
        folder,
        COLUMN_COMMENTS,
    )
    measure_rule = when(
        col("column_name").isin(LOADED_STAR.measure_names()), col("comment")
    )
    return (
        describe_published(spark, LOADED_STAR, database)
        .withColumn("measure_rule", measure_rule)
        .drop("comment")
    )


def export_star_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the star schema as CSV for BI tools, then read the files back and return a denormalized table.

    Empty strings are exported as null because BI tools do not distinguish between the two.
    """
    tables = {
        name: df.replace("", None)
        for name, df in read_loaded_star(spark, data_dir).items()
    }
    target = TableFolder(
        spark, resolve_output_folder(spark, output_dir, "star_export"), "csv"
    )
    target.export(tables, LOADED_STAR.keys())
    denormalized_df = flatten(
        {name: target.read(name, df.schema) for name, df in tables.items()}, LOADED_STAR
    )
    return denormalized_df.select(
        LOADED_STAR.surrogate_key, *PLACE_LEVELS, "population", DAY, *MEASURES
    )
