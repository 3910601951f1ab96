"""Publish a star schema to the Spark catalog as typed tables with column comments."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, current_timestamp

from panelsmith.functions.sql import identifier, literal
from panelsmith.operators.relational import aggregate_columns, union_labelled
from panelsmith.operators.star import Star
from panelsmith.session import run_concurrently, create_small_df
from panelsmith.storage import qualify_path, move_to_backup

LOAD_TIMESTAMP_COLUMN = "load_timestamp"


def publish_star(
    tables: Mapping[str, DataFrame],
    star: Star,
    database: str,
    folder: str,
    comments: Mapping[str, str],
) -> None:
    """Create or replace the star schema's tables in ``database``, dimensions first, storing their files in ``folder``.

    Measures are commented with their aggregation rule; other columns use ``comments``, falling back to their role.
    Existing files are backed up. A managed table of the same name raises ``ValueError``, since replacing it
    would delete its files.
    """
    spark = tables[star.fact].sparkSession
    for table in (_qualify_table_name(database, name) for name in star.keys()):
        if (
            spark.catalog.tableExists(table)
            and spark.catalog.getTable(table).tableType == "MANAGED"
        ):
            raise ValueError(
                f"{table} is a managed table. Drop it, or publish to another database."
            )
    folder = qualify_path(spark, folder)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {identifier(database)} LOCATION {literal(folder)}"
    )
    aggregation_rules = {measure.name: measure.rule for measure in star.measures}
    column_comments = {**_get_column_roles(star), **comments, **aggregation_rules}

    def publish_table(name: str) -> None:
        # Sort by the grain so that Parquet statistics enable data skipping, much like a database index.
        sorted_df = tables[name].sortWithinPartitions(*star.keys()[name].grain)
        timestamped_df = sorted_df.withColumn(
            LOAD_TIMESTAMP_COLUMN, current_timestamp()
        )
        columns = [
            col(column).alias(
                column,
                metadata={
                    "comment": column_comments.get(column, f"Attribute of {name}")
                },
            )
            for column in timestamped_df.columns
        ]
        writer = timestamped_df.select(*columns).write.option(
            "path", f"{folder}/{name}"
        )
        move_to_backup(spark, f"{folder}/{name}")
        writer.saveAsTable(_qualify_table_name(database, name), "parquet", "overwrite")

    run_concurrently(
        spark,
        *[partial(publish_table, dimension.name) for dimension in star.dimensions],
    )
    publish_table(star.fact)


def describe_published(spark: SparkSession, star: Star, database: str) -> DataFrame:
    """Return ``row_count``, ``filled_count`` (non-null values) and the catalog ``comment`` for each published column."""
    tables = {
        name: spark.table(_qualify_table_name(database, name)) for name in star.keys()
    }
    aggregations = {"row_count": "count(*)", "filled_count": "count({0})"}
    counts = {
        name: aggregate_columns(df, df.columns, aggregations)
        for name, df in tables.items()
    }
    rows = [
        (name, field.name, field.metadata.get("comment"))
        for name, df in tables.items()
        for field in df.schema
    ]
    comments_df = create_small_df(
        spark, rows, "table_name string, column_name string, comment string"
    )
    return union_labelled(counts, "table_name").join(
        broadcast(comments_df), ["table_name", "column_name"]
    )


def _get_column_roles(star: Star) -> dict[str, str]:
    roles = {
        star.surrogate_key: f"Surrogate key of {star.fact}",
        LOAD_TIMESTAMP_COLUMN: "When the row was published",
    }
    for dimension in star.dimensions:
        roles |= {
            level: f"Level {depth} of {dimension.name}"
            for depth, level in enumerate(dimension.levels, 1)
        }
        roles[dimension.surrogate_key] = f"Surrogate key of {dimension.name}"
    return roles


def _qualify_table_name(database: str, table: str) -> str:
    return f"{identifier(database)}.{identifier(table)}"
