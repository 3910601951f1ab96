"""The warehouse manifest: a JSON description of the star schema, with table paths and row counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panelsmith.session import create_small_df
from panelsmith.sources.tables import TableFolder
from panelsmith.storage import read_json, write_json

MANIFEST = "manifest.json"
_SCHEMA = (
    "table_name string, surrogate_key string, grain string, foreign_keys string, "
    "row_count bigint, grain_count bigint, path string, executed_at timestamp"
)


def update_manifest(
    spark: SparkSession, location: str, *updates: Mapping[str, Any]
) -> None:
    """Deep-merge ``updates`` and the run timestamp into the manifest, preserving all other entries."""
    manifest = read_json(spark, location)
    for update in (*updates, {"executed_at": dt.datetime.now(dt.UTC).isoformat()}):
        manifest = _deep_merge(manifest, update)
    write_json(spark, location, manifest)


def build_table_entries(
    folder: TableFolder, row_counts: Mapping[str, int]
) -> dict[str, Any]:
    """Build a manifest update with each table's row count and path in ``folder``."""
    return {
        "tables": {
            name: {"row_count": count, "path": folder.path(name)}
            for name, count in row_counts.items()
        }
    }


def read_manifest_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the manifest as a DataFrame with one row per table."""
    manifest = read_json(spark, location)
    rows = [
        (
            name,
            table.get("surrogate_key"),
            ",".join(table.get("grain", ())) or None,
            ",".join(table.get("foreign_keys", ())) or None,
            table.get("row_count"),
            table.get("grain_count"),
            table.get("path"),
            dt.datetime.fromisoformat(manifest["executed_at"]),
        )
        for name, table in manifest["tables"].items()
    ]
    return create_small_df(spark, rows, _SCHEMA)


def _deep_merge(base: Any, update: Any) -> Any:
    if isinstance(base, Mapping) and isinstance(update, Mapping):
        return {
            **base,
            **{key: _deep_merge(base.get(key), value) for key, value in update.items()},
        }
    return update
