"""Versioned tables that are published atomically, so a failed write never corrupts the current version."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelsmith.storage import read_json, write_json


@dataclass(frozen=True)
class VersionedTable:
    """A table with one Parquet folder per version and a ``current.json`` pointer to the current one.

    Previous versions are retained for in-flight readers and for rollback.
    """

    spark: SparkSession
    folder: str

    def publish(self, df: DataFrame) -> DataFrame:
        """Write a new version, update the pointer and read the version back. ``df`` may derive from the current one."""
        version = f"version-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.folder}/{version}")
        write_json(self.spark, self._pointer, {"version": version})
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{version}")

    def read(self) -> DataFrame:
        """Read the latest successfully published version."""
        current = read_json(self.spark, self._pointer)
        if not current:
            raise FileNotFoundError(f"No version has been published in {self.folder}.")
        return self.spark.read.parquet(f"{self.folder}/{current['version']}")

    @property
    def _pointer(self) -> str:
        return f"{self.folder}/current.json"
