"""Exactly-once Parquet sinks for ``foreachBatch``, whose cost per batch scales with the data it affects.

Each batch writes its own directory, then commits it by atomically replacing the table's manifest.
A table may be partitioned, for example by month: a batch then reads and compacts only the partitions
it has rows for. Compacted directories are left in place for in-flight readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from panelsmith.operators.duplicates import deduplicate
from panelsmith.session import create_small_df
from panelsmith.storage import list_names, read_json, write_json

BATCH_COLUMN = "_batch"
CONTENTS_FILE = "_contents.json"
# Number of runs (directories) in a partition that are merged into one at each compaction level.
COMPACTION_FAN_IN = 8


class AppendTable:
    """An append-only table. A batch becomes visible once committed, and is never written twice.

    ``section`` is an integer partition expression; it should yield at most a few thousand partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        section: Column | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.section = section

    def sections_of(self, df: DataFrame) -> list[str]:
        """Return the names of the partitions that the rows of ``df`` belong to."""
        if self.section is None:
            return [""]
        return [
            f"section={value}"
            for (value,) in df.select(self.section).distinct().collect()
        ]

    def append(
        self, df: DataFrame, batch_id: int, partitions: Collection[str] | None = None
    ) -> None:
        """Append a batch. Pass its ``partitions``, if known, to avoid an extra pass over the data.

        When a partition is due for compaction, its latest runs are rewritten with the new rows. Both the
        runs per partition and the write amplification grow only logarithmically with the number of batches.
        """
        manifest = self._contents()
        if batch_id <= manifest["batch"]:
            return
        runs = manifest["sections"]
        partitions = self.sections_of(df) if partitions is None else partitions
        to_compact = {
            name: _select_runs_to_compact(runs.get(name, [])) for name in partitions
        }
        df = df.select(*self.schema.names)
        if any(to_compact.values()):
            df = self._compacted(
                df.union(
                    self._scan(run for merged in to_compact.values() for run in merged)
                )
            )
        batch_dir = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        for name in self._write(df, f"{self.folder}/{batch_dir}"):
            merged = to_compact.get(name, [])
            new_run = {
                "path": f"{batch_dir}/{name}",
                "level": len(merged) // (COMPACTION_FAN_IN - 1),
            }
            runs[name] = [
                *[run for run in runs.get(name, []) if run not in merged],
                new_run,
            ]
        write_json(
            self.spark,
            f"{self.folder}/{CONTENTS_FILE}",
            {"batch": batch_id, "sections": runs},
        )

    def stored(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the raw committed rows in the given partitions (all by default)."""
        runs = self._contents()["sections"]
        return self._scan(
            run
            for name in (runs if partitions is None else partitions)
            for run in runs.get(name, [])
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the table's rows in the given partitions (all by default)."""
        return self.stored(partitions)

    def _compacted(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance")

    def _contents(self) -> dict:
        return read_json(self.spark, f"{self.folder}/{CONTENTS_FILE}") or {
            "batch": -1,
            "sections": {},
        }

    def _scan(self, runs: Iterable[dict]) -> DataFrame:
        if paths := [f"{self.folder}/{run['path']}" for run in runs]:
            return self.spark.read.schema(self.schema).parquet(*paths)
        return create_small_df(self.spark, [], self.schema)

    def _write(self, df: DataFrame, path: str) -> list[str]:
        """Write ``df`` to a new directory and return the names of the partitions written."""
        if self.section is None:
            df.write.parquet(path)
            return [""]
        rebalanced_df = df.withColumn("section", self.section).hint(
            "rebalance", "section"
        )
        rebalanced_df.write.partitionBy("section").parquet(path)
        return [
            name for name in list_names(self.spark, path) if name.startswith("section=")
        ]


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key, where each batch writes only new and changed rows.

    Readers take each key's highest row by ``precedence``: by default, the one from the latest batch.
    Compaction drops superseded rows. The partition expression ``section`` must be a function of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        precedence: Sequence[str] = (BATCH_COLUMN,),
        section: Column | None = None,
    ):
        super().__init__(
            spark, folder, StructType(list(schema)).add(BATCH_COLUMN, "long"), section
        )
        self.key, self.precedence = key, precedence

    def upsert(
        self, df: DataFrame, batch_id: int, partitions: Collection[str] | None = None
    ) -> None:
        """Write a batch's new and changed rows."""
        self.append(
            df.withColumn(BATCH_COLUMN, lit(batch_id).cast("long")),
            batch_id,
            partitions,
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self._compacted(self.stored(partitions)).drop(BATCH_COLUMN)

    def _compacted(self, df: DataFrame) -> DataFrame:
        return deduplicate(df, self.key, self.precedence, keep="last")


def _select_runs_to_compact(runs: list[dict]) -> list[dict]:
    """Return the runs to merge into a partition's next write: those in consecutive full levels from level 0."""
    level = 0
    while sum(run["level"] == level for run in runs) == COMPACTION_FAN_IN - 1:
        level += 1
    return [run for run in runs if run["level"] < level]
