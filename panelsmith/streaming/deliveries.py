"""Streaming ingestion of CSV deliveries from a watched folder."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from panelsmith.session import run_concurrently
from panelsmith.sources.archive import FOLDER_OPTIONS
from panelsmith.sources.csv_files import read_csv_folder
from panelsmith.sources.deliveries import Delivery, FileSchema
from panelsmith.storage import scratch_scope
from panelsmith.streaming.replay import NO_FILE_AGE_LIMIT_OPTIONS, MAX_FILES_PER_BATCH
from panelsmith.streaming.tables import AppendTable

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class DeliveryWatcher:
    """Ingests each file that arrives in ``inbox`` exactly once.

    Writes three ``tables`` under ``folder``: ``raw`` for valid records, ``quarantine`` for invalid
    records, and ``ledger`` with one row per file.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        layout: FileSchema,
        day: str,
        files_per_batch: int = MAX_FILES_PER_BATCH,
    ):
        self.spark = spark
        self.inbox = inbox
        self.folder = folder
        self.layout = layout
        self.day = day
        self.files_per_batch = files_per_batch
        empty_outputs = self._outputs(Delivery.empty(spark, layout))
        self.tables = {
            name: AppendTable(spark, f"{folder}/{name}", df.schema)
            for name, df in empty_outputs.items()
        }

    def writer(self) -> DataStreamWriter:
        """Return the stream writer. The caller sets the trigger and starts it.

        The stream contains only the paths of new files, regardless of modification time. The batch reader
        loads their contents, because it can split a large file across many tasks.
        """
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            **NO_FILE_AGE_LIMIT_OPTIONS,
            **FOLDER_OPTIONS,
        }
        paths_df = self.spark.readStream.load(
            self.inbox, "binaryFile", _FILE_SCHEMA, **options
        ).select("path")
        return paths_df.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.folder}/progress"
        )

    def process(self, paths_df: DataFrame, batch_id: int) -> None:
        """Load a micro-batch of at most ``files_per_batch`` files. Idempotent for a given batch."""
        paths = [
            _GLOB_CHARACTER.sub(r"\\\g<0>", row.path) for row in paths_df.collect()
        ]
        with scratch_scope(self.spark):
            outputs = self._outputs(
                read_csv_folder(self.spark, paths, self.layout).materialized()
            )
            writers = {
                name: partial(table.append, outputs[name], batch_id)
                for name, table in self.tables.items()
            }
            run_concurrently(self.spark, writers["raw"], writers["quarantine"])
            writers["ledger"]()

    def read(self) -> DataFrame:
        """Read the ledger. A file appears in it only after all its records have been written."""
        return self.tables["ledger"].read()

    def _outputs(self, delivery: Delivery) -> dict[str, DataFrame]:
        validated = delivery.requiring_keys()
        return {
            "raw": validated.records(),
            "quarantine": validated.quarantined(),
            "ledger": validated.ledger(self.day),
        }
