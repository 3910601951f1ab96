"""Run tracking for multi-step jobs: a timed step log and resumable stages."""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from panelsmith.session import create_small_df
from panelsmith.storage import read_json, scratch_scope, write_json

log = logging.getLogger(__name__)


@dataclass
class StepLogEntry:
    """A row of the step log. The step sets its own row counts and note."""

    step_no: int
    step: str
    kind: str
    rows_in: int = 0
    rows_out: int = 0
    orphan_rows: int | None = None
    status: str = "ok"
    duration: float = 0.0
    note: str = ""
    logged_at: dt.datetime | None = None

    SCHEMA = (
        "step_no int, step string, kind string, rows_in bigint, rows_out bigint, orphan_rows bigint, "
        "status string, duration double, note string, logged_at timestamp"
    )


class StepLog:
    """Log of the steps in a run, ordered by start time."""

    def __init__(self) -> None:
        self.steps: list[StepLogEntry] = []

    @contextmanager
    def timed(self, step: str, kind: str) -> Iterator[StepLogEntry]:
        """Time the enclosed block. On an exception, log the step as failed and re-raise."""
        entry = StepLogEntry(len(self.steps) + 1, step, kind)
        self.steps.append(entry)
        start_time = time.perf_counter()
        try:
            yield entry
        except Exception as error:
            entry.status, entry.rows_out, entry.note = "fail", 0, str(error)
            raise
        finally:
            entry.duration, entry.logged_at = round(
                time.perf_counter() - start_time, 3
            ), dt.datetime.now(dt.UTC)
            level = logging.INFO if entry.status == "ok" else logging.ERROR
            log.log(
                level,
                "%(kind)s %(step)s: %(rows_in)d rows in, %(rows_out)d out; %(note)s",
                vars(entry),
            )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the log as a DataFrame."""
        return create_small_df(spark, map(astuple, self.steps), StepLogEntry.SCHEMA)


def run_stages(
    spark: SparkSession,
    progress_file: str,
    input_version: str,
    stages: Mapping[str, Callable[[], object]],
) -> None:
    """Run stages in order, skipping those that an earlier run completed for the same ``input_version``.

    Each stage must overwrite its own output, so that rerunning it after an interruption is idempotent.
    Stages share data only through written output: scratch tables are deleted as soon as a stage ends.
    """
    progress = read_json(spark, progress_file)
    completed = (
        progress["completed"] if progress.get("input_version") == input_version else []
    )

    def save_progress() -> None:
        write_json(
            spark,
            progress_file,
            {"input_version": input_version, "completed": completed},
        )

    save_progress()
    for name, stage in stages.items():
        if name in completed:
            log.info("Stage %s was completed earlier", name)
        else:
            with scratch_scope(spark):
                stage()
            completed.append(name)
            save_progress()


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of the paths, sizes and modification times of the files under ``path``."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    count, digest = files_df.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{count}-{digest}"
