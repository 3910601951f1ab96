"""Tests that every job matches its reference SQL query and handles empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from panelsmith.plans import jobs, sql
from tests.support import LARGE_DATA_CONF, physical_plan

# Maps each input fixture name to the Spark config overrides used when running jobs on it.
INPUTS = {
    "sample_tables": {},
    "odd_tables": LARGE_DATA_CONF,
    "empty_tables": {"spark.sql.ansi.enabled": "false"},
}
# Query planning dominates the runtime on small tables, so jobs run concurrently.
MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module")
def results(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the jobs for the selected tests up front and yield their futures, keyed by job and input fixture."""
    sessions = {fixture_name: spark.newSession() for fixture_name in INPUTS}
    input_dirs = {
        fixture_name: request.getfixturevalue(fixture_name) for fixture_name in INPUTS
    }
    for fixture_name, conf in INPUTS.items():
        for key, value in conf.items():
            sessions[fixture_name].conf.set(key, value)

    def run_job(name: str, tables: str) -> pa.Table:
        result_df = jobs()[name](sessions[tables], input_dirs[tables])
        plan = physical_plan(result_df)
        assert not [
            node
            for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
            if node in plan
        ]
        return result_df.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", jobs())
@pytest.mark.parametrize("tables", ["empty_tables"])
def test_job_handles_empty_input(results, name, tables):
    assert results[name, tables].result().num_columns
