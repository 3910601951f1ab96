"""Tests for JDBC loads against an embedded, in-process database."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys
import zipfile
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from panelsmith.operators.star import Keys
from panelsmith.session import create_small_df
from panelsmith.sources.database import Database, embedded_database
from tests import made_up
from tests.support import assert_same_rows

NAMES = list(enumerate([*made_up.NAMES, "😀" * 40_000]))
KEYS = {
    "Child": Keys(("id",), foreign={"parent_id": "Parent"}),
    "Parent": Keys(("parent_id",)),
}
STUB_DRIVER = """
public class StubDriver implements java.sql.Driver {
    static { try { java.sql.DriverManager.registerDriver(new StubDriver()); } catch (Exception e) { } }
    public java.sql.Connection connect(String url, java.util.Properties info) throws java.sql.SQLException {
        throw new java.sql.SQLException("the stub was reached by " + info.getProperty("user"));
    }
    public boolean acceptsURL(String url) { return url.startsWith("jdbc:stub:"); }
    public java.sql.DriverPropertyInfo[] getPropertyInfo(String url, java.util.Properties info) { return null; }
    public int getMajorVersion() { return 1; }
    public int getMinorVersion() { return 0; }
    public boolean jdbcCompliant() { return false; }
    public java.util.logging.Logger getParentLogger() { return null; }
}
"""
STUB_DRIVER_SCRIPT = """
import sys
from panelsmith import build_session
from panelsmith.sources.database import Database
spark = build_session("local[1]", {"spark.jars": sys.argv[1]})
Database(spark, "jdbc:stub:nowhere", {"driver": "StubDriver", "user": "loader"}).columns("Any")
"""


@pytest.fixture
def database(spark, tmp_path):
    with embedded_database(spark, f"{tmp_path}/database") as db:
        yield db


@pytest.fixture
def family(spark):
    return {
        "Child": create_small_df(
            spark,
            [(1, 0, None), (2, 0, 0.5)],
            "id bigint, parent_id bigint, figure double",
        ),
        "Parent": create_small_df(spark, NAMES, "parent_id bigint, name string"),
    }


def test_load_preserves_text_and_is_idempotent(spark, database, family):
    for _ in range(2):
        database.load(family, KEYS, create=True)
    assert_same_rows(spark.read.jdbc(database.url, '"Parent"'), NAMES)
    assert database.totals("Child", ["id"]) == (2, {"id": 3})
    assert database.orphan_rows("Child", KEYS["Child"]) == 0
    assert database.columns("Chil_") == []


def test_restages_rows_duplicated_by_task_retry(database, family, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    write_counts = iter([2, 1])
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda *args: [original_jdbc(*args) for _ in range(next(write_counts))],
    )
    database.load({"Child": family["Child"]}, {}, create=True)
    assert database.totals("Child")[0] == 2


def test_loads_jdbc_driver_from_spark_jars(spark, tmp_path):
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(STUB_DRIVER)
    with zipfile.ZipFile(tmp_path / "stub.jar", "w") as jar:
        jar.writestr("StubDriver.class", bytes(compiler.getBytecodes()["StubDriver"]))
    command = [sys.executable, "-c", STUB_DRIVER_SCRIPT, tmp_path / "stub.jar"]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert "the stub was reached by loader" in result.stderr
