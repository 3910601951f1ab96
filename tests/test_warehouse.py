"""Tests for warehouse loads on the worked example: results, output files, orphan policies and restarts."""

from __future__ import annotations

import json
import logging
from dataclasses import replace

import pytest
from pyspark.sql.functions import raise_error
from panelsmith.operators.star import Star
from panelsmith.plans import maintenance, publishing, warehouse
from panelsmith.presets.star import TIME_DIMENSION, LOADED_STAR, PLACE_DIMENSION, STAR
from panelsmith.sources.versions import VersionedTable
from tests import made_up
from tests.support import assert_same_rows, read_csv_parts, collect_rows, run_sql

FACT_COLUMNS = [
    "fact_sk",
    "location_sk",
    "time_sk",
    "new_cases",
    "total_cases",
    "new_tests",
    "stringency_index",
    "people_vaccinated",
]


def test_audited_pipeline_resumes_after_failure_and_restarts_on_new_input(
    spark, tmp_path, monkeypatch
):
    def fail_step(*args):
        raise InterruptedError

    data_dir = made_up.write_tables(
        {"daily_panel": made_up.build_worked_example()}, tmp_path
    )
    output = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "load_warehouse", fail_step)
        warehouse.raw_to_rollup_audited(spark, data_dir, output)

    monkeypatch.setattr(warehouse, "clean_and_save", fail_step)
    rollup = warehouse.raw_to_rollup_audited(spark, data_dir, output)
    assert collect_rows(rollup) == [
        ("Europe", 2020, 100, 1),
        ("Europe", 2021, 25, 2),
        ("Asia", 2021, 9, 3),
    ]
    fact = spark.read.parquet(f"{output}/warehouse/Fact_Trend.parquet").orderBy(
        "fact_sk"
    )
    assert collect_rows(fact.select(*FACT_COLUMNS, "cases_per_million", "cfr_pct")) == [
        (1, 1, 1, 0, None, 0, None, 0, None, None),
        (2, 1, 2, 100, 100, 50, 40.5, 0, 100_000, 2),
        (3, 1, 3, 0, 100, 0, None, 10, 100_000, 2),
        (4, 1, 4, 20, None, 0, None, 30, None, None),
        (5, 1, 6, 5, 120, 8, 60, 30, 120_000, 2.5),
        (6, 2, 3, 9, 9, 0, None, 0, None, None),
    ]
    assert read_csv_parts(output / "warehouse/step_log.csv")[5]["note"].startswith(
        "2 cumulative values repaired"
    )
    manifest = json.loads((output / "warehouse/manifest.json").read_text())
    row_counts = {
        name: table["row_count"] for name, table in manifest["tables"].items()
    }
    assert row_counts == {"Dim_Location_Context": 2, "Dim_Time": 6, "Fact_Trend": 6}

    made_up.write_tables(
        {"daily_panel": made_up.build_worked_example().slice(1)}, tmp_path
    )
    with pytest.raises(InterruptedError):
        warehouse.raw_to_rollup_audited(spark, data_dir, output)


def test_load_uses_keys_and_measures_from_manifest(spark, odd_tables, tmp_path):
    star = replace(
        STAR,
        dimensions=(replace(PLACE_DIMENSION, surrogate_key="place_id"), TIME_DIMENSION),
        measures=STAR.measures[:2],
        rates=STAR.rates[:1],
    )
    (tmp_path / "manifest.json").write_text(
        json.dumps({**star.describe(), "owner": "reporting"})
    )
    fact = warehouse.load_star_audited(spark, odd_tables, tmp_path)
    assert fact.columns == [
        "fact_sk",
        "place_id",
        "time_sk",
        "new_cases",
        "total_cases",
        "cases_per_million",
    ]

    manifest = json.loads((tmp_path / "manifest.json").read_text())
    assert manifest["owner"] == "reporting" and Star.from_description(manifest) == star
    written = {name: read_csv_parts(tmp_path / f"{name}.csv") for name in star.keys()}
    assert all(
        len(written[name]) == table["row_count"]
        for name, table in manifest["tables"].items()
    )
    assert len({row["etl_loaded_at"] for rows in written.values() for row in rows}) == 1
    quarantined = {
        row["epidemic_row_no"] for row in read_csv_parts(tmp_path / "quarantine.csv")
    }
    assert set(map(int, quarantined)) == set(
        run_sql("orphan_guard", odd_tables)["row_no"].to_pylist()
    )


def test_quarantine_total_matches_logged_orphan_count(spark, tables, tmp_path):
    warehouse.load_star_audited(spark, tables, tmp_path)
    (orphan_count,) = [
        step["orphan_rows"]
        for step in read_csv_parts(tmp_path / "step_log.csv")
        if step["orphan_rows"]
    ]
    assert (
        sum(int(row["pairs"]) for row in read_csv_parts(tmp_path / "quarantine.csv"))
        == int(orphan_count)
        > 0
    )
    null_key_df = spark.read.parquet(f"{tables}/staged_prevention.parquet").filter(
        "iso_code IS NULL OR date IS NULL"
    )
    assert (
        len(read_csv_parts(tmp_path / "keyless_prevention.csv")) == null_key_df.count()
    )


def test_manifest_refresh_updates_row_counts_and_preserves_other_entries(
    spark, odd_tables, tmp_path
):
    existing = {
        "owner": "reporting",
        "tables": {
            "dw_time": {"row_count": -1, "path": "elsewhere", "note": "by hand"}
        },
    }
    (tmp_path / "manifest.json").write_text(json.dumps(existing))
    publishing.warehouse_manifest(spark, odd_tables, tmp_path)
    manifest = json.loads((tmp_path / "manifest.json").read_text())
    entry = manifest["tables"]["dw_time"]
    assert (manifest["owner"], entry["note"], entry["row_count"]) == (
        "reporting",
        "by hand",
        20,
    )
    assert entry["path"] == f"{odd_tables}/dw_time.parquet"


def test_publishing_is_idempotent_and_sets_column_comments(spark, odd_tables, tmp_path):
    first_run = collect_rows(
        publishing.publish_star_tables(
            spark, odd_tables, tmp_path, database="published_twice"
        )
    )
    assert_same_rows(
        publishing.publish_star_tables(
            spark, odd_tables, tmp_path, database="published_twice"
        ),
        first_run,
    )
    for table in LOADED_STAR.keys():
        assert all(
            column.description
            for column in spark.catalog.listColumns(f"published_twice.{table}")
        )
    assert {path.name for path in tmp_path.glob("_replaced/*/*")} == set(
        LOADED_STAR.keys()
    )


def test_publishing_does_not_overwrite_managed_table(spark, odd_tables, tmp_path):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.dw_fact")
    with pytest.raises(ValueError, match="managed table"):
        publishing.publish_star_tables(spark, odd_tables, tmp_path, database="taken")
    assert spark.table("taken.dw_fact").count() == 3


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (maintenance.upsert_fact_reports, "dw_fact"),
        (maintenance.extend_dim_location, "dw_location"),
    ],
)
def test_upsert_is_idempotent(spark, odd_tables, tmp_path, job, table):
    merged = job(spark, odd_tables).drop("action").toArrow()
    rerun = job(
        spark, made_up.write_tables({**made_up.odd_tables(), table: merged}, tmp_path)
    )
    assert rerun.filter("action = 'inserted'").isEmpty()
    assert_same_rows(rerun.drop("action"), collect_rows(merged))


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.publish(spark.range(3))
    with pytest.raises(Exception, match="made to fail"):
        table.publish(
            table.read().withColumn("broken", raise_error("made to fail").cast("int"))
        )
    table.publish(table.read().union(spark.range(3, 4)))
    assert_same_rows(table.read(), [(0,), (1,), (2,), (3,)])
