"""Tests for cleaning pipelines, their audit logs and the output files of the cleaning jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelsmith.operators.cleaning import CleaningPipeline
from panelsmith.plans import cleaning
from panelsmith.presets.columns import EPIDEMIC, PREVENTION
from panelsmith.session import create_small_df
from tests import made_up
from tests.support import assert_same_rows, read_csv_parts, collect_rows


def test_worked_example_is_cleaned_audited_and_overwritten_on_rerun(
    spark, worked_example, tmp_path
):
    for _ in range(2):
        summary = cleaning.clean_reconciled_layer(spark, worked_example, tmp_path)
    assert_same_rows(
        summary,
        [("Locations", 3, 2, 2, 1), (EPIDEMIC, 8, 6, 5, 5), (PREVENTION, 8, 6, 7, 10)],
    )

    vaccinated = {
        row["row_no"]: row["people_vaccinated"]
        for row in read_csv_parts(tmp_path / f"{PREVENTION}.csv")
    }
    assert vaccinated == {
        "0": "0.0",
        "1": "0.0",
        "2": "10.0",
        "4": "30.0",
        "5": "25.0",
        "6": "0.0",
    }
    audit_log = read_csv_parts(tmp_path / f"{PREVENTION}_audit.csv")
    assert len(audit_log) == 10 and all(
        entry["logged_at"] and entry["reason"] for entry in audit_log
    )
    assert [
        row["changes"]
        for row in read_csv_parts(tmp_path / f"{PREVENTION}_audit_summary.csv")
    ] == list("331111")
    assert [
        entry["before_text"]
        for entry in read_csv_parts(tmp_path / "Locations_audit.csv")
    ] == ["OWID_WRL"]
    null_counts = {
        row["column_name"]: row["missing_count"]
        for row in read_csv_parts(tmp_path / f"{EPIDEMIC}_nulls.csv")
    }
    assert (null_counts["date"], null_counts["total_cases"]) == ("0", "2")


def test_positive_floor_replaces_null_and_missing_columns_are_skipped(spark):
    df = create_small_df(spark, [(1, None), (2, 0.5), (3, 4.0)], "id int, x double")
    result = (
        CleaningPipeline()
        .clip(["x", "absent"], floor=1.0)
        .forward_fill(["absent"], "id")
        .apply(df, "id")
    )
    assert_same_rows(
        result.clean(flag="changed"), [(1, 1.0, True), (2, 1.0, True), (3, 4.0, False)]
    )


def test_removed_rows_are_excluded_from_later_steps(spark):
    df = create_small_df(
        spark,
        [(1, "A", 1, None), (2, "A", 1, 7.0), (3, "A", 2, None)],
        "id int, code string, day int, x double",
    )
    result = (
        CleaningPipeline()
        .deduplicate(["code", "day"])
        .forward_fill(["x"], "code", ["day"])
        .apply(df, "id")
    )
    assert_same_rows(result.clean().select("id", "x"), [(1, None), (3, None)])


@pytest.mark.parametrize(("keep", "removed"), [("last", [1, 2]), ("none", [1, 2, 3])])
def test_non_default_deduplication_modes_are_audited(spark, keep, removed):
    df = create_small_df(
        spark, [(1, None), (2, None), (3, None), (4, "A")], "id int, code string"
    )
    audit_log = (
        CleaningPipeline().deduplicate(["code"], keep).apply(df, "id").audit_log()
    )
    assert_same_rows(
        audit_log.select("id", "column_name", "removed"),
        [(row_id, "['code']", True) for row_id in removed],
    )


def test_timestamps_are_truncated_to_dates_and_custom_steps_are_audited(spark):
    rows = [
        (1, dt.datetime(2021, 1, 1), " a"),
        (2, dt.datetime(2021, 1, 1, 23, 59), "b"),
    ]
    df = create_small_df(spark, rows, "id int, day timestamp_ntz, name string")

    def trim(state):
        return state.rewrite("trim", "Padding", {"name": F.trim("name")})

    pipeline = CleaningPipeline().parse_dates("day").then(trim)
    assert_same_rows(
        pipeline.apply(df, "id")
        .audit_log()
        .select("id", "step", "before_text", "after_text"),
        [
            (1, "trim", " a", "a"),
            (2, "parse_dates", "2021-01-01 23:59:00", "2021-01-01"),
        ],
    )


def test_empty_pipeline_is_noop(spark):
    result = CleaningPipeline().apply(spark.range(3), "id")
    assert result.audit_log().isEmpty() and result.audit_summary().isEmpty()
    assert collect_rows(result.summary()) == [(3, 3, 0, 0)]


def test_cleans_raw_file_with_missing_measure_columns(spark, tmp_path):
    input_dir = made_up.write_tables(
        {
            "daily_panel": made_up.build_worked_example().drop_columns(
                ["people_vaccinated"]
            )
        },
        tmp_path,
    )
    cleaned_df = cleaning.clean_prevention_measures(spark, input_dir)
    assert cleaned_df.columns == [
        "row_no",
        "iso_code",
        "date",
        "new_tests",
        "stringency_index",
    ]
    assert cleaned_df.count() == 6
