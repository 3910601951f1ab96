"""Tests for data quality scores on the worked example and for the quality gate's output tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq

from panelsmith.functions import rules
from panelsmith.operators import quality
from panelsmith.plans.inputs import raw_panel
from panelsmith.plans.quality import quality_gate, quality_report_epidemic
from panelsmith.presets.columns import EPIDEMIC_FLOWS, EPIDEMIC_MEASURES, KEY
from panelsmith.presets.rules import DAILY_EXPECTATIONS
from panelsmith.session import create_small_df
from tests.support import assert_same_rows, collect_rows


def test_scorecard_matches_worked_example(spark, worked_example):
    expectations = replace(
        DAILY_EXPECTATIONS,
        freshness=quality.Freshness("date", dt.date(2021, 1, 3), max_age_days=3),
    )
    assert_same_rows(
        quality_report_epidemic(spark, worked_example, expectations),
        [
            (
                *("Completeness", 0.8958, 5, "warning", 0.82916),
                "0 null in iso_code; 0 null in date; 1 null in new_cases; 2 null in total_cases; "
                "1 null in new_deaths; 1 null in total_deaths",
            ),
            ("Uniqueness", 0.75, 2, "failing", 0.82916, "2 rows repeat iso_code, date"),
            (
                *("Validity", 0.875, 1, "warning", 0.82916),
                "0 invalid in iso_code (code_format); 0 invalid in date (date_present); "
                + "; ".join(
                    f"{int(name == 'new_cases')} invalid in {name} ({name}_not_negative)"
                    for name in EPIDEMIC_MEASURES
                ),
            ),
            (
                *("Consistency", 0.875, 1, "warning", 0.82916),
                "1 inconsistent in total_cases, new_cases (cases_within_total); "
                "0 inconsistent in total_deaths, new_deaths (deaths_within_total)",
            ),
            ("Timeliness", 0.75, 2, "failing", 0.82916, "1 stale; 1 future"),
        ],
    )


def test_basic_scores_match_worked_example(spark, worked_example):
    df = raw_panel(spark, worked_example, EPIDEMIC_MEASURES).drop("row_no")
    expected = [("Completeness", 0.8958), ("Uniqueness", 0.875), ("Validity", 0.9375)]
    assert_same_rows(quality.compute_basic_scores(df, KEY, EPIDEMIC_FLOWS), expected)


def test_null_rule_result_fails_validity_but_passes_consistency(spark):
    df = create_small_df(spark, [(None,), (1,)], "x int")
    checks = (rules.positive("sign", "x"), rules.positive("skipped", "absent"))
    scores_df = quality.build_scorecard(
        df, quality.Expectations(validity=checks, consistency=checks)
    )
    assert_same_rows(
        scores_df.select("dimension", "issues"),
        [("Completeness", 1), ("Validity", 1), ("Consistency", 0)],
    )


def test_rules_on_missing_columns_are_skipped(spark):
    df = create_small_df(
        spark, [(7, "A", -1), (8, None, -2)], "id int, code string, x int"
    )
    checks = [
        rules.positive("skipped", "absent"),
        rules.positive("sign", "x"),
        rules.positive("kept", "id"),
    ]
    assert_same_rows(
        quality.count_rule_failures(df, checks, "code", "id"),
        [("sign", 2, 1, 7), ("kept", 0, 0, None)],
    )


def test_quality_gate_is_idempotent_and_preserves_all_rows(spark, odd_tables, tmp_path):
    for _ in range(2):
        quality_gate(spark, odd_tables, tmp_path)
    raw_table = pq.read_table(f"{odd_tables}/daily_panel.parquet")
    output_tables = [
        pq.read_table(tmp_path / f"{name}.parquet", columns=raw_table.column_names)
        for name in ("accepted", "quarantine")
    ]
    assert all(map(len, output_tables))
    assert_same_rows(pa.concat_tables(output_tables), collect_rows(raw_table))
