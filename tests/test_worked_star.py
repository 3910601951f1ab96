"""Tests for jobs on a star schema with eight synthetic fact rows, checked against hand-calculated results."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from panelsmith.plans import integrity, maintenance, modeling, publishing, reporting
from tests import made_up
from tests.support import assert_same_rows

DEC_31, JAN_1, JAN_2, JAN_3 = (
    dt.date(2020, 12, 31) + dt.timedelta(days) for days in range(4)
)
NOON = dt.datetime(2021, 1, 4, 12)
EVENING = dt.datetime(2021, 1, 4, 18)

# AAA and January 1 each have two surrogate keys. Fact 4 is duplicated, and facts 6 and 7 are orphans.
EXPECTED_ROWS = {
    "dw_location": [
        (
            "location_sk",
            "iso_code",
            "location",
            "continent",
            "population",
            "median_age",
        ),
        (1, "AAA", "Alpha", "Europe", 1000, 20),
        (2, "BBB", "B" * 101, "Europe", 4000, 30),
        (5, "AAA", "Alpha", "Asia", 2000, 40),
        (6, None, "Nowhere", None, 0, 50),
    ],
    "dw_time": [
        ("time_sk", "date"),
        (1, DEC_31),
        (2, JAN_1),
        (3, JAN_3),
        (4, JAN_1),
        (5, None),
    ],
    "dw_fact": [
        (
            "fact_sk",
            "location_sk",
            "time_sk",
            "new_cases",
            "total_cases",
            "total_deaths",
            "stringency_index",
        ),
        (1, 1, 1, 100, 100, 2, 10),
        (2, 1, 2, -10, 90, None, 20),
        (3, 1, 3, 30, 120, 6, made_up.NAN),
        (4, 2, 2, 200, 200, 20, 80),
        (4, 2, 2, 200, 200, 20, 80),
        (5, 5, 4, 7, 80, None, None),
        (6, 9, 1, 1, 1, None, None),
        (7, 2, None, 1, 1, None, None),
    ],
    "staged_locations": [
        ("row_no", "iso_code", "location", "population"),
        (4, "CCC", "Gamma", "n/a"),
        (3, "DDD", "Delta", " 5e2 "),
        (1, "AAA", None, "1100"),
        (2, "AAA", "Later", "1"),
    ],
    "staged_epidemic": [
        ("row_no", "iso_code", "date", "new_cases", "total_cases", "total_deaths"),
        (1, "AAA", DEC_31, 100, 100, 2),
        (2, "AAA", JAN_1, 7, 90, None),
        (3, "BBB", JAN_1, 200, 200, 20),
        (4, "CCC", JAN_2, 5, 5, 0),
        (5, "AAA", DEC_31, 999, 999, 9),
    ],
    "staged_prevention": [
        ("row_no", "iso_code", "date", "stringency_index"),
        (1, "AAA", DEC_31, 10),
        (2, "BBB", JAN_1, 80),
        (3, "DDD", JAN_1, 1),
    ],
    "report_feed": [
        ("report_id", "received_at", "iso_code", "date", "new_cases"),
        (1, EVENING, "BBB", JAN_1, 210),
        (2, NOON, "BBB", JAN_1, 205),
        (3, NOON, "BBB", JAN_3, -4),
        (4, NOON, "AAA", JAN_2, 1),
        (5, NOON, "ZZZ", JAN_1, 1),
        (5, NOON, "ZZZ", JAN_1, 1),
        (6, NOON, "OWID_WRL", JAN_1, 1),
    ],
    "daily_panel": [
        ("row_no", "iso_code", "location", "continent", "date"),
        (1, "AAA", "Alpha", "Europe", DEC_31),
        (2, "AAA", "Alfa", "Europe", JAN_1),
        (3, "AAA", "Alfa", None, JAN_2),
        (4, "BBB", "Beta", "Asia", None),
        (5, "OWID_WRL", "Beta", "Earth", JAN_3),
    ],
    "orders": [
        ("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"),
        (10, 2, None, 1.0),
        (20, 1, EVENING, 2.5),
        (30, 2, NOON, made_up.NAN),
        (5, None, dt.datetime(1995, 3, 1), 4.0),
    ],
}


@pytest.fixture(scope="module")
def star(tmp_path_factory):
    tables = made_up.odd_tables()
    for name, (columns, *rows) in EXPECTED_ROWS.items():
        tables[name] = pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], tables[name].schema
        )
    return made_up.write_tables(tables, tmp_path_factory.mktemp("worked_star"))


def test_cases_by_continent_and_year(spark, star):
    expected = [
        ("Europe", 2020, 100.0, 1),
        ("Europe", 2021, 420.0, 2),
        ("Asia", 2021, 7.0, 3),
    ]
    assert_same_rows(reporting.star_rollup(spark, star), expected)


def test_rollup_sums_additive_measures_takes_max_daily_total_and_averages_index(
    spark, star
):
    rollup = reporting.additivity_rollup(spark, star).filter(
        "continent = 'Europe' AND period LIKE '2021%'"
    )
    periods = [("month", "2021-01"), ("quarter", "2021Q1"), ("year", "2021")]
    columns = [
        "grain",
        "period",
        "new_cases",
        "total_cases",
        "new_tests",
        "people_vaccinated",
        "stringency_index",
    ]
    assert_same_rows(
        rollup.select(columns),
        [(*period, 420.0, 490.0, 0.0, None, 60.0) for period in periods],
    )


def test_monthly_rollup_by_location(spark, star):
    columns = [
        "location_sk",
        "month",
        "fact_rows",
        "new_cases",
        "total_cases",
        "cases_per_million",
    ]
    assert_same_rows(
        reporting.place_month_rollup(spark, star).select(columns),
        [
            (1, "2020-12", 1, 100.0, 100.0, 100_000.0),
            (1, "2021-01", 2, 20.0, 120.0, 120_000.0),
            (2, "2021-01", 2, 400.0, 200.0, 50_000.0),
            (5, "2021-01", 1, 7.0, 80.0, 40_000.0),
        ],
    )


def test_pooled_rates_use_only_rows_with_numerator_and_denominator(spark, star):
    rates = reporting.continent_rates_by_day(spark, star)
    assert_same_rows(
        rates.select(
            "continent",
            "date",
            "places",
            "cases_per_million",
            "deaths_per_million",
            "cfr_pct",
        ),
        [
            ("Europe", DEC_31, 1, 100_000.0, 2000.0, 2.0),
            ("Europe", JAN_1, 2, 490 / 9000 * 1e6, 5000.0, 10.0),
            ("Europe", JAN_3, 1, 120_000.0, 6000.0, 5.0),
            ("Asia", JAN_1, 1, 40_000.0, None, None),
        ],
    )


def test_totals_are_forward_filled_over_missing_dates(spark, star):
    europe = [
        (DEC_31, 1, 100.0),
        (JAN_1, 2, 300.0),
        (JAN_2, 2, 300.0),
        (JAN_3, 2, 320.0),
    ]
    asia = [(DEC_31, 0, 0.0), (JAN_1, 1, 80.0), (JAN_2, 1, 80.0), (JAN_3, 1, 80.0)]
    filled = reporting.carried_totals_by_day(spark, star).select(
        "continent", "date", "places", "total_cases"
    )
    assert_same_rows(
        filled,
        [*[("Europe", *row) for row in europe], *[("Asia", *row) for row in asia]],
    )


def test_rates_by_context_computes_correlations_and_publishes_aggregation_rules(
    spark, star, tmp_path
):
    correlations = reporting.rates_by_context(spark, star, tmp_path)
    assert correlations.count() == 25
    assert_same_rows(
        correlations.filter("places > 0").drop("attribute"),
        [
            (
                "cases_per_million",
                "per million inhabitants",
                "MAX",
                3,
                -800 / (200 * 3800) ** 0.5,
                -4000.0,
            ),
            ("deaths_per_million", "per million inhabitants", "MAX", 2, -1.0, -100.0),
            ("cfr_pct", "percent of cases", "RECOMPUTE", 2, 1.0, 0.5),
        ],
    )
    manifest = json.loads((tmp_path / "manifest.json").read_text())
    assert [(rate["aggregation"], rate["summable"]) for rate in manifest["rates"]][
        -2:
    ] == [
        ("MAX", False),
        ("RECOMPUTE", False),
    ]
    assert manifest["tables"]["dw_location"]["units"]["median_age"] == "years"
    assert all(measure["unit"] for measure in manifest["measures"].values())


def test_glossary_includes_aggregation_rules_for_rates(spark, star):
    glossary = {
        row.measure: row for row in publishing.measure_glossary(spark, star).collect()
    }
    assert glossary["cfr_pct"][2:5] == ("percent of cases", "non_additive", "RECOMPUTE")
    assert glossary["new_cases"][2:] == ("cases", "additive", "SUM", 1.0, -10.0, 200.0)


def test_detects_constraint_violations_and_orphan_keys(spark, star):
    results = integrity.check_constraints(spark, star).collect()
    assert len(results) == 14
    assert {
        (row.table_name, row.constraint_name): row.violations
        for row in results
        if not row.passed
    } == {
        ("dw_location", "not_null_iso_code"): 1,
        ("dw_location", "unique_iso_code"): 1,
        ("dw_location", "length_location"): 1,
        ("dw_time", "not_null_date"): 1,
        ("dw_time", "unique_date"): 1,
        ("dw_fact", "primary_key"): 1,
        ("dw_fact", "not_null_time_sk"): 1,
        ("dw_fact", "unique_grain"): 1,
        ("dw_fact", "foreign_location_sk"): 1,
    }
    assert_same_rows(
        integrity.orphan_keys(spark, star),
        [("location_sk", 9, 1), ("time_sk", None, 1)],
    )


def test_validates_dimension_hierarchies(spark, star):
    assert_same_rows(
        modeling.validate_hierarchy(spark, star),
        [
            ("place", "iso_code", "location", 2, 2, 3, 1, 3, False),
            ("place", "location", "continent", 3, 3, 2, 0, 0, True),
            ("time", "date", "month", 2, 3, 2, 0, 0, True),
            ("time", "month", "quarter", 3, 2, 2, 0, 0, True),
            ("time", "quarter", "year", 4, 2, 2, 0, 0, True),
        ],
    )


def test_builds_star_schema_from_orders(spark, star):
    date_attrs = (dt.date(2021, 1, 4), "2021-01", "2021Q1", 2021)
    expected = [
        (1, 2, 2, 1, "Ayland", "North", *date_attrs, 2.5),
        (2, 1, 2, 2, "Beeland", None, *date_attrs, None),
    ]
    assert_same_rows(modeling.star_from_spec_orders(spark, star), expected)


def test_upserts_reports_and_quarantines_orphans(spark, star, tmp_path):
    merged = maintenance.upsert_fact_reports(spark, star, tmp_path)
    assert merged.filter("action = 'kept'").count() == 6
    assert_same_rows(
        merged.filter("action != 'kept'").select(
            "fact_sk", "time_sk", "new_cases", "total_cases", "action"
        ),
        [
            (4, 2, 210.0, None, "updated"),
            (4, 2, 210.0, None, "updated"),
            (8, 3, 0.0, None, "inserted"),
        ],
    )
    assert sorted(
        pq.read_table(tmp_path / "quarantine.parquet")["report_id"].to_pylist()
    ) == [4, 5]


def test_upserts_location_dimension(spark, star):
    assert_same_rows(
        maintenance.extend_dim_location(spark, star).select(
            "location_sk", "iso_code", "population", "action"
        ),
        [
            (1, "AAA", 1100.0, "updated"),
            (2, "BBB", 4000.0, "kept"),
            (5, "AAA", 1100.0, "updated"),
            (6, None, 0.0, "kept"),
            (7, "DDD", 500.0, "inserted"),
            (8, "CCC", None, "inserted"),
        ],
    )


def test_diffs_staged_data_against_warehouse(spark, star):
    assert_same_rows(
        maintenance.diff_staged_vs_loaded(spark, star),
        [
            (
                "AAA",
                JAN_1,
                "revised",
                2,
                "new_cases,stringency_index,total_cases",
                10.0,
            ),
            ("AAA", JAN_3, "withdrawn", 1, None, -30.0),
            ("BBB", JAN_1, "repeated", 2, None, -200.0),
            ("CCC", JAN_2, "added", 0, None, 5.0),
        ],
    )


def test_repair_logs_every_change_and_is_idempotent(spark, star, tmp_path):
    repaired = maintenance.repair_warehouse(spark, star, tmp_path / "first")
    assert_same_rows(
        repaired.select(repaired.columns[:7]),
        [
            (1, 1, 1, 1, 1, 100.0, 100.0),
            (2, 2, 1, 2, 2, 0.0, 100.0),
            (3, 3, 1, 3, 1, 30.0, 120.0),
            (4, 4, 2, 2, 2, 200.0, 200.0),
        ],
    )
    quarantine = pq.read_table(tmp_path / "first/quarantine.parquet").select([0, 1, 2])
    assert_same_rows(quarantine, [(6, 9, 1), (7, 2, None)])
    assert_same_rows(
        pq.read_table(tmp_path / "first/repair_log.parquet"),
        [
            ("Dim_Location_Context", 5, "merged", "location_sk", "5", "1", 1),
            ("Dim_Location_Context", 6, "removed", "location_sk", "6", None, 1),
            ("Dim_Time", 4, "merged", "time_sk", "4", "2", 1),
            ("Dim_Time", 5, "removed", "time_sk", "5", None, 1),
            ("Fact_Trend", 5, "moved", "location_sk", "5", "1", 1),
            ("Fact_Trend", 5, "moved", "time_sk", "4", "2", 1),
            ("Fact_Trend", 2, "changed", "new_cases", "-10.0", "0.0", 1),
            ("Fact_Trend", 2, "changed", "total_cases", "90.0", "100.0", 1),
            *[("Fact_Trend", key, "removed", None, None, None, 1) for key in (4, 5)],
            *[
                ("Fact_Trend", key, "quarantined", None, None, None, 1)
                for key in (6, 7)
            ],
        ],
    )
    output_names = {
        "dw_location": "Dim_Location_Context",
        "dw_time": "Dim_Time",
        "dw_fact": "Fact_Trend",
    }
    written = {
        name: pq.read_table(tmp_path / f"first/{table}.parquet")
        for name, table in output_names.items()
    }
    rerun_inputs = {
        name: table.drop_columns("etl_loaded_at") for name, table in written.items()
    }
    rerun = maintenance.repair_warehouse(
        spark, made_up.write_tables(rerun_inputs, tmp_path), tmp_path / "second"
    )
    assert_same_rows(
        rerun.drop("old_fact_sk", "merged_rows"),
        repaired.drop("old_fact_sk", "merged_rows").collect(),
    )
    assert pq.read_table(tmp_path / "second/repair_log.parquet").num_rows == 0
