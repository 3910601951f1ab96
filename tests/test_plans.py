"""Tests for physical plan properties that affect performance on large tables."""

from __future__ import annotations

import re

from panelsmith.plans import reporting
from tests.support import physical_plan


def test_star_rollup_prunes_fact_table_to_three_columns(spark, odd_tables):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", physical_plan(reporting.star_rollup(spark, odd_tables))
    )
    assert "struct<location_sk:bigint,time_sk:bigint,new_cases:double>" in read_schemas


def test_dimensions_above_size_threshold_are_not_broadcast(
    spark, odd_tables, as_if_huge
):
    plan = physical_plan(reporting.additivity_rollup(spark, odd_tables))
    assert "Broadcast" not in plan and "_salt" in plan
