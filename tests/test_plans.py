"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from leadflow.plans import features, leads, reports


def _plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_date_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(reports.conversion_by_source(spark, sf001, "2024-01-01", "2024-12-31"))
    assert "GreaterThanOrEqual(created_date,2024-01-01)" in plan
    assert "LessThanOrEqual(created_date,2024-12-31)" in plan
    assert "ReadSchema: struct<created_date:string,source:string,converted:int>" in plan


def test_top_k_has_no_global_sort(spark, sf001):
    plan = _plan(leads.top_leads(spark, sf001), "simple")
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_per_counselor_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _plan(reports.top_leads_per_counselor(spark, sf001), "simple")
    partial = plan.find("WindowGroupLimit")
    assert "Partial" in plan and partial >= 0
    assert plan.rfind("WindowGroupLimit") > plan.find("Exchange hashpartitioning(counselor_id")


def test_overview_scans_the_table_for_groups_once(spark, sf001):
    df = reports.analytics_overview(spark, sf001)
    df.collect()
    final = _plan(df, "simple").split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 2  # grouped sections, stuck-lead rows


def test_split_decides_most_rows_without_a_shuffle(spark, sf001):
    plan = _plan(features.stratified_split(spark, sf001), "simple")
    assert "BroadcastHashJoin" in plan
