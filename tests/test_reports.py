"""Conversion reports match their SQL statement over the same tables."""

from __future__ import annotations

import pytest

from leadflow.plans import reports
from tests.oracle import assert_same

CASES = [
    (reports.conversion_by_source, reports.CONVERSION_BY_SOURCE_SQL),
    (reports.conversion_by_city, reports.CONVERSION_BY_CITY_SQL),
    (reports.conversion_by_course, reports.CONVERSION_BY_COURSE_SQL),
    (reports.stage_funnel, reports.STAGE_FUNNEL_SQL),
    (reports.counselor_performance, reports.COUNSELOR_PERFORMANCE_SQL),
    (reports.monthly_trend, reports.MONTHLY_TREND_SQL),
    (reports.stuck_report, reports.STUCK_REPORT_SQL),
    (reports.conversion_cube, reports.CONVERSION_CUBE_SQL),
    (reports.source_month_conversion, reports.SOURCE_MONTH_CONVERSION_SQL),
    (reports.counselor_stage_stuck_matrix, reports.COUNSELOR_STAGE_STUCK_MATRIX_SQL),
    (reports.conversion_cohort_curve, reports.CONVERSION_COHORT_CURVE_SQL),
    (reports.conversion_by_stage, reports.CONVERSION_BY_STAGE_SQL),
    (reports.score_calibration, reports.SCORE_CALIBRATION_SQL),
    (reports.top_leads_per_counselor, reports.TOP_LEADS_PER_COUNSELOR_SQL),
    (reports.risk_factor_summary, reports.RISK_FACTOR_SUMMARY_SQL),
    (reports.counselor_workload, reports.COUNSELOR_WORKLOAD_SQL),
    (reports.stage_dwell_quantiles, reports.STAGE_DWELL_QUANTILES_SQL),
    (reports.stage_dwell_by_counselor, reports.STAGE_DWELL_BY_COUNSELOR_SQL),
    (reports.conversion_by_response_time, reports.CONVERSION_BY_RESPONSE_TIME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_overview_matches_sql(spark, sf001):
    assert_same(reports.analytics_overview(spark, sf001), sf001, reports.ANALYTICS_OVERVIEW_SQL)


def test_overview_date_range_matches_sql(spark, sf001):
    assert_same(reports.analytics_overview(spark, sf001, "2024-01-01", "2024-12-31"), sf001,
                reports.ANALYTICS_OVERVIEW_2024_SQL)


def test_empty_range_gives_seven_funnel_rows(spark, sf001):
    out = reports.analytics_overview(spark, sf001, "2999-01-01", "2999-12-31").collect()
    assert len(out) == 7 and {r.section for r in out} == {"funnel"}
    assert all(r.total_leads == 0 for r in out)
    cube = reports.conversion_cube(spark, sf001).where("1 = 0")
    assert cube.count() == 0
    from leadflow.operators.reports import conversion_cube
    empty = conversion_cube(spark.read.parquet(f"{sf001}/crm_leads.parquet").where("1 = 0")).collect()
    assert len(empty) == 1 and empty[0].level == "111" and empty[0].total_leads == 0


def test_date_bounds_are_text(spark):
    from leadflow.operators.reports import conversion_by_source
    # Made-up leads on the range's edges: a time on the end date sorts after it.
    rows = [("A", "2024-01-01", "web", 1), ("B", "2024-12-31", "web", 0),
            ("C", "2024-12-31 10:00:00", "web", 1), ("D", None, "web", 1),
            ("E", "31/12/2024", "web", 1), ("F", "2024-06-01", None, None)]
    df = spark.createDataFrame(rows, "lead_id string, created_date string, source string, converted int")
    got = {r.source: (r.total_leads, r.converted_leads, r.conversion_rate)
           for r in conversion_by_source(df, "2024-01-01", "2024-12-31").collect()}
    assert got == {"web": (2, 1, 50.0), None: (1, None, 0.0)}


def test_stage_dwell_on_odd_rows(spark):
    from leadflow.operators.reports import stage_dwell
    cols = ["days_in_inquiry_stage", "days_in_engagement_stage",
            "days_in_application_stage", "days_in_verification_stage"]
    rows = [(1, None, None, 0), (14, None, None, 0), (15, None, None, 0), (-3, None, None, 0),
            (None, 40, None, 0)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in cols))
    got = {r.stage: (r.position, r.leads_with_days, r.mean_days, r.median_days, r.p90_days,
                     r.over_threshold) for r in stage_dwell(df).collect()}
    # Sorted inquiry days -3, 1, 14, 15: median halfway between 1 and 14, p90 at 0.9 * 3 = 2.7.
    assert got["inquiry"][:4] + got["inquiry"][5:] == (1, 4, 6.75, 7.5, 1)
    assert got["inquiry"][4] == pytest.approx(14.7)
    assert got["engagement"] == (2, 1, 40.0, 40.0, 40.0, 1)
    assert got["application"] == (3, 0, None, None, None, 0)
    assert got["verification"] == (4, 5, 0.0, 0.0, 0.0, 0)


def test_stage_dwell_by_counselor_keeps_null_owner(spark):
    from leadflow.operators.reports import stage_dwell
    rows = [("C001", 20, 1), ("C001", 2, 1), (None, 30, None), ("C002", None, 5)]
    df = spark.createDataFrame(
        rows, "counselor_id string, days_in_inquiry_stage int, days_in_engagement_stage int")
    got = {(r.counselor_id, r.stage): (r.leads_with_days, r.median_days, r.over_threshold)
           for r in stage_dwell(df, by="counselor_id").collect()}
    assert got == {("C001", "inquiry"): (2, 11.0, 1), ("C001", "engagement"): (2, 1.0, 0),
                   (None, "inquiry"): (1, 30.0, 1), (None, "engagement"): (0, None, 0),
                   ("C002", "inquiry"): (0, None, 0), ("C002", "engagement"): (1, 5.0, 0)}


def test_response_bands_on_odd_rows(spark):
    from leadflow.operators.reports import conversion_by_response_time
    rows = [(None, 1), (float("nan"), 0), (0.0, 1), (1.99, 0), (2.0, 1), (24.0, None), (-1.0, 1)]
    df = spark.createDataFrame(rows, "response_time_hours double, converted int")
    got = {r.band: (r.position, r.total_leads, r.converted_leads, r.conversion_rate)
           for r in conversion_by_response_time(df).collect()}
    assert got == {"no_response": (1, 2, 1, 50.0), "0-2h": (2, 2, 1, 50.0),
                   "2-5h": (3, 1, 1, 100.0), "5-24h": (4, 0, 0, 0.0),
                   "24h+": (5, 1, 0, 0.0), "negative": (6, 1, 1, 100.0)}


def test_cube_of_no_leads_is_the_grand_total(spark, sf001):
    from leadflow.operators.reports import conversion_cube
    empty = spark.read.parquet(f"{sf001}/crm_leads.parquet").where("lead_id IS NULL")
    rows = conversion_cube(empty).collect()
    assert [(r.level, r.total_leads, r.conversion_rate) for r in rows] == [("111", 0, 0.0)]
