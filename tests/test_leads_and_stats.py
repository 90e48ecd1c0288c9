"""Lead listings, profiles and offline statistics match their SQL statements."""

from __future__ import annotations

import pytest

from leadflow.plans import leads, offline
from tests.oracle import assert_same

CASES = [
    (leads.filter_leads, leads.FILTER_LEADS_SQL),
    (leads.count_leads, leads.COUNT_LEADS_SQL),
    (leads.leads_page, leads.LEADS_PAGE_SQL),
    (leads.top_leads, leads.TOP_LEADS_SQL),
    (leads.at_risk_leads, leads.AT_RISK_LEADS_SQL),
    (leads.stuck_leads_worklist, leads.STUCK_LEADS_WORKLIST_SQL),
    (leads.preview_leads, leads.PREVIEW_LEADS_SQL),
    (leads.lead_lookup, leads.LEAD_LOOKUP_SQL),
    (leads.stats_summary, leads.STATS_SUMMARY_SQL),
    (leads.profile_nulls, leads.PROFILE_NULLS_SQL),
    (leads.explore_leads, leads.EXPLORE_LEADS_SQL),
    (leads.snapshot_quality_report, leads.SNAPSHOT_QUALITY_REPORT_SQL),
    (leads.export_filtered_leads, leads.EXPORT_FILTERED_LEADS_SQL),
    (offline.overall_conversion, offline.OVERALL_CONVERSION_SQL),
    (offline.conversion_table_by_source, offline.CONVERSION_TABLE_BY_SOURCE_SQL),
    (offline.conversion_table_by_course, offline.CONVERSION_TABLE_BY_COURSE_SQL),
    (offline.conversion_table_by_city, offline.CONVERSION_TABLE_BY_CITY_SQL),
    (offline.time_to_convert_stats, offline.TIME_TO_CONVERT_STATS_SQL),
    (offline.time_to_convert_histogram, offline.TIME_TO_CONVERT_HISTOGRAM_SQL),
    (offline.time_to_convert_by_source, offline.TIME_TO_CONVERT_BY_SOURCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
