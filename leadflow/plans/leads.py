"""Lead listing, lookup, export and profiling jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import filters, profile, worklists
from leadflow.schema import LEAD_NAMES
from leadflow.session import new_run_dir
from leadflow.sources.export import read_leads_csv, write_leads_csv
from leadflow.sources.tables import leads, read_table


def filter_leads(spark: SparkSession, data_dir: str, source: str | None = None,
                 city: str | None = None, course_interest: str | None = None,
                 current_stage: str | None = None, converted: int | None = None) -> DataFrame:
    """All stored leads matching optional exact-equality filters."""
    return filters.equality_filters(leads(spark, data_dir), source, city, course_interest,
                                    current_stage, converted)


def count_leads(spark: SparkSession, data_dir: str, **filter_values) -> DataFrame:
    """The number of stored leads matching the equality filters."""
    return worklists.count_leads(leads(spark, data_dir), **filter_values)


def leads_page(spark: SparkSession, data_dir: str, page: int = 1, page_size: int = 50,
               **filter_values) -> DataFrame:
    """One page of matching leads in lead_id order, with the total number of matches."""
    return worklists.leads_page(leads(spark, data_dir), page, page_size, **filter_values)


def top_leads(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """The most promising open leads by stored probability."""
    return worklists.top_leads(leads(spark, data_dir), limit)


def at_risk_leads(spark: SparkSession, data_dir: str, limit: int = 20,
                  days_inactive: int = 7) -> DataFrame:
    """Promising open leads that have gone quiet."""
    return worklists.at_risk_leads(leads(spark, data_dir), limit, days_inactive)


def stuck_leads_worklist(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Open stuck leads, unscored ones first, then by probability."""
    return worklists.stuck_leads(leads(spark, data_dir), limit)


def preview_leads(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n leads by lead_id."""
    return worklists.preview(leads(spark, data_dir), n)


def lead_by_id(spark: SparkSession, data_dir: str, lead_id: str | None = None) -> DataFrame:
    """The stored lead with exactly this id, or no row; by default the one with the smallest id."""
    rows = leads(spark, data_dir).select(*LEAD_NAMES)
    if lead_id is None:
        return rows.orderBy("lead_id").limit(1)
    return rows.where(F.col("lead_id") == lead_id)


def lead_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored lead named by each rescore ticket, or not found."""
    return worklists.lookup_leads(read_table(spark, data_dir, "rescore_requests"),
                                  leads(spark, data_dir))


def stats_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the stored lead table."""
    return profile.stats_summary(leads(spark, data_dir))


def explore_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: type, null count and summary statistics."""
    return profile.explore(leads(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column and in total."""
    return profile.profile_nulls(leads(spark, data_dir))


def snapshot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each domain the reports and models assume."""
    return profile.quality_report(leads(spark, data_dir))


def approx_response_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and tail percentiles of response time."""
    return profile.approx_quantiles(leads(spark, data_dir), "response_time_hours")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sources, cities, courses, counselors and lead ids."""
    return profile.approx_distinct(leads(spark, data_dir),
                                   ["source", "city", "course_interest", "counselor_id", "lead_id"])


def approx_counselor_median_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median response time per counselor."""
    return profile.approx_group_median(leads(spark, data_dir), "counselor_id", "response_time_hours")


def export_filtered_leads(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          start_date: str | None = None, end_date: str | None = None,
                          **filter_values) -> DataFrame:
    """Write matching leads as headed CSV into ``out_dir`` and return what was written.

    Without ``out_dir`` the export goes to a new folder under the shared
    working folder. The returned frame reads the written files back.
    """
    rows = filters.created_between(
        filters.equality_filters(leads(spark, data_dir), **filter_values), start_date, end_date)
    out_dir = out_dir or new_run_dir(spark, "exports")
    write_leads_csv(rows, out_dir)
    return read_leads_csv(spark, out_dir)


_LEAD_COLS = ("lead_id, created_date, source, course_interest, city, total_calls, "
              "total_whatsapp_messages, total_emails, email_opened, whatsapp_replied, "
              "form_completion_percentage, response_time_hours, days_since_last_interaction, "
              "current_stage, days_in_inquiry_stage, days_in_engagement_stage, "
              "days_in_application_stage, days_in_verification_stage, counselor_id, converted, "
              "days_to_convert, conversion_probability")
_WORKLIST_COLS = ("lead_id, source, course_interest, city, current_stage, conversion_probability, "
                  "counselor_id, days_since_last_interaction, form_completion_percentage, "
                  "days_in_inquiry_stage, days_in_engagement_stage")

FILTER_LEADS_SQL = f"SELECT {_LEAD_COLS} FROM crm_leads"
COUNT_LEADS_SQL = "SELECT count(*) AS total FROM crm_leads"
EXPORT_FILTERED_LEADS_SQL = FILTER_LEADS_SQL

LEADS_PAGE_SQL = f"""
SELECT {_LEAD_COLS}, (SELECT count(*) FROM crm_leads) AS total
FROM crm_leads ORDER BY lead_id LIMIT 50 OFFSET 0
"""

TOP_LEADS_SQL = f"""
WITH t AS (SELECT {_WORKLIST_COLS},
                  CAST(row_number() OVER (ORDER BY conversion_probability DESC, lead_id) AS INTEGER)
                    AS position
           FROM crm_leads WHERE converted = 0 AND conversion_probability IS NOT NULL)
SELECT *, (SELECT count(*) FROM t WHERE position <= 20) AS total FROM t WHERE position <= 20
"""

AT_RISK_LEADS_SQL = f"""
WITH t AS (SELECT {_WORKLIST_COLS},
                  CAST(row_number() OVER (ORDER BY conversion_probability DESC, lead_id) AS INTEGER)
                    AS position
           FROM crm_leads WHERE converted = 0 AND conversion_probability > 0.5
             AND days_since_last_interaction > 7)
SELECT *, (SELECT count(*) FROM t WHERE position <= 20) AS total FROM t WHERE position <= 20
"""

STUCK_LEADS_WORKLIST_SQL = f"""
WITH t AS (SELECT {_WORKLIST_COLS},
                  CAST(row_number() OVER (ORDER BY conversion_probability DESC NULLS FIRST, lead_id)
                       AS INTEGER) AS position
           FROM crm_leads WHERE converted = 0
             AND (days_in_inquiry_stage > 14 OR days_in_engagement_stage > 14))
SELECT *, (SELECT count(*) FROM t WHERE position <= 50) AS total FROM t WHERE position <= 50
"""

PREVIEW_LEADS_SQL = f"""
SELECT {_LEAD_COLS}, CAST(row_number() OVER (ORDER BY lead_id) AS INTEGER) AS position
FROM crm_leads ORDER BY lead_id LIMIT 10
"""

LEAD_LOOKUP_SQL = f"""
SELECT r.ticket_id, r.lead_id AS requested_id, l.lead_id IS NOT NULL AS found,
       {', '.join('l.' + c.strip() for c in _LEAD_COLS.split(','))}
FROM rescore_requests r LEFT JOIN crm_leads l ON l.lead_id = r.lead_id
"""

STATS_SUMMARY_SQL = """
SELECT count(*) AS total_leads, count(*) FILTER (WHERE converted = 1) AS total_converted,
       coalesce(CAST(count(*) FILTER (WHERE converted = 1) AS DOUBLE) * 100 / nullif(count(*), 0),
                0.0)::DOUBLE AS conversion_rate,
       count(DISTINCT source) AS distinct_sources, count(DISTINCT city) AS distinct_cities
FROM crm_leads
"""

PROFILE_NULLS_SQL = (
    "WITH c AS (SELECT "
    + ", ".join(f"count(*) FILTER (WHERE {c.strip()} IS NULL"
                + (f" OR isnan({c.strip()})" if c.strip() in (
                    "response_time_hours", "days_to_convert", "conversion_probability") else "")
                + f") AS n{i}" for i, c in enumerate(_LEAD_COLS.split(",")))
    + " FROM crm_leads) "
    + " UNION ALL ".join(f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c.strip()}' AS column_name, "
                         f"n{i} AS null_count FROM c" for i, c in enumerate(_LEAD_COLS.split(",")))
    + " UNION ALL SELECT CAST(23 AS INTEGER), 'TOTAL', CAST("
    + " + ".join(f"n{i}" for i in range(22)) + " AS BIGINT) FROM c")

SNAPSHOT_QUALITY_REPORT_SQL = """
WITH c AS (SELECT
  count(*) FILTER (WHERE created_date IS NOT NULL
                   AND NOT regexp_matches(created_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?$')) AS k0,
  count(*) FILTER (WHERE created_date IS NULL) AS k1,
  count(*) FILTER (WHERE coalesce(source NOT IN ('referral', 'walk_in', 'google_ads', 'website',
                                                 'facebook'), true)) AS k2,
  count(*) FILTER (WHERE coalesce(current_stage NOT IN ('inquiry', 'engagement', 'application',
                   'verification', 'admission', 'payment', 'enrollment'), true)) AS k3,
  count(*) FILTER (WHERE coalesce(NOT regexp_matches(counselor_id, '^C[0-9]{3}$'), true)) AS k4,
  count(*) FILTER (WHERE coalesce(form_completion_percentage NOT BETWEEN 0 AND 100, true)) AS k5,
  count(*) FILTER (WHERE coalesce(total_calls < 0 OR total_whatsapp_messages < 0
                   OR total_emails < 0 OR email_opened < 0 OR whatsapp_replied < 0
                   OR days_since_last_interaction < 0
                   OR days_in_inquiry_stage < 0 OR days_in_engagement_stage < 0
                   OR days_in_application_stage < 0 OR days_in_verification_stage < 0, false)) AS k6,
  count(*) FILTER (WHERE coalesce(converted NOT IN (0, 1), true)) AS k7,
  count(*) FILTER (WHERE (converted = 1 AND days_to_convert IS NULL)
                   OR (converted = 0 AND days_to_convert IS NOT NULL)) AS k8
FROM crm_leads)
SELECT 'created_date_format' AS check_name, k0 AS bad_rows FROM c
UNION ALL SELECT 'created_date_null', k1 FROM c UNION ALL SELECT 'source_domain', k2 FROM c
UNION ALL SELECT 'stage_domain', k3 FROM c UNION ALL SELECT 'counselor_format', k4 FROM c
UNION ALL SELECT 'form_range', k5 FROM c UNION ALL SELECT 'negative_counter', k6 FROM c
UNION ALL SELECT 'converted_domain', k7 FROM c UNION ALL SELECT 'days_to_convert_mismatch', k8 FROM c
"""


def _explore_sql() -> str:
    from leadflow.schema import LEAD_COLUMNS
    parts = []
    for i, (name, dtype) in enumerate(LEAD_COLUMNS):
        kind = dtype.simpleString()
        missing = f"{name} IS NULL" + (f" OR isnan({name})" if kind == "double" else "")
        v = f"(CASE WHEN NOT ({missing}) THEN {name}::DOUBLE END)"
        if kind == "string":
            stats = ("NULL::BIGINT AS value_count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, "
                     "NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, "
                     "NULL::DOUBLE AS q75, NULL::DOUBLE AS max")
        else:
            stats = (f"count({v}) AS value_count, avg({v}) AS mean, stddev_samp({v}) AS std, "
                     f"min({v}) AS min, quantile_cont({v}, 0.25) AS q25, "
                     f"quantile_cont({v}, 0.5) AS q50, quantile_cont({v}, 0.75) AS q75, "
                     f"max({v}) AS max")
        parts.append(f"SELECT {i + 1}::INTEGER AS position, '{name}' AS column_name, "
                     f"'{kind}' AS data_type, count(*) AS row_count, "
                     f"count(*) FILTER (WHERE {missing}) AS null_count, {stats} FROM crm_leads")
    return "\nUNION ALL ".join(parts)


EXPLORE_LEADS_SQL = _explore_sql()
