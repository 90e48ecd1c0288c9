"""Conversion report jobs over a data folder.

Each job reads the stored lead table of ``data_dir`` and returns the report
as a DataFrame. The ``*_SQL`` constants state the same results as SQL over
tables registered under their names; the tests run them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import daily_sums, reports, worklists
from leadflow.session import new_run_dir
from leadflow.sources.tables import leads, read_table


def conversion_by_source(spark: SparkSession, data_dir: str, start_date: str | None = None,
                         end_date: str | None = None) -> DataFrame:
    """Conversion counts and rate per acquisition source, best rate first."""
    return reports.conversion_by_source(leads(spark, data_dir), start_date, end_date)


def conversion_by_city(spark: SparkSession, data_dir: str, start_date: str | None = None,
                       end_date: str | None = None) -> DataFrame:
    """Conversion counts and rate per city, most leads first."""
    return reports.conversion_by_city(leads(spark, data_dir), start_date, end_date)


def conversion_by_course(spark: SparkSession, data_dir: str, start_date: str | None = None,
                         end_date: str | None = None) -> DataFrame:
    """Conversion counts and rate per course of interest, most leads first."""
    return reports.conversion_by_course(leads(spark, data_dir), start_date, end_date)


def stage_funnel(spark: SparkSession, data_dir: str, start_date: str | None = None,
                 end_date: str | None = None) -> DataFrame:
    """Leads currently in each of the funnel stages, in funnel order."""
    return reports.stage_funnel(leads(spark, data_dir), read_table(spark, data_dir, "funnel_stages"),
                                start_date, end_date)


def counselor_performance(spark: SparkSession, data_dir: str, start_date: str | None = None,
                          end_date: str | None = None) -> DataFrame:
    """Per counselor: leads, conversions, rate and average activity."""
    return reports.counselor_performance(leads(spark, data_dir), start_date, end_date)


def monthly_trend(spark: SparkSession, data_dir: str, start_date: str | None = None,
                  end_date: str | None = None) -> DataFrame:
    """Leads, conversions and rate per creation year and month."""
    return reports.monthly_trend(leads(spark, data_dir), start_date, end_date)


def stuck_report(spark: SparkSession, data_dir: str, start_date: str | None = None,
                 end_date: str | None = None) -> DataFrame:
    """Every open lead stuck over 14 days in inquiry or engagement."""
    return reports.stuck_report(leads(spark, data_dir), start_date, end_date)


def analytics_overview(spark: SparkSession, data_dir: str, start_date: str | None = None,
                       end_date: str | None = None) -> DataFrame:
    """The seven conversion reports for one date range as one long table."""
    return reports.analytics_overview(leads(spark, data_dir), reports.stage_frame(spark),
                                      start_date, end_date)


def conversion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates for every combination of source, city and course with all subtotals."""
    return reports.conversion_cube(leads(spark, data_dir))


def source_month_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion per acquisition source per creation month."""
    return reports.source_month_conversion(leads(spark, data_dir))


def counselor_stage_stuck_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and stuck leads per counselor and current stage."""
    return reports.counselor_stage_stuck_matrix(leads(spark, data_dir))


def conversion_cohort_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative conversion of each creation-month cohort within 15 to 90 days."""
    return reports.conversion_cohort_curve(leads(spark, data_dir))


def conversion_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion by current funnel stage, unknown stages gathered at the end."""
    return reports.conversion_by_stage(leads(spark, data_dir),
                                       read_table(spark, data_dir, "funnel_stages"))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored probabilities against observed conversion in ten bins."""
    return reports.score_calibration(leads(spark, data_dir))


def risk_factor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counselor, open leads carrying each risk factor and those carrying none."""
    return reports.risk_factor_summary(leads(spark, data_dir))


def counselor_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counselor's share of all leads and of open leads, and stuck open leads."""
    return reports.counselor_workload(leads(spark, data_dir))


def top_leads_per_counselor(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Each counselor's k most promising open scored leads."""
    return worklists.top_leads_per_counselor(leads(spark, data_dir), k)


def stage_dwell_quantiles(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """How long leads sit in each timed stage, to judge the stuck threshold of ``days``."""
    return reports.stage_dwell(leads(spark, data_dir), days)


def conversion_by_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate per response-time band, to see how much a fast first reply matters."""
    return reports.conversion_by_response_time(leads(spark, data_dir))


def stage_dwell_by_counselor(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """The stage dwell figures per counselor, to find owners whose leads stall longer."""
    return reports.stage_dwell(leads(spark, data_dir), days, by="counselor_id")


def daily_report_sums(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sums per creation date that ``reports_from_sums`` answers any date range from."""
    out_dir = out_dir or new_run_dir(spark, "daily_sums")
    daily_sums.daily_sums(leads(spark, data_dir)).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


# Shared SQL fragments for the rate columns.
_RATE = """count(*) AS total_leads,
       CAST(sum(converted) AS BIGINT) AS converted_leads,
       coalesce(CAST(sum(converted) AS DOUBLE) * CAST(100 AS DOUBLE) / count(*), CAST(0 AS DOUBLE))
         AS conversion_rate"""

CONVERSION_BY_SOURCE_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY conversion_rate DESC, source ASC NULLS LAST) AS INTEGER)
       AS position
FROM (SELECT source, {_RATE} FROM crm_leads GROUP BY source) g
"""

CONVERSION_BY_CITY_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY total_leads DESC, city ASC NULLS LAST) AS INTEGER)
       AS position
FROM (SELECT city, {_RATE} FROM crm_leads GROUP BY city) g
"""

CONVERSION_BY_COURSE_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY total_leads DESC, course ASC NULLS LAST) AS INTEGER)
       AS position
FROM (SELECT course_interest AS course, {_RATE} FROM crm_leads GROUP BY course_interest) g
"""

STAGE_FUNNEL_SQL = """
SELECT f.stage, f.position, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM funnel_stages f
LEFT JOIN (SELECT current_stage, count(*) AS n FROM crm_leads GROUP BY current_stage) c
  ON f.stage = c.current_stage
"""

COUNSELOR_PERFORMANCE_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY conversion_rate DESC, counselor_id ASC NULLS LAST)
               AS INTEGER) AS position
FROM (SELECT counselor_id, {_RATE},
             coalesce(avg(form_completion_percentage), 0.0)::DOUBLE AS avg_form_completion,
             coalesce(avg(total_calls), 0.0)::DOUBLE AS avg_calls,
             coalesce(avg(total_whatsapp_messages), 0.0)::DOUBLE AS avg_whatsapp_messages
      FROM crm_leads GROUP BY counselor_id) g
"""

MONTHLY_TREND_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY year ASC NULLS LAST, month ASC NULLS LAST) AS INTEGER)
       AS position
FROM (SELECT substr(created_date, 1, 4) AS year, substr(created_date, 6, 2) AS month, {_RATE}
      FROM crm_leads GROUP BY 1, 2) g
"""

STUCK_REPORT_SQL = """
WITH s AS (SELECT lead_id, counselor_id, current_stage FROM crm_leads
           WHERE converted = 0 AND (days_in_inquiry_stage > 14 OR days_in_engagement_stage > 14))
SELECT *, (SELECT count(*) FROM s) AS count FROM s
"""

CONVERSION_CUBE_SQL = f"""
WITH c AS (
  SELECT source, city, course_interest,
         CAST(grouping(source) AS VARCHAR) || CAST(grouping(city) AS VARCHAR)
           || CAST(grouping(course_interest) AS VARCHAR) AS level,
         {_RATE}
  FROM crm_leads GROUP BY CUBE (source, city, course_interest))
SELECT * FROM c
"""

SOURCE_MONTH_CONVERSION_SQL = f"""
SELECT source, substr(created_date, 1, 7) AS month, {_RATE} FROM crm_leads GROUP BY 1, 2
"""

COUNSELOR_STAGE_STUCK_MATRIX_SQL = """
SELECT counselor_id, current_stage, count(*) AS open_leads,
       count(*) FILTER (WHERE days_in_inquiry_stage > 14 OR days_in_engagement_stage > 14)
         AS stuck_leads,
       CAST(count(*) FILTER (WHERE days_in_inquiry_stage > 14 OR days_in_engagement_stage > 14)
            AS DOUBLE) / count(*) AS stuck_share
FROM crm_leads WHERE converted = 0 GROUP BY 1, 2
"""

CONVERSION_COHORT_CURVE_SQL = """
WITH h(horizon) AS (VALUES (15), (30), (45), (60), (75), (90)),
     c AS (SELECT substr(created_date, 1, 7) AS cohort, converted, days_to_convert
           FROM crm_leads WHERE created_date IS NOT NULL)
SELECT cohort, CAST(horizon AS INTEGER) AS horizon, count(*) AS cohort_leads,
       count(*) FILTER (WHERE converted = 1 AND days_to_convert <= horizon) AS converted_within,
       CAST(count(*) FILTER (WHERE converted = 1 AND days_to_convert <= horizon) AS DOUBLE)
         / count(*) AS cumulative_share
FROM c, h GROUP BY cohort, horizon
"""

CONVERSION_BY_STAGE_SQL = """
WITH k AS (
  SELECT f.stage, f.position, count(l.lead_id) AS total_leads,
         CAST(sum(l.converted) AS BIGINT) AS converted_leads
  FROM funnel_stages f LEFT JOIN crm_leads l ON l.current_stage = f.stage
  GROUP BY f.stage, f.position),
o AS (
  SELECT CAST(NULL AS VARCHAR) AS stage, 8 AS position, count(*) AS total_leads,
         CAST(sum(converted) AS BIGINT) AS converted_leads
  FROM crm_leads l
  WHERE NOT EXISTS (SELECT 1 FROM funnel_stages f WHERE f.stage = l.current_stage)
  HAVING count(*) > 0)
SELECT stage, CAST(position AS INTEGER) AS position, CAST(total_leads AS BIGINT) AS total_leads,
       converted_leads,
       coalesce(CAST(converted_leads AS DOUBLE) * 100 / total_leads, 0.0)::DOUBLE AS conversion_rate
FROM (SELECT * FROM k UNION ALL SELECT * FROM o) u
"""

SCORE_CALIBRATION_SQL = """
WITH r AS (SELECT conversion_probability AS p, converted FROM crm_leads
           WHERE conversion_probability BETWEEN 0 AND 1 AND converted IN (0, 1)),
b AS (SELECT CAST(least(floor(p * 10), 9) AS INTEGER) AS bin, count(*) AS leads,
             avg(p) AS mean_probability, avg(converted)::DOUBLE AS observed_rate
      FROM r GROUP BY 1)
SELECT CAST(i AS INTEGER) AS bin, coalesce(b.leads, 0) AS leads, b.mean_probability,
       b.observed_rate
FROM range(10) t(i) LEFT JOIN b ON b.bin = t.i
"""

TOP_LEADS_PER_COUNSELOR_SQL = """
SELECT counselor_id, rank, lead_id, conversion_probability, current_stage,
       days_since_last_interaction
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY counselor_id
                      ORDER BY conversion_probability DESC, lead_id) AS INTEGER) AS rank
      FROM crm_leads WHERE converted = 0 AND conversion_probability IS NOT NULL) t
WHERE rank <= 20
"""

RISK_FACTOR_SUMMARY_SQL = """
WITH o AS (SELECT counselor_id,
             coalesce(days_in_inquiry_stage, 0) > 14 OR coalesce(days_in_engagement_stage, 0) > 14 AS s,
             response_time_hours IS NULL OR isnan(response_time_hours) AS r,
             coalesce(form_completion_percentage, 0) < 30 AS f,
             coalesce(total_calls, 0) + coalesce(total_whatsapp_messages, 0)
               + coalesce(total_emails, 0) < 3 AS e
           FROM crm_leads WHERE converted = 0),
g AS (SELECT counselor_id, count(*) FILTER (WHERE s) AS n1, count(*) FILTER (WHERE r) AS n2,
             count(*) FILTER (WHERE f) AS n3, count(*) FILTER (WHERE e) AS n4,
             count(*) FILTER (WHERE NOT (s OR r OR f OR e)) AS n5 FROM o GROUP BY counselor_id)
SELECT counselor_id, 'Stuck in stage' AS factor, n1 AS leads FROM g
UNION ALL SELECT counselor_id, 'No response', n2 FROM g
UNION ALL SELECT counselor_id, 'Low form completion', n3 FROM g
UNION ALL SELECT counselor_id, 'No engagement', n4 FROM g
UNION ALL SELECT counselor_id, 'none', n5 FROM g
"""


def _overview_sql(where: str) -> str:
    rows = f"(SELECT * FROM crm_leads WHERE {where})"
    rate = _RATE
    null_avgs = "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE"
    return f"""
WITH r AS {rows}
SELECT 'source' AS section, source AS group_value, NULL::VARCHAR AS year, NULL::VARCHAR AS month,
       {rate}, {null_avgs.replace('NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE',
       'NULL::DOUBLE AS avg_form_completion, NULL::DOUBLE AS avg_calls, '
       'NULL::DOUBLE AS avg_whatsapp_messages')},
       NULL::VARCHAR AS lead_id, NULL::VARCHAR AS counselor_id, NULL::VARCHAR AS current_stage
FROM r GROUP BY source
UNION ALL SELECT 'city', city, NULL, NULL, {rate}, {null_avgs}, NULL, NULL, NULL FROM r GROUP BY city
UNION ALL SELECT 'course', course_interest, NULL, NULL, {rate}, {null_avgs}, NULL, NULL, NULL
  FROM r GROUP BY course_interest
UNION ALL SELECT 'funnel', f.stage, NULL, NULL, count(r.lead_id), NULL, NULL, {null_avgs},
                 NULL, NULL, NULL
  FROM (VALUES ('inquiry'), ('engagement'), ('application'), ('verification'), ('admission'),
               ('payment'), ('enrollment')) f(stage)
  LEFT JOIN r ON r.current_stage = f.stage GROUP BY f.stage
UNION ALL SELECT 'counselors', counselor_id, NULL, NULL, {rate},
                 coalesce(avg(form_completion_percentage), 0)::DOUBLE,
                 coalesce(avg(total_calls), 0)::DOUBLE,
                 coalesce(avg(total_whatsapp_messages), 0)::DOUBLE, NULL, NULL, NULL
  FROM r GROUP BY counselor_id
UNION ALL SELECT 'monthly', NULL, substr(created_date, 1, 4), substr(created_date, 6, 2), {rate},
                 {null_avgs}, NULL, NULL, NULL FROM r GROUP BY 3, 4
UNION ALL SELECT 'stuck_leads', NULL, NULL, NULL, count(*) OVER (), NULL, NULL, {null_avgs},
                 lead_id, counselor_id, current_stage
  FROM r WHERE converted = 0 AND (days_in_inquiry_stage > 14 OR days_in_engagement_stage > 14)
"""


ANALYTICS_OVERVIEW_SQL = _overview_sql("true")
# The same overview restricted to one creation-date range (text bounds, inclusive).
ANALYTICS_OVERVIEW_2024_SQL = _overview_sql(
    "created_date >= '2024-01-01' AND created_date <= '2024-12-31'")

COUNSELOR_WORKLOAD_SQL = """
WITH t AS (SELECT count(*) AS n_all, count(*) FILTER (WHERE converted = 0) AS n_open FROM crm_leads)
SELECT counselor_id, count(*) AS leads, count(*) FILTER (WHERE converted = 0) AS open_leads,
       count(*) FILTER (WHERE converted = 0 AND (days_in_inquiry_stage > 14
                                                 OR days_in_engagement_stage > 14)) AS stuck_open_leads,
       count(*)::DOUBLE / nullif(any_value(t.n_all), 0) AS lead_share,
       (count(*) FILTER (WHERE converted = 0))::DOUBLE / nullif(any_value(t.n_open), 0) AS open_share,
       (count(*) FILTER (WHERE converted = 0 AND (days_in_inquiry_stage > 14
                                                  OR days_in_engagement_stage > 14)))::DOUBLE
         / nullif(count(*) FILTER (WHERE converted = 0), 0) AS stuck_share
FROM crm_leads, t GROUP BY counselor_id
"""

STAGE_DWELL_QUANTILES_SQL = """
WITH s AS (
  SELECT 'inquiry' AS stage, 1 AS position, days_in_inquiry_stage AS d FROM crm_leads
  UNION ALL SELECT 'engagement', 2, days_in_engagement_stage FROM crm_leads
  UNION ALL SELECT 'application', 3, days_in_application_stage FROM crm_leads
  UNION ALL SELECT 'verification', 4, days_in_verification_stage FROM crm_leads)
SELECT stage, position, count(d) AS leads_with_days, avg(d) AS mean_days,
       quantile_cont(d, 0.5) AS median_days, quantile_cont(d, 0.9) AS p90_days,
       count(*) FILTER (WHERE d > 14) AS over_threshold
FROM s GROUP BY stage, position
"""

STAGE_DWELL_BY_COUNSELOR_SQL = """
WITH s AS (
  SELECT counselor_id, 'inquiry' AS stage, 1 AS position, days_in_inquiry_stage AS d FROM crm_leads
  UNION ALL SELECT counselor_id, 'engagement', 2, days_in_engagement_stage FROM crm_leads
  UNION ALL SELECT counselor_id, 'application', 3, days_in_application_stage FROM crm_leads
  UNION ALL SELECT counselor_id, 'verification', 4, days_in_verification_stage FROM crm_leads)
SELECT counselor_id, stage, position, count(d) AS leads_with_days, avg(d) AS mean_days,
       quantile_cont(d, 0.5) AS median_days, quantile_cont(d, 0.9) AS p90_days,
       count(*) FILTER (WHERE d > 14) AS over_threshold
FROM s GROUP BY counselor_id, stage, position
"""

CONVERSION_BY_RESPONSE_TIME_SQL = """
WITH b AS (
  SELECT CASE WHEN response_time_hours IS NULL OR isnan(response_time_hours) THEN 'no_response'
              WHEN response_time_hours < 0 THEN 'negative'
              WHEN response_time_hours < 2 THEN '0-2h'
              WHEN response_time_hours < 5 THEN '2-5h'
              WHEN response_time_hours < 24 THEN '5-24h'
              ELSE '24h+' END AS band, converted
  FROM crm_leads),
c AS (SELECT band, count(*) AS n, count(*) FILTER (WHERE converted = 1) AS k FROM b GROUP BY band),
d AS (SELECT * FROM (VALUES ('no_response', 1), ('0-2h', 2), ('2-5h', 3), ('5-24h', 4),
                            ('24h+', 5), ('negative', 6)) t(band, position))
SELECT d.band, d.position, coalesce(c.n, 0) AS total_leads, coalesce(c.k, 0) AS converted_leads,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 0.0 ELSE coalesce(c.k, 0) * 100.0 / c.n END
         AS conversion_rate
FROM d LEFT JOIN c USING (band)
"""

DAILY_REPORT_SUMS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{section}' AS section, created_date, {group} AS group_value, count(*) AS leads,
       CAST(sum(converted) AS BIGINT) AS converted_leads,
       CAST(sum(form_completion_percentage) AS BIGINT) AS form_sum, count(form_completion_percentage) AS form_count,
       CAST(sum(total_calls) AS BIGINT) AS calls_sum, count(total_calls) AS calls_count,
       CAST(sum(total_whatsapp_messages) AS BIGINT) AS messages_sum, count(total_whatsapp_messages) AS messages_count
FROM crm_leads GROUP BY created_date, {group}""" for section, group in daily_sums.SECTIONS.items())
