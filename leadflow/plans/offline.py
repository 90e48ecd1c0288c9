"""Offline conversion statistics jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import offline
from leadflow.sources.tables import leads


def overall_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall lead count, converted and unconverted counts and percentage."""
    return offline.overall_conversion(leads(spark, data_dir))


def conversion_table_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline conversion table by source, best rate first."""
    return offline.conversion_table(leads(spark, data_dir), "source")


def conversion_table_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline conversion table by course of interest, best rate first."""
    return offline.conversion_table(leads(spark, data_dir), "course_interest")


def conversion_table_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline conversion table by city, best rate first."""
    return offline.conversion_table(leads(spark, data_dir), "city")


def time_to_convert_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, min, max and median days to convert of converted leads."""
    return offline.time_to_convert_stats(leads(spark, data_dir))


def time_to_convert_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted leads per 15-day bucket of days to convert."""
    return offline.time_to_convert_histogram(leads(spark, data_dir))


def time_to_convert_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days-to-convert figures per source, fastest first."""
    return offline.time_to_convert_by_source(leads(spark, data_dir))


def conversion_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole offline statistics run as one long table.

    Sections: 'overall', 'by_source', 'by_course', 'by_city',
    'time_to_convert', 'histogram' and 'time_by_source'. Each row names its
    section, a group value, the figure and its value.
    """
    df = leads(spark, data_dir)

    def melt(frame: DataFrame, section: str, key: str | None, figures: list[str]) -> DataFrame:
        group = F.col(key).cast("string") if key else F.lit(None).cast("string")
        return frame.select(
            F.lit(section).alias("section"), group.alias("group_value"),
            F.explode(F.array(*[F.struct(F.lit(f).alias("figure"),
                                         F.col(f).cast("double").alias("value"))
                                for f in figures])).alias("f")
        ).select("section", "group_value", "f.figure", "f.value")

    parts = [
        melt(offline.overall_conversion(df), "overall", None,
             ["total_leads", "converted", "not_converted", "conversion_rate"]),
        melt(offline.conversion_table(df, "source"), "by_source", "source",
             ["total", "converted", "conversion_rate", "position"]),
        melt(offline.conversion_table(df, "course_interest"), "by_course", "course_interest",
             ["total", "converted", "conversion_rate", "position"]),
        melt(offline.conversion_table(df, "city"), "by_city", "city",
             ["total", "converted", "conversion_rate", "position"]),
        melt(offline.time_to_convert_stats(df), "time_to_convert", None,
             ["converted_leads", "value_count", "mean", "min", "max", "median"]),
        melt(offline.time_to_convert_histogram(df), "histogram", "bucket", ["count", "position"]),
        melt(offline.time_to_convert_by_source(df), "time_by_source", "source",
             ["count", "mean", "min", "max", "position"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


OVERALL_CONVERSION_SQL = """
SELECT count(*) AS total_leads, CAST(coalesce(sum(converted), 0) AS BIGINT) AS converted,
       CAST(count(*) - coalesce(sum(converted), 0) AS BIGINT) AS not_converted,
       avg(converted) * 100 AS conversion_rate
FROM crm_leads
"""


def _conversion_table_sql(by: str) -> str:
    return f"""
WITH g AS (SELECT {by}, count(converted) AS total, CAST(sum(converted) AS BIGINT) AS converted
           FROM crm_leads WHERE {by} IS NOT NULL GROUP BY {by}),
r AS (SELECT *, round_even(CAST(converted AS DOUBLE) * 100 / nullif(total, 0) * 100, 0) / 100
                AS conversion_rate FROM g)
SELECT *, CAST(row_number() OVER (ORDER BY conversion_rate DESC NULLS LAST, {by}) AS INTEGER)
       AS position FROM r
"""


CONVERSION_TABLE_BY_SOURCE_SQL = _conversion_table_sql("source")
CONVERSION_TABLE_BY_COURSE_SQL = _conversion_table_sql("course_interest")
CONVERSION_TABLE_BY_CITY_SQL = _conversion_table_sql("city")

TIME_TO_CONVERT_STATS_SQL = """
SELECT count(*) AS converted_leads, count(days_to_convert) AS value_count,
       avg(days_to_convert) AS mean, min(days_to_convert) AS min, max(days_to_convert) AS max,
       quantile_cont(days_to_convert, 0.5) AS median
FROM crm_leads WHERE converted = 1
"""

TIME_TO_CONVERT_HISTOGRAM_SQL = """
WITH b(bucket, position, lo, hi) AS (VALUES ('0-15d', 1, 0, 15), ('16-30d', 2, 15, 30),
       ('31-45d', 3, 30, 45), ('46-60d', 4, 45, 60), ('61-75d', 5, 60, 75), ('76-90d', 6, 75, 90))
SELECT b.bucket, CAST(b.position AS INTEGER) AS position, count(l.days_to_convert) AS count
FROM b LEFT JOIN crm_leads l
  ON l.converted = 1 AND l.days_to_convert > b.lo AND l.days_to_convert <= b.hi
GROUP BY b.bucket, b.position
"""

TIME_TO_CONVERT_BY_SOURCE_SQL = """
WITH g AS (SELECT source, count(days_to_convert) AS count, avg(days_to_convert) AS m,
                  min(days_to_convert) AS lo, max(days_to_convert) AS hi
           FROM crm_leads WHERE converted = 1 AND source IS NOT NULL GROUP BY source)
SELECT source, count, round_even(m * 100, 0) / 100 AS mean, round_even(lo * 100, 0) / 100 AS min,
       round_even(hi * 100, 0) / 100 AS max,
       CAST(row_number() OVER (ORDER BY m ASC NULLS LAST, source) AS INTEGER) AS position
FROM g
"""
