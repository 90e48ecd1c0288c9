"""Sums per creation date, from which the conversion reports of any date range follow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.operators.filters import created_between
from leadflow.operators.reports import add_position, with_rate, year_month

#: What each section groups the leads by.
SECTIONS = {"source": "source", "city": "city", "course": "course_interest", "funnel": "current_stage",
            "counselors": "counselor_id"}
_MEASURES = {"form": "form_completion_percentage", "calls": "total_calls", "messages": "total_whatsapp_messages"}
_MEANS = {"avg_form_completion": "form", "avg_calls": "calls", "avg_whatsapp_messages": "messages"}


def daily_sums(leads: DataFrame) -> DataFrame:
    """One row per section, ``created_date`` and group, from one scan of the leads.

    Sums ignore NULLs and are NULL where all values are. Rows of two tables with different leads
    can be added up, so the sums of new leads join those that are kept.
    """
    groups = list(SECTIONS.values())
    section = F.coalesce(*[F.when(F.grouping(g) == 0, F.lit(s)) for s, g in SECTIONS.items()])
    value = F.coalesce(*[F.when(F.grouping(g) == 0, F.col(g)) for g in groups])
    sums = [a for name, c in _MEASURES.items()
            for a in (F.sum(c).alias(f"{name}_sum"), F.count(c).alias(f"{name}_count"))]
    return (leads.groupingSets([["created_date", g] for g in groups], "created_date", *groups)
            .agg(section.alias("section"), value.alias("group_value"), F.count("*").alias("leads"),
                 F.sum("converted").alias("converted_leads"), *sums)
            .select("section", "created_date", "group_value", "leads", "converted_leads",
                    *[f"{name}_{kind}" for name in _MEASURES for kind in ("sum", "count")]))


def reports_from_sums(sums: DataFrame, stages: DataFrame, start_date: str | None = None,
                      end_date: str | None = None) -> dict[str, DataFrame]:
    """The six grouped conversion reports of a date range, by name, without reading the leads.

    They have the columns and rows of the reports of these names over the leads.
    """
    rows = created_between(sums, start_date, end_date)
    means = [F.coalesce(F.sum(f"{m}_sum") / F.sum(f"{m}_count"), F.lit(0.0)).alias(name)
             for name, m in _MEANS.items()]

    def rates(section: str, *keys, extra=()) -> DataFrame:
        grouped = rows.where(F.col("section") == section).groupBy(*keys).agg(
            F.sum("leads").alias("total_leads"), F.sum("converted_leads").alias("converted_leads"), *extra)
        names = [c for c in grouped.columns if c not in {a for a in _MEANS}]
        return with_rate(grouped).select(*names, "conversion_rate", *(_MEANS if extra else ()))

    def group(name: str):
        return F.col("group_value").alias(name)

    by_rate, by_count = F.col("conversion_rate").desc(), F.col("total_leads").desc()
    counts = rows.where("section = 'funnel'").groupBy("group_value").agg(F.sum("leads").alias("n"))
    months = year_month(rows.where("section = 'source'")).groupBy("year", "month").agg(
        F.sum("leads").alias("total_leads"), F.sum("converted_leads").alias("converted_leads"))
    return {
        "conversion_by_source": add_position(rates("source", group("source")), by_rate, F.asc_nulls_last("source")),
        "conversion_by_city": add_position(rates("city", group("city")), by_count, F.asc_nulls_last("city")),
        "conversion_by_course": add_position(rates("course", group("course")), by_count, F.asc_nulls_last("course")),
        "stage_funnel": stages.join(counts, F.col("stage") == F.col("group_value"), "left").select(
            "stage", "position", F.coalesce("n", F.lit(0)).cast("bigint").alias("count")),
        "counselor_performance": add_position(rates("counselors", group("counselor_id"), extra=means), by_rate,
                                              F.asc_nulls_last("counselor_id")),
        "monthly_trend": add_position(with_rate(months), F.asc_nulls_last("year"), F.asc_nulls_last("month")),
    }
