"""Column expressions for the three feature sets.

The served model, the baseline models and the wide analysis table each
define their own features, some under the same names with different
formulas (engagement score, fast response, high form). They are kept as
separate, named sets and never merged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.schema import FUNNEL_STAGES, SOURCE_QUALITY, STAGE_DAY_COLUMNS


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0 (a NULL comparison gives 0)."""
    return F.when(condition, 1).otherwise(0)


def is_missing_number(c: Column) -> Column:
    """NULL or NaN."""
    return c.isNull() | F.isnan(c)


# Served model ------------------------------------------------------------

def engagement_weighted() -> Column:
    """0.3 calls + 0.2 messages + 0.1 emails + 0.2 opened + 0.2 replied (NULL if any is)."""
    return (F.lit(0.3) * F.col("total_calls") + F.lit(0.2) * F.col("total_whatsapp_messages")
            + F.lit(0.1) * F.col("total_emails") + F.lit(0.2) * F.col("email_opened")
            + F.lit(0.2) * F.col("whatsapp_replied"))


def total_interactions() -> Column:
    """Calls + messages + emails."""
    return F.col("total_calls") + F.col("total_whatsapp_messages") + F.col("total_emails")


def is_fast_response(fill: Column | float) -> Column:
    """Response under 2 hours, a missing response counting as ``fill`` hours."""
    fill = fill if isinstance(fill, Column) else F.lit(fill)
    hours = F.col("response_time_hours")
    return flag(F.when(is_missing_number(hours), fill).otherwise(hours) < 2)


def is_high_form() -> Column:
    """Form completion over 70."""
    return flag(F.col("form_completion_percentage") > 70)


def is_stuck(days: int = 14) -> Column:
    """Inquiry or engagement days over ``days``, whatever the outcome."""
    return flag((F.col("days_in_inquiry_stage") > days) | (F.col("days_in_engagement_stage") > days))


def serving_derived(response_fill: Column | float) -> dict[str, Column]:
    """The five inputs the served model adds to a request's 17 fields."""
    return {
        "engagement_score": engagement_weighted(),
        "is_fast_response": is_fast_response(response_fill),
        "is_high_form": is_high_form(),
        "is_stuck": is_stuck(),
        "total_interactions": total_interactions(),
    }


# Baseline models ---------------------------------------------------------

def literal_lookup(mapping: dict[str, int], c: Column) -> Column:
    """The mapped value of an exact text, else NULL."""
    expr = None
    for key, value in mapping.items():
        expr = F.when(c == key, value) if expr is None else expr.when(c == key, value)
    return expr.cast("int")


def baseline_derived() -> dict[str, Column]:
    """Engagement mean, 5-hour responder, stage number, stage days, source score, 70% form."""
    stage_positions = {s: i + 1 for i, s in enumerate(FUNNEL_STAGES)}
    stage_days = F.col(STAGE_DAY_COLUMNS[0])
    for c in STAGE_DAY_COLUMNS[1:]:
        stage_days = stage_days + F.col(c)
    return {
        "engagement_score": total_interactions() / F.lit(3.0),
        "is_fast_responder": flag(F.col("response_time_hours") < 5),
        "stage_numeric": literal_lookup(stage_positions, F.col("current_stage")),
        "total_stage_days": stage_days,
        "source_quality_score": literal_lookup(SOURCE_QUALITY, F.col("source")),
        "has_high_form_completion": flag(F.col("form_completion_percentage") >= 70),
    }


# Wide analysis table -----------------------------------------------------

def parsed_created_date() -> Column:
    """created_date as a timestamp from its ISO, ISO-with-time or day-first forms."""
    c = F.col("created_date")
    return F.coalesce(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")),
                      F.try_to_timestamp(c, F.lit("yyyy-MM-dd")),
                      F.try_to_timestamp(c, F.lit("dd/MM/yyyy")))


def date_parts() -> dict[str, Column]:
    """Month, quarter, year and weekday (Monday = 0) of the creation date."""
    ts = parsed_created_date()
    return {"lead_month": F.month(ts), "lead_quarter": F.quarter(ts), "lead_year": F.year(ts),
            "lead_dayofweek": F.weekday(ts)}


def counselor_number() -> Column:
    """The first run of digits in counselor_id as an integer; NULL when none."""
    digits = F.regexp_extract(F.col("counselor_id"), r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def form_tier() -> Column:
    """Form completion tier: [0,33] is 0, (33,66] is 1, (66,100] is 2, else NULL."""
    form = F.col("form_completion_percentage")
    return (F.when((form >= 0) & (form <= 33), 0).when((form > 33) & (form <= 66), 1)
            .when((form > 66) & (form <= 100), 2))
