"""Column names, types and value domains of the lead tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The stored lead table, in table order.
LEAD_COLUMNS: list[tuple[str, T.DataType]] = [
    ("lead_id", T.StringType()),
    ("created_date", T.StringType()),
    ("source", T.StringType()),
    ("course_interest", T.StringType()),
    ("city", T.StringType()),
    ("total_calls", T.IntegerType()),
    ("total_whatsapp_messages", T.IntegerType()),
    ("total_emails", T.IntegerType()),
    ("email_opened", T.IntegerType()),
    ("whatsapp_replied", T.IntegerType()),
    ("form_completion_percentage", T.IntegerType()),
    ("response_time_hours", T.DoubleType()),
    ("days_since_last_interaction", T.IntegerType()),
    ("current_stage", T.StringType()),
    ("days_in_inquiry_stage", T.IntegerType()),
    ("days_in_engagement_stage", T.IntegerType()),
    ("days_in_application_stage", T.IntegerType()),
    ("days_in_verification_stage", T.IntegerType()),
    ("counselor_id", T.StringType()),
    ("converted", T.IntegerType()),
    ("days_to_convert", T.DoubleType()),
    ("conversion_probability", T.DoubleType()),
]

LEAD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LEAD_COLUMNS])
LEAD_NAMES: list[str] = [n for n, _ in LEAD_COLUMNS]

# An uploaded lead file carries every stored column except the score.
UPLOAD_NAMES: list[str] = LEAD_NAMES[:-1]
UPLOAD_INT_COLUMNS: list[str] = [n for n, t in LEAD_COLUMNS[:-1] if isinstance(t, T.IntegerType)]
UPLOAD_DOUBLE_COLUMNS: list[str] = [n for n, t in LEAD_COLUMNS[:-1] if isinstance(t, T.DoubleType)]
UPLOAD_STRING_COLUMNS: list[str] = [n for n, t in LEAD_COLUMNS[:-1] if isinstance(t, T.StringType)]

# The five category columns of a lead.
CATEGORY_COLUMNS: list[str] = ["source", "course_interest", "city", "current_stage", "counselor_id"]

# The columns a work list shows for each lead.
WORKLIST_COLUMNS: list[str] = [
    "lead_id", "source", "course_interest", "city", "current_stage", "conversion_probability",
    "counselor_id", "days_since_last_interaction", "form_completion_percentage",
    "days_in_inquiry_stage", "days_in_engagement_stage",
]

CONTACT_COUNTERS: list[str] = [
    "total_calls", "total_whatsapp_messages", "total_emails", "email_opened", "whatsapp_replied",
]
STAGE_DAY_COLUMNS: list[str] = [
    "days_in_inquiry_stage", "days_in_engagement_stage",
    "days_in_application_stage", "days_in_verification_stage",
]

# The funnel stages in funnel order (positions 1 to 7).
FUNNEL_STAGES: list[str] = [
    "inquiry", "engagement", "application", "verification", "admission", "payment", "enrollment",
]

# Acquisition sources and the quality score each one gets in the baseline features.
SOURCE_QUALITY: dict[str, int] = {
    "referral": 5, "walk_in": 4, "google_ads": 3, "website": 2, "facebook": 1,
}

# Texts that an uploaded CSV field uses to say "no value" (the pandas missing tokens).
MISSING_TOKENS: list[str] = [
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>", "#N/A",
]

# Texts a scoring request uses for an absent category value.
ABSENT_CATEGORY_TOKENS: list[str] = ["None", "nan"]
UNKNOWN = "Unknown"

# The 17 fields of a scoring request, in model input order.
REQUEST_FIELDS: list[str] = [
    "source", "course_interest", "city", "total_calls", "total_whatsapp_messages", "total_emails",
    "email_opened", "whatsapp_replied", "form_completion_percentage", "response_time_hours",
    "days_since_last_interaction", "current_stage", "days_in_inquiry_stage",
    "days_in_engagement_stage", "days_in_application_stage", "days_in_verification_stage",
    "counselor_id",
]
# The five inputs the served model derives from a request.
SERVING_DERIVED: list[str] = [
    "engagement_score", "is_fast_response", "is_high_form", "is_stuck", "total_interactions",
]
SERVING_FEATURES: list[str] = REQUEST_FIELDS + SERVING_DERIVED

# The 18 inputs of the baseline models.
BASELINE_FEATURES: list[str] = [
    "total_calls", "total_whatsapp_messages", "total_emails", "email_opened", "whatsapp_replied",
    "form_completion_percentage", "response_time_hours", "days_since_last_interaction",
    "days_in_inquiry_stage", "days_in_engagement_stage", "days_in_application_stage",
    "days_in_verification_stage", "engagement_score", "is_fast_responder", "stage_numeric",
    "total_stage_days", "source_quality_score", "has_high_form_completion",
]

# Risk factor labels, in the order they are reported.
RISK_STUCK = "Stuck in stage"
RISK_NO_RESPONSE = "No response"
RISK_LOW_FORM = "Low form completion"
RISK_NO_ENGAGEMENT = "No engagement"
RISK_FACTORS: list[str] = [RISK_STUCK, RISK_NO_RESPONSE, RISK_LOW_FORM, RISK_NO_ENGAGEMENT]
