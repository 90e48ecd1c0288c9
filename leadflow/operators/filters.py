"""Row filters shared by the reports, work lists and exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equality_filters(df: DataFrame, source: str | None = None, city: str | None = None,
                     course_interest: str | None = None, current_stage: str | None = None,
                     converted: int | None = None) -> DataFrame:
    """AND of optional exact equalities.

    An omitted (None) or empty-string value is not applied, but ``converted=0``
    is. Equality is exact text comparison, so NULL never matches.
    """
    for name, value in (("source", source), ("city", city),
                        ("course_interest", course_interest),
                        ("current_stage", current_stage)):
        if value is not None and value != "":
            df = df.where(F.col(name) == F.lit(value))
    if converted is not None and converted != "":
        df = df.where(F.col("converted") == F.lit(int(converted)))
    return df


def created_between(df: DataFrame, start_date: str | None = None,
                    end_date: str | None = None) -> DataFrame:
    """Inclusive bounds on ``created_date`` compared as text.

    A value with a time part on the end date sorts after the bare date and is
    excluded; a NULL date fails any given bound. Both bounds reach the scan.
    """
    if start_date:
        df = df.where(F.col("created_date") >= F.lit(start_date))
    if end_date:
        df = df.where(F.col("created_date") <= F.lit(end_date))
    return df


def stuck_condition(days: int = 14) -> Column:
    """Inquiry or engagement days over ``days`` (NULL when both are unknown)."""
    return (F.col("days_in_inquiry_stage") > days) | (F.col("days_in_engagement_stage") > days)


def open_stuck(df: DataFrame, days: int = 14) -> DataFrame:
    """Unconverted leads stuck in inquiry or engagement, whatever the current stage."""
    return df.where((F.col("converted") == 0) & stuck_condition(days))


def scored_rows(df: DataFrame) -> DataFrame:
    """Rows with a stored score and a 0/1 label: the rows score metrics use."""
    return df.where(F.col("conversion_probability").isNotNull()
                    & F.col("converted").isin(0, 1))
