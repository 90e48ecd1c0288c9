"""Conversion reports over the stored lead table.

Every report is a grouped aggregation: Spark computes partial aggregates
before the shuffle, so a hot group (one counselor holding a large share of
the leads) costs one partial row per task, not one task for all its rows.
Rankings are added after aggregation, over one row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions.risk import risk_factors
from leadflow.operators.filters import created_between, open_stuck, stuck_condition
from leadflow.schema import FUNNEL_STAGES, RISK_FACTORS


def rate_aggregates() -> list[Column]:
    """total_leads, converted_leads and the unrounded conversion percentage."""
    total = F.count(F.lit(1))
    converted = F.sum("converted")
    return [
        total.alias("total_leads"),
        converted.cast("bigint").alias("converted_leads"),
        F.coalesce(converted.cast("double") * 100.0 / total, F.lit(0.0)).alias("conversion_rate"),
    ]


def with_rate(df: DataFrame) -> DataFrame:
    """Turn summed counts into the conversion rate column (0.0 when unknown)."""
    return df.withColumn(
        "conversion_rate",
        F.coalesce(F.try_divide(F.col("converted_leads").cast("double") * 100.0,
                                F.col("total_leads")), F.lit(0.0)))


def add_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """1-based rank over an already aggregated frame (one row per group).

    The unpartitioned window gathers the frame in one task, so it is only
    used on one row per value of a category (source, city, course,
    counselor, month) or on a top-k: sizes set by the category domains, not
    by the number of leads.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rate_report(df: DataFrame, group: str, alias: str | None = None,
                by: str = "rate") -> DataFrame:
    """Rate columns per exact group value (NULL is its own group), ranked.

    ``by='rate'`` ranks by conversion rate, ``by='count'`` by lead count; ties
    go to the group value ascending with the NULL group last.
    """
    alias = alias or group
    agg = df.groupBy(F.col(group).alias(alias)).agg(*rate_aggregates())
    key = F.col("conversion_rate").desc() if by == "rate" else F.col("total_leads").desc()
    return add_position(agg, key, F.col(alias).asc_nulls_last())


def conversion_by_source(df: DataFrame, start_date: str | None = None,
                         end_date: str | None = None) -> DataFrame:
    return rate_report(created_between(df, start_date, end_date), "source", by="rate")


def conversion_by_city(df: DataFrame, start_date: str | None = None,
                       end_date: str | None = None) -> DataFrame:
    return rate_report(created_between(df, start_date, end_date), "city", by="count")


def conversion_by_course(df: DataFrame, start_date: str | None = None,
                         end_date: str | None = None) -> DataFrame:
    return rate_report(created_between(df, start_date, end_date), "course_interest",
                       alias="course", by="count")


def stage_frame(spark: SparkSession, stages: list[str] | None = None) -> DataFrame:
    """The ordered funnel stages as a small literal frame (stage, position)."""
    stages = stages or FUNNEL_STAGES
    return spark.createDataFrame([(s, i + 1) for i, s in enumerate(stages)],
                                 "stage string, position int")


def stage_funnel(df: DataFrame, stages: DataFrame, start_date: str | None = None,
                 end_date: str | None = None) -> DataFrame:
    """Leads currently in each funnel stage, every stage present, in funnel order.

    ``stages`` is the (stage, position) dimension; counts are exact-text
    matches of ``current_stage``; other stages are not counted.
    """
    counts = (created_between(df, start_date, end_date)
              .groupBy("current_stage").agg(F.count(F.lit(1)).alias("n")))
    return (F.broadcast(stages.select("stage", "position"))
            .join(counts, F.col("stage") == F.col("current_stage"), "left")
            .select("stage", "position", F.coalesce("n", F.lit(0)).cast("bigint").alias("count")))


def counselor_performance(df: DataFrame, start_date: str | None = None,
                          end_date: str | None = None) -> DataFrame:
    """Rate columns and activity means per counselor, ranked by rate."""
    agg = (created_between(df, start_date, end_date)
           .groupBy("counselor_id")
           .agg(*rate_aggregates(),
                F.coalesce(F.avg("form_completion_percentage"), F.lit(0.0)).alias("avg_form_completion"),
                F.coalesce(F.avg("total_calls"), F.lit(0.0)).alias("avg_calls"),
                F.coalesce(F.avg("total_whatsapp_messages"), F.lit(0.0)).alias("avg_whatsapp_messages")))
    return add_position(agg, F.col("conversion_rate").desc(), F.col("counselor_id").asc_nulls_last())


def year_month(df: DataFrame) -> DataFrame:
    """Characters 1-4 and 6-7 of created_date, as text, whatever it holds."""
    return df.withColumns({"year": F.substring("created_date", 1, 4),
                           "month": F.substring("created_date", 6, 2)})


def monthly_trend(df: DataFrame, start_date: str | None = None,
                  end_date: str | None = None) -> DataFrame:
    """Rate columns per creation (year, month), oldest first; empty months absent."""
    agg = (year_month(created_between(df, start_date, end_date))
           .groupBy("year", "month").agg(*rate_aggregates()))
    return add_position(agg, F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())


def stuck_report(df: DataFrame, start_date: str | None = None,
                 end_date: str | None = None, days: int = 14) -> DataFrame:
    """Every open lead stuck in inquiry or engagement, with the total on each row.

    The total is a scalar subquery, so rows stay distributed: no window over
    the whole result and nothing collected to the driver.
    """
    stuck = open_stuck(created_between(df, start_date, end_date), days)
    rows = stuck.select("lead_id", "counselor_id", "current_stage")
    return rows.withColumn("count", stuck.select(F.count(F.lit(1))).scalar())


OVERVIEW_COLUMNS = [
    ("section", "string"), ("group_value", "string"), ("year", "string"), ("month", "string"),
    ("total_leads", "bigint"), ("converted_leads", "bigint"), ("conversion_rate", "double"),
    ("avg_form_completion", "double"), ("avg_calls", "double"), ("avg_whatsapp_messages", "double"),
    ("lead_id", "string"), ("counselor_id", "string"), ("current_stage", "string"),
]


def _overview_row(**values: Column) -> list[Column]:
    return [values.get(name, F.lit(None)).cast(dtype).alias(name) for name, dtype in OVERVIEW_COLUMNS]


def analytics_overview(df: DataFrame, stages: DataFrame, start_date: str | None = None,
                       end_date: str | None = None) -> DataFrame:
    """All seven conversion reports for one date range, as one long table.

    One ``groupingSets`` aggregation computes the source, city, course,
    stage, counselor and month groups in a single scan and a single shuffle;
    the funnel section fills absent stages with 0 and the stuck section lists
    the stuck leads, each with their number as ``total_leads``.
    """
    rows = year_month(created_between(df, start_date, end_date))
    keys = ["source", "city", "course_interest", "current_stage", "counselor_id", "year", "month"]
    sets = [["source"], ["city"], ["course_interest"], ["current_stage"], ["counselor_id"],
            ["year", "month"]]
    section = (F.when(F.grouping("source") == 0, "source")
               .when(F.grouping("city") == 0, "city")
               .when(F.grouping("course_interest") == 0, "course")
               .when(F.grouping("current_stage") == 0, "funnel")
               .when(F.grouping("counselor_id") == 0, "counselors")
               .otherwise("monthly"))
    agg = (rows.groupingSets(sets, *keys)
           .agg(*rate_aggregates(),
                F.avg("form_completion_percentage").alias("avg_form"),
                F.avg("total_calls").alias("avg_calls_"),
                F.avg("total_whatsapp_messages").alias("avg_msgs"),
                section.alias("section")))

    # A zero row per stage, grouped again with the rest, adds the stages nobody is in and
    # marks those that the funnel lists. The lead table is still scanned once.
    zero = stages.select(F.lit("funnel").alias("section"), F.col("stage").alias("current_stage"),
                         F.lit(0).cast("bigint").alias("total_leads"), F.lit(True).alias("listed"))
    values = ["converted_leads", "conversion_rate", "avg_form", "avg_calls_", "avg_msgs", "listed"]
    joined = (agg.unionByName(zero, allowMissingColumns=True).groupBy("section", *keys)
              .agg(F.sum("total_leads").alias("total_leads"), *[F.max(c).alias(c) for c in values])
              .where((F.col("section") != "funnel") | F.col("listed")))
    section_col = F.col("section")
    is_counselors = section_col == "counselors"
    is_monthly = section_col == "monthly"
    is_funnel = section_col == "funnel"
    group_value = (F.when(section_col == "source", F.col("source"))
                   .when(section_col == "city", F.col("city"))
                   .when(section_col == "course", F.col("course_interest"))
                   .when(is_funnel, F.col("current_stage"))
                   .when(is_counselors, F.col("counselor_id")))
    grouped = joined.select(*_overview_row(
        section=section_col, group_value=group_value,
        year=F.when(is_monthly, F.col("year")), month=F.when(is_monthly, F.col("month")),
        total_leads=F.col("total_leads"),
        converted_leads=F.when(~is_funnel, F.col("converted_leads")),
        conversion_rate=F.when(~is_funnel, F.col("conversion_rate")),
        avg_form_completion=F.when(is_counselors, F.coalesce("avg_form", F.lit(0.0))),
        avg_calls=F.when(is_counselors, F.coalesce("avg_calls_", F.lit(0.0))),
        avg_whatsapp_messages=F.when(is_counselors, F.coalesce("avg_msgs", F.lit(0.0)))))

    found = open_stuck(rows)
    stuck = found.select(*_overview_row(
        section=F.lit("stuck_leads"), lead_id=F.col("lead_id"), total_leads=found.select(F.count(F.lit(1))).scalar(),
        counselor_id=F.col("counselor_id"), current_stage=F.col("current_stage")))
    return grouped.unionByName(stuck)


def conversion_cube(df: DataFrame) -> DataFrame:
    """Rate columns for all eight subsets of (source, city, course_interest).

    ``level`` is a mask with '1' where a column is aggregated away, which
    tells a NULL group from a subtotal. The grand total is always present.
    """
    keys = ["source", "city", "course_interest"]
    level = F.concat(*[F.grouping(k).cast("string") for k in keys])
    some = [["source", "city", "course_interest"], ["source", "city"], ["source", "course_interest"],
            ["city", "course_interest"], ["source"], ["city"], ["course_interest"]]
    groups = df.groupingSets(some, *keys).agg(*rate_aggregates(), level.alias("level"))
    # A plain aggregate gives a row for an empty table too; grouping sets don't.
    total = df.agg(*rate_aggregates()).withColumn("level", F.lit("111"))
    return groups.unionByName(total, allowMissingColumns=True).select(
        *keys, "level", "total_leads", "converted_leads", "conversion_rate")


def source_month_conversion(df: DataFrame) -> DataFrame:
    """Rate columns per (source, creation month 'YYYY-MM')."""
    return (df.groupBy("source", F.substring("created_date", 1, 7).alias("month"))
            .agg(*rate_aggregates()))


def counselor_stage_stuck_matrix(df: DataFrame, days: int = 14) -> DataFrame:
    """Open and stuck lead counts per (counselor, current stage)."""
    return (df.where(F.col("converted") == 0)
            .groupBy("counselor_id", "current_stage")
            .agg(F.count(F.lit(1)).alias("open_leads"),
                 F.count_if(F.coalesce(stuck_condition(days), F.lit(False))).alias("stuck_leads"))
            .withColumn("stuck_share", F.col("stuck_leads") / F.col("open_leads")))


COHORT_HORIZONS = [15, 30, 45, 60, 75, 90]


def conversion_cohort_curve(df: DataFrame, horizons: list[int] | None = None) -> DataFrame:
    """Cumulative share of each creation-month cohort converted within each horizon."""
    horizons = horizons or COHORT_HORIZONS
    within = [F.count_if((F.col("converted") == 1) & (F.col("days_to_convert") <= h)).alias(f"w{h}")
              for h in horizons]
    agg = (df.where(F.col("created_date").isNotNull())
           .groupBy(F.substring("created_date", 1, 7).alias("cohort"))
           .agg(F.count(F.lit(1)).alias("cohort_leads"), *within))
    stacked = agg.select("cohort", "cohort_leads", F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"w{h}").alias("converted_within"))
        for h in horizons])).alias("h"))
    return stacked.select(
        "cohort", F.col("h.horizon").alias("horizon"), "cohort_leads",
        F.col("h.converted_within").alias("converted_within"),
        (F.col("h.converted_within") / F.col("cohort_leads")).alias("cumulative_share"))


def conversion_by_stage(df: DataFrame, stages: DataFrame) -> DataFrame:
    """Rate columns per funnel stage in funnel order, unknown stages gathered last."""
    per_stage = df.groupBy("current_stage").agg(
        F.count(F.lit(1)).alias("total_leads"), F.sum("converted").alias("converted_sum"))
    small = F.broadcast(stages.select("stage", "position"))
    known = (small.join(per_stage, F.col("stage") == F.col("current_stage"), "left")
             .select("stage", "position",
                     F.coalesce("total_leads", F.lit(0)).alias("total_leads"),
                     F.col("converted_sum").alias("converted_leads")))
    other = (per_stage.join(small, F.col("stage") == F.col("current_stage"), "left_anti")
             .agg(F.sum("total_leads").alias("total_leads"),
                  F.sum("converted_sum").alias("converted_leads"))
             .where(F.col("total_leads") > 0)
             .select(F.lit(None).cast("string").alias("stage"), F.lit(8).alias("position"),
                     "total_leads", "converted_leads"))
    out = known.unionByName(other).select(
        "stage", F.col("position").cast("int"), F.col("total_leads").cast("bigint"),
        F.col("converted_leads").cast("bigint"))
    return with_rate(out)


def score_calibration(df: DataFrame, bins: int = 10) -> DataFrame:
    """Mean stored probability against observed conversion in equal-width bins."""
    rows = df.where(F.col("conversion_probability").between(0.0, 1.0)
                    & F.col("converted").isin(0, 1))
    binned = rows.withColumn(
        "bin", F.least(F.floor(F.col("conversion_probability") * bins), F.lit(bins - 1)).cast("int"))
    agg = binned.groupBy(F.col("bin").alias("b")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.avg("conversion_probability").alias("mean_probability"),
        F.avg("converted").alias("observed_rate"))
    all_bins = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (F.broadcast(all_bins).join(agg, F.col("bin") == F.col("b"), "left")
            .select("bin", F.coalesce("leads", F.lit(0)).cast("bigint").alias("leads"),
                    "mean_probability", "observed_rate"))


def risk_factor_summary(df: DataFrame) -> DataFrame:
    """Open leads per counselor carrying each risk factor, and those carrying none.

    One aggregation per counselor counts every factor at once; its single
    row per counselor is then stacked into five (factor, leads) rows.
    """
    flagged = df.where(F.col("converted") == 0).withColumn("_risks", risk_factors())
    counts = [F.count_if(F.array_contains("_risks", f)).alias(f"f{i}")
              for i, f in enumerate(RISK_FACTORS)]
    agg = flagged.groupBy("counselor_id").agg(
        *counts, F.count_if(F.size("_risks") == 0).alias("none"))
    entries = [F.struct(F.lit(f).alias("factor"), F.col(f"f{i}").alias("leads"))
               for i, f in enumerate(RISK_FACTORS)]
    entries.append(F.struct(F.lit("none").alias("factor"), F.col("none").alias("leads")))
    return agg.select("counselor_id", F.explode(F.array(*entries)).alias("e")).select(
        "counselor_id", "e.factor", F.col("e.leads").cast("bigint").alias("leads"))


def counselor_workload(df: DataFrame, days: int = 14) -> DataFrame:
    """Each counselor's leads, open leads and stuck open leads, with shares of the totals.

    The totals are a scalar subquery over the same aggregate, so the shares
    need no window over all counselors.
    """
    open_lead = F.col("converted") == 0
    stuck = open_lead & stuck_condition(days)
    per = df.groupBy("counselor_id").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.coalesce(open_lead, F.lit(False))).alias("open_leads"),
        F.count_if(F.coalesce(stuck, F.lit(False))).alias("stuck_open_leads"))
    totals = df.agg(F.count(F.lit(1)).alias("all"),
                    F.count_if(F.coalesce(open_lead, F.lit(False))).alias("open"))
    return per.select(
        "counselor_id", "leads", "open_leads", "stuck_open_leads",
        F.try_divide(F.col("leads").cast("double"), totals.select("all").scalar()).alias("lead_share"),
        F.try_divide(F.col("open_leads").cast("double"), totals.select("open").scalar())
        .alias("open_share"),
        F.try_divide(F.col("stuck_open_leads").cast("double"), F.col("open_leads"))
        .alias("stuck_share"))


def stage_dwell(df: DataFrame, days: int = 14, by: str | None = None) -> DataFrame:
    """Per timed stage: leads with a day count, mean, exact median and 90th percentile, and
    how many exceed the stuck threshold.

    The four stage-day columns are stacked into (stage, days) pairs and
    aggregated in one grouped pass, so the table is scanned once and every
    group is combined map-side before the shuffle. The exact ``percentile``
    buffer holds one entry per distinct day count, which integer day counts
    keep small however many leads there are. NULL counts are left out;
    out-of-range values are kept as stored. With ``by`` (e.g. the counselor)
    the same figures come per value of that column and stage; a value that
    holds a large share of the leads is still combined map-side.
    """
    timed = [(stage, f"days_in_{stage}_stage", pos + 1) for pos, stage in enumerate(FUNNEL_STAGES)
             if f"days_in_{stage}_stage" in df.columns]
    keys = [by] if by else []
    pairs = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.lit(pos).alias("position"),
                 F.col(c).cast("int").alias("days")) for stage, c, pos in timed])).alias("p"))
    d = F.col("p.days")
    return (pairs.groupBy(*keys, F.col("p.stage").alias("stage"),
                          F.col("p.position").alias("position"))
            .agg(F.count(d).alias("leads_with_days"), F.avg(d).alias("mean_days"),
                 F.percentile(d, [0.5, 0.9]).alias("_q"),
                 F.count_if(F.coalesce(d > days, F.lit(False))).alias("over_threshold"))
            .select(*keys, "stage", "position", "leads_with_days", "mean_days",
                    F.col("_q")[0].alias("median_days"), F.col("_q")[1].alias("p90_days"),
                    "over_threshold"))


# Response-time bands in display order: (label, lower bound inclusive, upper bound exclusive).
# The edges are the fast-responder thresholds the feature sets use (2, 5 and 24 hours).
RESPONSE_BANDS = [("0-2h", 0.0, 2.0), ("2-5h", 2.0, 5.0), ("5-24h", 5.0, 24.0),
                  ("24h+", 24.0, None)]
NO_RESPONSE = "no_response"
NEGATIVE_RESPONSE = "negative"


def response_band(hours: Column) -> Column:
    """The band of a response time; NULL or NaN is ``no_response``, below 0 ``negative``."""
    band = F.when(hours.isNull() | F.isnan(hours), F.lit(NO_RESPONSE)).when(
        hours < 0, F.lit(NEGATIVE_RESPONSE))
    for label, low, high in RESPONSE_BANDS:
        band = band.when(hours < high, F.lit(label)) if high is not None else band.otherwise(
            F.lit(label))
    return band


def conversion_by_response_time(df: DataFrame) -> DataFrame:
    """Leads, converted leads and conversion rate per response-time band, every band present.

    One grouped aggregation with partial aggregation. The six bands are a
    literal dimension outer-joined to the aggregate so empty bands show 0
    leads; the aggregate has at most one row per band, so the side Spark
    broadcasts for this join is bounded by construction.
    """
    counts = (df.groupBy(response_band(F.col("response_time_hours").cast("double")).alias("b"))
              .agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.coalesce(F.col("converted") == 1, F.lit(False))).alias("c")))
    labels = [NO_RESPONSE] + [label for label, _, _ in RESPONSE_BANDS] + [NEGATIVE_RESPONSE]
    bands = df.sparkSession.createDataFrame([(label, i + 1) for i, label in enumerate(labels)],
                                            "band string, position int")
    joined = bands.join(counts, F.col("band") == F.col("b"), "left").select(
        "band", "position", F.coalesce("n", F.lit(0)).cast("bigint").alias("total_leads"),
        F.coalesce("c", F.lit(0)).cast("bigint").alias("converted_leads"))
    return with_rate(joined)
