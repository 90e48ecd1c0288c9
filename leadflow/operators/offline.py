"""Offline conversion statistics: overall rate, rate tables and time to convert.

These follow the analysis scripts' conventions: a NULL group is left out,
rates are rounded to two places half-to-even (as pandas rounds doubles), and
the time-to-convert figures cover converted leads only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.operators.quantiles import exact_median
from leadflow.operators.reports import add_position


def round2(c: Column) -> Column:
    """Round a double to 2 places, halves to even on the binary value."""
    return F.rint(c * 100.0) / 100.0


def overall_conversion(df: DataFrame) -> DataFrame:
    """Lead count, converted and unconverted counts and the conversion percentage."""
    converted = F.coalesce(F.sum("converted"), F.lit(0)).cast("bigint")
    return df.agg(
        F.count(F.lit(1)).alias("total_leads"),
        converted.alias("converted"),
        (F.count(F.lit(1)) - converted).alias("not_converted"),
        (F.avg("converted") * 100.0).alias("conversion_rate"))


def conversion_table(df: DataFrame, by: str) -> DataFrame:
    """Leads with a label, conversions and the rounded rate per non-null ``by`` value."""
    agg = (df.where(F.col(by).isNotNull()).groupBy(by)
           .agg(F.count("converted").alias("total"),
                F.sum("converted").cast("bigint").alias("converted")))
    agg = agg.withColumn("conversion_rate", round2(F.try_divide(
        F.col("converted").cast("double") * 100.0, F.col("total"))))
    return add_position(agg, F.col("conversion_rate").desc_nulls_last(), F.col(by).asc())


def time_to_convert_stats(df: DataFrame) -> DataFrame:
    """Count, mean, min, max and exact median of days to convert among converted leads."""
    days = F.col("days_to_convert")
    converted = df.where(F.col("converted") == 1)
    median = exact_median(converted, "days_to_convert")
    return converted.agg(
        F.count(F.lit(1)).alias("converted_leads"), F.count(days).alias("value_count"),
        F.avg(days).alias("mean"), F.min(days).alias("min"), F.max(days).alias("max"),
        F.lit(median).cast("double").alias("median"))


# Left-open, right-closed 15-day buckets of days to convert and their labels.
DAY_BUCKETS = [(0, 15, "0-15d"), (15, 30, "16-30d"), (30, 45, "31-45d"), (45, 60, "46-60d"),
               (60, 75, "61-75d"), (75, 90, "76-90d")]


def days_bucket(c: Column) -> Column:
    """The bucket label of a days-to-convert value; 0 or less and over 90 get none."""
    expr = None
    for low, high, label in DAY_BUCKETS:
        cond = (c > low) & (c <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def time_to_convert_histogram(df: DataFrame) -> DataFrame:
    """Counts of converted leads per 15-day bucket, all six buckets present."""
    counts = (df.where((F.col("converted") == 1) & F.col("days_to_convert").isNotNull())
              .groupBy(days_bucket(F.col("days_to_convert")).alias("b"))
              .agg(F.count(F.lit(1)).alias("n")))
    buckets = df.sparkSession.createDataFrame(
        [(label, i + 1) for i, (_, _, label) in enumerate(DAY_BUCKETS)], "bucket string, position int")
    return (F.broadcast(buckets).join(counts, F.col("bucket") == F.col("b"), "left")
            .select("bucket", "position", F.coalesce("n", F.lit(0)).cast("bigint").alias("count")))


def time_to_convert_by_source(df: DataFrame) -> DataFrame:
    """Days-to-convert count, mean, min and max per source, fastest source first."""
    days = F.col("days_to_convert")
    agg = (df.where((F.col("converted") == 1) & F.col("source").isNotNull())
           .groupBy("source")
           .agg(F.count(days).alias("count"), F.avg(days).alias("raw_mean"),
                F.min(days).alias("raw_min"), F.max(days).alias("raw_max")))
    ranked = add_position(agg, F.col("raw_mean").asc_nulls_last(), F.col("source").asc())
    return ranked.select("source", "count", round2(F.col("raw_mean")).alias("mean"),
                         round2(F.col("raw_min")).alias("min"),
                         round2(F.col("raw_max")).alias("max"), "position")


def class_balance(split: DataFrame, label: str = "converted") -> DataFrame:
    """Class sizes and positive rate of the whole set and of each split side.

    ``split`` has one row per labelled lead with a ``split`` column. One
    aggregation over (side, label) feeds both the per-label rows and the
    per-side totals, which are then derived from that small result.
    """
    per_label = split.groupBy("split", label).agg(F.count(F.lit(1)).alias("rows"))
    whole = per_label.groupBy(label).agg(F.sum("rows").alias("rows")).withColumn("split", F.lit("all"))
    labels = per_label.unionByName(whole.select("split", label, "rows"))
    sides = labels.groupBy("split").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum(F.when(F.col(label) == 1, F.col("rows")).otherwise(0)).cast("bigint").alias("positives"))
    sides = sides.withColumn("positive_rate", F.col("positives") * 100.0 / F.col("rows"))
    return (labels.select("split", F.col(label).cast("int").alias("label"),
                          F.col("rows").cast("bigint"), F.lit(None).cast("bigint").alias("positives"),
                          F.lit(None).cast("double").alias("positive_rate"))
            .unionByName(sides.select("split", F.lit(None).cast("int").alias("label"), "rows",
                                      "positives", "positive_rate")))
