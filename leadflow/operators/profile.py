"""Profiles of the stored lead table: shape, missing values, statistics, domains.

Each profile is one aggregation over the table, computing every column's
figures in a single scan, then reshaped from one wide row into one row per
column or check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.operators.quantiles import exact_quantiles
from leadflow.schema import CONTACT_COUNTERS, FUNNEL_STAGES, SOURCE_QUALITY, STAGE_DAY_COLUMNS

NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType,
           T.DecimalType)


def missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN in a floating-point column."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present_value(df: DataFrame, name: str) -> Column:
    """The value as a double when present (not NULL, not NaN), else NULL."""
    return F.when(~missing(df, name), F.col(name).cast("double"))


def explore(df: DataFrame) -> DataFrame:
    """Type, null count and summary statistics per column, in table order.

    Quantiles are exact with linear interpolation (see ``quantiles``); the
    other figures come from one aggregation over the table.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    numeric = []
    for i, field in enumerate(df.schema.fields):
        name = field.name
        aggs.append(F.count_if(missing(df, name)).alias(f"n{i}"))
        if isinstance(field.dataType, NUMERIC):
            numeric.append(i)
            v = present_value(df, name)
            aggs += [F.count(v).alias(f"c{i}"), F.avg(v).alias(f"m{i}"),
                     F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"),
                     F.max(v).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    names = [df.schema.fields[i].name for i in numeric]
    found = exact_quantiles(df, names, [0.25, 0.5, 0.75])
    entries = []
    for i, field in enumerate(df.schema.fields):
        num = i in numeric
        def stat(prefix: str, i: int = i, num: bool = num) -> Column:
            return F.col(f"{prefix}{i}") if num else F.lit(None)
        q = [F.lit(x).cast("double") for x in found[field.name]] if num else F.lit(None)
        entries.append(F.struct(
            F.lit(i + 1).alias("position"), F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("row_count").alias("row_count"), F.col(f"n{i}").cast("bigint").alias("null_count"),
            stat("c").cast("bigint").alias("value_count"), stat("m").cast("double").alias("mean"),
            stat("s").cast("double").alias("std"), stat("lo").cast("double").alias("min"),
            (q[0] if num else q).cast("double").alias("q25"),
            (q[1] if num else q).cast("double").alias("q50"),
            (q[2] if num else q).cast("double").alias("q75"),
            stat("hi").cast("double").alias("max")))
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def profile_nulls(df: DataFrame) -> DataFrame:
    """Missing values per column in table order, and a TOTAL row."""
    names = df.columns
    wide = df.agg(*[F.count_if(missing(df, n)).alias(f"n{i}") for i, n in enumerate(names)])
    total = sum((F.col(f"n{i}") for i in range(len(names))), F.lit(0))
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("column_name"),
                        F.col(f"n{i}").cast("bigint").alias("null_count"))
               for i, n in enumerate(names)]
    entries.append(F.struct(F.lit(len(names) + 1).alias("position"), F.lit("TOTAL").alias("column_name"),
                            total.cast("bigint").alias("null_count")))
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def quality_checks() -> list[tuple[str, Column]]:
    """Named conditions a stored lead breaks when outside the assumed domain."""
    date = F.col("created_date")
    negative = None
    for c in CONTACT_COUNTERS + ["days_since_last_interaction"] + STAGE_DAY_COLUMNS:
        cond = F.col(c) < 0
        negative = cond if negative is None else (negative | cond)
    converted, days = F.col("converted"), F.col("days_to_convert")
    form = F.col("form_completion_percentage")
    return [
        ("created_date_format",
         date.isNotNull() & ~date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?$")),
        ("created_date_null", date.isNull()),
        ("source_domain", F.coalesce(~F.col("source").isin(*SOURCE_QUALITY), F.lit(True))),
        ("stage_domain", F.coalesce(~F.col("current_stage").isin(*FUNNEL_STAGES), F.lit(True))),
        ("counselor_format", F.coalesce(~F.col("counselor_id").rlike(r"^C[0-9]{3}$"), F.lit(True))),
        ("form_range", F.coalesce(~form.between(0, 100), F.lit(True))),
        ("negative_counter", F.coalesce(negative, F.lit(False))),
        ("converted_domain", F.coalesce(~converted.isin(0, 1), F.lit(True))),
        ("days_to_convert_mismatch",
         ((converted == 1) & days.isNull()) | ((converted == 0) & days.isNotNull())),
    ]


def quality_report(df: DataFrame) -> DataFrame:
    """Rows failing each domain check, one row per check."""
    checks = quality_checks()
    wide = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"k{i}")
                    for i, (_, cond) in enumerate(checks)])
    entries = [F.struct(F.lit(name).alias("check_name"), F.col(f"k{i}").cast("bigint").alias("bad_rows"))
               for i, (name, _) in enumerate(checks)]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def stats_summary(df: DataFrame) -> DataFrame:
    """Lead count, converted count, rate and exact distinct sources and cities."""
    total = F.count(F.lit(1))
    converted = F.count_if(F.col("converted") == 1)
    return df.agg(
        total.alias("total_leads"), converted.alias("total_converted"),
        F.coalesce(F.try_divide(converted * 100.0, total), F.lit(0.0)).cast("double").alias("conversion_rate"),
        F.count_distinct("source").alias("distinct_sources"),
        F.count_distinct("city").alias("distinct_cities"))


QUANTILE_PROBABILITIES = [0.25, 0.5, 0.75, 0.9, 0.99]


def approx_quantiles(df: DataFrame, column: str, probabilities: list[float] | None = None,
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch); error at most n/accuracy ranks."""
    probabilities = probabilities or QUANTILE_PROBABILITIES
    v = present_value(df, column)
    wide = df.agg(F.percentile_approx(v, probabilities, accuracy).alias("q"), F.count(v).alias("n"))
    entries = [F.struct(F.lit(p).alias("p"), F.col("q")[i].alias("value"),
                        F.col("n").alias("value_count")) for i, p in enumerate(probabilities)]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def approx_distinct(df: DataFrame, columns: list[str], rsd: float = 0.01,
                    exact_below: int = 1000) -> DataFrame:
    """Distinct non-null values per column, estimated with HyperLogLog++.

    The columns are stacked into (column, value) pairs and one grouped
    aggregation keeps one sketch per column, which keeps the aggregation
    buffer small. Columns whose estimate is small are then counted exactly
    from the same pairs (partial aggregation ships few values), so small
    domains are exact.
    """
    spark = df.sparkSession
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("p")).select("p.*")
    est = {r.column_name: r.n for r in pairs.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).alias("n")).collect()}
    small = [c for c in columns if est.get(c, 0) < exact_below]
    exact: dict[str, int] = {}
    if small:
        counted = (pairs.where(F.col("column_name").isin(*small) & F.col("value").isNotNull())
                   .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
        exact = {r.column_name: r.n for r in
                 counted.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(c, int(exact.get(c, 0) if c in small else est.get(c, 0))) for c in columns]
    return spark.createDataFrame(rows, "column_name string, distinct_values bigint")


def approx_group_median(df: DataFrame, group: str, column: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median of ``column`` per group with at least one value."""
    v = present_value(df, column)
    return (df.groupBy(group)
            .agg(F.count(F.lit(1)).alias("leads"), F.count(v).alias("responded"),
                 F.percentile_approx(v, 0.5, accuracy).alias("median_response"))
            .where(F.col("responded") > 0))
