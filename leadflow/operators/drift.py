"""How far two tables' values of the same fields lie apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.operators.ordering import running_totals

_SIDES = ("old", "new")


def field_drift(old: DataFrame, new: DataFrame, texts: list[str], numbers: list[str]) -> DataFrame:
    """Per field, the share of missing values on each side and the distance of the others.

    The distance is the total variation distance for texts and the largest gap between the
    cumulative shares for numbers: 0 for equal distributions, 1 for values that don't overlap,
    NULL if a side has no values. NaN counts as missing. Rows are first counted per field and
    value, so frequent values cost one row per task, and the cumulative shares come from
    running totals over ranges of values.
    """
    def entry(name: str) -> Column:
        number = F.col(name).cast("double") if name in numbers else F.lit(None).cast("double")
        return F.struct(F.lit(name).alias("feature"),
                        (F.col(name) if name in texts else F.lit(None)).cast("string").alias("text"),
                        F.when(~F.isnan(number), number).alias("number"))

    def stacked(rows: DataFrame, side: str) -> DataFrame:
        return (rows.select(F.explode(F.array(*[entry(n) for n in texts + numbers])).alias("e"))
                .select("e.*", *[F.lit(int(side == s)).alias(s) for s in _SIDES]))

    counts = (stacked(old, "old").unionByName(stacked(new, "new"))
              .groupBy("feature", "text", "number").agg(*[F.sum(s).alias(s) for s in _SIDES])
              .checkpoint())
    present = F.col("text").isNotNull() | F.col("number").isNotNull()
    totals = counts.groupBy("feature").agg(
        *[F.sum(s).alias(f"{s}_rows") for s in _SIDES],
        *[F.coalesce(F.sum(F.when(present, F.col(s))), F.lit(0)).alias(f"{s}_values") for s in _SIDES])

    def gap(old_count: Column, new_count: Column) -> Column:
        return F.abs(F.try_divide(old_count, F.col("old_values"))
                     - F.try_divide(new_count, F.col("new_values")))

    text_distance = (counts.where(F.col("text").isNotNull()).join(totals, "feature")
                     .groupBy("feature").agg((F.sum(gap(F.col("old"), F.col("new"))) / 2).alias("distance")))
    ranked = running_totals(counts.where(F.col("number").isNotNull()).drop("text"),
                            [F.col("feature").asc(), F.col("number").asc()], list(_SIDES))
    # The totals run over all fields; a field's own begin where the field before it ends.
    starts = ranked.groupBy("feature").agg(
        *[F.min(F.col(f"cum_{s}") - F.col(s)).alias(f"{s}_start") for s in _SIDES])
    number_distance = (ranked.join(starts.join(totals, "feature"), "feature").groupBy("feature")
                       .agg(F.max(gap(F.col("cum_old") - F.col("old_start"),
                                      F.col("cum_new") - F.col("new_start"))).alias("distance")))
    features = old.sparkSession.createDataFrame([(n,) for n in texts + numbers], "feature string")
    missing = [F.try_divide(F.col(f"{s}_rows") - F.col(f"{s}_values"), F.col(f"{s}_rows"))
               .alias(f"{s}_missing") for s in _SIDES]
    return (features.join(totals, "feature", "left")
            .join(text_distance.unionByName(number_distance), "feature", "left")
            .select("feature", *missing, "distance"))
