"""Exact, interpolated quantiles that stay distributed for any number of values.

Spark's exact ``percentile`` keeps one buffer entry per distinct value and
merges all of them in the final task, which is fine for a column with a
bounded domain but not for one with billions of distinct values. Here a
cheap HyperLogLog pass first measures each column: columns with a bounded
number of distinct values use ``percentile``; the others count rows per
distinct value, rank those values range by range (``running_totals``) and
fetch only the values at the wanted ranks.

The quantile at probability p is the value at 0-based position p * (n - 1)
of the sorted values, interpolated linearly between the closest ranks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.operators.ordering import running_totals

# Above this many distinct values a column's quantiles are ranked range by
# range instead of in one percentile buffer.
PERCENTILE_BUFFER_LIMIT = 200_000


def _present(df: DataFrame, name: str):
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return F.when(~(c.isNull() | F.isnan(c)), c.cast("double"))
    return c.cast("double")


def exact_quantiles(df: DataFrame, columns: list[str], probabilities: list[float],
                    buffer_limit: int = PERCENTILE_BUFFER_LIMIT) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of each column's non-null, non-NaN values.

    Returns ``{column: [value per probability]}``; a column without values
    gets NULLs.
    """
    if not columns:
        return {}
    sizes = df.agg(*[F.approx_count_distinct(_present(df, c), 0.05).alias(c)
                     for c in columns]).first()
    small = [c for c in columns if sizes[c] <= buffer_limit]
    large = [c for c in columns if sizes[c] > buffer_limit]
    out: dict[str, list[float | None]] = {}
    if small:
        row = df.agg(*[F.percentile(_present(df, c), probabilities).alias(c) for c in small]).first()
        for c in small:
            out[c] = list(row[c]) if row[c] is not None else [None] * len(probabilities)
    if large:
        out.update(_ranked_quantiles(df, large, probabilities))
    return out


def _ranked_quantiles(df: DataFrame, columns: list[str], probabilities: list[float]
                      ) -> dict[str, list[float | None]]:
    pairs = (df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), _present(df, c).alias("value")) for c in columns]))
        .alias("p")).select("p.*").where(F.col("value").isNotNull()))
    counts = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(counts, [F.col("column").asc(), F.col("value").asc()], ["n"])
    spans = {r.column: (r.start, r.total) for r in ranked.groupBy("column").agg(
        F.min(F.col("cum_n") - F.col("n")).alias("start"), F.sum("n").alias("total")).collect()}
    wanted = []
    for c in columns:
        if c not in spans:
            continue
        start, total = spans[c]
        for p in probabilities:
            pos = p * (total - 1)
            for k in {math.floor(pos), math.ceil(pos)}:
                wanted.append((c, start + k))
    values: dict[tuple[str, int], float] = {}
    if wanted:
        targets = df.sparkSession.createDataFrame(wanted, "column string, rank long")
        hits = (ranked.join(F.broadcast(targets), "column")
                .where((F.col("cum_n") - F.col("n") <= F.col("rank")) & (F.col("rank") < F.col("cum_n")))
                .select("column", "rank", "value"))
        values = {(r.column, r.rank): r.value for r in hits.collect()}
    out: dict[str, list[float | None]] = {}
    for c in columns:
        if c not in spans:
            out[c] = [None] * len(probabilities)
            continue
        start, total = spans[c]
        result = []
        for p in probabilities:
            pos = p * (total - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            a, b = values[(c, start + lo)], values[(c, start + hi)]
            result.append(a + (b - a) * (pos - lo))
        out[c] = result
    return out


def exact_median(df: DataFrame, column: str) -> float | None:
    """The exact median of a column's non-null, non-NaN values (None when there are none)."""
    return exact_quantiles(df, [column], [0.5])[column][0]
