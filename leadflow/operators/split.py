"""An exact, repeatable stratified train/test split.

The test side has ceil(test_size * n) rows, shared among the label values
by largest remainder. Within a label, rows are ordered by a seeded hash of
the lead id, so the same seed and data give the same split whatever the
partitioning. The hash's top 16 bits form ordered buckets: counting rows per
(label, bucket) locates the one boundary bucket of each label, and only the
rows of that bucket are ranked; every other row is decided by a broadcast
lookup, without shuffling the table.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def class_quotas(class_sizes: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per label: ceil(test_size * n) shared by largest remainder.

    Exact decimal arithmetic; remainder ties go to the smaller label.
    """
    frac = Decimal(str(test_size))
    n = sum(class_sizes.values())
    total = math.ceil(frac * n)
    exact = {k: frac * v for k, v in class_sizes.items()}
    quotas = {k: int(math.floor(x)) for k, x in exact.items()}
    left = total - sum(quotas.values())
    for k in sorted(class_sizes, key=lambda k: (-(exact[k] - quotas[k]), k))[:left]:
        quotas[k] += 1
    return quotas


def stratified_split(df: DataFrame, label: str = "converted", key: str = "lead_id",
                     test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test') to every row with a non-null label."""
    rows = df.where(F.col(label).isNotNull()).withColumns({
        "_h": F.xxhash64(F.lit(seed), F.col(key))})
    rows = rows.withColumn("_bucket", F.shiftright(F.col("_h"), 64 - BUCKET_BITS))
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not sizes:
        return rows.drop("_h", "_bucket").withColumn("split", F.lit(None).cast("string"))
    quotas = class_quotas(sizes, test_size)
    spark = df.sparkSession
    quota_df = spark.createDataFrame([(k, v) for k, v in quotas.items()],
                                     f"{label} {df.schema[label].dataType.simpleString()}, _quota long")
    per_bucket = rows.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (per_bucket.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
               .join(F.broadcast(quota_df), label)
               .select(label, "_bucket",
                       F.when(F.col("_before") + F.col("_n") <= F.col("_quota"), "test")
                        .when(F.col("_before") >= F.col("_quota"), "train")
                        .alias("_decided"),
                       (F.col("_quota") - F.col("_before")).alias("_take")))
    # At most (labels x 2^16) rows: a bounded table, safe to broadcast.
    tagged = rows.join(F.broadcast(buckets), [label, "_bucket"])
    decided = tagged.where(F.col("_decided").isNotNull()).withColumn("split", F.col("_decided"))
    rank_w = Window.partitionBy(label, "_bucket").orderBy("_h", key)
    boundary = (tagged.where(F.col("_decided").isNull())
                .withColumn("_r", F.row_number().over(rank_w))
                .withColumn("split", F.when(F.col("_r") <= F.col("_take"), "test").otherwise("train"))
                .drop("_r"))
    return decided.unionByName(boundary).drop("_h", "_bucket", "_decided", "_take")
