"""Running totals over a global order without gathering rows in one task.

A window with an ORDER BY and no PARTITION BY runs on a single task. Here
the rows are range-partitioned on the order instead; each range computes
its local running sums, and a small table of per-range totals (one row per
range) gives the offset to add. The range assignment is checkpointed so
the totals and the rows come from the same assignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.session import shared_dir

_PART = "_range"


def running_totals(df: DataFrame, order: list[Column], values: list[str],
                   num_ranges: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<v>``: the inclusive running sum of each value column over ``order``.

    ``order`` must be a total order (end it with a unique key). Costs one
    range shuffle, one checkpoint and one local shuffle by range; the
    offsets table has ``num_ranges`` rows and is broadcast.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .withColumn(_PART, F.spark_partition_id())
              .checkpoint(eager=True))
    local_w = (Window.partitionBy(_PART).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumns({f"_local_{v}": F.sum(v).over(local_w) for v in values})
    totals = ranged.groupBy(_PART).agg(*[F.sum(v).alias(f"_total_{v}") for v in values])
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PART, *[F.coalesce(F.sum(f"_total_{v}").over(before), F.lit(0))
                                     .alias(f"_offset_{v}") for v in values])
    out = local.join(F.broadcast(offsets), _PART)
    out = out.withColumns({f"{prefix}{v}": F.col(f"_local_{v}") + F.col(f"_offset_{v}")
                           for v in values})
    return out.drop(_PART, *[f"_local_{v}" for v in values], *[f"_offset_{v}" for v in values])
