"""Watching leads move through the stages, from the live log of stage changes.

Spark keeps what it must know of every lead as the state of a streaming aggregation and hands
all of it to each micro-batch, so that an alert also comes for a lead that stands still. Times
are microseconds since 1970, read as UTC.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.streaming.totals import put_totals

STUCK_STAGES = ("inquiry", "engagement")
DAY_US = 86_400_000_000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def keyed_state(spark: SparkSession):
    """Start queries in here that keep state for every lead: the RocksDB store holds it outside the Java heap."""
    previous = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, previous)


def _changes(stream: DataFrame) -> DataFrame:
    at = F.unix_micros(F.col("changed_at").cast("timestamp")).alias("at")
    return stream.select("lead_id", "stage", F.struct(at, "change_id", "stage").alias("change"))


def stays(changes: Column) -> Column:
    """A lead's stays, from its changes in order: the change that began each and ``until``, NULL for the last."""
    begun = F.filter(changes, lambda c, i: (i == 0) | (F.get(changes, i - 1)["stage"] != c["stage"]))
    following = F.concat(F.slice(F.transform(begun, lambda c: c["at"]), 2, F.size(begun)), F.array(F.lit(None)))
    return F.arrays_zip(begun.alias("begun"), following.alias("until"))


def alert_stuck_leads(stream: DataFrame, out_dir: str, checkpoint: str, days: int = 14) -> StreamingQuery:
    """Write an alert once a lead has been in an early stage for more than ``days`` days.

    The log must arrive in ``changed_at`` order. Time moves with the log, so an alert comes
    while the lead is still stuck. Repeats of the stage that a lead is in don't begin a new
    stay. A stopped query goes on where it was, and no alert is lost or repeated: a micro-batch
    leaves out what earlier ones wrote, and replaces its own folder when it is run again.
    """
    kind = stream.schema["changed_at"].dataType

    def write(batch: DataFrame, number: int) -> None:
        leads = (batch.select("lead_id", F.array_sort("changes").alias("changes"))
                 .select("lead_id", F.get("changes", F.size("changes") - 1)["at"].alias("last_at"),
                         F.filter(stays(F.col("changes")), lambda s: s["begun"]["stage"].isin(*STUCK_STAGES))
                         .alias("stays")).persist())
        clock = F.lit(leads.agg(F.max("last_at")).first()[0])
        entered = F.timestamp_micros("begun.at").cast(kind)
        alerts = (leads.select("lead_id", F.inline("stays"))
                  .where(F.coalesce("until", clock) > F.col("begun.at") + days * DAY_US)
                  .select("begun.change_id", "lead_id", "begun.stage", entered.alias("entered_at"),
                          (entered + F.make_dt_interval(F.lit(days))).alias("stuck_at")))
        if number > 0:
            earlier = batch.sparkSession.read.parquet(out_dir).where(F.col("batch") < number)
            alerts = alerts.join(earlier.select("change_id"), "change_id", "left_anti")
        put_totals(alerts, number, out_dir)
        leads.unpersist()

    with keyed_state(stream.sparkSession):
        return (_changes(stream).groupBy("lead_id").agg(F.collect_list("change").alias("changes"))
                .writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                .foreachBatch(write).trigger(availableNow=True).start())


def count_leads_by_stage(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Keep a table of how many leads stand in each stage and when one last entered it.

    A lead stands in the stage of its latest change by time, then id, in whatever order the
    changes arrive. Each micro-batch writes the counts as they then stand to ``out_dir``.
    """
    kind = stream.schema["changed_at"].dataType
    # The latest change of every lead, and the latest one into every stage.
    of = F.explode(F.array(F.struct(F.lit(True).alias("lead"), F.col("lead_id").alias("name")),
                           F.struct(F.lit(False).alias("lead"), F.col("stage").alias("name"))))

    def write(batch: DataFrame, number: int) -> None:
        put_totals(batch.groupBy("last.stage").agg(
            F.count_if("of.lead").alias("leads"),
            F.timestamp_micros(F.max("last.at")).cast(kind).alias("last_entered")), number, out_dir)

    with keyed_state(stream.sparkSession):
        return (_changes(stream).select(of.alias("of"), "change").groupBy("of").agg(F.max("change").alias("last"))
                .writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                .foreachBatch(write).trigger(availableNow=True).start())
