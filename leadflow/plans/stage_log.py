"""Jobs over the log of stage changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.times import time_literal
from leadflow.operators import stage_log
from leadflow.schema import STAGE_DAY_COLUMNS
from leadflow.session import shared_dir
from leadflow.sources import snapshots
from leadflow.sources.tables import read_leads, read_table, table_path


def refresh_stage_days(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                       snapshot_root: str | None = None, input_path: str | None = None) -> DataFrame:
    """Bring stored leads' stages and stage days up to date and store them as a new version.

    ``as_of`` is by default the time of the last logged change; ``input_path`` names a stored
    table to start from other than the data folder's. The returned leads carry ``snapshot_path``
    and ``total_changed``, the number of leads whose stage or counters changed.
    """
    changes = read_table(spark, data_dir, "stage_changes")
    if as_of is None:
        as_of = changes.agg(F.max("changed_at")).first()[0]
    version = snapshots.first_version(spark, input_path or table_path(data_dir, "crm_leads"), snapshot_root)
    until = time_literal(as_of, changes.schema["changed_at"].dataType)
    refreshed = stage_log.refreshed_leads(read_leads(spark, version), changes, until)
    merge = snapshots.merge_leads(spark, version, refreshed.where("changed").select(
        "lead_id", "current_stage", *STAGE_DAY_COLUMNS))
    print(f"stage refresh: {merge.changed} leads changed stage or a counter")
    out = read_leads(spark, merge.version)
    out.snapshot_path, out.total_changed = merge.version, merge.changed
    return out


def stage_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many leads reached each funnel stage, went on from it, and how long that took."""
    shared_dir(spark)
    return stage_log.stage_progression(read_table(spark, data_dir, "stage_changes"),
                                       read_table(spark, data_dir, "funnel_stages"))


REFRESH_STAGE_DAYS_SQL = """
WITH stays AS (
  SELECT lead_id, stage, changed_at, change_id,
         epoch_us(coalesce(lead(changed_at) OVER w, (SELECT max(changed_at) FROM stage_changes)))
           - epoch_us(changed_at) AS stay
  FROM stage_changes WINDOW w AS (PARTITION BY lead_id ORDER BY changed_at, change_id)),
logged AS (
  SELECT lead_id, arg_max(stage, (changed_at, change_id)) AS stage,
         coalesce(sum(stay) FILTER (stage = 'inquiry'), 0) // 86400000000 AS inquiry,
         coalesce(sum(stay) FILTER (stage = 'engagement'), 0) // 86400000000 AS engagement,
         coalesce(sum(stay) FILTER (stage = 'application'), 0) // 86400000000 AS application,
         coalesce(sum(stay) FILTER (stage = 'verification'), 0) // 86400000000 AS verification
  FROM stays GROUP BY lead_id)
SELECT c.* REPLACE (
  CASE WHEN g.lead_id IS NULL THEN c.current_stage ELSE g.stage END AS current_stage,
  CAST(CASE WHEN g.lead_id IS NULL THEN days_in_inquiry_stage ELSE inquiry END AS INTEGER)
    AS days_in_inquiry_stage,
  CAST(CASE WHEN g.lead_id IS NULL THEN days_in_engagement_stage ELSE engagement END AS INTEGER)
    AS days_in_engagement_stage,
  CAST(CASE WHEN g.lead_id IS NULL THEN days_in_application_stage ELSE application END AS INTEGER)
    AS days_in_application_stage,
  CAST(CASE WHEN g.lead_id IS NULL THEN days_in_verification_stage ELSE verification END AS INTEGER)
    AS days_in_verification_stage)
FROM crm_leads c LEFT JOIN logged g ON c.lead_id = g.lead_id
"""

STAGE_PROGRESSION_SQL = """
WITH c AS (SELECT lead_id, position, changed_at, change_id FROM stage_changes JOIN funnel_stages USING (stage)),
e AS (SELECT lead_id, position, min((changed_at, change_id)) AS entered FROM c GROUP BY ALL),
m AS (SELECT e.lead_id, e.position, e.entered[1] AS entered_at, min(c.changed_at) AS left_at
      FROM e LEFT JOIN c ON c.lead_id = e.lead_id AND c.position > e.position
                        AND (c.changed_at, c.change_id) > e.entered
      GROUP BY ALL)
SELECT f.stage, f.position, count(m.lead_id) AS entered, count(m.left_at) AS advanced,
       CASE WHEN count(m.lead_id) = 0 THEN 0.0
            ELSE count(m.left_at) * 100.0 / count(m.lead_id) END AS advance_rate,
       median((epoch_us(m.left_at) - epoch_us(m.entered_at)) / 86400000000.0) AS median_days
FROM funnel_stages f LEFT JOIN m ON m.position = f.position GROUP BY f.stage, f.position
"""
