"""Jobs over the stage-change log, request drift and the lead history; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from leadflow.operators.drift import field_drift
from leadflow.plans import stage_log, uploads
from leadflow.schema import UPLOAD_NAMES

DAY = dt.timedelta(days=1)
START = dt.datetime(2025, 1, 1)
CHANGES = "change_id bigint, lead_id string, changed_at timestamp_ntz, stage string"


def test_refresh_of_refreshed_leads_changes_nothing(spark, sf001):
    first = stage_log.refresh_stage_days(spark, sf001)
    again = stage_log.refresh_stage_days(spark, sf001, input_path=first.snapshot_path)
    assert first.total_changed > 0 and again.total_changed == 0
    assert again.exceptAll(first).isEmpty() and first.exceptAll(again).isEmpty()


def _append(spark, path, rows):
    spark.createDataFrame(rows, CHANGES).coalesce(1).write.mode("append").parquet(str(path))


def test_drift_is_one_for_disjoint_values_and_null_without_values(spark):
    schema = "t string, x int, y double"
    old = spark.createDataFrame([("a", 1, 1.0), ("a", 2, float("nan")), (None, 3, None)], schema)
    new = spark.createDataFrame([("b", 2, None), ("a", 3, None)], schema)
    got = {r.feature: r[1:] for r in field_drift(old, new, ["t"], ["x", "y"]).collect()}
    assert got["t"] == (1 / 3, 0.0, 0.5)
    assert got["x"][:2] == (0.0, 0.0) and abs(got["x"][2] - 1 / 3) < 1e-12
    assert got["y"] == (2 / 3, 1.0, None)
    none = field_drift(old.limit(0), new, ["t"], ["x"]).collect()
    assert {(r.old_missing, r.distance) for r in none} == {(None, None)}


def test_history_ends_with_the_last_accepted_file(spark, sf001):
    current = uploads.lead_history(spark, sf001).where("valid_to IS NULL").select(*UPLOAD_NAMES)
    last = (uploads.upload_file_report(spark, sf001).where("status = 'accepted'")
            .orderBy("uploaded_at", "upload_id").collect()[-1].upload_id)
    loaded = uploads.upload_leads(spark, sf001, last).select(*UPLOAD_NAMES)
    assert not loaded.isEmpty()
    assert current.exceptAll(loaded).isEmpty() and loaded.exceptAll(current).isEmpty()
