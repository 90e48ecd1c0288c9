"""Upload verdicts, repeated keys, loading and the diff against the stored table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadflow.plans import uploads as upload_jobs
from leadflow.schema import UPLOAD_NAMES
from tests.oracle import assert_same


def test_file_report_matches_sql(spark, sf001):
    assert_same(upload_jobs.upload_file_report(spark, sf001), sf001,
                upload_jobs.UPLOAD_FILE_REPORT_SQL)


def test_duplicate_ids_match_sql(spark, sf001):
    assert_same(upload_jobs.duplicate_lead_ids(spark, sf001), sf001,
                upload_jobs.DUPLICATE_LEAD_IDS_SQL)


def _line(upload_id, line_no, lead_id, **overrides):
    row = {n: "1" for n in UPLOAD_NAMES}
    row.update(lead_id=lead_id, created_date="2024-01-01", source="referral",
               course_interest="B.Tech CS", city="Chennai", current_stage="inquiry",
               counselor_id="C001", response_time_hours="1.5", days_to_convert="")
    row.update(overrides)
    return {"upload_id": upload_id, "line_no": line_no, **row}


def _frames(spark, lines, headers):
    schema = "upload_id bigint, line_no int, " + ", ".join(f"{n} string" for n in UPLOAD_NAMES)
    line_df = spark.createDataFrame([[ln[k] for k in ["upload_id", "line_no"] + UPLOAD_NAMES]
                                     for ln in lines], schema)
    files = spark.createDataFrame(
        [(uid, dt.datetime(2025, 1, uid), f"f{uid}.csv", h) for uid, h in headers],
        "upload_id bigint, uploaded_at timestamp_ntz, file_name string, header string")
    return files, line_df


FULL = " , ".join(UPLOAD_NAMES)


def test_upload_job_on_tables(spark, sf001):
    out = upload_jobs.upload_leads(spark, sf001)
    result = out.upload_result
    if result.status == "accepted":
        assert out.count() == result.total_inserted
    else:
        assert out.count() == 0
    assert out.columns[-1] == "conversion_probability"
    assert out.select(F.count_if(F.col("conversion_probability").isNotNull())).first()[0] == 0


def _write_csv(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_upload_history_counts_add_up(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/crm_leads.parquet").count()
    for r in upload_jobs.upload_history_report(spark, sf001).collect():
        assert r.leads == r.new_leads + r.changed_leads + r.unchanged_leads
        assert r.removed_leads == stored - r.changed_leads - r.unchanged_leads
        assert 0 <= r.seen_before <= r.leads


def test_line_faults_match_sql_and_verdicts(spark, sf001):
    faults = upload_jobs.upload_line_errors(spark, sf001)
    assert_same(faults, sf001, upload_jobs.UPLOAD_LINE_ERRORS_SQL)
    rejected = upload_jobs.upload_file_report(spark, sf001).where("status = 'rejected'")
    assert {r.upload_id for r in faults.select("upload_id").collect()} == {r.upload_id for r in rejected.collect()}
