"""Upload jobs: per-file verdicts, repeated keys, loading and the upload diff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.session import new_run_dir, shared_dir
from leadflow.sources import history, uploads
from leadflow.sources.tables import leads, read_leads, read_table


def upload_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict, line count and first broken rule for every uploaded file."""
    return uploads.file_verdicts(read_table(spark, data_dir, "upload_files"),
                                 read_table(spark, data_dir, "lead_uploads"))


def upload_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fault of every uploaded file by line and column, so that a file can be mended in one go."""
    return uploads.line_faults(read_table(spark, data_dir, "upload_files"),
                               read_table(spark, data_dir, "lead_uploads"))


def duplicate_lead_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead ids repeated on several lines of one uploaded file."""
    return uploads.duplicate_keys(read_table(spark, data_dir, "lead_uploads"))


def upload_leads(spark: SparkSession, data_dir: str, upload_id: int | None = None,
                 snapshot_root: str | None = None) -> DataFrame:
    """Validate one uploaded file and, if it passes, return the new stored table.

    The accepted rows are written as a new snapshot under ``snapshot_root``
    (by default the shared working folder); a rejected file returns no rows
    and writes nothing. The load's outcome is attached to the returned
    frame as ``upload_result``.
    """
    root = snapshot_root or f"{shared_dir(spark)}/snapshots/crm_leads"
    result = uploads.load_upload(spark, read_table(spark, data_dir, "upload_files"),
                                 read_table(spark, data_dir, "lead_uploads"), root, upload_id)
    out = read_leads(spark, result.snapshot_path) if result.snapshot_path else uploads.empty_leads(spark)
    out.upload_result = result
    return out


def upload_vs_snapshot_diff(spark: SparkSession, data_dir: str,
                            upload_id: int | None = None) -> DataFrame:
    """New, changed, unchanged and removed leads if a file replaced the stored table."""
    files = read_table(spark, data_dir, "upload_files")
    if upload_id is None:
        upload_id = uploads.latest_upload_id(files)
    lines = read_table(spark, data_dir, "lead_uploads").where(F.col("upload_id") == F.lit(upload_id))
    return uploads.diff_against_stored(lines, leads(spark, data_dir))


def upload_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded file with its new, changed, unchanged and removed lead counts.

    Each file is compared with the stored lead table; ``seen_before`` counts
    the file's leads that an earlier upload already carried.
    """
    return uploads.upload_history(read_table(spark, data_dir, "upload_files"),
                                  read_table(spark, data_dir, "lead_uploads"),
                                  leads(spark, data_dir))


def lead_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version that uploads gave each lead, with its span of time, and return them.

    ``history.leads_as_of`` reads the lead table of any time from the result.
    """
    out_dir = out_dir or new_run_dir(spark, "lead_history")
    history.lead_versions(read_table(spark, data_dir, "upload_files"),
                          read_table(spark, data_dir, "lead_uploads")).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


_MISSING = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A')"
_INTS = ["total_calls", "total_whatsapp_messages", "total_emails", "email_opened",
         "whatsapp_replied", "form_completion_percentage", "days_since_last_interaction",
         "days_in_inquiry_stage", "days_in_engagement_stage", "days_in_application_stage",
         "days_in_verification_stage", "converted"]
_NAMES = ["lead_id", "created_date", "source", "course_interest", "city"] + _INTS[:6] + [
    "response_time_hours", "days_since_last_interaction", "current_stage",
    "days_in_inquiry_stage", "days_in_engagement_stage", "days_in_application_stage",
    "days_in_verification_stage", "counselor_id", "converted", "days_to_convert"]
_NUM = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _bad_int_sql(c: str) -> str:
    return (f"({c} IS NULL OR {c} IN {_MISSING} OR NOT regexp_matches({c}, '{_NUM}') "
            f"OR TRY_CAST(TRY_CAST(trim({c}) AS DOUBLE) AS INTEGER) IS NULL)")


UPLOAD_FILE_REPORT_SQL = f"""
WITH h AS (SELECT upload_id, list_transform(string_split(header, ','), lambda x: trim(x, ' ')) AS names
           FROM upload_files),
mc AS (SELECT upload_id,
              len(list_filter([{', '.join(repr(n) for n in _NAMES)}], lambda n: NOT list_contains(names, n)))
                > 0 AS missing_columns FROM h),
pf AS (SELECT upload_id, count(*) AS data_lines,
              bool_or(lead_id IS NULL OR lead_id IN {_MISSING}) AS missing_key,
              bool_or({' OR '.join(_bad_int_sql(c) for c in _INTS)}) AS bad_integer
       FROM lead_uploads GROUP BY upload_id),
rk AS (SELECT DISTINCT upload_id FROM (SELECT upload_id, lead_id FROM lead_uploads
       WHERE lead_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) d),
v AS (SELECT f.upload_id, f.file_name, f.uploaded_at, coalesce(pf.data_lines, 0) AS data_lines,
             CASE WHEN mc.missing_columns THEN 'missing_columns'
                  WHEN coalesce(pf.missing_key, false) THEN 'missing_key'
                  WHEN rk.upload_id IS NOT NULL THEN 'repeated_key'
                  WHEN coalesce(pf.bad_integer, false) THEN 'bad_integer' END AS reason
      FROM upload_files f JOIN mc USING (upload_id) LEFT JOIN pf USING (upload_id)
      LEFT JOIN rk ON rk.upload_id = f.upload_id)
SELECT upload_id, file_name, uploaded_at, CAST(data_lines AS BIGINT) AS data_lines,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM v
"""

DUPLICATE_LEAD_IDS_SQL = f"""
SELECT upload_id, lead_id, count(*) AS occurrences, min(line_no) AS first_line,
       max(line_no) AS last_line,
       count(DISTINCT ({', '.join(_NAMES)})) = 1 AS identical
FROM lead_uploads WHERE lead_id IS NOT NULL
GROUP BY upload_id, lead_id HAVING count(*) > 1
"""

_FAULT_LINES = """FROM lead_uploads JOIN (SELECT upload_id, list_transform(string_split(header, ','),
                  lambda x: trim(x, ' ')) AS names FROM upload_files) USING (upload_id)"""
UPLOAD_LINE_ERRORS_SQL = "\nUNION ALL ".join(
    [f"""SELECT upload_id, 1 AS line_no, '{c}' AS column_name, 'missing_columns' AS problem, CAST(NULL AS VARCHAR) AS value
FROM upload_files WHERE NOT list_contains(list_transform(string_split(header, ','), lambda x: trim(x, ' ')), '{c}')"""
     for c in _NAMES]
    + [f"""SELECT upload_id, line_no, '{c}', 'bad_integer', {c} {_FAULT_LINES}
WHERE list_contains(names, '{c}') AND {_bad_int_sql(c)}""" for c in _INTS]
    + [f"""SELECT upload_id, line_no, 'lead_id', 'missing_key', lead_id {_FAULT_LINES}
WHERE list_contains(names, 'lead_id') AND (lead_id IS NULL OR lead_id IN {_MISSING})""",
       f"""(SELECT upload_id, line_no, 'lead_id', 'repeated_key', lead_id {_FAULT_LINES}
WHERE list_contains(names, 'lead_id') AND lead_id NOT IN {_MISSING}
QUALIFY count(*) OVER (PARTITION BY upload_id, lead_id) > 1)"""])
