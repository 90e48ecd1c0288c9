"""Reading an uploaded lead CSV file into the upload tables' shape.

A file becomes one ``upload_files`` row (its raw header line) and its data
lines as text fields, exactly as written: every field is read as a string,
an empty field stays '' and blanks are kept, so the same validation and
loading apply to a file as to the logged uploads.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators.ordering import running_totals
from leadflow.schema import UPLOAD_NAMES
from leadflow.sources import uploads

READ_OPTIONS = {"header": "true", "inferSchema": "false", "quote": '"', "escape": '"',
                "multiLine": "true", "emptyValue": "",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "enforceSchema": "false"}


def read_upload_csv(spark: SparkSession, path: str, upload_id: int,
                    uploaded_at: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """(file row, data lines) of one CSV file, as ``upload_files`` and ``lead_uploads``.

    Line numbers count records in file order (2 is the first data line); they
    come from a running count over the file's splits, so a large file is not
    numbered in one task.
    """
    header = spark.read.text(path).first()
    header_line = header[0] if header else ""
    files = spark.createDataFrame(
        [(upload_id, uploaded_at or dt.datetime.now(), os.path.basename(path.rstrip("/")),
          header_line)],
        "upload_id bigint, uploaded_at timestamp_ntz, file_name string, header string")
    raw = spark.read.options(**READ_OPTIONS).csv(path)
    by_name = {c.strip(): c for c in raw.columns}
    # In a column the header names, a value the reader reports as NULL was an
    # empty field; a column the header lacks is NULL throughout.
    fields = [F.coalesce(F.col(f"`{by_name[n]}`"), F.lit("")).alias(n) if n in by_name
              else F.lit(None).cast("string").alias(n) for n in UPLOAD_NAMES]
    ordered = raw.select(F.spark_partition_id().alias("_part"),
                         F.monotonically_increasing_id().alias("_seq"), *fields)
    numbered = running_totals(ordered.withColumn("_one", F.lit(1)),
                              [F.col("_part").asc(), F.col("_seq").asc()], ["_one"])
    lines = numbered.select(F.lit(upload_id).cast("bigint").alias("upload_id"),
                            (F.col("cum__one") + 1).cast("int").alias("line_no"), *UPLOAD_NAMES)
    return files, lines


def load_upload_csv(spark: SparkSession, path: str, snapshot_root: str,
                    upload_id: int = 1) -> uploads.UploadResult:
    """Validate a CSV file and, if it passes, write it as a new lead snapshot."""
    files, lines = read_upload_csv(spark, path, upload_id)
    return uploads.load_upload(spark, files, lines.checkpoint(eager=True), snapshot_root, upload_id)
