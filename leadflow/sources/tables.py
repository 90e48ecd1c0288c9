"""Readers for the tables a lead-analytics deployment keeps as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.schema import LEAD_NAMES
from leadflow.sources.snapshots import is_version, read_version

TABLES = ("crm_leads", "upload_files", "lead_uploads", "score_requests",
          "rescore_requests", "funnel_stages", "stage_changes")


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; filters and column pruning reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


def read_leads(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored lead table, a Parquet file or folder or a version, in table column order."""
    if is_version(path):
        return read_version(spark, path)
    return spark.read.parquet(path).select(*LEAD_NAMES)


def leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored lead table of a data folder."""
    return read_leads(spark, table_path(data_dir, "crm_leads"))
