"""CSV export of stored leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.schema import LEAD_NAMES, LEAD_SCHEMA

# Quotes inside a field are doubled, blanks are kept, NULL is an empty field
# and an empty string is a quoted empty field, so a read gives the rows back.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


NULL_MARKER = "\u0000"


def write_leads_csv(df: DataFrame, path: str) -> None:
    """Write the 22 lead columns as headed CSV part files into ``path``.

    Every task writes its own part file, so the export scales with the
    cluster; an empty result still gets a header.
    """
    df.select(*LEAD_NAMES).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_leads_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with the stored column types."""
    # The reader reports an unquoted empty field as ``nullValue``; a marker
    # that never occurs in data keeps a quoted empty field an empty string.
    # Fields may hold line breaks; part files keep the read parallel all the same.
    return (spark.read.schema(LEAD_SCHEMA).options(**CSV_OPTIONS)
            .option("nullValue", NULL_MARKER).option("enforceSchema", "false")
            .option("multiLine", "true").csv(path))
