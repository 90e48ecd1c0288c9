"""Reading one very large CSV file on many workers, line breaks inside quoted fields included.

Spark cuts the file into ranges of lines. A line break parts two records only where an even
number of quotes stands before it, which a running total over the ranges tells. Most lines are
whole records; only the others are put together.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.operators.ordering import running_totals

#: Stands for a field without quotes or text; '""' is an empty text.
_NULL = "no value"
OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "nullValue": _NULL, "emptyValue": "",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1",
           "mode": "FAILFAST"}


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a file but the header as ``record``, its text as it stands in the file.

    The file may end without a line break. Quotes inside quoted fields are doubled.
    """
    # Where a line is: its range's first byte, then its place among the lines of a task.
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"), "value",
        F.lit(1).alias("lines"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    order = [F.col("block").asc(), F.col("at").asc()]
    counted = running_totals(lines, order, ["quotes", "lines"]).where("cum_lines > 1").select(
        "block", "at", "value", "cum_lines", (F.col("cum_quotes") % 2 == 1).alias("goes_on"),
        ((F.col("cum_quotes") - F.col("quotes")) % 2 == 0).cast("int").alias("begins"))
    # The condition is part of the text too: Spark may apply a reader's filter, and so parse, before this one.
    alone = F.expr("cum_lines > 1 AND begins = 1 AND NOT goes_on")
    whole = counted.where(alone).select(F.when(alone, F.col("value")).alias("value"))
    parts = running_totals(counted.where("begins = 0 OR goes_on"), order, ["begins"])
    line = F.array_sort(F.collect_list(F.struct("block", "at", "value")))
    joined = parts.groupBy("cum_begins").agg(F.array_join(F.transform(line, lambda x: x["value"]), "\n").alias("value"))
    return whole.union(joined.select("value")).where("value != ''").select(
        F.regexp_replace("value", "\r$", "").alias("record"))


def read_large_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records of one CSV file with a header line, typed by ``schema`` and in its columns.

    A field without text is NULL, one of two quotes an empty text; all other texts are kept as
    they are. Columns may stand in any order and others are left out; one that the header lacks
    is an error, as is a number that cannot be read. The header itself has no line breaks.
    """
    first = spark.read.option("lineSep", "\n").text(path).where(F.col("_metadata.file_block_start") == 0).first()
    names = [n.strip() for n in next(csv.reader([first.value.rstrip("\r")]))] if first else []
    missing = set(schema.names) - set(names)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    own = T.StructType([schema[n] if n in schema.names else T.StructField(n, T.StringType()) for n in names])
    parsed = csv_records(spark, path).select(F.from_csv("record", own.simpleString()[7:-1].replace(":", " "), OPTIONS)
                                             .alias("r"))
    return parsed.select(*[f"r.{n}" for n in schema.names])
