"""Reports from kept sums, large CSV files, and upload fields that only look like numbers."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.operators import daily_sums, reports
from leadflow.plans import reports as jobs
from leadflow.sources.large_csv import read_large_csv
from leadflow.sources.tables import leads
from tests.oracle import assert_same


def test_daily_sums_match_sql(spark, sf001):
    assert_same(jobs.daily_report_sums(spark, sf001), sf001, jobs.DAILY_REPORT_SUMS_SQL)


@pytest.mark.parametrize("bounds", [(None, None), ("2024-02-01", "2024-03-31"), (None, "2022-06"), ("2099", None)])
def test_reports_from_sums_equal_those_from_leads(spark, sf001, bounds):
    rows, stages = leads(spark, sf001), reports.stage_frame(spark)
    # Sums of two parts of the leads add up like those of all.
    parts = [daily_sums.daily_sums(rows.where(f"{half} (total_calls % 2 = 0 AND total_calls IS NOT NULL)"))
             for half in ("", "NOT")]
    found = daily_sums.reports_from_sums(parts[0].union(parts[1]), stages, *bounds)
    for name, got in found.items():
        report = getattr(reports, name)
        want = report(rows, stages, *bounds) if name == "stage_funnel" else report(rows, *bounds)
        assert got.columns == want.columns, name
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())), name


def test_every_stuck_lead_of_the_overview_shows_their_number(spark):
    rows = spark.createDataFrame(
        [("a", "2024-01-01", 0, 15, 0), ("b", "2024-01-02", 0, 0, 20), ("c", "2024-01-03", 1, 30, 0),
         ("d", "2023-01-01", 0, 30, 0)],
        "lead_id string, created_date string, converted int, days_in_inquiry_stage int, days_in_engagement_stage int")
    for name in ("source", "city", "course_interest", "current_stage", "counselor_id"):
        rows = rows.withColumn(name, F.lit("x"))
    for name in ("form_completion_percentage", "total_calls", "total_whatsapp_messages"):
        rows = rows.withColumn(name, F.lit(1))
    found = reports.analytics_overview(rows, reports.stage_frame(spark), "2024").where("section = 'stuck_leads'")
    assert {(r.lead_id, r.total_leads) for r in found.collect()} == {("a", 2), ("b", 2)}


def test_a_large_csv_is_read_in_pieces_and_whole(spark, tmp_path):
    rng = random.Random(2)
    # Made-up notes with line breaks, quotes, commas, blanks and backslashes.
    odd = ["", " ", "\n", "a\nb", "a\r\nb\r", 'say "hi"', '"', '""\n""', ",", "\\", 'x\\"y', " padded ", "tab\t", "é é",
           "no value?", "\n\n\n", None, "plain"]
    rows = [(i, rng.choice([None, i / 7]), rng.choice(odd), "".join(rng.choices('ab ,"\n\r\\é', k=rng.randint(1, 400))))
            for i in range(3000)]
    path = tmp_path / "large.csv"

    def field(v):
        if v is None or isinstance(v, (int, float)):
            return "" if v is None else repr(v)
        return '"' + v.replace('"', '""') + '"' if not v or set(v) & set(',"\n\r') or v != v.strip() else v

    path.write_bytes(("id,extra,number,text,notes\n" + "\n".join(
        ",".join(map(field, (a, "x\ny", b, c, d))) for a, b, c, d in rows)).encode())
    schema = T.StructType.fromDDL("id int, number double, text string, notes string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 8
        read = read_large_csv(spark, str(path), schema)
        got = [tuple(r) for r in read.collect()]
        # A filter on the result must not make Spark parse lines that are no records.
        assert read.where("notes LIKE '%a%'").count() == sum("a" in r[3] for r in rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(got) == rows if None not in {r[1] for r in rows} else sorted(got, key=lambda r: r[0]) == rows
    with open(path, newline="", encoding="utf-8") as file:
        assert len(list(csv.reader(file))) == len(rows) + 1


def test_large_csv_errors_and_small_files(spark, tmp_path):
    schema = T.StructType.fromDDL("id int, text string")
    (tmp_path / "head.csv").write_text("text,id\n")
    assert read_large_csv(spark, str(tmp_path / "head.csv"), schema).collect() == []
    (tmp_path / "windows.csv").write_bytes(b'text,id\r\n"a\r\nb",1\r\nc,2\r\n')
    got = read_large_csv(spark, str(tmp_path / "windows.csv"), schema).collect()
    assert sorted(map(tuple, got)) == [(1, "a\r\nb"), (2, "c")]
    (tmp_path / "lacks.csv").write_text("id\n1\n")
    with pytest.raises(ValueError, match="text"):
        read_large_csv(spark, str(tmp_path / "lacks.csv"), schema)
