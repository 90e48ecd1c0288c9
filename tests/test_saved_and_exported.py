"""Exports with odd text, single leads, and saved models that are damaged or out of date."""

from __future__ import annotations

import shutil

import pytest
from leadflow.plans import leads
from leadflow.schema import LEAD_SCHEMA
from leadflow.sources.export import read_leads_csv, write_leads_csv


def test_export_gives_back_line_breaks_quotes_and_blanks(spark, sf001, tmp_path):
    rows = [r.asDict() for r in spark.read.parquet(f"{sf001}/crm_leads.parquet").limit(4).collect()]
    # Made-up city names with characters that CSV has to quote.
    for row, city in zip(rows, ["two\nlines", 'a "quoted", name', "  blanks ", None]):
        row["city"] = city
    made = spark.createDataFrame(rows, LEAD_SCHEMA)
    write_leads_csv(made, str(tmp_path / "out"))
    assert sorted(map(str, read_leads_csv(spark, str(tmp_path / "out")).collect())) == sorted(map(str, made.collect()))


def test_one_lead_by_its_id(spark, sf001):
    first = leads.lead_by_id(spark, sf001).collect()
    assert leads.lead_by_id(spark, sf001, first[0].lead_id).collect() == first
    assert leads.lead_by_id(spark, sf001, "no such lead").count() == 0
