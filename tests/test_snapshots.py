"""Versions of the lead table: what a merge writes, what it leaves, and what lookups and pages read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadflow.schema import LEAD_NAMES, LEAD_SCHEMA
from leadflow.sources import snapshots
from leadflow.sources.tables import read_leads


def lead(number: int, **values) -> tuple:
    row = dict.fromkeys(LEAD_NAMES) | {"lead_id": f"L{number:05d}", "total_calls": number % 7} | values
    return tuple(row[c] for c in LEAD_NAMES)


@pytest.fixture
def table(spark, tmp_path, monkeypatch):
    """300 made-up leads as a plain table in a folder whose name has a blank, and its sorted version."""
    monkeypatch.setattr(snapshots, "LEADS_PER_FILE", 50)
    path = f"{tmp_path}/stored leads"
    spark.createDataFrame([lead(i) for i in range(0, 600, 2)], LEAD_SCHEMA).repartition(3).write.parquet(path)
    first = snapshots.first_version(spark, path, f"{tmp_path}/versions")
    return first, snapshots.sorted_version(spark, first)


def values(df) -> dict:
    return {r.lead_id: tuple(r) for r in df.collect()}


def scanned_rows(df) -> int:
    """Rows that the Parquet scan of a collected frame gave to the next step."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_one_changed_lead_rewrites_one_file(spark, table):
    first, ordered = table
    before = values(read_leads(spark, ordered))
    assert before == values(read_leads(spark, first)) and len(before) == 300
    change = spark.createDataFrame([("L00010", 0.5), ("unknown", 0.5)], "lead_id string, conversion_probability double")
    merge = snapshots.merge_leads(spark, ordered, change)
    assert (merge.changed, merge.added, merge.files_written) == (1, 0, 1)
    old, new = ({f.file for f in snapshots.data_files(spark, v)} for v in (ordered, merge.version))
    assert len(old) == len(new) == merge.files_kept + 1 and len(old & new) == merge.files_kept >= 5
    after = values(read_leads(spark, merge.version))
    assert after.pop("L00010") == lead(10, conversion_probability=0.5)
    assert values(read_leads(spark, ordered)) == before == after | {"L00010": lead(10)}


def test_whole_rows_change_and_add_leads_and_nulls_replace_values(spark, table):
    merge = snapshots.merge_leads(spark, table[1], spark.createDataFrame(
        [lead(4, total_calls=None, city="X"), lead(5), lead(9999)], LEAD_SCHEMA))
    assert (merge.changed, merge.added) == (1, 2)
    after = values(read_leads(spark, merge.version))
    assert len(after) == 302 and after["L00004"] == lead(4, total_calls=None, city="X") and after["L00005"] == lead(5)


def test_nothing_to_merge_keeps_the_version_and_an_outdated_one_is_refused(spark, table):
    ordered = table[1]
    none = spark.createDataFrame([], LEAD_SCHEMA)
    assert snapshots.merge_leads(spark, ordered, none).version == ordered
    new = spark.createDataFrame([lead(1)], LEAD_SCHEMA)
    snapshots.merge_leads(spark, ordered, new)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        snapshots.merge_leads(spark, ordered, new)


def test_an_empty_table_takes_its_first_leads(spark, tmp_path):
    spark.createDataFrame([], LEAD_SCHEMA).write.parquet(f"{tmp_path}/none")
    version = snapshots.first_version(spark, f"{tmp_path}/none", str(tmp_path))
    assert read_leads(spark, version).count() == 0 == snapshots.version_page(spark, version).count()
    merge = snapshots.merge_leads(spark, version, spark.createDataFrame([lead(1)], LEAD_SCHEMA))
    assert merge.added == 1 and values(read_leads(spark, merge.version)) == {"L00001": lead(1)}


def test_lookups_read_only_where_the_lead_can_be(spark, table):
    for version in table:
        assert values(snapshots.lead_with_id(spark, version, "L00200")) == {"L00200": lead(200)}
        assert snapshots.lead_with_id(spark, version, "L00201").count() == 0
        assert snapshots.lead_with_id(spark, version, "Z").count() == 0
    ordered = table[1]
    assert scanned_rows(snapshots.lead_with_id(spark, ordered, "L00200")) <= 60
    # The id lies in a file's span, but the Bloom filter says that no row group has it.
    assert scanned_rows(snapshots.lead_with_id(spark, ordered, "L00201")) == 0


@pytest.mark.parametrize("size", [7, 60, 1000])
def test_pages_add_up_to_the_table_and_read_few_files(spark, table, size):
    for version in table:
        pages = [snapshots.version_page(spark, version, k + 1, size).collect() for k in range(-(-300 // size) + 1)]
        assert [r.lead_id for p in pages for r in p] == [f"L{i:05d}" for i in range(0, 600, 2)]
        assert pages[-1] == [] and {r.total for p in pages for r in p} == {300}
    late = snapshots.version_page(spark, table[1], 300 // size, size) if size < 300 else None
    if late is not None:
        assert late.select(F.input_file_name()).inputFiles().__len__() <= 2 + size // 50
