"""Versions of the stored lead table that share their unchanged data files.

A version is a small table of its data files: where each one is, how many leads it holds
and the first and last lead id in it. A merge writes new files only for those that hold a
changed lead and lists the others again, so rescoring one lead of a large table costs one
file, and every earlier version stays readable. Nothing is changed or removed in place.

The ids in the list also tell where to look: a lookup opens only files whose span covers
the id, and a page only those that its rows are in.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from leadflow.schema import LEAD_NAMES, LEAD_SCHEMA
from leadflow.session import shared_dir

FILE_LIST = "file string, leads bigint, first_id string, last_id string"
#: Leads in a data file, at most; about 100 MB.
LEADS_PER_FILE = 1_000_000


def is_version(path: str) -> bool:
    """Whether ``path`` names a version and not a plain Parquet table."""
    return re.search(r"/version=\d+/?$", path) is not None


def data_files(spark: SparkSession, version: str) -> list[Row]:
    """The version's data files in order of their first lead ids."""
    return sorted(spark.read.schema(FILE_LIST).parquet(version).collect(),
                  key=lambda f: (f.first_id or "", f.last_id or "", f.file))


def read_files(spark: SparkSession, files: Iterable[str]) -> DataFrame:
    """The leads in some data files."""
    files = list(files)
    rows = spark.read.parquet(*files) if files else spark.createDataFrame([], LEAD_SCHEMA)
    return rows.select(*LEAD_NAMES)


def read_version(spark: SparkSession, version: str) -> DataFrame:
    """All leads of a version."""
    return read_files(spark, [f.file for f in data_files(spark, version)])


def _data_file() -> Column:
    """The path of the file that a row was read from, as readers take it: Spark gives it percent-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file")


def _described(spark: SparkSession, path: str) -> list[tuple]:
    """The entries of all files under ``path``; reads the ids only."""
    return [tuple(r) for r in spark.read.parquet(path).select("lead_id", _data_file()).groupBy("file").agg(
        F.count("*"), F.min("lead_id"), F.max("lead_id")).collect()]


def _commit(spark: SparkSession, version: str, files: list[tuple]) -> str:
    """Write a version's list. A version that somebody else has written since is an error."""
    spark.createDataFrame(files, FILE_LIST).coalesce(1).write.mode("errorifexists").parquet(version)
    return version


def first_version(spark: SparkSession, table: str, root: str | None = None) -> str:
    """Begin a series of versions with a plain Parquet table, whose files stay where they are.

    The series gets a new folder under ``root`` (by default in the shared folder).
    A path that is a version already is returned as it is.
    """
    if is_version(table):
        return table
    root = root or f"{shared_dir(spark)}/snapshots/crm_leads"
    return _commit(spark, f"{root.rstrip('/')}/{uuid.uuid4().hex}/version=0", _described(spark, table))


def write_leads(leads: DataFrame, path: str, count: int) -> None:
    """Write leads by ascending id, with a Bloom filter on the id for every row group."""
    (leads.select(*LEAD_NAMES).repartitionByRange(max(1, -(-count // LEADS_PER_FILE)), "lead_id")
     .sortWithinPartitions("lead_id").write.mode("errorifexists")
     .option("parquet.bloom.filter.enabled#lead_id", "true")
     .option("parquet.bloom.filter.expected.ndv#lead_id", str(max(1, min(count, LEADS_PER_FILE))))
     .parquet(path))


def sorted_version(spark: SparkSession, version: str) -> str:
    """A next version with all leads in files of their own span of ids, for fast lookups and pages."""
    files = data_files(spark, version)
    return _rewritten(spark, version, [], read_files(spark, [f.file for f in files]), sum(f.leads for f in files))


def _rewritten(spark: SparkSession, version: str, kept: list[Row], leads: DataFrame, count: int) -> str:
    series, number = version.rstrip("/").rsplit("/version=", 1)
    folder = f"{series}/data/{uuid.uuid4().hex}"
    write_leads(leads, folder, count)
    return _commit(spark, f"{series}/version={int(number) + 1}",
                   [tuple(f) for f in kept] + _described(spark, folder))


def _holding(spark: SparkSession, files: list[Row], ids: DataFrame) -> DataFrame:
    """(``lead_id``, ``file``) of the leads named in ``ids``. Reads the ids of files in their span only."""
    first, last = ids.agg(F.min("lead_id"), F.max("lead_id")).first()
    near = [f.file for f in files if first is not None and f.leads and f.first_id <= last and f.last_id >= first]
    if not near:
        return spark.createDataFrame([], "lead_id string, file string")
    return (spark.read.parquet(*near).select("lead_id", _data_file())
            .where(F.col("lead_id").between(first, last)).join(ids.select("lead_id"), "lead_id", "left_semi"))


def named_leads(spark: SparkSession, version: str, ids: DataFrame) -> DataFrame:
    """The stored leads whose ``lead_id`` is in ``ids``, from the files that hold them."""
    held = _holding(spark, data_files(spark, version), ids).select("file").distinct().collect()
    return read_files(spark, [r.file for r in held]).join(ids.select("lead_id"), "lead_id", "left_semi")


@dataclass(frozen=True)
class Merge:
    """What a merge did: the new version and how many leads and files it touched."""
    version: str
    changed: int
    added: int
    files_written: int
    files_kept: int


def merge_leads(spark: SparkSession, version: str, changes: DataFrame) -> Merge:
    """Write the next version, in which ``changes`` hold.

    ``changes`` has one row per ``lead_id`` and any other columns of the lead table; those
    replace the stored values, NULLs too. Rows with an unknown id are added if ``changes`` has
    all columns, and ignored otherwise. Without anything to write the version stays the same.
    """
    columns = [c for c in LEAD_NAMES if c in changes.columns]
    shared_dir(spark)
    changes = changes.select(*columns).checkpoint(eager=True)
    files = data_files(spark, version)
    held = _holding(spark, files, changes).checkpoint(eager=True)
    found = {r.file: r["count"] for r in held.groupBy("file").count().collect()}
    changed = sum(found.values())
    added = changes.count() - changed if set(columns) == set(LEAD_NAMES) else 0
    if not changed and not added:
        return Merge(version, 0, 0, 0, len(files))
    touched, kept = [f for f in files if f.file in found], [f for f in files if f.file not in found]
    new = changes.select("lead_id", F.struct(*columns).alias("new"))
    rows = read_files(spark, found).join(new, "lead_id", "left").withColumns(
        {c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)) for c in columns})
    if added:
        rows = rows.select(*LEAD_NAMES).unionByName(changes.join(held, "lead_id", "left_anti"))
    version = _rewritten(spark, version, kept, rows, sum(f.leads for f in touched) + added)
    return Merge(version, changed, added, len(data_files(spark, version)) - len(kept), len(kept))


def lead_with_id(spark: SparkSession, version: str, lead_id: str) -> DataFrame:
    """The lead with exactly this id, or no row. Opens only files whose span covers the id."""
    near = [f.file for f in data_files(spark, version) if f.leads and f.first_id <= lead_id <= f.last_id]
    return read_files(spark, near).where(F.col("lead_id") == lead_id)


def _spans(files: list[Row]) -> Iterator[list[Row]]:
    """Groups of files whose spans of ids overlap, in order."""
    group: list[Row] = []
    for file in files:
        if group and file.first_id > max(f.last_id for f in group):
            yield group
            group = []
        group.append(file)
    if group:
        yield group


def version_page(spark: SparkSession, version: str, page: int = 1, page_size: int = 50) -> DataFrame:
    """One page of all leads by ascending id, with the number of leads as ``total``.

    The file list tells which files the page's rows are in; only these are read, so a late
    page of a sorted version costs as much as the first one.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be at least 1")
    files = [f for f in data_files(spark, version) if f.leads]
    start, before, skipped, wanted = (page - 1) * page_size, 0, 0, []
    for group in _spans(files):
        count = sum(f.leads for f in group)
        if before + count <= start:
            skipped += count
        elif before < start + page_size:
            wanted += [f.file for f in group]
        before += count
    return (read_files(spark, wanted).orderBy("lead_id").offset(start - skipped if wanted else 0).limit(page_size)
            .withColumn("total", F.lit(before).cast("bigint")))
