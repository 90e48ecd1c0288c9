"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.session import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no recomputation, and Spark knows the table's real size when
    it chooses how to join it.
    """
    path = new_run_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Deal rows that name files over as many tasks as there are files.

    With a number given, Spark doesn't merge the partitions, which are tiny although the
    files behind them are not.
    """
    return df.repartition(max(1, df.select(key).distinct().count()), key)


#: What a Python worker keeps for its later tasks of the same operator, by operator.
_KEPT: dict[str, Any] = {}


def kept(operator: str, make: Callable[[], Any]) -> Any:
    """The object that an earlier task of ``operator`` made in this worker, or a new one."""
    if operator not in _KEPT:
        _KEPT[operator] = make()
    return _KEPT[operator]


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 256,
           operator: str | None = None) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of few rows, so one slice's texts stay small in memory.

    Spark uses Python workers again for later tasks, and they share the executor's memory
    with it in between. So what other operators than ``operator`` have kept is dropped
    first, and memory that Arrow has freed goes back to the system at the end.
    """
    for other in _KEPT.keys() - {operator}:
        del _KEPT[other]
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    batch = None
    pa.default_memory_pool().release_unused()


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Yield the rows of each key from batches that are sorted by ``keys``."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        columns = [batch.column(k).to_pylist() for k in keys]
        start = 0
        for i, key in enumerate(zip(*columns)):
            if key != current:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, current = [], i, key
        if batch.num_rows > start:
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def split_groups(df: DataFrame, keys: list[str], member: str, size: str, most: int) -> DataFrame:
    """Deal groups for all-against-all work so that no task holds a large one.

    A group of more than ``most`` rows is cut into blocks by a hash of ``member``.
    Each row goes to every pair of blocks that its own block is part of, named by
    ``block_a`` and ``block_b``: every two rows of the group still meet somewhere.
    ``size`` names the column with the group's row count.
    """
    blocks = F.ceil(F.col(size) / F.lit(most)).cast("int")
    own = F.pmod(F.xxhash64(F.col(member), F.lit(7)), F.col("_blocks")).cast("int")
    return (df.withColumn("_blocks", F.greatest(F.lit(1), blocks))
            .withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("block_a", F.least("_own", "_other"))
            .withColumn("block_b", F.greatest("_own", "_other"))
            .drop("_blocks", "_own", "_other"))


#: Rows of the filter table of ``only_ids``; 64 bits each, so the table never exceeds 2 MB.
FILTER_ROWS = 131_072


def only_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key`` that moves few rows of ``df`` other than the wanted ones.

    The wanted keys are hashed into a bitmap of fixed size, which every task can hold.
    Rows whose bit is not set are dropped where they are read; the join decides on the rest.
    """
    word = F.pmod(F.xxhash64(key), F.lit(FILTER_ROWS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(hash({key}), 64) AS int))")
    bitmap = ids.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    near = (df.withColumn("_word", word).join(F.broadcast(bitmap), "_word")
            .where(F.col("_bits").bitwiseAND(bit) != 0).drop("_word", "_bits"))
    return near.join(ids, key)
