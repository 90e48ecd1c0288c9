"""From raw documents to training tokens in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents that go on, in the
columns they came with; the last returns the index of the token files. ``run`` writes
every stage's result to the shared folder, so a later failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import read_table, stored
from leadflow.llm.decontamination import find_altered_passages, find_passages, index_items
from leadflow.llm.language_id import fit_languages, identify_languages
from leadflow.llm.mixing import mix_sources
from leadflow.llm.near_duplicates import near_duplicates
from leadflow.llm.token_files import tokenized, word_tokenizer

END_OF_DOCUMENT = 2


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in ``dropped``; rows without an id stay."""
    return docs.join(stored(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti")


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too far from every language of the corpus, or have no letters."""
    return _without(docs, identify_languages(docs, fit_languages(docs)).where("rejected"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of each document."""
    found = stored(near_duplicates(docs).select("doc_id", "kept"), "groups")
    single = _without(docs, found.where("NOT kept"))
    repeated = stored(found.where("kept").groupBy("doc_id").count().where("count > 1"), "repeated")
    if repeated.isEmpty():
        return single
    return _without(single, repeated).unionByName(
        single.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, or an item of it with few words altered."""
    items = read_table(spark, data_dir, "benchmark")
    indexed = index_items(docs, items)
    return _without(docs, find_passages(docs, items, indexed=indexed).select("doc_id").union(
        find_altered_passages(docs, items, indexed).select("doc_id")))


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words.

    The schedule takes whole passes over a source but for one document where it ends, which
    is rounded. Documents without words take no part.
    """
    rows = stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "rows")
    times = (mix_sources(rows, carried=("row_key",)).where("size > 0")
             .select("row_key", F.round(F.col("taken") / F.col("size")).cast("int").alias("times"))
             .where("times > 0"))
    return (rows.join(stored(times, "times"), "row_key")
            .withColumn("times", F.explode(F.sequence(F.lit(1), F.col("times"))))
            .select(*docs.columns))


def token_index(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return where each document stands in them."""
    return tokenized(docs, word_tokenizer(), END_OF_DOCUMENT)


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("mixing", weighted_sources),
    ("tokens", token_index),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the ``documents`` table of a data folder through all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
