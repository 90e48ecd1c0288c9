"""Language identification by the nearest of several centroids per language.

A text is the vector of its hashed letter n-grams (1 to 3), weighted by TF-IDF and
scaled to length one. The training texts of each language are clustered by cosine, as a
language has more than one kind of text. A new text gets the language of the closest
centroid, and is rejected if even that one is too far away, as for a script or a language
that the model has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import pieces, read_table, stored
from leadflow.llm.ngrams import letter_codes, ngram_buckets

BUCKETS = 1 << 14
#: Training texts per language, on average. The fit reads no more, however large the corpus.
TEXTS_PER_LANGUAGE = 1000
CENTROIDS = 4
#: Clusters with a smaller share of their language's texts are left out: they hold mislabelled texts.
LEAST_SHARE = 0.05
#: Cosine to the nearest centroid under which a text is rejected. Texts in other scripts
#: reach 0.01, random letters 0.04; a single short word of a known language has 0.06 or more.
LEAST_SIMILARITY = 0.04
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    centroids: np.ndarray  # one row per centroid
    idf: np.ndarray


def _counts(text: str | None) -> np.ndarray:
    found = np.zeros(BUCKETS, np.float32)
    for buckets in ngram_buckets(letter_codes(text), 1, 3, BUCKETS):
        found += np.bincount(buckets, minlength=BUCKETS)
    return found


def _scaled(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    length = np.linalg.norm(weighted, axis=1, keepdims=True)
    return weighted / np.where(length > 0, length, 1)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        counts = [_counts(t) for t in piece.column("text").to_pylist()]
        where = [np.flatnonzero(c).astype(np.int32) for c in counts]
        yield pa.RecordBatch.from_arrays(
            [piece.column("lang"), pa.array(where, pa.list_(pa.int32())),
             pa.array([c[w] for c, w in zip(counts, where)], pa.list_(pa.float32()))],
            ["lang", "bucket", "n"])


def _cluster(group: pa.Table, idf: np.ndarray, centroids: int) -> pa.Table:
    """Spherical k-means of one language's texts, begun from texts far from each other."""
    counts = np.zeros((group.num_rows, BUCKETS), np.float32)
    for row, (bucket, n) in enumerate(zip(group.column("bucket"), group.column("n"))):
        counts[row, bucket.values.to_numpy()] = n.values.to_numpy()
    x = _scaled(counts, idf)
    x = x[np.lexsort((x @ idf, counts.sum(axis=1)))]
    centres = [x.mean(axis=0)]
    while len(centres) < min(centroids, len(x)):
        centres.append(x[np.argmin((x @ np.array(centres).T).max(axis=1))])
    c = np.array(centres)
    for _ in range(10):
        c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-9)
        own = (x @ c.T).argmax(axis=1)
        c = np.array([x[own == k].mean(axis=0) if (own == k).any() else c[k] for k in range(len(c))])
    c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-9)
    share = np.bincount((x @ c.T).argmax(axis=1), minlength=len(c)) / len(x)
    c = c[share >= min(LEAST_SHARE, share.max())]
    return pa.table({"lang": [group.column("lang")[0].as_py()] * len(c),
                     "centroid": pa.array(list(c), pa.list_(pa.float32()))})


def fit_languages(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE,
                  centroids: int = CENTROIDS) -> LanguageModel:
    """Learn centroids from rows with ``doc_id``, ``text`` and ``lang``; a NULL ``lang`` is no label.

    About ``texts_per_language`` texts of each language are used, chosen by a hash of
    ``doc_id`` so that the same table gives the same model on any cluster. The model's
    size depends on the number of languages only.
    """
    known = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull())
    share = stored(known.groupBy("lang").agg((F.lit(texts_per_language) / F.count("*")).alias("share")),
                   "languages")
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) / (1 << 30)
    vectors = stored(known.join(share, "lang").where(drawn < F.col("share")).select("lang", "text")
                     .mapInArrow(_vectors, "lang string, bucket array<int>, n array<float>"), "vectors")
    texts = vectors.count()
    found = vectors.select(F.explode("bucket").alias("b")).groupBy("b").count().toPandas()
    seen = np.zeros(BUCKETS, np.float32)
    seen[found["b"].to_numpy(int)] = found["count"].to_numpy(float)
    idf = np.log((1 + texts) / (1 + seen)).astype(np.float32)

    def cluster(group: pa.Table) -> pa.Table:
        return _cluster(group, idf, centroids)

    rows = (vectors.where(F.size("bucket") > 0).groupBy("lang")
            .applyInArrow(cluster, "lang string, centroid array<float>").orderBy("lang").collect())
    return LanguageModel([r.lang for r in rows],
                         np.array([r.centroid for r in rows], np.float32).reshape(-1, BUCKETS), idf)


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        counts = np.array([_counts(t) for t in piece.column("text").to_pylist()])
        near = _scaled(counts, model.idf) @ model.centroids.T
        worded = counts.any(axis=1) & (near.shape[1] > 0)
        best = near.argmax(axis=1) if near.shape[1] else np.zeros(len(near), int)
        score = [float(min(1, max(0, row[k]))) if w else 0.0 for row, k, w in zip(near, best, worded)]
        yield pa.RecordBatch.from_arrays(
            [*(piece.column(c) for c in piece.schema.names if c != "text"),
             pa.array([model.languages[k] if w else UNKNOWN for k, w in zip(best, worded)], pa.string()),
             pa.array(score, pa.float64())],
            [*(c for c in piece.schema.names if c != "text"), "lang_pred", "score"])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every row's whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``rejected`` (too far from
    all of them). NULL, empty and letterless texts, and all texts if the model has learned
    nothing, are ``und`` with score 0 and are rejected. Equal texts get equal results.
    """
    scored = docs.select("doc_id", "text").mapInArrow(
        partial(_predict, model=model),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
    return scored.withColumn("rejected", F.col("score") < LEAST_SIMILARITY)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by the checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0,
                      F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the whole ``documents`` table, learned from the rows that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
