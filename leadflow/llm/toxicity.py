"""Toxicity scores from a linear classifier over character n-grams.

A text is the set of its hashed letter n-grams (3 to 5). Each n-gram is scaled by its
naive Bayes log-count ratio, the logarithm of how much more often toxic texts have it
than others, and a logistic regression on the scaled features gives the score. The
ratios let a few labelled texts suffice; the regression keeps n-grams that occur
together from counting twice.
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

BUCKETS = 1 << 17
#: Labelled texts used for the fit, on average. It reads no more, however many there are.
LABELLED_TEXTS = 10_000
#: Texts without evidence that are added to the counts, so that rare n-grams say little.
PRIOR_TEXTS = 30.0
#: Passes over the labelled texts, step size, and how much more a missed toxic text counts.
PASSES, STEP, TOXIC_WEIGHT = 8, 0.1, 2.0
#: Score from which a text counts as toxic.
THRESHOLD = 0.3


@dataclass
class ToxicityModel:
    weights: np.ndarray  # one per bucket, the ratio included
    intercept: float


def _features(text: str | None) -> np.ndarray:
    """Distinct buckets of the text's n-grams."""
    present = np.zeros(BUCKETS, bool)
    for buckets in ngram_buckets(letter_codes(text), 3, 5, BUCKETS):
        present[buckets] = True
    return np.flatnonzero(present)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        found = [_features(t).astype(np.int32) for t in piece.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([piece.column("label"), pa.array(found, pa.list_(pa.int32()))],
                                         ["label", "bucket"])


def _log_count_ratios(vectors: DataFrame, toxic: int, clean: int) -> np.ndarray:
    """Per bucket, log of its share of the toxic texts over its share of the others."""
    counts = (vectors.select("label", F.explode("bucket").alias("b")).groupBy("b")
              .agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).toPandas())
    with_it = np.zeros((2, BUCKETS))
    with_it[:, counts["b"].to_numpy(int)] = counts["toxic"], counts["n"] - counts["toxic"]
    prior = PRIOR_TEXTS / (toxic + clean)
    return np.log(with_it[0] / toxic + prior) - np.log(with_it[1] / clean + prior)


def _fit(batches: Iterator[pa.RecordBatch], ratios: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Logistic regression on the scaled features by normalised stochastic gradient steps."""
    labels, rows = [], []
    for piece in pieces(batches):
        labels += piece.column("label").to_pylist()
        rows += [x.values.to_numpy() if len(x) else np.empty(0, int) for x in piece.column("bucket")]
    weights, intercept = np.zeros(BUCKETS), float(np.log(np.mean(labels) / (1 - np.mean(labels))))
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            x = ratios[rows[i]]
            score = 1 / (1 + np.exp(-np.clip(weights[rows[i]] @ x + intercept, -30, 30)))
            step = STEP * (score - labels[i]) / np.sqrt(1 + x @ x) * (TOXIC_WEIGHT if labels[i] else 1)
            weights[rows[i]] -= step * x
            intercept -= 0.1 * step
    yield pa.RecordBatch.from_arrays([pa.array([weights * ratios]), pa.array([intercept])],
                                     ["weights", "intercept"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, labelled_texts: int = LABELLED_TEXTS
                 ) -> ToxicityModel:
    """Learn from the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks.

    About ``labelled_texts`` of them are used, chosen by a hash of ``doc_id``. Labels other
    than 0 and 1 are ignored. With one class or none in the labels, every text scores that
    class's share (0 without labels).
    """
    usable = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("double").alias("label"))
    share = labelled_texts / max(1, usable.count())
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) / (1 << 30)
    chosen = stored(usable.where(drawn < share), "labels")
    vectors = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
                     .mapInArrow(_vectors, "label double, bucket array<int>"), "vectors")
    total, toxic = vectors.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if toxic in (0, total):
        return ToxicityModel(np.zeros(BUCKETS), 40.0 if toxic else -40.0)
    ratios = _log_count_ratios(vectors, toxic, total - toxic)
    fitted = (vectors.repartition(1).sortWithinPartitions("label", "bucket")
              .mapInArrow(partial(_fit, ratios=ratios), "weights array<double>, intercept double").first())
    return ToxicityModel(np.array(fitted.weights), fitted.intercept)


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        sums = [model.weights[_features(t)].sum() for t in piece.column("text").to_pylist()]
        score = 1 / (1 + np.exp(-np.clip(np.array(sums) + model.intercept, -500, 500)))
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(score)], ["doc_id", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every row's whole text: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. NULL, empty and
    letterless texts have no features and share one low score. Equal texts get equal scores.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text")
            .mapInArrow(partial(_score, model=model), f"doc_id {kind}, score double")
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: one in four, by the checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2,
                      F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from the labels that are not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
