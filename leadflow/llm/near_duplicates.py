"""Near-duplicate documents: MinHash signatures searched through an inverted index.

Every document becomes the set of its word shingles and a MinHash signature of
``COORDINATES`` values. Two sets of similarity ``s`` agree on each coordinate with
probability ``s``, so a pair above the wanted similarity agrees on at least
``match_threshold`` coordinates but for a negligible share of pairs. The index
posts a document under its coordinate values ("tokens"):

* prefix: two signatures that agree on ``t`` of ``H`` coordinates share a token
  among the ``H - t + 1`` rarest of each, so only those are posted;
* skip: the long lists of common tokens (a passage that thousands of documents
  share) are thereby never merged, only counted when a shorter list has brought
  two documents together;
* collisions of the documents on one list are counted on their signatures, and
  pairs under the threshold are dropped.

What remains forms clusters of look-alikes, in which every pair is confirmed on
the full shingle sets. Neither step emits all pairs of a group: a task reports the
links that connect its documents, at most one per document. Groups of any size are
cut into blocks that meet pairwise (see ``common.split_groups``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import groups, only_ids, pieces, read_table, split_groups, stored
from leadflow.llm.components import connected_components

COORDINATES = 48
#: Largest tolerated probability that a pair at exactly the wanted similarity is missed.
MISS_RATE = 1e-4
#: Rows of a group compared with each other in one task, at most twice this number.
BLOCK_ROWS = 1000

_BYTES = np.arange(256, dtype=np.uint64)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64)
_IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(20240501)
_WORD_WEIGHTS = _SEEDS.integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)
_SCALES = _SEEDS.integers(1, 2**32, COORDINATES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _SEEDS.integers(0, 2**32, COORDINATES, dtype=np.uint32)
_SALTS = _SEEDS.integers(0, 2**63, COORDINATES, dtype=np.uint64)


def match_threshold(similarity: float, coordinates: int = COORDINATES) -> int:
    """Most coordinates that can be asked for while missing at most ``MISS_RATE`` of such pairs."""
    missed = 0.0
    for t in range(coordinates + 1):
        missed += comb(coordinates, t) * similarity**t * (1 - similarity) ** (coordinates - t)
        if missed > MISS_RATE:
            return max(1, t)
    return coordinates


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order is as good as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word of the text, A-Z taken as a-z."""
    raw = np.frombuffer(text, np.uint8)
    at = np.flatnonzero(~_IS_SPACE[raw])
    if not len(at):
        return np.empty(0, np.uint64)
    first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    length = np.diff(first, append=len(at))
    within = np.arange(len(at)) - np.repeat(first, length)
    powers = np.cumprod(np.full(int(length.max()), _BASE))
    total = np.add.reduceat((_LOWER[raw[at]] + np.uint64(1)) * powers[within], first)
    return _mix(total + length.astype(np.uint64))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run."""
    words = _word_hashes(text or b"")
    if not len(words):
        return words
    if len(words) < width:
        places = np.arange(1, len(words) + 1, dtype=np.uint64) * _BASE
        return _mix(np.sum(_mix(words + places), keepdims=True))
    runs = len(words) - width + 1
    total = np.zeros(runs, np.uint64)
    for k in range(width):
        total += words[k:k + runs] * _WORD_WEIGHTS[k]
    return np.unique(_mix(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The shingle that comes first under each coordinate's own order, salted by coordinate."""
    low = shingles.astype(np.uint32)
    found = [shingles[np.argmin(low * a + b)] for a, b in zip(_SCALES, _SHIFTS)]
    return _mix(np.array(found, np.uint64) + _SALTS)


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(),
                          "little", signed=True)


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        ids, sizes, tokens = [], [], []
        for text in piece.column("text").cast(pa.binary()).to_pylist():
            shingles = shingle_set(text, width)
            sizes.append(len(shingles))
            ids.append(_set_id(shingles) if len(shingles) else None)
            tokens.append(signature(shingles).view(np.int64) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
             pa.array(tokens, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "tokens"])


def _spread(linked: np.ndarray) -> np.ndarray:
    """Component of each row of a symmetric link matrix, named by its first row."""
    root = np.arange(len(linked))
    while True:
        new = np.where(linked, root[None, :], len(root)).min(axis=1)
        new = np.minimum(new, root)[np.minimum(new, root)]
        if (new == root).all():
            return root
        root = new


def _edges(nodes: np.ndarray, linked: np.ndarray) -> pa.RecordBatch | None:
    root = _spread(linked)
    moved = np.flatnonzero(root != np.arange(len(root)))
    if not len(moved):
        return None
    return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])],
                                      ["a", "b"])


def _count_collisions(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Connect the documents of each posting list that agree on ``least`` coordinates."""
    for group in groups(batches, ["token", "block_a", "block_b"]):
        if group.num_rows < 2:
            continue
        nodes = group.column("set_id").to_numpy()
        short = np.frombuffer(b"".join(group.column("short").to_pylist()), np.uint16)
        short = short.reshape(len(nodes), -1)
        linked = np.empty((len(nodes), len(nodes)), bool)
        for i, row in enumerate(short):
            linked[i] = (short == row).sum(axis=1) >= least
        if (found := _edges(nodes, linked)) is not None:
            yield found


def _shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Number of common shingles of every two sets."""
    sizes = [len(s) for s in sets]
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, common = np.repeat(np.arange(len(sets)), sizes), times[column] > 1
    row, column = row[common], (np.cumsum(times > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        lo, hi = np.searchsorted(column, [start, start + columns])
        present = np.zeros((len(sets), min(columns, int(column[-1]) + 1 - start)), np.float32)
        present[row[lo:hi], column[lo:hi] - start] = 1
        shared += present @ present.T
    return shared


def _confirm(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Connect the documents of each cluster whose full sets are similar enough."""
    for group in groups(batches, ["root", "block_a", "block_b"]):
        expected = group.column("set_id").to_pylist()
        sets = {}
        for node, text in zip(expected, group.column("text")):
            if node not in sets:
                found = shingle_set(text.cast(pa.binary()).as_py(), width)
                if _set_id(found) == node:
                    sets[node] = found
        if len(sets) < 2:
            continue
        shared = _shared_counts(list(sets.values()))
        sizes = np.array([len(s) for s in sets.values()], np.float64)
        union = sizes[:, None] + sizes[None, :] - shared
        if (found := _edges(np.array(list(sets)), 100 * shared >= percent * union)) is not None:
            yield found


def _posting_lists(sets: DataFrame, least: int) -> DataFrame:
    """(``token``, ``set_id``): each signature under its rarest tokens, lists of one left out."""
    posted = sets.select("set_id", F.explode("tokens").alias("token"))
    counts = posted.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    rarest = (posted.join(counts, "token").groupBy("set_id")
              .agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("t")))
    # Tokens of one document alone are the rarest; they use up part of the prefix.
    left = F.size("t") - F.lit(least - 1)
    lists = stored(rarest.where(left > 0)
                   .select("set_id", F.explode(F.slice("t", F.lit(1), left)).alias("t"))
                   .select("set_id", "t.token"), "postings")
    # Near copies share many lists with the same members: one of those is enough.
    same = lists.groupBy("token").agg(
        F.count("*").alias("n"), F.bit_xor("set_id").alias("x"),
        F.bit_xor(F.xxhash64("set_id")).alias("y")).where("n > 1")
    kept = same.groupBy("n", "x", "y").agg(F.min("token").alias("token"))
    return lists.join(kept.select("token", "n"), "token")


def near_duplicates(docs: DataFrame, similarity_percent: int = 80, width: int = 5) -> DataFrame:
    """Group documents whose word-shingle sets are alike.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Two documents are linked if their sets' Jaccard similarity is at least
    ``similarity_percent`` %. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether the row's id is that smallest id).

    A text of fewer words than ``width`` is one shingle. NULL, empty and blank
    texts have no shingles and are linked with nothing. Equal rows get equal
    results, so rows that repeat a kept id are all kept. A text whose rows all lack
    an id is grouped with equal texts only, under a NULL id.
    """
    least = match_threshold(similarity_percent / 100)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = stored(docs.mapInArrow(
        partial(_sketch, width=width),
        "doc_id bigint, n_shingles bigint, set_id bigint, tokens array<bigint>"), "sketches")
    sets = (sketches.where("n_shingles > 0").select("set_id", "tokens").dropDuplicates(["set_id"]))
    sets = stored(sets, "sets")
    smallest = (sketches.where("n_shingles > 0").groupBy("set_id")
                .agg(F.min("doc_id").alias("least_id")))

    short = sets.select("set_id", F.unhex(F.concat_ws("", F.transform(
        "tokens", lambda x: F.lpad(F.hex(F.pmod(x, F.lit(65536))), 4, "0")))).alias("short"))
    lists = _posting_lists(sets, least).join(short, "set_id")
    alike = (split_groups(lists, ["token"], "set_id", "n", BLOCK_ROWS)
             .select("token", "block_a", "block_b", "set_id", "short")
             .repartition("token", "block_a", "block_b")
             .sortWithinPartitions("token", "block_a", "block_b")
             .mapInArrow(partial(_count_collisions, least=least), "a bigint, b bigint"))
    clusters = connected_components(alike)

    sized = clusters.join(clusters.groupBy("root").agg(F.count("*").alias("n")), "root")
    members = stored(sized.join(smallest.withColumnRenamed("set_id", "node"), "node")
                     .select(F.col("node").alias("set_id"), "root", "n",
                             F.col("least_id").alias("doc_id")), "clusters")
    texts = only_ids(docs, members, "doc_id")
    linked = (split_groups(texts, ["root"], "set_id", "n", BLOCK_ROWS)
              .select("root", "block_a", "block_b", "set_id", "text")
              .repartition("root", "block_a", "block_b")
              .sortWithinPartitions("root", "block_a", "block_b", "set_id")
              .mapInArrow(partial(_confirm, width=width, percent=similarity_percent),
                          "a bigint, b bigint"))
    found = connected_components(linked)

    named = smallest.join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.withColumn("root", F.coalesce("root", "set_id"))
    heads = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    classes = stored(named.join(heads, "root").select("set_id", "component_id"), "classes")
    return (sketches.select("doc_id", "n_shingles", "set_id").join(classes, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table at 85 % similarity."""
    return near_duplicates(read_table(spark, data_dir, "documents"), similarity_percent=85)
