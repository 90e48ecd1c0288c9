"""Hard negatives: vectors of another label that lie almost as close to an anchor as its positives.

Each task holds a block of rows and a block of anchors. Rows are found through an inverted
index of their components that leaves out the first ones of every row as long as the norm
of that beginning cannot reach the threshold by itself. A search adds up partial scores from
the index, drops every pair that the left-out beginnings can no longer lift to the
threshold, and completes the others. Thresholds start high and are lowered, for the anchors
that need it, until their windows are full or no row is left that could belong there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.common import stored

#: Rows and anchors that meet in one task, at most.
BLOCK_ROWS, BLOCK_ANCHORS = 32_768, 8_192
#: Components that the index files together, and anchors that are searched together.
WIDTH, TOGETHER = 8, 64
#: First thresholds of the search for positives, as shares of the highest possible score.
FIRST_SHARES = (0.5, 0.35, 0.2)


class Vectors:
    """The rows of a block as whole numbers, by ascending id; of equal ids the first row counts."""

    def __init__(self, table: pa.Table, scale: int, size: int) -> None:
        table = table.sort_by([("vec_id", "ascending"), ("tie", "ascending")])
        self.ids, first = np.unique(table.column("vec_id").to_numpy(), return_index=True)
        self.table = table.take(first)
        self.labels = self.table.column("label").to_numpy()
        lists = self.table.column("embedding").combine_chunks()
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        self.rows = np.zeros((len(first), size))
        self.rows[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
        np.floor(self.rows * scale, out=self.rows)
        # Norms of the first 0, 8, 16, ... components.
        squares = np.add.reduceat(self.rows ** 2, np.arange(0, size, WIDTH), axis=1)
        self.norms = np.sqrt(np.cumsum(np.pad(squares, ((0, 0), (1, 0))), axis=1))


class SuffixIndex:
    """The rows' components from where the norm of the earlier ones reaches ``reach``.

    It serves every anchor whose threshold is at least ``reach`` times its norm.
    """

    def __init__(self, rows: Vectors, reach: float) -> None:
        covered = (rows.norms[:, 1:] < reach).sum(axis=1)
        self.order = np.argsort(covered, kind="stable")
        self._rows, self._covered = rows, covered[self.order]
        # A row is filed under every group of components from its first one that counts.
        self._filed = np.searchsorted(self._covered, np.arange(rows.norms.shape[1] - 1), side="right")

    def search(self, anchors: Vectors, chosen: np.ndarray, floors: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(position in ``chosen``, row, score) of all pairs whose score is at least the anchor's floor."""
        values, queries, norms = self._rows.rows, anchors.rows[chosen], anchors.norms[chosen]
        found = self._filed[-1]
        order, covered = self.order[:found], self._covered[:found]
        scores = np.zeros((len(chosen), found))
        for group in reversed(range(len(self._filed))):
            part, posted = slice(group * WIDTH, (group + 1) * WIDTH), order[:self._filed[group]]
            scores[:, :len(posted)] += queries[:, part] @ values[posted, part].T
        most = scores + norms[:, covered] * self._rows.norms[order, covered]
        a, b = np.nonzero(most * (1 + 1e-9) + 1e-6 >= floors[:, None])
        scores, left, b = scores[a, b], covered[b], order[b]
        for group in range(left.max(initial=0)):
            more = np.flatnonzero(left > group)
            part = slice(group * WIDTH, (group + 1) * WIDTH)
            scores[more] += np.einsum("ij,ij->i", queries[a[more], part], values[b[more], part])
        kept = scores >= floors[a]
        return a[kept], b[kept], scores[kept]


def _fill(rows: Vectors, anchors: Vectors, steps: Iterable[np.ndarray], same_label: bool,
          take: Callable[[int, np.ndarray, np.ndarray], tuple[list, bool]]) -> list[tuple]:
    """Search with the falling thresholds ``steps`` until ``take`` says that an anchor has enough.

    ``take`` gets an anchor with its rows and scores, best first, and returns results and whether
    they are complete. Results of the last threshold count in any case.
    """
    results: dict[int, list] = {}
    pending = np.arange(len(anchors.ids))
    for floors in steps:
        # A reach of 0 divided by 0 is that of an anchor whose scores are all 0: nothing is left out.
        with np.errstate(divide="ignore", invalid="ignore"):
            reach = np.nan_to_num(floors / anchors.norms[:, -1], nan=0, posinf=np.inf, neginf=-np.inf)
        full = []
        # Anchors with similar thresholds share an index.
        pending = pending[np.argsort(reach[pending], kind="stable")]
        for start in range(0, len(pending), TOGETHER):
            chosen = pending[start:start + TOGETHER]
            a, b, scores = SuffixIndex(rows, reach[chosen[0]]).search(anchors, chosen, floors[chosen])
            fits = ((rows.labels[b] == anchors.labels[chosen[a]]) == same_label) & (
                rows.ids[b] != anchors.ids[chosen[a]])
            a, b, scores = a[fits], b[fits], scores[fits]
            order = np.lexsort((rows.ids[b], -scores, a))
            a, b, scores = a[order], b[order], scores[order]
            ends = np.searchsorted(a, np.arange(len(chosen) + 1))
            for k, anchor in enumerate(chosen):
                results[anchor], complete = take(anchor, b[ends[k]:ends[k + 1]], scores[ends[k]:ends[k + 1]])
                if complete:
                    full.append(anchor)
        pending = np.setdiff1d(pending, full)
    return [row for found in results.values() for row in found]


def _vectors(tables: tuple[pa.Table, pa.Table], scale: int) -> list[Vectors]:
    sizes = [pc.max(pc.list_value_length(t.column("embedding"))).as_py() or 0 for t in tables]
    return [Vectors(t, scale, max(1, *sizes)) for t in tables]


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    values = np.array(found, np.int64).reshape(len(found), len(names))
    return pa.table({name: values[:, k] for k, name in enumerate(names)})


def _best_positives(block: pa.Table, asked: pa.Table, scale: int, count: int) -> pa.Table:
    names = ["anchor_id", "positive_id", "positive_score"]
    if not block.num_rows or not asked.num_rows:
        return _table([], names)
    rows, anchors = _vectors((block, asked), scale)

    def take(anchor: int, near: np.ndarray, scores: np.ndarray) -> tuple[list, bool]:
        best = [(anchors.ids[anchor], rows.ids[r], s) for r, s in zip(near[:count], scores[:count])]
        return best, len(best) == count

    highest = anchors.norms[:, -1] * rows.norms[:, -1].max()
    steps = [highest * share for share in FIRST_SHARES] + [np.full(len(highest), -np.inf)]
    return _table(_fill(rows, anchors, steps, True, take), names)


def _best_negatives(block: pa.Table, asked: pa.Table, scale: int, count: int, least: int, most: int) -> pa.Table:
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    if not block.num_rows or not asked.num_rows:
        return _table([], names)
    rows, anchors = _vectors((block, asked), scale)
    positives = anchors.table.column("positives").to_pylist()

    def take(anchor: int, near: np.ndarray, scores: np.ndarray) -> tuple[list, bool]:
        best, complete = [], True
        for p in positives[anchor]:
            bound = p["positive_score"]
            window = np.flatnonzero((100 * scores <= most * bound) & (100 * scores >= least * bound))[:count]
            best += [(anchors.ids[anchor], p["positive_id"], bound, rows.ids[near[w]], scores[w]) for w in window]
            complete &= len(window) == count or most * bound < least * bound
        return best, complete

    # The lowest window decides; one below 0 is empty.
    lowest = np.array([min((p["positive_score"] for p in ps if p["positive_score"] >= 0), default=np.inf)
                       for ps in positives])
    steps = [lowest * (least + (most - least) * share) / 100 for share in (2 / 3, 1 / 3, 0)]
    return _table(_fill(rows, anchors, steps, False, take), names)


def _first(df: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), other)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a window.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label`` (both integers); ``is_anchor`` says which
    rows are anchors. Components are multiplied by ``scale`` and rounded down, so that a score, the
    inner product with the anchor, is a whole number and the same everywhere. An anchor's positives
    are the best rows with its label. Negatives score ``least`` to ``most`` per cent of the positive.
    Higher scores come first, ties by smaller ``vec_id``. Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, a label or a vector take no part, nor do those with a component that is
    NULL or not finite. Shorter vectors end in zeros. Of rows that share an id one counts. A positive
    with a negative score has no window. An anchor without positives gives no rows.
    """
    spark = vectors.sparkSession
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(~odd)
              .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
                      "embedding", F.xxhash64("label", "embedding").alias("tie"), is_anchor.alias("asks")))
    count, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks = max(-(-count // BLOCK_ROWS), spark.sparkContext.defaultParallelism)
    asked_blocks = max(-(-asking // BLOCK_ANCHORS), 1)

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in a block by its id, once for every block of the other side."""
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)).cast("array<bigint>"))))

    rows = dealt(usable, "block", blocks, "asked", asked_blocks).groupBy("block", "asked")
    # Columns of their own, as Spark takes both sides of a cogroup for the same table otherwise.
    anchors = usable.where("asks").select(*[F.col(c).alias(c) for c in usable.columns])
    found = rows.cogroup(dealt(anchors, "asked", asked_blocks, "block", blocks).groupBy("block", "asked")).applyInArrow(
        lambda block, asked: _best_positives(block, asked, scale, positives),
        "anchor_id bigint, positive_id bigint, positive_score bigint")
    best = stored(_first(found, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    # At most ``positives`` rows per anchor.
    lists = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking_again = dealt(anchors.join(lists, "vec_id"), "asked", asked_blocks, "block", blocks)
    found = rows.cogroup(asking_again.groupBy("block", "asked")).applyInArrow(
        lambda block, asked: _best_negatives(block, asked, scale, negatives, least, most),
        "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
