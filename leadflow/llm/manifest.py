"""A Merkle manifest of a dataset, with a witness for every document.

Every document is a leaf. The leaves of a source, in ascending order of ``doc_id``, are
appended to its tree: 16 nodes in a row close a run, whose digest is appended one level
higher. A closed run extends the witnesses of everything below it by the other nodes
of the run, so a witness grows as later siblings arrive. Trees are built in aligned blocks, one
task each, whose roots are appended to further blocks in turn. The sources' roots are the
leaves of one last tree. Whoever has the root can check a document by its witness alone.

A digest is the lower-case hex SHA-256 of its inputs, one after the other.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.common import stored

RUN = 16
#: Levels that one task builds: a block has 4,096 leaves.
LEVELS = 3
HEX = 64
STEPS = "array<struct<place: int, others: string>>"


def record_digest(*columns: Column | str) -> Column:
    """The digest of a row's values: ``-`` for NULL, else the UTF-8 length, ``:`` and the text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


@dataclass(eq=False)
class Node:
    """A leaf or a closed run. ``place`` and ``others`` come when the run around it closes."""
    digest: str
    parent: Node | None = None
    place: int = 0
    others: str = ""

    def witness(self) -> list[dict]:
        """What has been attached so far, from this node upwards."""
        steps, node = [], self
        while node.parent is not None:
            steps.append({"place": node.place, "others": node.others})
            node = node.parent
        return steps


@dataclass
class OpenTree:
    """A tree of ``height`` levels that digests are appended to, with its unfinished runs."""
    height: int
    runs: list[list[Node]] = field(init=False)

    def __post_init__(self) -> None:
        self.runs = [[] for _ in range(self.height + 1)]

    def append(self, value: str) -> Node:
        leaf = Node(value)
        self._add(leaf, 0)
        return leaf

    def _add(self, node: Node, level: int) -> None:
        self.runs[level].append(node)
        if level < self.height and len(self.runs[level]) == RUN:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        joined = "".join(node.digest for node in run)
        parent = Node(digest(joined))
        for place, node in enumerate(run):
            node.parent, node.place = parent, place
            node.others = joined[:HEX * place] + joined[HEX * (place + 1):]
        self._add(parent, level + 1)

    def finish(self) -> Node:
        """Close the runs that are still open and return the root."""
        for level in range(self.height):
            if self.runs[level]:
                self._close(level)
        return self.runs[-1][0]


def fold(leaf: str, witness: list[dict]) -> str:
    """The root that follows from a leaf's digest and its witness."""
    for step in witness:
        cut = HEX * step["place"]
        leaf = digest(step["others"][:cut], leaf, step["others"][cut:])
    return leaf


def _appended(block: pa.Table, levels: int) -> tuple[pa.Table, list[Node], Node]:
    """Append a block's nodes in order. Its tree is as high as one of all ``n`` nodes, at most ``levels``."""
    n, height = block.column("n")[0].as_py(), 0
    while height < levels and RUN ** height < n:
        height += 1
    tree = OpenTree(height)
    order = block.sort_by("place")
    leaves = [tree.append(value) for value in order.column("digest").to_pylist()]
    return order, leaves, tree.finish()


def _root(block: pa.Table, levels: int) -> pa.Table:
    root = _appended(block, levels)[2]
    return pa.table({"tree": block.column("tree")[:1], "place": block.column("block")[:1],
                     "n": [-(-block.column("n")[0].as_py() // RUN ** levels)], "digest": [root.digest]})


def _extended(block: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Witnesses of a block's nodes up to the root of all trees."""
    order, nodes, _ = _appended(block, levels)
    later = above.column("steps")[0].as_py()
    steps = pa.array([n.witness() + later for n in nodes],
                     pa.list_(pa.struct([("place", pa.int32()), ("others", pa.string())])))
    return pa.table({"tree": order.column("tree"), "place": order.column("place"), "steps": steps})


def _checked(block: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """For every document of a block: its witness's digest, and the root that its claim folds to."""
    order, leaves, _ = _appended(block, levels)
    later = above.column("steps")[0].as_py()
    proofs, folded = [], []
    for leaf, claimed in zip(leaves, order.column("claimed").to_pylist()):
        witness = leaf.witness() + later
        proofs.append(digest(*(step["others"] for step in witness)))
        folded.append(fold(claimed, witness))
    return pa.table({"tree": order.column("tree"), "doc_id": order.column("doc_id"),
                     "leaf": order.column("digest"), "proof_sha256": proofs, "folded_root": folded})


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """Store ``df`` with ``number``, each row's place in the given order, from 0.

    Ranges of rows are sorted task by task; one number per range, how many rows come before
    it, is all that is worked out for the whole table.
    """
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_at", 33).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(part).count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return (rows.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("number", F.col("_at") - F.shiftleft("_part", 33) + F.col("_before"))
            .drop("_part", "_at", "_before"))


def _climb(nodes: DataFrame, most: int, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Build trees block by block. Return each stage's nodes, and a root per tree.

    ``nodes`` has ``tree``, ``place``, ``n`` (nodes in the tree) and ``digest``; ``most`` is the largest ``n``.
    """
    stages = []
    while True:
        stages.append(nodes.withColumn("block", F.floor(F.col("place") / RUN ** levels)))
        nodes = stored(stages[-1].groupBy("tree", "block").applyInArrow(
            lambda block: _root(block, levels), "tree bigint, place bigint, n bigint, digest string"), "block_roots")
        most = -(-most // RUN ** levels)
        if most <= 1:
            return stages, nodes


def _descend(stages: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Witnesses of the first stage's nodes, from those of the trees' roots."""
    for nodes in reversed(stages):
        above = stored(_meet(nodes, above).applyInArrow(
            lambda block, above: _extended(block, above, levels), f"tree bigint, place bigint, steps {STEPS}"), "witnesses")
    return above


def _meet(nodes: DataFrame, above: DataFrame):
    return nodes.groupBy("tree", "block").cogroup(
        above.withColumnRenamed("place", "block").groupBy("tree", "block"))


def witnessed(docs: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` and check every row's claim against it.

    ``docs`` has ``doc_id``, ``source``, ``leaf`` (the digest that goes into the manifest) and
    ``claimed`` (the digest of the document as somebody holds it now); other columns are
    ignored. Returns ``doc_id``, ``leaf``, ``subroot`` (of the source), ``root``,
    ``proof_sha256`` (of the witness), ``folded_root`` (from ``claimed`` and the witness) and
    ``verified`` (whether that is the root).

    Rows without a source form a source of their own, which comes first. Rows without a
    ``doc_id`` come first in their source; rows that share one stand in order of their leaves.
    A table of one row has that row's leaf as its root. An empty table gives an empty result.
    A task builds ``levels`` levels of a tree; the result is the same for any number.
    """
    rows = numbered(docs.select("doc_id", "source", F.col("leaf").alias("digest"), "claimed"),
                    "source", "doc_id", "digest")
    sources = numbered(rows.groupBy("source").agg(F.min("number").alias("first"), F.count("*").alias("n")),
                       "first").withColumnRenamed("number", "tree")
    sources = stored(sources.withColumnRenamed("source", "_source"), "sources")
    most, count = sources.agg(F.coalesce(F.max("n"), F.lit(0)), F.count("*")).first()
    leaves = (rows.join(sources, F.col("source").eqNullSafe(F.col("_source")))
              .select("tree", (F.col("number") - F.col("first")).alias("place"), "n", "doc_id", "digest", "claimed"))
    stages, subroots = _climb(leaves, most, levels)
    tops, root = _climb(subroots.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"),
                                        F.lit(count).cast("bigint").alias("n"), "digest"), count, levels)
    above = _descend(tops, root.select("tree", "place", F.array().cast(STEPS).alias("steps")), levels)
    above = _descend(stages[1:], above.select(F.col("place").alias("tree"), F.lit(0).cast("bigint").alias("place"),
                                              "steps"), levels)
    checked = _meet(stages[0], above).applyInArrow(
        lambda block, above: _checked(block, above, levels),
        "tree bigint, doc_id bigint, leaf string, proof_sha256 string, folded_root string")
    whole = root.first()
    ends = subroots.select("tree", F.col("digest").alias("subroot"),
                           F.lit(whole and whole.digest).cast("string").alias("root"))
    return checked.join(ends, "tree").select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
