"""Sharding a corpus: balanced label propagation over linked documents.

Every document starts with a random shard as its label, and takes the label that most of
the documents linked to it have. Links join all members of a group with each other, so
one round gives a group one label. The labels are then balanced: groups are counted by
label and size, and from the largest size on, as many keep their label as the shard has
room for; the others go to shards that still have room, or where swapping groups of unequal
size makes room. Unlinked documents fill the rest, so document counts are at most one apart.

A group is cut only if no shard can take all of it when its turn comes, and then into few
parts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.common import read_table, stored

SHARDS = 16


class Span(NamedTuple):
    """Where members ``start`` to ``stop`` of the groups ``first`` to ``last`` of a kind go.

    A kind is a label and a size. The ends ``stop`` and ``last`` are not included.
    """

    label: int
    members: int
    first: int
    last: int
    start: int
    stop: int
    shard: int


def _numbered(df: DataFrame, key: str, ranges: int = 1024) -> DataFrame:
    """Add ``number``: 0, 1, ... within each value of ``key``, in order of ``place`` and ``row``.

    ``place`` is an even 64-bit hash. Rows are counted in ``ranges`` (a power of two) ranges
    of it and numbered within a range, so no task sorts all rows of one shard. ``key`` has
    few values.
    """
    dealt = df.withColumn("_range", F.shiftright("place", 65 - ranges.bit_length()))
    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy(F.col(key).alias("_key"), F.col("_range").alias("_part"))
              .agg(F.count("*").alias("_n"))
              .select("_key", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(key, "_range").orderBy("place", "row")
    return (dealt.join(F.broadcast(before), (F.col(key) == F.col("_key"))
                       & (F.col("_range") == F.col("_part")))
            .withColumn("number", F.col("_before") + F.row_number().over(inside) - 1)
            .drop("_range", "_key", "_part", "_before"))


def _make_room(held: list[Counter[int]], room: list[int], members: int) -> int | None:
    """Swap groups between shards until one has ``members`` free places; None if none gets there.

    ``held`` has each shard's number of groups by size. Larger groups go out, smaller ones come in.
    """
    for shard in sorted(range(len(room)), key=room.__getitem__, reverse=True):
        for other in range(len(room)):
            while other != shard and room[shard] < members:
                most = min(room[other], members - room[shard])
                smaller = [0, *sorted(+held[other])]
                gain, out = max(((size - smaller[k], size) for size in +held[shard]
                                 if (k := bisect_left(smaller, size - most)) < len(smaller)), default=(0, 0))
                if gain <= 0:
                    break
                for giver, taker, size in ((shard, other, out), (other, shard, out - gain)):
                    if size:
                        held[giver][size] -= 1
                        held[taker][size] += 1
                room[shard] += gain
                room[other] -= gain
        if room[shard] >= members:
            return shard
    return None


def _cut(room: list[int], members: int) -> list[tuple[int, int, int]]:
    """Places for one group in few shards: (``start``, ``stop``, ``shard``)."""
    parts, start = [], 0
    while start < members:
        fits = [s for s, free in enumerate(room) if free >= members - start]
        shard = min(fits, key=room.__getitem__) if fits else room.index(max(room))
        stop = min(members, start + room[shard])
        parts.append((start, stop, shard))
        room[shard] -= stop - start
        start = stop
    return parts


def plan_groups(counts: dict[tuple[int, int], int], room: list[int]) -> tuple[list[Span], list[int]]:
    """Places for all groups, and the room that is left in each shard.

    ``counts`` has the number of groups by (members, label), ``room`` the places in each shard.
    """
    largest, room = max(room), list(room)
    held: list[Counter[int]] = [Counter() for _ in room]
    labels, cut = defaultdict(dict), defaultdict(list)
    for (members, label), n in sorted(counts.items()):
        labels[members][label] = n
    for members in sorted(labels, reverse=True):
        waiting, swaps = 0, members <= largest
        for label, n in labels[members].items():
            stay = min(n, room[label] // members)
            held[label][members] += stay
            room[label] -= stay * members
            waiting += n - stay
        while waiting:
            fits = [s for s, free in enumerate(room) if free >= members]
            shard = min(fits, key=room.__getitem__) if fits else _make_room(held, room, members) if swaps else None
            if shard is None:
                swaps = False
                cut[members].append(_cut(room, members))
                waiting -= 1
            else:
                n = min(waiting, room[shard] // members)
                held[shard][members] += n
                room[shard] -= n * members
                waiting -= n

    spans = []
    for members, wanted in labels.items():
        free = [h[members] for h in held]
        placed = {}
        for label, n in wanted.items():
            placed[label] = min(n, free[label])
            free[label] -= placed[label]
            spans.append(Span(label, members, 0, placed[label], 0, members, label))
        for label, n in wanted.items():
            at = placed[label]
            for shard in range(len(room)):
                more = min(n - at, free[shard])
                spans.append(Span(label, members, at, at + more, 0, members, shard))
                free[shard] -= more
                at += more
            for k in range(at, n):
                spans += [Span(label, members, k, k + 1, *part) for part in cut[members].pop()]
    return [s for s in spans if s.last > s.first], room


def shard_documents(docs: DataFrame, link: str, shards: int = SHARDS) -> DataFrame:
    """Deal rows into ``shards`` shards of equal count, keeping linked rows together.

    ``docs`` needs ``doc_id`` and the bigint column named by ``link``; rows with the same
    value there are linked, a NULL links with nothing. Returns the columns of ``docs``
    with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard). Rows
    that repeat count as rows of their own. An empty table gives an empty result.
    """
    rows = stored(docs.withColumn("row", F.monotonically_increasing_id())
                  .withColumn("place", F.xxhash64("doc_id", link, F.lit(1))), "rows")
    places = rows.select("row", "place", F.col(link).alias("link"))
    label = F.pmod("place", F.lit(shards)).cast("int")
    votes = places.where("link IS NOT NULL").groupBy("link", label.alias("label")).agg(F.count("*").alias("n"))
    groups = stored(
        votes.groupBy("link").agg(F.sum("n").alias("members"), F.max_by(
            "label", F.struct("n", F.xxhash64("link", "label"))).alias("label"))
        .where("members > 1")
        .select(F.col("link").alias("row"), F.xxhash64("link", F.lit(2)).alias("place"),
                (F.col("members") * shards + F.col("label")).alias("kind")), "groups")

    counts = {divmod(r.kind, shards): r["count"] for r in groups.groupBy("kind").count().collect()}
    total = rows.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    spans, room = plan_groups(counts, room)
    plan = docs.sparkSession.createDataFrame(
        [(s.members * shards + s.label, *s[2:], s.stop - s.start == s.members) for s in spans],
        "of bigint, first bigint, last bigint, start bigint, stop bigint, shard int, whole boolean")
    homes = stored(_numbered(groups, "kind", 64)
                   .join(F.broadcast(plan), F.expr("kind = of AND number >= first AND number < last"))
                   .select(F.col("row").alias("link"), "start", "stop", "shard", "whole"), "homes")

    state = stored(places.join(homes.where("start = 0").select("link", "whole", "shard"), "link", "left"), "labels")
    parts = homes.where("NOT whole").select(F.col("link").alias("of"), "start", "stop", F.col("shard").alias("part"))
    cut = (_numbered(state.where("NOT whole"), "link")
           .join(F.broadcast(parts), F.expr("link = of AND number >= start AND number < stop"))
           .select("row", "place", F.col("part").alias("shard")))
    filled = sum((F.when(F.col("number") >= end, 1).otherwise(0) for end in accumulate(room)), F.lit(0))
    unlinked = (_numbered(state.where("whole IS NULL").withColumn("all", F.lit(0)), "all")
                .select("row", "place", filled.alias("shard")))
    dealt = stored(state.where("whole").select("row", "place", "shard").union(cut).union(unlinked), "shards")
    slots = _numbered(dealt, "shard").select("row", "shard", F.col("number").alias("slot"))
    return rows.drop("place").join(slots, "row").drop("row")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of the whole ``documents`` table, equal texts together, counts at most one apart."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    placed = shard_documents(docs, link="text_hash")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
