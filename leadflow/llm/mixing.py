"""Mixing sources to target weights with a low-discrepancy schedule.

The words of each source are laid end to end in a shuffled order of its documents
and cut into blocks of equal length. A schedule of slots then says which source
gives the next block: slot ``i`` is the point ``i * golden ratio mod 1``, looked up
in the cumulative weights of the sources. Such points fill the unit interval
evenly, so any stretch of the schedule is close to the weights, not just the whole.
The r-th slot of a source takes its r-th block, beginning again when all are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.common import read_table, stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No document is used more often than this.
MAX_REPEATS = 3
BLOCK_WORDS = 64
#: Documents of a source are dealt into this many buckets to find their place in its order.
ORDER_BUCKETS = 4096
#: Slots numbered together in one window.
SLOTS_PER_GROUP = 65_536
#: Cells of the unit interval by which a slot's point finds its source.
CELLS = 4096
#: The golden ratio's fraction as a share of 2**31; points repeat after 2**31 slots.
GOLDEN, POINTS = 1_327_217_885, 2**31


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; NULL counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: (``source``, ``source_size``, ``target``).

    ``sizes`` has one row per source (``source``, ``source_size``). The targets add up
    to the size of all sources and follow ``WEIGHTS``, but none exceeds ``MAX_REPEATS``
    times its source's size; what it can't take is shared among the others by weight.
    In the order in which sources fill up, the words per unit of weight that the k-th and
    all later sources could share grow as long as the source passed is really full, and
    shrink after that: the largest such level is the one that holds.
    """
    names = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)),
                          (F.pmod(F.row_number().over(names) - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    by_level = Window.orderBy(F.col("full") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    left = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum("full").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (sizes.withColumn("weight", weight)
            .withColumn("full", F.col("source_size") * MAX_REPEATS)
            .withColumn("level", left)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(
                F.col("full").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _places(sized: DataFrame) -> DataFrame:
    """Add ``first``: how many words of its source come before the document in shuffled order."""
    dealt = (sized.withColumn("order", F.xxhash64("doc_id", "size"))
             .withColumn("bucket", F.shiftright("order", 52)))
    totals = dealt.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = totals.select("source", "bucket",
                           F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    inside = (Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    same = dealt["source"].eqNullSafe(starts["source"]) & (dealt["bucket"] == starts["bucket"])
    return (dealt.join(starts, same).select(dealt["*"], "start")
            .withColumn("first", F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .drop("start", "bucket", "order"))


def _turns(targets: DataFrame) -> DataFrame:
    """Cut every source into equal blocks; ``turns`` of them in order, again and again, make ``wanted`` words.

    ``width`` is a block's number of words. The last turn ends where the wanted words do.
    """
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    passes = F.floor(F.col("wanted") / F.col("source_size"))
    rest = F.col("wanted") - passes * F.col("source_size")
    return (targets.where("target > 0").withColumn("wanted", F.round("target").cast("bigint"))
            .withColumn("width", F.ceil(F.col("source_size") / blocks))
            .withColumn("blocks", F.ceil(F.col("source_size") / F.col("width")))
            .withColumn("turns", passes * F.col("blocks") + F.ceil(rest / F.col("width")))
            .select("source", "source_size", "wanted", "width", "blocks", "turns"))


def _slots(turns: DataFrame, slots: int) -> DataFrame:
    """The schedule: (``slot``, ``source``, ``block``, ``end``), the last being the first word not to take.

    Turns that a source's share of the points leaves over, a few at most, come at the end.
    """
    up_to = Window.orderBy(F.asc_nulls_last("source"))
    share = F.sum("turns").over(up_to) / F.sum("turns").over(Window.partitionBy())
    spans = (turns.withColumn("end", F.round(share * POINTS).cast("bigint"))
             .withColumn("begin", F.coalesce(F.lag("end").over(up_to), F.lit(0))))
    width = POINTS // CELLS
    spans = spans.select("source", "turns", "begin", "end", F.explode(F.sequence(
        F.floor(F.col("begin") / width), F.floor(F.greatest("begin", F.col("end") - 1) / width))).alias("cell"))
    points = (turns.sparkSession.range(slots).withColumnRenamed("id", "slot")
              .withColumn("point", F.pmod(F.pmod("slot", F.lit(POINTS)) * GOLDEN, F.lit(POINTS)))
              .withColumn("cell", F.floor(F.col("point") / width)))
    drawn = (points.join(spans, "cell").where("point >= begin AND point < end")
             .withColumn("part", F.floor(F.col("slot") / SLOTS_PER_GROUP))
             .select("slot", "source", "part"))
    counts = stored(drawn.groupBy("source", "part").agg(F.count("*").alias("n")), "slots")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    before = counts.select(F.col("source").alias("s"), F.col("part").alias("p"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "part").orderBy("slot")
    placed = (drawn.join(before, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
              .select("slot", "source", (F.col("before") + F.row_number().over(inside) - 1).alias("turn")))
    had = counts.groupBy(F.col("source").alias("s")).agg(F.sum("n").alias("had"))
    left = (turns.join(had, F.col("source").eqNullSafe(F.col("s")), "left")
            .withColumn("had", F.coalesce("had", F.lit(0))).where("had < turns")
            .select("source", F.explode(F.sequence("had", F.col("turns") - 1)).alias("turn")))
    last = Window.orderBy("turn", F.asc_nulls_last("source"))
    placed = placed.union(left.select((F.lit(slots) + F.row_number().over(last) - 1).alias("slot"), "source", "turn"))
    own = turns.withColumnRenamed("source", "s")
    return (placed.join(own, F.col("source").eqNullSafe(F.col("s"))).where(F.col("turn") < F.col("turns"))
            .select("slot", "source", F.pmod("turn", "blocks").alias("block"),
                    (F.col("wanted") - F.floor(F.col("turn") / F.col("blocks")) * F.col("source_size")).alias("end")))


def schedule_mix(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """The mix itself, in order of ``slot``: which words of which document come next.

    ``sized`` has (``doc_id``, ``source``, ``size``, ``first``). Returns ``slot``,
    ``source``, ``doc_id``, ``first`` and the piece's words as ``from_word`` (counted
    from 0) and ``n_words``. Every source gives its target, rounded to whole words.
    """
    turns = stored(_turns(targets), "turns")
    total = turns.agg(F.sum("turns")).first()[0] or 0
    slots = _slots(turns, total).withColumnRenamed("source", "s")
    widths = turns.select(F.col("source").alias("w"), "width")
    last = F.col("first") + F.col("size") - 1
    pieces = (sized.where("size > 0").join(widths, F.col("source").eqNullSafe(F.col("w")))
              .withColumn("b", F.explode(F.sequence(F.floor(F.col("first") / F.col("width")),
                                                    F.floor(last / F.col("width")))))
              .withColumn("begin", F.greatest("first", F.col("b") * F.col("width")))
              .withColumn("until", F.least(last + 1, (F.col("b") + 1) * F.col("width"))))
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("b") == F.col("block"))
    return (pieces.join(slots, same).withColumn("n_words", F.least("until", "end") - F.col("begin"))
            .where("n_words > 0")
            .select("slot", "source", "doc_id", "first",
                    (F.col("begin") - F.col("first")).alias("from_word"), "n_words"))


def mix_sources(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """How much of every document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words of the text),
    ``source_size``, ``target`` (words wanted from its source) and ``taken`` (words that
    the schedule takes, repeats counted), then the columns ``carried`` of ``docs``, such as
    a key that tells rows with one id apart. The result depends on the rows alone.

    A NULL source is a source like any other, named last. NULL, empty and blank texts
    have no words and are never taken. Equal rows each keep a place of their own.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *carried), "sizes")
    targets = stored(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))),
                     "targets")
    placed = stored(_places(sizes), "places")
    taken = (schedule_mix(placed, targets).groupBy("source", "first")
             .agg(F.sum("n_words").alias("taken")))
    # A place belongs to one document with words; those without share the next one's.
    used = placed.where("size > 0").join(
        taken.select(F.col("source").alias("s"), F.col("first").alias("f"), "taken"),
        F.col("source").eqNullSafe(F.col("s")) & (F.col("first") == F.col("f")), "left")
    rows = used.select("doc_id", "source", "size", F.coalesce("taken", F.lit(0)).alias("taken"), *carried).union(
        placed.where("size = 0").select("doc_id", "source", "size", F.lit(0).cast("bigint"), *carried))
    wanted = targets.withColumnRenamed("source", "s")
    return (rows.join(wanted, F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "source", "size", "source_size", "target", "taken", *carried))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table, as words taken per document."""
    return mix_sources(read_table(spark, data_dir, "documents")).drop("source")
