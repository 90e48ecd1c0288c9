"""Finding benchmark passages in training documents with a positional inverted index.

The index holds one posting (term, document, position) for every word of the training
texts that the benchmark uses too. A window of an item is searched from its rarest
terms: their postings, moved back by the term's place in the item, name the shifts at
which the item could stand in a document. A shift that the two rarest terms of a window
agree on is then compared with the text word by word, which leaves the exact phrases.

The same postings give proximity matches: places where most words of an item stand in
order and close together, though some were changed, added or left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.common import only_ids, read_table, stored

WINDOW = 10
#: One in so many words of an item may be missing from a proximity match.
WORDS_PER_CHANGE = 5
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _split(text: str) -> Column:
    """The words in order. The first and the last may be empty; places are counted with them."""
    return F.split(F.coalesce(F.col(text), F.lit("")), SEPARATORS)


def _word_count(text: str) -> Column:
    parts = _split(text)
    ends = (F.element_at(parts, 1) == "").cast("int") + (F.element_at(parts, -1) == "").cast("int")
    return F.greatest(F.lit(0), F.size(parts) - ends).cast("bigint")


def _term(word: str) -> Column:
    """Index term of a word. It ignores case beyond A-Z as well; exact matching comes later."""
    return F.xxhash64(F.lower(word))


def _exact(word: str) -> Column:
    """The word with A-Z as a-z and every other character as it is."""
    return F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (``term``, ``doc_id``, ``pos``) of the wanted ``terms`` in all texts, as a table."""
    places = docs.select("doc_id", F.posexplode(_split("text")).alias("pos", "word"))
    return stored(places.select(_term("word").alias("term"), "doc_id", "pos")
                  .join(terms, "term", "left_semi"), "postings")


def _anchors(item_words: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """The two rarest terms of every window: (``item``, ``n``, ``ipos``, ``term``)."""
    counts = index.groupBy("term").agg(F.count("*").alias("times"))
    ranked = (item_words.join(counts, "term", "left")
              .groupBy("item", "n")
              .agg(F.sort_array(F.collect_list(F.struct(
                  "ipos", F.coalesce("times", F.lit(0)).alias("times"), "term"))).alias("t")))
    by_count = F.transform("t", lambda x: F.struct(x["times"], x["ipos"], x["term"]))
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.col("n") - window))
    rarest = F.transform(starts, lambda s: F.slice(F.array_sort(
        F.slice("by_count", s + 1, F.lit(window))), 1, 2))
    return (ranked.withColumn("by_count", by_count)
            .select("item", "n", F.explode(F.array_distinct(F.flatten(rarest))).alias("a"))
            .select("item", "n", "a.ipos", "a.term"))


def index_items(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The items' words and the postings of their terms in ``docs``, for both kinds of match."""
    item_words = (items.select("item_id", F.filter(_split("text"), lambda w: w != "").alias("w"))
                  .where(F.size("w") > 0).distinct()
                  .select("item_id", F.xxhash64("item_id", "w").alias("item"), F.size("w").alias("n"),
                          F.posexplode("w").alias("ipos", "word")))
    item_words = stored(item_words.withColumn("term", _term("word"))
                        .withColumn("word", _exact("word")), "items")
    return item_words, build_index(docs, item_words.select("term").distinct())


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                  indexed: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Every run of at least ``window`` words that a document shares with an item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``;
    other columns are ignored. An item of fewer words must occur as a whole. Returns
    ``doc_id``, ``text_hash`` (tells apart rows that share an id), ``item_id``,
    ``doc_from`` and ``item_from`` (places of the run's first word) and ``n_words``.

    NULL, empty and wordless texts match nothing, nor do rows without a ``doc_id``.
    Repeated rows give their runs once. Places in a document count an empty word before
    a leading separator. ``indexed`` is the result of ``index_items``, if there is one.
    """
    docs = docs.select("doc_id", "text")
    item_words, index = indexed or index_items(docs, items)

    anchors = _anchors(item_words.select("item", "n", "ipos", "term").distinct(), index, window)
    shifts = (index.join(anchors, "term")
              .groupBy("doc_id", "item", "n", (F.col("pos") - F.col("ipos")).alias("shift"))
              .agg(F.count("*").alias("agree"))
              .where(F.col("agree") >= F.least(F.lit(2), F.col("n"))))
    shifts = stored(shifts.select("doc_id", "item", "shift"), "shifts")

    texts = only_ids(docs, shifts.select("doc_id").distinct(), "doc_id")
    places = (texts.select("doc_id", F.xxhash64("text").alias("text_hash"),
                           F.posexplode(_split("text")).alias("pos", "word"))
              .distinct().withColumn("word", _exact("word")))
    wanted = shifts.join(item_words, "item").select(
        "doc_id", "item_id", "item", "n", "shift", "ipos", "word",
        (F.col("shift") + F.col("ipos")).alias("pos"))
    order = Window.partitionBy("doc_id", "text_hash", "item", "shift").orderBy("ipos")
    return (places.join(wanted, ["doc_id", "pos", "word"])
            .withColumn("run", F.col("ipos") - F.row_number().over(order))
            .groupBy("doc_id", "text_hash", "item_id", "item", "n", "shift", "run")
            .agg(F.min("pos").alias("doc_from"), F.min("ipos").alias("item_from"),
                 F.count("*").alias("n_words"))
            .where(F.col("n_words") >= F.least(F.lit(window), F.col("n")))
            .select("doc_id", "text_hash", "item_id", "doc_from", "item_from", "n_words"))


def find_altered_passages(docs: DataFrame, items: DataFrame,
                          indexed: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Every document that holds an item with few words changed, added or left out.

    Of an item's ``n`` words, all but ``n // WORDS_PER_CHANGE`` must stand in the document in
    order, none of them shifted against another by more than about twice that number. Items
    without a change match too. Returns ``doc_id``, ``text_hash``, ``item_id`` and ``n_words``
    (words found in order). Odd rows and ``indexed`` are as for ``find_passages``.
    """
    item_words, index = indexed or index_items(docs, items)
    terms = (item_words.select("item", "n", "ipos", "term").distinct()
             .withColumn("changes", F.floor(F.col("n") / WORDS_PER_CHANGE).cast("int")))
    # Of the 2c + 2 rarest words, c + 2 are left after c changes.
    counts = index.groupBy("term").agg(F.count("*").alias("times"))
    rarest = (terms.join(counts, "term", "left").groupBy("item", "n", "changes")
              .agg(F.sort_array(F.collect_list(F.struct(
                  F.coalesce("times", F.lit(0)).alias("times"), "ipos", "term"))).alias("t"))
              .select("item", "n", "changes", F.explode(F.slice(
                  "t", F.lit(1), 2 * F.col("changes") + 2)).alias("a"))
              .select("item", "n", "changes", "a.ipos", "a.term"))
    # Shifts lie within c of each other, so two neighbouring bands of c + 1 hold them all.
    band = F.floor((F.col("pos") - F.col("ipos")) / (F.col("changes") + 1))
    near = stored(index.join(rarest, "term")
                  .withColumn("band", F.explode(F.array(band - 1, band)))
                  .groupBy("doc_id", "item", "n", "changes", "band")
                  .agg(F.count_distinct("ipos").alias("agree"))
                  .where(F.col("agree") >= F.least(F.col("changes") + 2, F.col("n")))
                  .select("doc_id", "item", "n", "changes", "band"), "bands")

    texts = only_ids(docs.select("doc_id", "text"), near.select("doc_id").distinct(), "doc_id")
    places = (texts.select("doc_id", F.xxhash64("text").alias("text_hash"),
                           F.posexplode(_split("text")).alias("pos", "word"))
              .distinct().withColumn("term", _term("word")))
    wanted = near.join(terms.select("item", "ipos", "term"), "item")
    # The longest rising row of item places: ends[k] is the least end of those of k + 1 words.
    order = F.transform(F.sort_array(F.collect_list(F.struct("pos", (-F.col("ipos")).alias("back")))),
                        lambda x: -x["back"])

    def longer(ends: Column, ipos: Column) -> Column:
        kept = F.filter(ends, lambda e: e < ipos)
        return F.concat(kept, F.array(ipos), F.slice(ends, F.size(kept) + 2, F.size(ends)))

    found = (places.join(wanted, ["doc_id", "term"])
             .where(band.between(F.col("band"), F.col("band") + 1))
             .groupBy("doc_id", "text_hash", "item", "n", "changes", "band").agg(order.alias("order"))
             .withColumn("n_words", F.size(F.aggregate("order", F.array().cast("array<int>"), longer)))
             .where(F.col("n_words") >= F.col("n") - F.col("changes"))
             .groupBy("doc_id", "text_hash", "item").agg(F.max("n_words").alias("n_words")))
    return (found.join(item_words.select("item", "item_id").distinct(), "item")
            .select("doc_id", "text_hash", "item_id", "n_words"))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of every document stands in the benchmark.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    shared run), ``n_items``, ``items_sha256`` (of the items' ids, sorted as text and
    joined by commas) and ``contaminated``. Documents without hits get zeros. See
    ``find_passages`` for odd rows.
    """
    passages = stored(find_passages(docs, items, window), "passages")
    row = ["doc_id", "text_hash"]
    hit = (passages.select(*row, F.explode(F.expr("sequence(doc_from, doc_from + n_words - 1)")))
           .distinct().groupBy(*row).agg(F.count("*").alias("n_hit")))
    found = (passages.groupBy(*row).agg(F.collect_set(F.col("item_id").cast("string")).alias("ids"))
             .join(hit, row))
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                          _word_count("text").alias("n_words"))
    ids = F.coalesce(F.array_sort("ids"), F.array().cast("array<string>"))
    return counted.join(found, row, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.size(ids).cast("bigint").alias("n_items"), F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table."""
    return contamination(read_table(spark, data_dir, "documents"),
                         read_table(spark, data_dir, "benchmark"))
