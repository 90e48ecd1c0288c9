"""Operators on documents against brute-force versions over small rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from corpus_pipeline import weighted_sources
from leadflow.llm.components import connected_components
from leadflow.llm.decontamination import contamination, find_altered_passages
from leadflow.llm.mixing import mix_sources, source_targets
from leadflow.llm.near_duplicates import match_threshold, near_duplicates
from leadflow.llm.sharding import shard_documents
from pyspark.sql import functions as F
from tests.llm.rows import SCHEMA, documents


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def small_letters(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 130)}


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for doc_id, text, *_ in documents():
        words = re.findall(r"[^\x20\x09-\x0D]+", small_letters(text))
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 85).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert len(set(root.values())) < len(root)


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    from leadflow.llm import near_duplicates as module
    whole = sorted(map(tuple, near_duplicates(docs).collect()))
    monkeypatch.setattr(module, "BLOCK_ROWS", 2)
    assert sorted(map(tuple, near_duplicates(docs).collect())) == whole


def test_match_threshold_grows_with_similarity():
    assert 0 < match_threshold(0.5) < match_threshold(0.8) < match_threshold(0.95) <= 48


def test_contamination_matches_a_scan(spark, docs):
    rows = documents()
    items = [(1, rows[0][1][30:220]), (2, rows[1][1]), (2, rows[1][1]), (3, "KA lo"), (4, None), (5, "!!"),
             (10, rows[5][1].upper()[:150])]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item_id, text in items:
        words = word.findall(small_letters(text))
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if words else 0):
            windows.setdefault(tuple(words[k:k + n]), set()).add(str(item_id))
    want = {}
    for doc_id, text, *_ in rows:
        words, hit, found = word.findall(small_letters(text)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if ids := windows.get(tuple(words[k:k + n])):
                    hit.update(range(k, k + n))
                    found |= ids
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want[doc_id] = (len(words), len(hit), len(found), digest, bool(hit))
    got = contamination(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert len(got) == len(rows) and {r[0]: tuple(r[1:]) for r in got} == want


def test_altered_passages_are_found(spark):
    item = "one two three four five six seven eight nine ten eleven twelve".split()
    around = lambda words: " ".join(["before", "it", *words, "and", "after"])
    texts = [around(item), around(item[:6] + ["other"] + item[7:]), around(item[:6] + ["more"] + item[6:]),
             around(item[:5] + item[6:]), around(item[::-1]), around(item[:6]),
             around([w for x in item for w in (x, "a", "b", "c")]), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "!")], "item_id bigint, text string")
    got = {r.doc_id: (r.item_id, r.n_words) for r in find_altered_passages(docs, items).collect()}
    assert got == {0: (1, 12), 1: (1, 11), 2: (1, 12), 3: (1, 11)}
    assert {r.doc_id for r in contamination(docs, items).where("contaminated").collect()} == {0}


def test_targets_share_out_what_full_sources_leave(spark):
    sizes = [("a", 10), ("b", 10_000), ("c", 0), ("d", 300), (None, 5)]
    got = {r.source: r.target for r in source_targets(
        spark.createDataFrame(sizes, "source string, source_size bigint")).collect()}
    assert got == pytest.approx({"a": 30, "b": 9370, "c": 0, "d": 900, None: 15})


def test_mix_comes_near_its_targets(docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == len(documents()) and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(taken[s] == round(t) for s, t in target.items())
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))


def test_small_sources_meet_their_targets_to_the_word(spark):
    # Made-up sources of 21 to 100 words beside a large one.
    sizes = {"a": [1, 20], "b": [30], "c": [64, 36], "d": [100], "e": [700] * 30, None: [1]}
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate((s, n) for s, ns in sizes.items() for n in ns)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    for source in sizes:
        own = [r for r in mixed if r.source == source]
        assert sum(r.taken for r in own) == round(own[0].target) and all(r.taken <= 3 * r.size for r in own)


def test_mixed_rows_may_share_an_id_or_have_none(spark):
    rows = [(i, f"text {k} " + "word " * 100, "x") for k, i in enumerate([1, 7, 7, 7, None, None])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = [tuple(r) for r in weighted_sources(spark, docs, "").collect()]
    assert sorted(mixed, key=lambda r: r[1]) == rows


def test_shards_are_even_and_keep_copies_together(docs):
    rows = shard_documents(docs.withColumn("copy", F.xxhash64("text")).drop("row"), "copy", shards=4).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(documents()) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    homes = {}
    for r in rows:
        homes.setdefault(r.text, set()).add(r.shard)
    assert all(len(h) == 1 for h in homes.values())


@pytest.mark.parametrize("sizes, cut", [
    ([2] * 400, 0),  # every text occurs twice
    ([2] * 402, 2),  # 201 places in each shard: one is left over in each
    ([200] + [3] * 60 + [2] * 110, 1),  # a third of all rows, more than a shard holds
])
def test_copies_share_a_shard_without_unlinked_documents(spark, sizes, cut):
    links = [k for k, n in enumerate(sizes) for _ in range(n)]
    rows = shard_documents(spark.createDataFrame(list(enumerate(links)), "doc_id bigint, copy bigint"),
                           "copy", shards=4).collect()
    counts, homes = Counter(r.shard for r in rows), {}
    for r in rows:
        homes.setdefault(r.copy, set()).add(r.shard)
    assert len(rows) == len(links) and max(counts.values()) - min(counts.values()) <= 1
    assert sorted(len(h) for h in homes.values() if len(h) > 1) == [2] * cut


def test_empty_tables(spark, nothing):
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert near_duplicates(nothing).count() == 0
    assert contamination(nothing, items).count() == 0
    assert mix_sources(nothing).count() == 0
    assert shard_documents(nothing.withColumn("copy", F.lit(1).cast("bigint")).drop("row"), "copy").count() == 0
