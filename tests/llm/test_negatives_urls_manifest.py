"""Hard negatives, address filters and the dataset manifest against brute-force versions."""

from __future__ import annotations

import random
from hashlib import sha256
from math import floor, inf, isfinite, nan

import pytest
from pyspark.sql import functions as F

from leadflow.llm.hard_negatives import hard_negatives
from leadflow.llm.manifest import RUN, record_digest, witnessed
from leadflow.llm.url_filters import filtered_pages, judge_urls, mine_rules

VECTORS = "vec_id bigint, embedding array<float>, label int, rank int, tie string"


def vectors(count: int = 400, size: int = 20, seed: int = 3) -> list[tuple]:
    """Made-up vectors around ten centres, with ties, copies, odd components and missing values."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, .12) for _ in range(size)] for _ in range(10)]
    rows = [(i, [c + rng.gauss(0, .12) for c in centres[i % 10]], (i + (i % 7 == 0)) % 10) for i in range(count)]
    rows += [(count + i, rows[20][1], i % 3) for i in range(60)]
    rows += [(900, None, 1), (901, [nan] * size, 1), (902, [.1, None], 2), (903, [inf] * size, 2), (904, [], 3),
             (905, rows[5][1], None), (None, rows[5][1], 1), (910, [.5], 4), (1000, [0.] * size, 0)]
    return [(i, v, label, 0, "x") for i, v, label in rows + [rows[0], rows[33]]]


def expected_negatives(rows: list[tuple], every: int) -> set[tuple]:
    usable = {i: ([floor(256 * x) for x in v], label) for i, v, label, *_ in rows
              if None not in (i, v, label) and all(x is not None and isfinite(x) for x in v)}
    found = set()
    for anchor in (i for i in usable if i % every == 0):
        own, label = usable[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, (v, other) in usable.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [(n, i) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p]
            found |= {(anchor, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(window[:10])}
    return found


@pytest.mark.parametrize("block_rows, together", [(32_768, 64), (50, 3)])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, block_rows, together):
    from leadflow.llm import hard_negatives as module
    monkeypatch.setattr(module, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 10 if together == 3 else 8_192)
    rows = vectors()
    # Components as the table keeps them, in single precision.
    df = spark.createDataFrame(rows, VECTORS).repartition(3)
    kept = [tuple(r) for r in df.collect()]
    got = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 20 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_negatives(kept, 20)
    assert {r[0] for r in got} >= {0, 20, 40, 400}


def test_hard_negatives_of_nothing(spark):
    nothing = spark.createDataFrame([], VECTORS)
    assert hard_negatives(nothing, F.col("vec_id") % 20 == 0).collect() == []
    alone = spark.createDataFrame([(0, [1.], 1, 0, "")], VECTORS)
    assert hard_negatives(alone, F.col("vec_id") % 20 == 0).collect() == []


def h(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[list[str]]]]:
    """The root, and per leaf the other digests of its runs, level by level, with the leaf's place."""
    proofs, owners = [[] for _ in leaves], [[k] for k in range(len(leaves))]
    nodes = leaves
    while len(nodes) > 1:
        runs = [nodes[k:k + RUN] for k in range(0, len(nodes), RUN)]
        for k, node in enumerate(nodes):
            run = runs[k // RUN]
            for leaf in owners[k]:
                proofs[leaf].append((run[:k % RUN], run[k % RUN + 1:]))
        owners = [sum(owners[k:k + RUN], []) for k in range(0, len(nodes), RUN)]
        nodes = [h(*run) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [3, 1])
def test_manifest_matches_whole_trees(spark, levels):
    rows = [(i, s, h(str(i)), h("changed") if i % 5 == 0 else h(str(i)))
            for s, count, first in ((None, 17, 0), ("b", 300, 100), ("a", 1, 1000), ("Ä", 16, 2000), ("", 33, 3000))
            for i in range(first, first + count)] + [(None, "b", h("none"), h("none")), (100, "b", h("100"), h("100"))]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, leaf string, claimed string").withColumn(
        "number", F.lit(1)).repartition(5)
    got = {(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified)
           for r in witnessed(df, levels).collect()}
    sources = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
               for s in (None, "", "a", "b", "Ä")}
    trees = {s: tree([r[2] for r in members]) for s, members in sources.items()}
    root, upper = tree([t[0] for t in trees.values()])
    expected = set()
    for (source, members), above in zip(sources.items(), upper):
        subroot, proofs = trees[source]
        for (doc_id, _, leaf, claimed), proof in zip(members, proofs):
            folded = claimed
            for before, after in proof + above:
                folded = h(*before, folded, *after)
            siblings = [d for before, after in proof + above for d in before + after]
            expected.add((doc_id, leaf, subroot, root, h(*siblings), folded, folded == root))
    assert got == expected
    assert {r[-1] for r in got} == {True, False}


def test_manifest_of_one_document_and_of_none(spark):
    docs = spark.createDataFrame([(7, None, "Text", 4)], "doc_id bigint, source string, text string, n int")
    leaf = record_digest("doc_id", "source", "text")
    row = witnessed(docs.withColumns({"leaf": leaf, "claimed": leaf})).first()
    assert row.leaf == row.root == row.subroot == h("1:7", "-", "4:Text") and row.proof_sha256 == h() and row.verified
    assert witnessed(docs.withColumns({"leaf": leaf, "claimed": leaf}).limit(0)).collect() == []


def addresses(count: int = 600, seed: int = 1) -> list[tuple[str, str]]:
    """Made-up addresses: shops in the casino section are blocked, everything else is allowed."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        host, part = rng.choice(["shop", "news", "blog"]), rng.choice(["casino", "books", "travel"])
        rows.append((f"https://{host}.site{i % 40}.org/{part}/{i}?page={i}",
                     "block" if (host, part) == ("shop", "casino") else "allow"))
    return rows


def test_mined_rules_need_combinations(spark):
    rows = addresses()
    rules = mine_rules(spark.createDataFrame(rows[:400] + [(None, "block"), ("x", None)] + rows[:5], "url string, label string"))
    blocking = [r.tokens for r in rules.where("label = 'block'").collect()]
    assert blocking == [["host:shop", "path:casino"]]
    seen = spark.createDataFrame([(u, v, None) for u, v in rows[400:]] + [(None, "allow", "a"), ("", "allow", "a")],
                                 "url string, expected string, label string")
    assert judge_urls(seen, rules).where("mined_verdict != expected").count() == 0


def test_few_or_very_long_addresses_give_no_flood_of_rules(spark):
    long = "http://a.b/" + "/".join(f"w{'abcdefghij'[i % 10]}{chr(97 + i // 10 % 26)}" for i in range(3000))
    few = spark.createDataFrame([(long, "block")], "url string, label string")
    assert mine_rules(few).count() == 0
    many = spark.createDataFrame([(f"{long}?n{i}=1", "block" if i % 2 else "allow") for i in range(40)],
                                 "url string, label string")
    assert judge_urls(many, mine_rules(many)).count() == 40


def test_pages_are_judged_by_the_longest_rule(spark, tmp_path):
    urls = ["http://a.com/x", "http://a.example.com/en/1", "http://www.example.com/en/1?q#f", "HTTP://X.NET/es/a",
            "http://x.net/fr", "http://x.net/fr/?a", "http://com/", "http://acom/", "http://a.com", "x", None, "",
            "//b.com/a", "http://WWW.Example.com/EN/", "ftp://a.com:21/x", "a://b://c.com/x", "http://a.com?x=/y"]
    spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filtered_pages(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate([
        ("a.com", "/x", "com/", "allow"), ("a.example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("x.net", "/es/a", "net/es/", "block"),
        ("x.net", "/fr", None, "allow"), ("x.net", "/fr/", "net/fr/", "block"), ("com", "/", "com/", "allow"),
        ("acom", "/", None, "allow"), ("a.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("www.example.com", "/EN/", "com/", "allow"),
        ("a.com:21", "/x", None, "allow"), ("b:", "//c.com/x", None, "allow"), ("a.com", "", None, "allow")]))
