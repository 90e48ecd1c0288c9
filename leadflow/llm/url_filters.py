"""Allow or block web addresses: by an editor's rules, else by rules mined from labelled addresses.

An address is a set of tokens: the parts of its host, the words of its path and the names
of its parameters. FP-growth finds the token combinations that blocked or allowed
addresses share. Combinations with enough support and confidence become rules, each filed
under its rarest token, so that judging an address looks at few of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import read_table, stored

ALLOW, BLOCK = "allow", "block"
#: What an editor has decided: verdict, host with its subdomains, and start of the path.
EDITOR_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]
#: Share of the labelled addresses that a mined rule must fit, and their least number.
LEAST_SUPPORT, LEAST_ROWS = 0.01, 20
#: Share of the addresses that a mined rule fits which must carry its label.
LEAST_CONFIDENCE = 0.9
#: Tokens of one address that take part in mining: those that tell most about the label.
#: An address has at most 2 ** 10 combinations, so the number of rules is bounded as well.
MINED_TOKENS = 10


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, its ASCII letters in lower case, and the path of an address.

    Both are empty if the address is NULL or has no ``://``. A port stays with the host.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]]) -> Column:
    """(``length``, ``rule``, ``verdict``) of the longest rule that fits, or NULL.

    A rule fits its host and all subdomains where the path starts with the rule's. Rules are
    an editor's short list; long lists of known addresses belong among the labelled ones.
    """
    fits = [F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start),
                   F.struct(F.lit(len(name + start)).alias("length"), F.lit(name + start).alias("rule"),
                            F.lit(verdict).alias("verdict")))
            for verdict, name, start in rules]
    return F.array_max(F.array(*fits))


def url_tokens(url: Column) -> Column:
    """The different tokens of an address. All numbers in a path are one token."""
    host, path = host_and_path(url)
    words = F.split(F.regexp_replace(F.lower(path), "[0-9]+", "0"), r"[^\p{L}\p{N}]+")
    names = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit("[?&]([^=&#]+)"), 1)

    def marked(kind: str, found: Column) -> Column:
        return F.transform(F.filter(found, lambda t: t != ""), lambda t: F.concat(F.lit(kind), t))

    return F.array_distinct(F.concat(marked("host:", F.split(host, r"\.")), marked("path:", words),
                                     marked("name:", names)))


def _telling_tokens(labelled: DataFrame, least_rows: float) -> DataFrame:
    """(``items``) of each labelled address: its most telling frequent tokens, and its label."""
    rows = labelled.select("url", "label", F.explode(url_tokens(F.col("url"))).alias("token"))
    labels = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    blocked = labels.get(BLOCK, 0) / sum(labels.values())
    hits = F.count_if(F.col("label") == BLOCK)
    weights = (rows.groupBy("token").agg(F.count("*").alias("n"), hits.alias("hits"))
               .where(F.col("n") >= least_rows)
               .select("token", (F.pow(F.col("hits") - F.col("n") * blocked, 2) / F.col("n")).alias("weight")))
    best = F.slice(F.sort_array(F.collect_list(F.struct("weight", "token")), asc=False), 1, MINED_TOKENS)
    return (rows.join(weights, "token").groupBy("url", "label").agg(best.alias("best"))
            .select(F.concat("best.token", F.array(F.concat(F.lit("label:"), "label"))).alias("items")))


def mine_rules(labelled: DataFrame, least_support: float = LEAST_SUPPORT,
               least_confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Rules (``tokens``, ``label``, ``confidence``, ``support``) from addresses with labels.

    ``labelled`` has ``url`` and ``label`` (``allow`` or ``block``); rows with another label
    or without an address are left out, and an address counts once per label however often it
    occurs. A rule is dropped if one with a token less is as sure of the same label. Fewer
    than 20 labelled addresses give no rules.
    """
    labelled = stored(labelled.select("url", "label").where(F.col("label").isin(ALLOW, BLOCK))
                      .where("url IS NOT NULL").distinct(), "labelled_urls")
    count = labelled.count()
    least = max(least_support, LEAST_ROWS / max(count, 1))
    if least > 1:
        return labelled.sparkSession.createDataFrame(
            [], "tokens array<string>, label string, confidence double, support double")
    items = stored(_telling_tokens(labelled, least * count), "url_tokens")
    model = FPGrowth(itemsCol="items", minSupport=least, minConfidence=least_confidence).fit(items)
    rules = stored(model.associationRules.where(F.col("consequent")[0].startswith("label:")).select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring_index(F.col("consequent")[0], ":", -1).alias("label"), "confidence", "support"), "url_rules")
    shorter = rules.select(F.col("tokens").alias("shorter"), "label", F.col("confidence").alias("as_sure"))
    needless = (rules.withColumn("left_out", F.explode("tokens"))
                .withColumn("shorter", F.array_remove("tokens", F.col("left_out")))
                .join(shorter, ["shorter", "label"]).where("as_sure >= confidence").select("tokens", "label"))
    return rules.join(needless, ["tokens", "label"], "left_anti")


def judge_urls(urls: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """Add ``mined_verdict``: the label of the surest mined rule that fits ``url``.

    Of equally sure rules the one with more support decides, then ``block``. Addresses that no
    rule fits, NULL among them, get ``otherwise``. A URL of any length is judged whole.
    """
    found = rules.collect()
    uses = defaultdict(int)
    for rule in found:
        for token in rule.tokens:
            uses[token] += 1
    index = defaultdict(list)
    for rule in found:
        rank = (rule.confidence, rule.support, rule.label)
        index[min(rule.tokens, key=lambda t: (uses[t], t))].append((rank, frozenset(rule.tokens)))
    shared = urls.sparkSession.sparkContext.broadcast(dict(index))

    @F.pandas_udf("string")
    def verdict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        filed = shared.value
        for batch in batches:
            judged = []
            for tokens in map(set, batch):
                ranks = [rank for token in tokens for rank, needed in filed.get(token, ()) if needed <= tokens]
                judged.append(max(ranks)[2] if ranks else otherwise)
            yield pd.Series(judged, dtype=object)

    return urls.withColumn("mined_verdict", verdict(url_tokens(F.col("url"))))


def filtered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the address of every page. The editor's verdicts are also what rules are mined from."""
    host, path = host_and_path(F.col("url"))
    pages = (read_table(spark, data_dir, "pages").select("page_id", "url", host.alias("host"), path.alias("path"))
             .withColumn("decided", longest_rule(F.col("host"), F.col("path"), EDITOR_RULES)))
    rules = mine_rules(pages.select("url", F.col("decided.verdict").alias("label")))
    return judge_urls(pages, rules).select(
        "page_id", "host", "path", "decided.rule",
        F.coalesce("decided.verdict", "mined_verdict").alias("verdict"))
