"""Verdicts on URLs: host and path rules first, then a text classifier over host words and path parts.

Host names run words together (``tionsh`` for ``tion sh``).  A unigram Viterbi search
over word counts of the pages' own text splits them.  A multinomial naive Bayes model
learns from the URLs that rules decide and judges the rest.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from lendlake.llm.decontamination import words_of
from lendlake.llm.staging import staged

WORD_LETTERS = 24


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""
    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _rule_for(rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits ``host`` and ``path``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def segment(name: str, known: dict[tuple[int, int], int], total: int) -> list[str]:
    """The likeliest words of ``name``: Viterbi over its known pieces (start, length) with their counts.

    A letter that no word covers stands alone, at the odds of a word never seen.
    """
    unseen = -math.log(10.0 * (total + 1))
    best = [(0.0, 0)] + [(-math.inf, 0)] * len(name)
    for end in range(1, len(name) + 1):
        for start in range(max(0, end - WORD_LETTERS), end):
            n = known.get((start, end - start))
            cost = math.log(n / total) if n else unseen if end - start == 1 else -math.inf
            best[end] = max(best[end], (best[start][0] + cost, start))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segmented(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) for distinct ``names`` (name), split by word ``counts`` (word, n).

    Pieces of names are joined with the counts, so the vocabulary may be of any size.
    """
    total = counts.agg(F.sum("n")).first()[0] or 1
    places = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at"))
    lengths = F.sequence(F.lit(1), F.least(F.lit(WORD_LETTERS), F.length("name") - F.col("at") + 1))
    pieces = places.select("name", "at", F.explode(lengths).alias("size")).select(
        "name", "at", "size", F.col("name").substr(F.col("at"), F.col("size")).alias("word"))
    known = (pieces.join(counts, "word").groupBy("name")
             .agg(F.collect_list(F.struct((F.col("at") - 1).alias("at"), "size", "n")).alias("pieces")))

    def split(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [segment(name, {(p["at"], p["size"]): p["n"] for p in pieces or ()}, total)
                     for name, pieces in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(words, pa.list_(pa.string()))],
                                             names=["name", "words"])

    return names.join(known, "name", "left").select("name", "pieces").mapInArrow(split, "name string, words array<string>")


def path_parts(path: Column) -> Column:
    """Words of a path; numbers of equal length are one word."""
    return F.transform(words_of(path), lambda w: F.regexp_replace(w, "[0-9]", "0"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to ``pages`` (url, html).

    The longest rule that fits decides.  Other URLs get the verdict that is likelier
    by their host's words and their path; equal odds, and a corpus in which no URL is
    decided by a rule, mean allow.  A null URL, or one without ``://``, has an empty
    host and path.  Equal URLs get equal verdicts.  Existing columns with the new
    names are replaced.
    """
    added = ["host", "path", "rule", "verdict"]
    # The other columns travel as one, so that their names cannot clash with those used here.
    others = F.struct(*[F.col(c) for c in pages.columns if c not in ("html", *added)])
    urls = (pages.select(others.alias("page"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
            .withColumn("decided", _rule_for(rules)))
    targets = staged(urls.groupBy("host", "path").agg(F.first("decided.verdict").alias("verdict"), F.count(F.lit(1)).alias("n")),
                     "url_targets")
    visible = F.regexp_replace(F.coalesce("html", F.lit("")), "<[^>]*>", " ")
    counts = staged(pages.select(F.explode(words_of(visible)).alias("word")).filter(F.length("word") <= WORD_LETTERS)
                    .groupBy("word").agg(F.count(F.lit(1)).alias("n")), "url_words")

    hosts = targets.select("host").distinct().select("host", F.explode(F.split("host", "[.]")).alias("name")).filter("name <> ''")
    words = segmented(hosts.select("name").distinct(), counts)
    host_words = staged(hosts.join(words, "name").select("host", F.explode("words").alias("word")), "url_host_words")
    path_words = targets.select("path", "verdict", "n", F.explode(path_parts(F.col("path"))).alias("word"))

    # Each host is added up before its words are joined, so a host of many pages is one row.
    decided = targets.filter("verdict is not null")
    seen = (decided.groupBy("host", "verdict").agg(F.sum("n").alias("n")).join(host_words, "host").select("word", "verdict", "n")
            .unionByName(path_words.filter("verdict is not null").select("word", "verdict", "n")))
    of = lambda verdict: F.sum(F.when(F.col("verdict") == verdict, F.col("n")).otherwise(0))
    seen = staged(seen.groupBy("word").agg(of("allow").alias("allow"), of("block").alias("block")), "url_counts")
    allow, block, size = seen.agg(F.coalesce(F.sum("allow"), F.lit(0)), F.coalesce(F.sum("block"), F.lit(0)), F.count(F.lit(1))).first()
    prior = decided.agg(F.coalesce(of("allow"), F.lit(0)), F.coalesce(of("block"), F.lit(0))).first()
    weights = seen.select("word", (F.log((F.col("allow") + 1) / (allow + size + 1))
                                   - F.log((F.col("block") + 1) / (block + size + 1))).alias("weight"))
    open_paths = (targets.filter("verdict is null").select("path").distinct()
                  .select("path", F.explode(path_parts(F.col("path"))).alias("word")))
    score = lambda words, key: words.join(weights, "word").groupBy(key).agg(F.sum("weight").alias(f"{key}_score"))
    likelier = (F.coalesce("host_score", F.lit(0.0)) + F.coalesce("path_score", F.lit(0.0))
                + math.log((prior[0] + 1) / (prior[1] + 1)))
    return (urls.join(score(host_words, "host"), "host", "left").join(score(open_paths, "path"), "path", "left")
            .withColumns({"rule": F.col("decided.rule"),
                          "verdict": F.coalesce("decided.verdict", F.when(likelier >= 0, "allow").otherwise("block"))})
            .select("page.*", *added))
