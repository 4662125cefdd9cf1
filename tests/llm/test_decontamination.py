"""Benchmark passages in documents against a plain search."""

import hashlib
import re

from lendlake.llm.decontamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, size=10):
    """doc_id: (n_words, n_hit, item ids) by looking for every window at every position."""
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        w, hit, ids = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    ids |= found
        out[doc] = (len(w), len(hit), sorted(ids))
    return out


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(14))
    items = [(1, long), (2, "Tiny item"), (3, None), (4, "..."), (5, "a a a a a a a a a a a"), (1, long), (12, "w3 w4")]
    docs = [(1, f"x {long.upper()}; y"), (2, "tiny, ITEM tiny item"), (3, None), (4, ""), (5, "a " * 30), (6, "a " * 9),
            (7, "w3 w4 w5 " + long), (8, long.replace("w7", "W 7")), (9, "w3"), (10, "É tiny item é")]
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == plain_search(docs, items)


def test_empty_tables_and_repeated_ids(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b", 5), (1, "a b", 5), (1, "c d", 5), (None, "a b", 5)],
                                 "doc_id long, text string, window int")
    assert {r.n_hit for r in contamination(docs, none).collect()} == {0}
    assert contamination(docs.limit(0), none).count() == 0
    items = spark.createDataFrame([(7, "a b")], "item_id long, text string")
    assert sorted((str(r.doc_id), r.n_hit) for r in contamination(docs, items).collect()) == [
        ("1", 0), ("1", 2), ("1", 2), ("None", 2)]
