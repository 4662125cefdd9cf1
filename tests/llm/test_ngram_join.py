"""The similarity join against all pairs compared on sets of words."""

import re
from itertools import combinations

import pytest

from lendlake.llm.ngram_join import bands_for, near_duplicates, one_of_each_class

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, similarity=0.8):
    """doc_id: (class_id, n_links), by comparing every pair."""
    sets = {k: shingles(t) for k, t in rows}
    links = {k: 0 for k, _ in rows}
    root = {k: k for k, _ in rows}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and min(len(x), len(y)) >= similarity * max(len(x), len(y)):
            both = len(x & y)
            if both >= similarity * (len(x) + len(y) - both):
                links[a] += 1
                links[b] += 1
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (find(k), links[k]) for k in sets}


def test_odd_rows(spark):
    words = [f"w{i}" for i in range(40)]
    text = " ".join(words)
    rows = [(9, text), (4, text.upper() + "!"), (5, " ".join(words[:39] + ["x"])), (6, " ".join(reversed(words))),
            (1, None), (2, ""), (3, " ,.!"), (7, "one two"), (8, "One, two"), (10, "two one"), (None, text)]
    found = sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
                       .select("doc_id", "class_id", "n_links").collect()), key=str)
    assert found == sorted([(9, 4, 3), (4, 4, 3), (5, 4, 3), (None, 4, 3), (6, 6, 0), (1, 1, 0), (2, 2, 0), (3, 3, 0),
                            (7, 7, 1), (8, 7, 1), (10, 10, 0)], key=str)


def test_large_group_is_checked_in_blocks(spark):
    """A group of more texts than one block holds: every pair is still counted once."""
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*base, f"end{i}"])) for i in range(900)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.groupBy("class_id", "n_links").count().collect() == [(0, 899, 900)]


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string, node int")).count() == 0


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_bands_reach_the_recall(recall):
    assert 1 - (1 - 0.8**5) ** bands_for(0.8, recall) >= recall


def test_one_of_each_class_keeps_columns_of_any_name(spark):
    text = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(2, text, 7, 8), (1, text, 5, 6), (3, None, 1, 2), (3, None, 1, 2)], "doc_id int, text string, repeated int, id int")
    assert sorted(map(tuple, one_of_each_class(docs, near_duplicates(docs)).collect())) == [(1, text, 5, 6), (3, None, 1, 2)]
