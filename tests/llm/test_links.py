"""Links among items that share keys, against every pair of small key sets."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from lendlake.llm import embedding_dedup, links


@pytest.mark.parametrize("block_items", [3, 400])
def test_each_pair_counts_once(spark, monkeypatch, block_items):
    """Items link when their numbers have the same remainder; every pair with a common key must be found, once."""
    monkeypatch.setattr(links, "BLOCK_ITEMS", block_items)
    rng = random.Random(5)
    keys = {n: rng.sample(range(60), 4) for n in range(1, 90)} | {n: [100, n % 3] for n in range(200, 220)}
    met = links.meetings(spark.createDataFrame([(n, k) for n, ks in keys.items() for k in ks], "node long, key long"))
    items = spark.createDataFrame([(n, n % 4 + 1, [n % 3]) for n in keys], "node long, weight long, payload array<long>")

    def same_remainder(payload):
        values = np.array([p[0] for p in payload.to_pylist()])
        return values[:, None] == values[None, :]

    counts, components = links.checked_links(items, met, same_remainder)
    with_key = defaultdict(set)
    for n, ks in keys.items():
        for k in ks:
            with_key[k].add(n)
    hosts = {n: {min(with_key[k]) for k in ks if len(with_key[k]) > 1} for n, ks in keys.items()}
    expected = Counter()
    for a, b in combinations(keys, 2):
        assert hosts[a] & hosts[b] or not set(keys[a]) & set(keys[b])
        if a % 3 == b % 3 and hosts[a] & hosts[b]:
            expected[a] += b % 4 + 1
            expected[b] += a % 4 + 1
    assert {r.node: r.links for r in counts.collect()} == expected
    assert {r.node for r in components.collect()} == set(expected)


def test_chains_of_keys_bring_nobody_together(spark):
    chain = spark.createDataFrame([(n, k) for n in range(100) for k in (n, n + 1)], "node long, key long")
    assert all(len(r.hosts) <= 2 for r in links.meetings(chain).collect())
    items = spark.createDataFrame([(n, 1, [0]) for n in range(100)], "node long, weight long, payload array<long>")
    counts, _ = links.checked_links(items, links.meetings(chain), lambda p: np.ones((len(p), len(p)), bool))
    assert max(r.links for r in counts.collect()) == 2


def test_close_vectors_of_one_topic(spark):
    """Vectors at a mean cosine of 0.8, some of them moved a little: only the latter link."""
    rng = np.random.default_rng(2)
    topic = rng.standard_normal(64)
    vectors = topic + 0.5 * rng.standard_normal((1500, 64))
    vectors[1000:] = vectors[:500] + 0.1 * rng.standard_normal((500, 64))
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    close = (unit @ unit.T >= 0.98) & ~np.eye(1500, dtype=bool)
    rows = sorted(found.collect())
    assert [r.n_links for r in rows] == close.sum(axis=1).tolist() and 400 < close.sum() / 2 <= 520
    assert [r.component_id for r in rows] == [min([i, *np.flatnonzero(close[i]).tolist()]) for i in range(1500)]
