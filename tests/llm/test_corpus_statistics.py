"""Collocations, source mixing and importance resampling against plain computations."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from lendlake.llm import collocations, importance, mixing


def plain_collocations(docs, longest, min_count, top):
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                f.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    frequent = {k: c for k, c in f.items() if len(k[1]) > 1 and c >= min_count}
    hidden = {(lang, words[i:j]) for (lang, words), c in frequent.items() for i in range(len(words)) for j in range(i + 1, len(words) + 1)
              if j - i < len(words) and f[lang, words[i:j]] <= c}
    found = defaultdict(list)
    for (lang, words), a in frequent.items():
        if (lang, words) not in hidden:
            cuts = [(1000 * a * n[lang] // (f[lang, words[:k]] * f[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found[lang].append((-score, -a, " ".join(words).encode(), f[lang, words[:k]], f[lang, words[k:]]))
    return {(lang, rank, phrase.decode(), -a, left, right, n[lang], -score)
            for lang, rows in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)}


@pytest.mark.parametrize("trie_sequences", [50, 100_000])
def test_collocations_against_all_phrases(spark, trie_sequences):
    rng = random.Random(3)
    words = ["the", "of", "Old", "house", "é b", "x-1", "RIVER", "bank"]
    phrase = lambda: rng.choice(["the old house of", "river bank", "of the river bank x-1 end", rng.choice(words), rng.choice(words)])
    docs = [(rng.choice(["en", "en", "de", None]), "".join(phrase() + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ".", "! "]) for _ in range(40)))
            for _ in range(120)]
    docs += [("en", None), ("en", ""), (None, " ,. "), ("fr", "once"), ("und", "the old house of")] + docs[:5]
    df = spark.createDataFrame([(*d, "x") for d in docs], "lang string, text string, phrase string")
    found = collocations.collocations(df, min_count=12, top=40, trie_sequences=trie_sequences)
    assert {tuple(r) for r in found.collect()} == plain_collocations(docs, 5, 12, 40)
    assert collocations.collocations(df.limit(0)).count() == 0


def test_only_frequent_phrases_are_merged(spark):
    # Each of 25 pairs of words occurs about 200 times, each triple about 40 times and longer phrases less.
    rng = random.Random(5)
    docs = [("en", " ".join(rng.choices("abcde", k=50))) for _ in range(100)]
    runs = collocations.phrase_runs(spark.createDataFrame(docs, "lang string, text string").coalesce(1), 5, 100)
    assert {len(r.phrase.split()) for r in runs.collect()} == {0, 1, 2}


def test_trie_splits_containers():
    rng = random.Random(4)
    trie, plain = collocations.PhraseTrie(container_sequences=3), Counter()
    for _ in range(3000):
        words = tuple(rng.choices(range(5), k=rng.randint(1, 5)))
        trie.add(words)
        plain.update(words[:end] for end in range(1, len(words) + 1))
    found = {}
    for totals in trie.subtrees():
        found.update(totals)
    assert found == plain


def plain_targets(sizes, weights, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_sources, left = {}, set(names), float(sum(sizes.values()))
    while True:
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        above = {s for s in open_sources if share[s] > most * sizes[s]}
        if not above:
            return target | share
        target |= {s: most * sizes[s] for s in above}
        left -= sum(target[s] for s in above)
        open_sources -= above


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    docs = [(i, "src0" if i % 3 == 0 else rng.choice(["src1", "src10", "src2", "tiny" if i % 20 == 0 else "src2", None]),
             "word " * rng.choice([1, 5, 30, 200])) for i in range(4000)]
    docs += [(None, "src1", "a b"), (9000, "src1", None), (9001, "empty", ""), (9002, "src1", "a b c")] + docs[:3]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id int, source string, text string, size int")
    sizes = Counter()
    for _, source, text in docs:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = plain_targets(sizes, (5, 2, 1), 3)
    # Blocks far smaller than usual, so that open documents pass several levels.
    rows = mixing.mix(df, block_rows=100, fan_in=4).collect()
    assert Counter(r.doc_id for r in rows) == Counter(d[0] for d in docs)
    taken, copies = Counter(), defaultdict(set)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        taken[r.source] += r.copies * r["size"]
        copies[r.source].add(r.copies)
    assert all(abs(taken[s] - targets[s]) <= 200 for s in sizes)
    assert all(max(c) - min(c) <= 1 or 0 in c for c in copies.values()) and max(max(c) for c in copies.values()) <= 3
    again = mixing.mix(df.repartition(5), block_rows=100, fan_in=4).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))
    assert mixing.mix(df.limit(0)).count() == 0


def test_trades_keep_words_and_expectations():
    rng = random.Random(8)
    for _ in range(200):
        size, other_size, part, other_part = rng.randint(1, 50), rng.randint(1, 50), rng.random(), rng.random()
        ends = [mixing.trade(size, part, other_size, other_part, (i + 0.5) / 2000) for i in range(2000)]
        for a, b in ends:
            assert a in (0, 1) or b in (0, 1)
            assert a * size + b * other_size == pytest.approx(part * size + other_part * other_size)
        assert sum(a for a, _ in ends) / 2000 == pytest.approx(part, abs=2e-3)


def plain_features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_against_its_definition(spark, longest):
    rng = random.Random(9)
    words = ["Alpha", "beta_", "x9", "é", "日本", "river", "bank", "of", "--"]
    text = lambda of, k: "".join(rng.choice(of) + rng.choice([" ", "  ", "-", "\n", " "]) for _ in range(k))
    docs = [(i, text(words, rng.randint(0, 60))) for i in range(300)] + [(400, None), (401, ""), (402, " - ")]
    target = [text(words[:4], 30) for _ in range(10)] + [None]
    buckets, gains = 50, {}
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    of_corpus = Counter(bucket(f) for _, t in docs for f in plain_features(t, longest)[1])
    of_target = Counter(bucket(f) for t in target for f in plain_features(t, longest)[1])
    for b in range(buckets):
        gains[b] = math.floor(1000 * math.log((of_target[b] + 1) * (of_corpus.total() + buckets)
                                              / ((of_corpus[b] + 1) * (of_target.total() + buckets))))
    expected, order = {}, []
    for i, t in docs:
        n, features = plain_features(t, longest)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[bucket(f)] for f in features)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [n, len(features), weight, score, None]
        if n >= 20:
            order.append((-score, i))
    for rank, (_, i) in enumerate(sorted(order)[:len(order) // 4], 1):
        expected[i][-1] = rank
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id int, text string, bucket int")
    found = importance.resample(df, spark.createDataFrame([(t,) for t in target], "text string"), longest, buckets, 25, seed=7)
    assert {r.doc_id: list(r)[1:] for r in found.collect()} == expected
    assert importance.resample(df.limit(0), df.limit(0)).count() == 0
