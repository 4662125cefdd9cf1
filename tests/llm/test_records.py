"""Personal data, shards and embeddings against plain computations, and the pipeline end to end."""

import random
import re
import zlib
from bisect import bisect_right

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from lendlake.llm import embedding_dedup, pii, sharding


def plain_patterns(text):
    found = [pii.Span(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [pii.Span(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found += [pii.Span(*m.span(), "card") for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 12 <= len(digits(m)) <= 19 and pii.passes_luhn(digits(m))]
    found += [pii.Span(*m.span(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return pii.in_order(found)


def test_patterns_on_random_texts():
    rng = random.Random(5)
    for _ in range(3000):  # made-up texts of the characters that matter
        text = "".join(rng.choice("a1@.+- 29(4)é") for _ in range(60))
        assert pii.pattern_spans(text) == plain_patterns(text)
    assert pii.pattern_spans("1" * 200_000 + "a" * 200_000 + "@") == []


def test_model_finds_a_spelled_sign():
    known = pii.fit([f"write to joe{i}.doe@mail{i}.example.com today, room 1234567 or {i}" for i in range(300)])
    text = "mail ann.ray (at) mail3.example.com now"
    _, spans = pii.all_spans(text, known)
    assert pii.masked(text, spans) == "mail <email> now"


def test_passages_hold_all_that_has_a_possible_kind():
    rng = random.Random(7)
    parts = ["a", "b1", "7", "25", "555", "3345", "@", "(at)", "[at]", ".", "(dot)", "[dot]", " ", " ", " ", "-", "+", "(", ")", "/", "é", "\n"]
    for _ in range(1500):  # made-up texts of the parts that matter
        text = "".join(rng.choice(parts) for _ in range(14))
        held = list(pii.passages(text))
        assert all(a.end <= b.start for a, b in zip(held, held[1:]))
        for start in range(len(text)):
            for end in range(start + 1, len(text) + 1):
                if pii.possible_kinds(text[start:end]):
                    assert any(p.start <= start and end <= p.end for p in held), (text, text[start:end])


def test_model_finds_spaced_and_spelled_forms(spark, sf001):
    # Addresses and numbers are made up for the test.
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect() if re.search("[0-9]{3}", r.text or "")]
    known = pii.fit(texts)
    for address in ("ann [at] mail.com", "ann @ mail.com", "ann@mail (dot) com", "ann (at) mail [dot] com"):
        text = f"write to {address}. Then wait"
        assert pii.masked(text, pii.all_spans(text, known)[1]) == "write to <email>. Then wait"
    text = "call 555 - 713 - 3345 from 3/4/2021 - 5/4/2021"
    assert pii.masked(text, pii.all_spans(text, known)[1]) == "call <phone> from 3/4/2021 - 5/4/2021"


def test_excerpts_show_passages_whole():
    """The addresses and numbers are made up for the test."""
    far = "plain words " * 20
    text = f"{far}ann@mail.com or +44 20 7946 0000{far}10.0.0.1{far}" + "1 2 3 4 5 " * 400
    found = list(pii.excerpts(text))
    assert len(found) == 2 and "ann@mail.com or +44 20 7946 0000" in found[0] and "10.0.0.1" in found[1]
    assert all(e in text and len(e) < 130 for e in found) and list(pii.excerpts("")) == []


def test_places_among_boundaries():
    rng = random.Random(4)
    boundaries = sorted({(rng.randrange(-5, 5), rng.randrange(-9, 9)) for _ in range(40)})
    keys = [(rng.randrange(-7, 7), rng.randrange(-10, 10)) for _ in range(500)]
    texts, ids = np.array(keys).T
    assert sharding._places(boundaries, texts, ids).tolist() == [bisect_right(boundaries, k) for k in keys]
    assert not sharding._places([], texts, ids).any()


def test_few_ranges_for_large_tables(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MOST_RANGES", 5)
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(4000)], "doc_id int, text string")
    records = docs.select(F.xxhash64("text").alias("text_key"), F.xxhash64("doc_id").alias("id_key"), F.lit(25).alias("size"))
    assert 4 <= len(sharding.splitters(records, range_bytes=1000)) <= 10


def test_shards_of_equal_bytes(spark):
    texts = ["same text"] * 500 + [f"text {i} " * (i % 40) for i in range(1500)] + [None, ""]
    docs = spark.createDataFrame([(i if i % 50 else None, t) for i, t in enumerate(texts)], "doc_id int, text string")
    rows = sharding.shards(docs, count=7, range_bytes=20_000).collect()
    assert sorted(r.text_crc32 for r in rows) == sorted(zlib.crc32((t or "").encode()) for t in texts)
    total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    for shard in range(7):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 7) <= largest
    assert sharding.shards(docs.limit(0)).count() == 0


def test_embeddings_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    centers = rng.standard_normal((60, 32))
    vectors = np.repeat(centers, 8, axis=0) + 0.09 * rng.standard_normal((480, 32))
    vectors[5] = vectors[4] * 3
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, rows[0][1], None), (904, [None, 1.0], 1), (905, [], 1)]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.98) & (np.arange(480)[:, None] % 2 == np.arange(480) % 2) & ~np.eye(480, dtype=bool)
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(
        spark.createDataFrame(rows + odd, "vec_id int, embedding array<double>, label int")).collect()}
    assert [found[i].n_links for i in range(480)] == links.sum(axis=1).tolist() and links.any()
    assert all(found[i].kept and found[i].n_links == 0 for i in range(900, 906))


def test_pipeline(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns and docs.count() / 2 < kept.count() <= docs.count(), name
    assert corpus_pipeline.run(spark, sf001).filter("n_tokens > 0").count() > 500
