"""Toxicity, quality and URL verdicts: held-out accuracy, and models against plain computations."""

import math
import os
from collections import Counter
from glob import glob

import numpy as np
import pytest

from lendlake.llm import quality, toxicity, url_filter
from lendlake.session import shared_dir


def test_disguised_words_are_restored(spark):
    # Insults and disguises are made up for the test.
    docs = spark.createDataFrame([(i, "an idiot is no moron and stupid is pathetic, they say 2024") for i in range(40)], "doc_id int, text string")
    restorer = toxicity.Restorer(toxicity.character_model(docs))
    assert restorer("you id1ot, m0r0n! s t u p i d, p@thetic stuuuupid") == "you idiot, moron! stupid, pathetic stupid"
    assert restorer.all(["in 2024 all is well", "id1ot"]) == ["in 2024 all is well", "idiot"]


def test_look_alikes_anywhere_in_a_word(spark):
    # Insults and disguises are made up for the test.
    docs = spark.createDataFrame([(i, "an idiot is an ass and says shit, or it is a 4 or a 5 on page 2024!") for i in range(40)], "doc_id int, text string")
    restorer = toxicity.Restorer(toxicity.character_model(docs))
    disguised = ["idio7", "a55", "shi7", "shi+", "i d 1 0 t", "1 d 1 0 7", "i.d.1.0.t", "i/d/1/0/t", "@ $ s", "an idi07!"]
    assert restorer.all(disguised) == ["idiot", "ass", "shit", "shit", "idiot", "idiot", "idiot", "idiot", "ass", "an idiot!"]
    written = ["page 2024!", "1 0 1 3 4", "5", "", "a 4 or a 5", "+ + +\n$5"]
    assert restorer.all(written) == written


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, "", "a"), (None, "x " * 9, "a"), (2, "x", "b")], "doc_id int, text string, score string")
    none = spark.createDataFrame([], "doc_id int, toxic int")
    rows = toxicity.toxicity_scores(docs, none).collect()
    assert len(rows) == 4 and all(0 <= r.score < 0.01 for r in rows)
    assert toxicity.toxicity_scores(docs.limit(0), none).count() == 0


def plain_perplexity(text, trusted):
    """Interpolated modified Kneser-Ney over word pairs, by its textbook formula."""
    pairs = Counter(p for t in trusted for p in zip(["<s>", *t.split()], t.split()))
    follows = Counter(w for _, w in pairs)
    d, dk = (quality.discounts(Counter(c.values())) for c in (pairs, follows))
    cut = lambda n, by: by[min(n, 3) - 1]
    unknown = sum(cut(n, dk) for n in follows.values()) / len(pairs) / (len(follows) + 1)

    def odds(v, w):
        alone = (follows[w] - cut(follows[w], dk)) / len(pairs) + unknown if w in follows else unknown
        total = sum(n for (a, _), n in pairs.items() if a == v)
        if not total:
            return alone
        left = sum(cut(n, d) for (a, _), n in pairs.items() if a == v) / total
        n = pairs[v, w]
        return (n - cut(n, d) if n else 0) / total + left * alone

    words = text.split()
    return math.exp(-sum(math.log(odds(v, w)) for v, w in zip(["<s>", *words], words)) / len(words))


@pytest.mark.parametrize("frequent_keys", [0, 3, 1000])
def test_perplexity_by_formula(spark, frequent_keys):
    trusted = ["a b a b c", "b c d a b", "a b c", "e"]
    texts = ["a b c", "d d", "unseen a b", "e f g h", "b"]
    docs = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)] + [(9, None, None)], "doc_id int, lang string, text string")
    rows = {r.doc_id: r for r in quality.quality(docs, spark.createDataFrame([(t,) for t in trusted], "text string"), shards=3, frequent_keys=frequent_keys).collect()}
    assert [rows[i].perplexity for i in range(5)] == pytest.approx([plain_perplexity(t, trusted) for t in texts])
    assert rows[9].perplexity is None and not rows[9].keep


def test_quality_leaves_no_trusted_texts_or_word_pairs_on_disk(spark):
    left = lambda: {p for p in glob(f"{shared_dir(spark).removeprefix('file://')}/quality_*/*") if os.path.basename(os.path.dirname(p)) not in ("quality_scores", "quality_judged")}
    before = left()
    docs = spark.createDataFrame([(1, "en", "a b"), (2, "en", "b c")], "doc_id int, lang string, text string")
    assert quality.quality(docs, docs.select("text"), shards=2).count() == 2
    assert left() == before


def test_quality_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "en", "a b", 5), (1, "en", "a b", 5), (None, None, "c", 5), (2, "en", "", 5)], "doc_id int, lang string, text string, key int")
    trusted = spark.createDataFrame([("a b",)], "text string")
    rows = sorted(((r.doc_id, r.n_words, r.perplexity) for r in quality.quality(docs, trusted).collect()), key=str)
    assert len(rows) == 4 and rows[0] == rows[1] and rows[0][2] < rows[3][2] and rows[2] == (2, 0, None)
    assert [r.perplexity for r in quality.quality(docs.limit(1), trusted.limit(0)).collect()] == [1.0]
    assert quality.quality(docs.limit(0), trusted).count() == 0


def test_segmentation():
    counts = {"sun": 50, "moon": 40, "light": 30, "s": 1, "un": 2}
    name = "sunmoonxlight"
    known = {(i, j - i): counts[name[i:j]] for i in range(len(name)) for j in range(i + 1, len(name) + 1) if name[i:j] in counts}
    assert url_filter.segment(name, known, sum(counts.values())) == ["sun", "moon", "x", "light"]
