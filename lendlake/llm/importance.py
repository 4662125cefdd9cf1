"""Documents resampled towards the word use of a target text set.

Word n-grams are hashed into buckets.  A bucket gains when the target holds more of it
than the corpus, a document weighs the sum of its n-grams' gains, and random noise on
the weights turns the choice of the highest into a draw in proportion to importance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window, functions as F

from lendlake.llm.staging import staged

#: Everything but ASCII letters, digits and non-ASCII characters separates words; A-Z are folded.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def ngram_patterns(longest: int) -> list[regex.Pattern]:
    """Patterns of runs of 1 to ``longest`` words in text with single spaces, to be searched with overlaps."""
    return [regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % more) for more in range(longest)]


def feature_buckets(text: str | None, patterns: list[regex.Pattern], buckets: int) -> np.ndarray:
    """The bucket of every n-gram of ``text``, repeats included."""
    line = b" ".join((text or "").encode().translate(_FOLD).split())
    found = [np.fromiter(map(crc32, map(itemgetter(0), p.finditer(line, overlapped=True))), np.int64) for p in patterns]
    return np.concatenate(found) % buckets


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts in ``docs`` (text) fall into each bucket."""
    def count(batches) -> Iterator[pa.RecordBatch]:
        patterns, counts = ngram_patterns(longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                counts += np.bincount(feature_buckets(text.as_py(), patterns, buckets), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    # At most one row per bucket reaches the driver.
    found = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of how much likelier it is in the target, with one n-gram added to each; rounded down."""
    buckets, of_corpus, of_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (of_corpus + buckets) / ((s + 1) * (of_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _ranked(rows: DataFrame, order: list) -> DataFrame:
    """``rows`` with ``rank`` in ``order`` (from 1): ranges of rows are sorted side by side, and their sizes added up."""
    ranges = staged(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "importance_ranges")
    counts = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("own"))
    before = counts.select("range", (F.sum("own").over(Window.orderBy("range")) - F.col("own")).alias("before"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.withColumn("within", within).join(before, "range").withColumn("rank", F.col("before") + F.col("within"))


def resample(docs: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000, percent: int = 10,
             min_words: int = 20, seed: int = 0) -> DataFrame:
    """Draw ``percent`` of a hundred ``docs`` (doc_id, text) by likeness to ``target`` (text), without repeats.

    Returns, for every document: doc_id, n_words, n_features (its runs of 1 to
    ``longest`` words), weight (sum of their gains), score (weight plus noise that
    ``seed`` and doc_id decide) and rank (1 for the highest score; null if not
    drawn).  Texts shorter than ``min_words`` are never drawn.  Equal scores go by
    doc_id.

    Null and empty texts have no features and weight 0.  A null doc_id draws its noise
    like an empty one.  Rows that repeat a doc_id share their noise.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def weigh(batches) -> Iterator[pa.RecordBatch]:
        patterns = ngram_patterns(longest)
        for batch in batches:
            found = []
            for text in batch.column("text"):
                features = feature_buckets(text.as_py(), patterns[:1], buckets)
                n_words = len(features)
                if longest > 1:
                    features = np.concatenate((features, feature_buckets(text.as_py(), patterns[1:], buckets)))
                found.append((n_words, len(features), int(gains[features].sum())))
            columns = np.array(found, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns.T)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = staged(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "importance_scores")

    long_enough = F.col("n_words") >= min_words
    wanted = scored.filter(long_enough).count() * percent // 100
    ranked = _ranked(scored.filter(long_enough), [F.desc("score"), F.asc("doc_id")])
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    drawn = ranked.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).cast("long").alias("rank"))
    return drawn.unionByName(scored.filter(~long_enough).withColumn("rank", F.lit(None).cast("long")))
