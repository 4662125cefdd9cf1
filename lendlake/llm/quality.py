"""Text quality as perplexity under a word model of trusted text.

The model is an interpolated bigram model with modified Kneser-Ney smoothing.  Its
log-probability splits into one value per word and one per word pair that the trusted
text holds, so a document's score is a sum of values joined to its words and pairs.
Most of a text consists of the model's most frequent words and pairs, whose values are
sent to every task.  Only the others that the model may hold, by a bitmap of its keys,
are shuffled and joined.

The trusted text's word pairs take more room than the text itself.  They are therefore
dealt into shards by their first word, and each step works on one shard at a time: it
counts the pairs, computes their values, adds these to the documents' scores and removes
the files it no longer needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from lendlake.llm.staging import held, shuffles_removed, staged
from lendlake.llm.text import chunks, mix, word_hashes

#: Parts of the hashed words and pairs that are counted and joined one after the other.  More
#: parts read the texts more often and shuffle less at once.
SHARDS = 4
#: Most words and pairs of a shard whose values are sent to every task (16 bytes each).
FREQUENT_KEYS = 1_000_000
#: Documents of a language with a perplexity above this quantile are of low quality.
QUANTILE = 0.9
#: Largest bitmap of keys, in bits (16 MB).
MAX_FILTER_BITS = 1 << 27
#: Word pairs that a task counts at once.
COUNTED_PAIRS = 1 << 21

_START = np.uint64(0x5851F42D4C957F2D)


class FrequencyFilter:
    """A bitmap of checksums: true for every row of a table, and for few others."""

    def __init__(self, rows: DataFrame, checksum: Column):
        self.bits = min(max(1 << (16 * rows.count()).bit_length(), 1 << 16), MAX_FILTER_BITS)
        slot = rows.select(F.pmod(checksum, F.lit(self.bits)).alias("slot"))
        cells = slot.groupBy(F.expr("slot div 64").alias("cell")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("of"))
        with shuffles_removed(rows.sparkSession):
            found = cells.toArrow()
        bitmap = np.zeros(self.bits // 64, np.int64)
        bitmap[found.column("cell").to_numpy()] = found.column("of").to_numpy()
        self.shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    def __getstate__(self):
        return self.bits, self.shared

    def __setstate__(self, state):
        self.bits, self.shared = state

    def has(self, checksums: np.ndarray) -> np.ndarray:
        slot = checksums % self.bits
        return (self.shared.value[slot >> 6] >> (slot & 63)) & 1 == 1


def _pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return before ^ (word << np.uint64(1) | word >> np.uint64(63))


def _pair_key_column(before: str, word: str) -> Column:
    """``_pair_key`` for columns of hashes."""
    return F.col(before).bitwiseXOR(F.shiftleft(word, 1).bitwiseOR(F.shiftrightunsigned(word, 63)))


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word before, word, row) for every word of ``texts``; a text's first word follows a start mark."""
    words, offsets = word_hashes(texts)
    before = np.concatenate(([_START], words[:-1])) if len(words) else words
    before[offsets[:-1][np.diff(offsets) > 0]] = _START
    return before, words, np.repeat(np.arange(len(texts)), np.diff(offsets))


def documents_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and text of the rows of ``docs`` whose doc_id is in ``ids``.

    A bitmap of the ids drops most other rows first, so that their texts are not shuffled.
    """
    may_hold = FrequencyFilter(ids, F.xxhash64("doc_id"))

    def likely(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = may_hold.has(batch.column("key").to_numpy())
            yield batch.select(["doc_id", "text"]).filter(pa.array(found))

    rows = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    return rows.mapInArrow(likely, docs.select("doc_id", "text").schema).join(ids, "doc_id", "left_semi")


def _shard(words: np.ndarray, shards: int) -> np.ndarray:
    return (words >> np.uint64(40)) % np.uint64(shards)


def _shard_column(word: str, shards: int) -> Column:
    """``_shard`` for a column of hashes."""
    return F.shiftrightunsigned(word, 40) % shards


def _counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    before, words = (np.concatenate(part) for part in zip(*parts))
    _, first, n = np.unique(_pair_key(before, words), return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(before[first].view(np.int64)), pa.array(words[first].view(np.int64)),
                                       pa.array(n)], names=["before", "word", "n"])


def _count_pairs(shard: int, shards: int):
    """(before, word, n) of the word pairs whose first word is in ``shard``."""
    def count(batches) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for begin, end in chunks(batch.column("text"), 8 << 20):
                before, words, _ = _pairs(batch.column("text").slice(begin, end - begin))
                own = _shard(before, shards) == shard
                parts.append((before[own], words[own]))
                size += len(parts[-1][0])
                if size >= COUNTED_PAIRS:
                    yield _counted(parts)
                    parts, size = [], 0
        if size:
            yield _counted(parts)
    return count


def discounts(counts: dict[int, int]) -> list[float]:
    """Modified Kneser-Ney discounts of counts 1, 2 and from 3, by how many entries have counts 1 to 4."""
    n = [max(counts.get(i, 0), 1) for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.1), i + 0.9) for i in range(3)]


def _discount(count: str, by: list[float]):
    return F.when(F.col(count) == 1, by[0]).when(F.col(count) == 2, by[1]).otherwise(by[2])


def language_model(trusted: DataFrame, shards: int, files: ExitStack) -> tuple[list[DataFrame], float]:
    """(key, value, n) of the words and pairs of ``trusted`` (text) in each shard, and the log-probability of an unknown word.

    ``n`` is how often the word or pair occurs.  A word's value holds its own log-probability (over that of an unknown word) and
    the weight it leaves to shorter histories; a pair's value corrects their sum.  The tables can be read until ``files`` closes.
    """
    with held(trusted.select("text"), "quality_trusted") as texts:
        pairs_of = [files.enter_context(held(
            texts.mapInArrow(_count_pairs(shard, shards), "before long, word long, n long").groupBy("before", "word").agg(F.sum("n").alias("n")),
            "quality_pairs")) for shard in range(shards)]
    of_counts = lambda df, column: {r[0]: r[1] for r in df.filter(F.col(column) <= 4).groupBy(column).count().collect()}
    all_pairs = reduce(DataFrame.unionByName, pairs_of)
    by = discounts(of_counts(all_pairs, "n"))
    # How many different words a word follows, the Kneser-Ney measure of how freely it occurs.
    follows = files.enter_context(held(all_pairs.groupBy("word").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("n")), "quality_words"))
    by_kinds = discounts(of_counts(follows, "kinds"))
    kinds, vocabulary, taken = follows.agg(F.sum("kinds"), F.count(F.lit(1)), F.sum(_discount("kinds", by_kinds))).first()
    if not kinds:
        return [pairs.select(F.col("word").alias("key"), F.lit(0.0).alias("value"), "n") for pairs in pairs_of], 0.0
    unknown = taken / kinds / (vocabulary + 1)
    alone = follows.select("word", F.col("n").alias("uses"), ((F.col("kinds") - _discount("kinds", by_kinds)) / kinds + unknown).alias("alone"))

    def values(shard: int, pairs: DataFrame) -> DataFrame:
        contexts = pairs.groupBy("before").agg((F.sum(_discount("n", by)) / F.sum("n")).alias("left"), F.sum("n").alias("total"))
        seen = pairs.join(contexts, "before").join(alone, "word")
        corrected = seen.select(_pair_key_column("before", "word").alias("key"), F.log(
            1 + (F.col("n") - _discount("n", by)) / F.col("total") / (F.col("left") * F.col("alone"))).alias("value"), "n")
        # A word is also the history of the next one, except at the end of a text; the key of a history is negated.
        own = alone.filter(_shard_column("word", shards) == shard)
        words = own.join(contexts.select(F.col("before").alias("word"), "left"), "word", "left").select(
            F.col("word").alias("key"), (F.log(F.col("alone") / unknown) + F.coalesce(F.log("left"), F.lit(0.0))).alias("value"), F.col("uses").alias("n"))
        left = contexts.select(F.bitwise_not("before").alias("key"), F.log("left").alias("value"), F.col("total").alias("n"))
        return corrected.unionByName(words).unionByName(left)

    return [values(shard, pairs) for shard, pairs in enumerate(pairs_of)], math.log(unknown)


def _frequent(model: DataFrame, most: int) -> tuple[pa.Table, int]:
    """Up to ``most`` words and pairs of ``model``, the most frequent ones, and the count from which they are complete."""
    least, taken = 1, 0
    # One row per different count: at most the square root of twice the trusted words.
    for n, keys in model.groupBy("n").count().orderBy(F.desc("n")).collect():
        taken += keys
        if taken > most:
            least = n + 1
            break
    return model.filter(F.col("n") >= least).select("key", "value").toArrow(), least


def _document_scores(frequent, others: FrequencyFilter, shard: int, shards: int):
    """(doc_id, key, n, score): a row for each text with its score by frequent keys, and one per other key it may share with the model."""
    def scores(batches) -> Iterator[pa.RecordBatch]:
        known, values = frequent.value
        for batch in batches:
            for begin, end in chunks(batch.column("text")):
                part = batch.slice(begin, end - begin)
                before, words, rows = _pairs(part.column("text"))
                after_own, own = (np.flatnonzero(_shard(of, shards) == shard) for of in (before, words))
                first = after_own[before[after_own] == _START]
                last = own[np.diff(rows, append=-1)[own] != 0]
                key = np.concatenate((_pair_key(before[after_own], words[after_own]), words[own], ~before[first], ~words[last])).view(np.int64)
                row = np.concatenate((rows[after_own], rows[own], rows[first], rows[last]))
                sign = np.ones(len(key), np.int64)
                sign[len(key) - len(last):] = -1
                at = np.minimum(np.searchsorted(known, key), len(known) - 1)
                is_known = known[at] == key
                score = np.bincount(row[is_known], (sign * values[at])[is_known], len(part))
                open_ = np.flatnonzero(~is_known)
                open_ = open_[others.has(key[open_])]
                # A text's own row has n = 0, so whatever its key meets in the join adds nothing.
                texts = np.arange(len(part))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(np.concatenate((texts, row[open_])))),
                     pa.array(np.concatenate((mix(texts.astype(np.uint64) + np.uint64(begin + 1)).view(np.int64), key[open_]))),
                     pa.array(np.concatenate((np.zeros(len(part), np.int64), sign[open_]))),
                     pa.array(np.concatenate((score, np.zeros(len(open_)))))], names=["doc_id", "key", "n", "score"])
    return scores


def _scores_by(model: DataFrame, docs: DataFrame, shard: int, shards: int, frequent_keys: int) -> DataFrame:
    """(doc_id, score): what the words and pairs of ``shard``, with their values in ``model``, add to each document's score."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    with held(model, "quality_model") as values_of:
        table, least = _frequent(values_of, frequent_keys)
        # One more key without a value, so that there is always one to compare with.
        known, values = np.append(table.column("key").to_numpy(), np.int64(0)), np.append(table.column("value").to_numpy(), 0.0)
        order = np.argsort(known)
        frequent = docs.sparkSession.sparkContext.broadcast((known[order], values[order]))
        others = values_of.filter(F.col("n") < least).select("key", "value")
        may_hold = FrequencyFilter(others, F.col("key"))
        found = docs.select("doc_id", "text").mapInArrow(_document_scores(frequent, may_hold, shard, shards),
                                                         f"doc_id {kind}, key long, n long, score double")
        scores = staged(found.join(others, "key", "left").groupBy("doc_id")
                        .agg(F.sum(F.col("score") + F.coalesce(F.col("n") * F.col("value"), F.lit(0.0))).alias("score")), "quality_scores")
        frequent.destroy()
        may_hold.shared.destroy()
    return scores


def _count_words(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end in chunks(batch.column("text")):
            _, offsets = word_hashes(batch.column("text").slice(begin, end - begin))
            yield pa.RecordBatch.from_arrays([*(c.slice(begin, end - begin) for c in batch.columns[:2]), pa.array(np.diff(offsets))],
                                             names=["doc_id", "lang", "n_words"])


def quality(docs: DataFrame, trusted: DataFrame, shards: int = SHARDS, quantile: float = QUANTILE,
            frequent_keys: int = FREQUENT_KEYS) -> DataFrame:
    """Perplexity of every text in ``docs`` (doc_id, lang, text) under a model of ``trusted`` (text).

    Returns doc_id, lang, n_words, perplexity, threshold (the ``quantile`` of the
    perplexities in the document's language) and keep (perplexity at most the
    threshold).

    A text without words has a null perplexity and is not kept.  Documents without a
    language share one threshold.  Without trusted text all perplexities are 1.  Rows
    that share their doc_id are judged together.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    with ExitStack() as files:
        model, unknown = language_model(trusted, shards, files)
        parts = reduce(DataFrame.unionByName, [_scores_by(of_shard, docs, shard, shards, frequent_keys)
                                               for shard, of_shard in enumerate(model)])
    scores = parts.groupBy(F.col("doc_id").alias("id")).agg(F.sum("score").alias("score"))
    sizes = docs.select("doc_id", "lang", "text").mapInArrow(_count_words, f"doc_id {kind}, lang string, n_words long")
    together = sizes.groupBy(F.col("doc_id").alias("id")).agg(F.sum("n_words").alias("all_words"))
    totals = together.join(scores.withColumnRenamed("id", "scored"), F.col("id").eqNullSafe(F.col("scored")), "left")
    per_word = F.coalesce("score", F.lit(0.0)) / F.col("all_words") + unknown
    judged = staged(sizes.join(totals, F.col("doc_id").eqNullSafe(F.col("id"))).select(
        "doc_id", "lang", "n_words", F.when(F.col("n_words") > 0, F.exp(-per_word)).alias("perplexity")), "quality_judged")
    limits = judged.groupBy(F.col("lang").alias("of")).agg(F.percentile_approx("perplexity", quantile, 10_000).alias("threshold"))
    return judged.join(limits, F.col("lang").eqNullSafe(F.col("of"))).select(
        "doc_id", "lang", "n_words", "perplexity", "threshold",
        F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)).alias("keep"))
