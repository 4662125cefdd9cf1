"""Phrases whose words occur together far more often than apart, per language.

Phrases are counted in tries: each task keeps hash containers of word sequences under a
shallow trie of word ids, splits a container that grows too large by its next word, and
writes whole subtrees as sorted runs when the trie is full.  Spark merges the runs by
the phrases' first words.

A phrase cannot be frequent unless its words and all pairs and triples of words in it are.
So these are counted first, by checksum: one pass over the texts for words and pairs, one
for triples of frequent pairs and for the words in them.  Only a bitmap of the checksums that are frequent is kept,
and sequences in the tries end where it has no bit.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from lendlake.llm.staging import staged
from lendlake.llm.text import chunks, mix, run_hashes, text_bytes

#: Sequences that a hash container holds before it is split by their next word.
CONTAINER_SEQUENCES = 4096
#: Sequences that a task's trie holds before its subtrees are written out.
TRIE_SEQUENCES = 400_000
#: Tasks that fill tries, per core of the cluster.
TASKS_PER_CORE = 2
#: Phrases are merged by their first words, this many.
PREFIX_WORDS = 3
#: Checksums of words, pairs and triples are counted in 2^27 slots (a bitmap of 16 MB), in blocks of 2^16.
#: Rare ones that share a slot may be taken for frequent; that costs time and changes no result.
SLOT_BITS, BLOCK_BITS = 27, 16
#: Checksums that a task holds before it writes their counts out.
HELD_CHECKSUMS = 16_000_000
NO_LANGUAGE = "und"

_U64 = np.uint64
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = re.compile(rb"[^\x20\t.,;:!?\n-\r]+")
_CODES = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.int64).astype(_U64) * _U64(2) + _U64(1)
_CODES[_BREAKS] = 0
_CODES[[0x20, 0x09]] = 0
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]


class PhraseTrie:
    """Counts of word sequences: hash containers that split by the next word when they grow too large."""

    class Node(dict):
        """Containers or nodes by next word; under ``None``, how often a sequence ends here."""

    def __init__(self, container_sequences: int = CONTAINER_SEQUENCES):
        self.root = self.Node()
        self.sequences = 0
        self.container_sequences = container_sequences

    def add(self, words: tuple, n: int = 1) -> None:
        node = self.root
        for depth, word in enumerate(words, 1):
            below = node.get(word)
            if below is None:
                below = node[word] = {}
            if type(below) is dict:
                rest = words[depth:]
                if rest in below:
                    below[rest] += n
                    return
                below[rest] = n
                self.sequences += 1
                if len(below) > self.container_sequences:
                    self._split(node, word)
                return
            node = below
        node[None] = node.get(None, 0) + n

    def _split(self, node: Node, word) -> None:
        container, node[word] = node[word], self.Node()
        for rest, n in container.items():
            if rest:
                node[word].setdefault(rest[0], {})[rest[1:]] = n
            else:
                node[word][None] = n

    def subtrees(self) -> Iterator[dict[tuple, int]]:
        """For each first word, how often every sequence under it occurs, longer ones that it begins included."""
        for word, below in self.root.items():
            totals: dict[tuple, int] = {}
            for words, n in self._sequences((word,), below):
                for end in range(1, len(words) + 1):
                    totals[words[:end]] = totals.get(words[:end], 0) + n
            yield totals

    def _sequences(self, path: tuple, below) -> Iterator[tuple[tuple, int]]:
        if type(below) is dict:
            yield from ((path + rest, n) for rest, n in below.items())
            return
        for word, under in below.items():
            if word is None:
                yield path, under
            else:
                yield from self._sequences((*path, word), under)


class Passage(NamedTuple):
    """The words of some texts in order, as ids that are the same in all tasks."""

    words: np.ndarray
    #: Whether a word's successor is in the same piece.
    joined: np.ndarray
    #: The language of each word, as an index into ``languages``.
    language: np.ndarray
    languages: list[str]
    #: Where each word begins in ``data``, and the text that it is in ends.
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def followed(self, sequences: np.ndarray, distance: int) -> np.ndarray:
        """Ids of the ``sequences`` that begin at each word, each with the word at ``distance`` appended."""
        longer = sequences * _U64(3)
        longer[:-distance] += self.words[distance:]
        return mix(longer)

    def word_at(self, at: int) -> str:
        return _WORD.match(self.data, self.starts[at], self.ends[at])[0].lower().decode()


def _passages(batches) -> Iterator[Passage]:
    """The texts of ``batches`` (lang, text) in parts of bounded size.

    The id of a word is a 64-bit hash of its language and its folded bytes.
    """
    for batch in batches:
        for begin, end in chunks(batch.column("text"), 2 << 20):
            part = batch.slice(begin, end - begin)
            data, offsets = text_bytes(part.column("text"))
            words, starts = run_hashes(data, offsets[:-1][offsets[:-1] < offsets[1:]], _CODES)
            if not len(words):
                continue
            rows = np.repeat(np.arange(len(part)), np.diff(np.searchsorted(starts, offsets)))
            joined = ~np.logical_or.reduceat(_BREAKS[data], starts)
            joined[:-1] &= rows[1:] == rows[:-1]
            joined[-1] = False
            coded = part.column("lang").dictionary_encode()
            languages, language = coded.dictionary.to_pylist(), coded.indices.to_numpy()[rows]
            salts = np.array([int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in languages], _U64)
            yield Passage(mix(words ^ salts[language]), joined, language, languages, starts, offsets[rows + 1], data)


class FrequentIds:
    """A bitmap of ids: true for all that occur ``min_count`` times or more in ``texts``, and for few others.

    ``ids_of`` gives the ids of a passage that are to be counted.
    """

    def __init__(self, texts: DataFrame, ids_of: Callable[[Passage], np.ndarray], min_count: int):
        kind = np.min_scalar_type(min_count)

        def blocks(slots: list[np.ndarray]) -> pa.RecordBatch:
            slots, n = np.unique(np.concatenate(slots), return_counts=True)
            edges = np.searchsorted(slots, np.arange(0, (1 << SLOT_BITS) + 1, 1 << BLOCK_BITS))
            used = np.flatnonzero(np.diff(edges))
            edges = np.append(edges[used], len(slots)).astype(np.int32)
            # What a slot has beyond the least count does not matter.
            cut = lambda values: pa.Array.from_buffers(pa.binary(), len(used), [
                None, pa.py_buffer(edges * np.int32(values.itemsize)), pa.py_buffer(values)])
            return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), cut(slots.astype(np.uint16)), cut(np.minimum(n, min_count).astype(kind))],
                                              names=["block", "slots", "n"])

        def count(batches) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for passage in _passages(batches):
                held.append((ids_of(passage) >> _U64(64 - SLOT_BITS)).astype(np.uint32))
                size += len(held[-1])
                if size >= HELD_CHECKSUMS:
                    yield blocks(held)
                    held, size = [], 0
            if size:
                yield blocks(held)

        def frequent(parts: pa.Table) -> pa.Table:
            total = np.zeros(1 << BLOCK_BITS, np.int64)
            for slots, n in zip(parts.column("slots"), parts.column("n"), strict=True):
                total[np.frombuffer(slots.as_buffer(), np.uint16)] += np.frombuffer(n.as_buffer(), kind)
            bits = np.packbits(total >= min_count, bitorder="little")
            return pa.table({"block": parts.column("block")[:1], "bits": pa.array([bits.tobytes()], pa.binary())})

        found = (texts.mapInArrow(count, "block int, slots binary, n binary")
                 .groupBy("block").applyInArrow(frequent, "block int, bits binary").toArrow())
        bitmap = np.zeros((1 << SLOT_BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
        for block, bits in zip(found.column("block").to_pylist(), found.column("bits"), strict=True):
            bitmap[block] = np.frombuffer(bits.as_buffer(), np.uint8)
        self.shared = texts.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def __getstate__(self):
        return self.shared

    def __setstate__(self, state):
        self.shared = state

    def has(self, ids: np.ndarray) -> np.ndarray:
        slot = (ids >> _U64(64 - SLOT_BITS)).astype(np.int64)
        return self.shared.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1


def _words_and_pairs(passage: Passage) -> np.ndarray:
    return np.concatenate((passage.words, passage.followed(passage.words, 1)[passage.joined]))


def _frequent_pairs(passage: Passage, known: np.ndarray, frequent: FrequentIds) -> tuple[np.ndarray, np.ndarray]:
    """The id of the pair that begins at each word, and which pairs of ``known`` words may be frequent."""
    pairs = passage.followed(passage.words, 1)
    found = passage.joined & known
    found[:-1] &= known[1:]
    found[found] = frequent.has(pairs[found])
    return pairs, found


def _paired_words_and_triples(frequent: FrequentIds) -> Callable[[Passage], np.ndarray]:
    """The words in pairs that may be frequent, and the triples of two such pairs."""
    def ids_of(passage: Passage) -> np.ndarray:
        pairs, found = _frequent_pairs(passage, frequent.has(passage.words), frequent)
        paired, twice = found.copy(), found.copy()
        paired[1:] |= found[:-1]
        twice[:-1] &= found[1:]
        twice[-1] = False
        return np.concatenate((passage.words[paired], passage.followed(pairs, 2)[twice]))
    return ids_of


def _runs(trie: PhraseTrie, names: dict[int, str]) -> Iterator[pa.RecordBatch]:
    """The subtrees of ``trie`` (sequences of a language and word ids) in order, as rows of phrases."""
    found = []
    for totals in trie.subtrees():
        found += [(path[0], [names[i] for i in path[1:]], n) for path, n in totals.items()]
    found.sort()
    for begin in range(0, len(found), 100_000):
        part = found[begin:begin + 100_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang for lang, _, _ in part]), pa.array([" ".join(words[:PREFIX_WORDS]) for _, words, _ in part]),
             pa.array([" ".join(words) for _, words, _ in part]), pa.array([n for _, _, n in part])],
            names=["lang", "prefix", "phrase", "n"])


def _sequences(passage: Passage, frequent: FrequentIds, linked: FrequentIds, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The longest sequence from each linked word on that may be frequent: where it begins, its id and its length.

    Each different sequence is given once, with its number of occurrences.
    """
    words = passage.words
    known = linked.has(words)
    pairs, reaches = _frequent_pairs(passage, known, frequent)
    ids, length = np.where(reaches, pairs, words), 1 + reaches.astype(np.int64)
    goes_on = reaches.copy()
    goes_on[:-1] &= reaches[1:]
    goes_on[-1] = False
    goes_on[goes_on] = linked.has(passage.followed(pairs, 2)[goes_on])
    at = np.flatnonzero(reaches)
    for distance in range(2, longest):
        at = at[at + distance < len(words)]
        at = at[goes_on[at + distance - 2]]
        ids[at] = mix(ids[at] * _U64(3) + words[at + distance])
        length[at] += 1
    starts = np.flatnonzero(known)
    ids, first, n = np.unique(ids[starts], return_index=True, return_counts=True)
    return starts[first], ids, length[starts[first]], n


def _count_phrases(frequent: FrequentIds, linked: FrequentIds, longest: int, trie_sequences: int):
    def count(batches) -> Iterator[pa.RecordBatch]:
        trie, names, languages = PhraseTrie(), {}, {}
        held, size = [], 0

        def settle() -> None:
            """Add the held sequences to the trie, each different one once."""
            ids, n, language, length, words = (np.concatenate(parts) for parts in zip(*held, strict=True))
            _, first, which = np.unique(ids, return_index=True, return_inverse=True)
            total = np.bincount(which, n).astype(np.int64)
            of = list(languages)
            for times, lang, end, path in zip(total.tolist(), language[first].tolist(), length[first].tolist(), words[first].tolist(), strict=True):
                trie.add((of[lang], *path[:end]), times)

        for passage in _passages(batches):
            starts, ids, length, n = _sequences(passage, frequent, linked, longest)
            within = np.minimum(starts[:, None] + np.arange(longest), len(passage.words) - 1)
            codes = np.array([languages.setdefault(lang, len(languages)) for lang in passage.languages])
            held.append((ids, n, codes[passage.language[starts]], length, passage.words[within]))
            size += len(ids)
            # Every word of a sequence begins one itself.
            found, first = np.unique(passage.words[starts], return_index=True)
            for word, at in zip(found.tolist(), starts[first].tolist(), strict=True):
                if word not in names:
                    names[word] = passage.word_at(at)
            # Other words count for their language only.
            others = np.bincount(passage.language, minlength=len(codes)) - np.bincount(passage.language[starts], n, len(codes)).astype(np.int64)
            for lang, times in zip(passage.languages, others.tolist(), strict=True):
                trie.add((lang,), times)
            if size >= trie_sequences:
                settle()
                held, size = [], 0
                if trie.sequences >= trie_sequences:
                    yield from _runs(trie, names)
                    trie, names = PhraseTrie(), {}
        if held:
            settle()
        yield from _runs(trie, names)
    return count


def phrase_runs(texts: DataFrame, longest: int, min_count: int, trie_sequences: int = TRIE_SEQUENCES) -> DataFrame:
    """Partial counts (lang, prefix, phrase, n) of all phrases in ``texts`` (lang, text) that may have ``min_count``.

    The empty phrase occurs once per word.  Single words are left out if no frequent pair holds them.
    """
    frequent = FrequentIds(texts, _words_and_pairs, min_count)
    linked = FrequentIds(texts, _paired_words_and_triples(frequent), min_count)
    # A task writes each phrase at least once, so a few tasks with much text each write less than many.
    few = texts.coalesce(TASKS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism)
    return few.mapInArrow(_count_phrases(frequent, linked, longest, trie_sequences), "lang string, prefix string, phrase string, n long")


def phrase_counts(docs: DataFrame, longest: int = 5, min_count: int = 100, trie_sequences: int = TRIE_SEQUENCES) -> tuple[DataFrame, DataFrame]:
    """Occurrences of every phrase of up to ``longest`` words that has ``min_count``, and the words of each language.

    Returns (lang, phrase, n_words, f) and (lang, n).  Single words that no such phrase
    holds and languages with fewer words than ``min_count`` are left out.  ``docs``
    holds lang and text.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    runs = phrase_runs(texts, longest, min_count, trie_sequences)
    counts = staged(runs.repartition("lang", "prefix").groupBy("lang", "prefix", "phrase").agg(F.sum("n").alias("f"))
                    .filter(F.col("f") >= min_count).select("lang", "phrase", F.size(F.split("phrase", " ")).alias("n_words"), "f"), "phrase_counts")
    return counts.filter("phrase <> ''"), counts.filter("phrase = ''").select("lang", F.col("f").alias("n"))


def collocations(docs: DataFrame, longest: int = 5, min_count: int = 100, top: int = 2000,
                 trie_sequences: int = TRIE_SEQUENCES) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (lang, text) by how much their parts attract each other.

    Texts are cut into pieces at punctuation and line ends, and pieces into words at
    blanks; only A-Z is folded to lower case.  A phrase has 2 to ``longest`` words
    and ``min_count`` occurrences or more (``a``).  Cut in two at some word, its parts
    occur ``l`` and ``r`` times among ``n`` words; its score is floor(1000 a n / (l r))
    at the cut where that is least, the first such cut if several.  A phrase that never
    occurs outside one longer phrase is left out.

    Returns lang, rank (from 1), phrase, a, l, r, n and score.  Null texts have no
    words, a null language counts as ``und``, and repeated rows count each time.
    """
    counts, totals = phrase_counts(docs, longest, min_count, trie_sequences)
    words = F.split("phrase", " ")
    candidates = counts.filter("n_words > 1")
    part = lambda begin, length: F.array_join(F.slice(words, begin, length), " ")

    inner = candidates.filter("n_words > 2").select("lang", F.explode(F.array(
        part(F.lit(1), F.col("n_words") - 1), part(F.lit(2), F.col("n_words") - 1))).alias("phrase"), "f")
    within = inner.groupBy("lang", "phrase").agg(F.max("f").alias("f_longer"))
    kept = candidates.join(within, ["lang", "phrase"], "left").filter("f_longer is null or f_longer < f")

    cuts = kept.select("lang", "phrase", "n_words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("right"))
    side = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    scored = (cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
              .join(totals, "lang")
              .withColumn("score", F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0)))"
                                          " div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
