"""Toxicity scores that see through disguised spelling.

Disguises (``1d10t``, ``i d i o t``, ``idiooot``) are undone as a noisy channel: each
stretch that may be disguised becomes a lattice of letters it can stand for, and the
Viterbi path under a character language model of the corpus is the restored text.
A linear classifier over the restored text's words gives the score.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: What a character of a disguised word can stand for, beside itself.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Log-probabilities in a possibly disguised word: a letter is swapped for its look-alike, a digit is
#: meant as a digit, and a letter is repeated.
SWAPPED, MEANT, STRETCHED = math.log(0.2), math.log(0.02), math.log(0.1)
#: Labelled rows the classifier is fitted on, at most; a fifth of them sets the score's scale.
FITTED_ROWS = 10_000
FEATURE_BITS = 20
ROWS_AT_ONCE = 512

# Character classes of the language model: 0 edge of a word, a-z, Latin-1 letters, other letters, digits.
_LETTERS = [*"abcdefghijklmnopqrstuvwxyz", *map(chr, [*range(0xDF, 0xF7), *range(0xF8, 0x100)])]
_OTHER, _DIGIT = len(_LETTERS) + 1, len(_LETTERS) + 2
_CLASSES = _DIGIT + 1
_CLASS = {c: i + 1 for i, c in enumerate(_LETTERS)} | {str(d): _DIGIT for d in range(10)}
_CLASS_OF_CODE = np.array([_CLASS.get(chr(i).lower(), _OTHER if chr(i).isalpha() else 0) for i in range(0x250)] + [_OTHER], np.int32)

_SIGN = rf"(?:[^\W\d_]|[{re.escape(''.join(STANDS_FOR))}])"
_SPACED = re.compile(rf"(?<![^\W_]){_SIGN}(?:[ .*_-]{_SIGN}){{2,}}(?![^\W_])")
_LETTER, _BREAK = re.compile(r"[^\W\d_]"), re.compile(rb"[ \n]")
_PUNCTUATION = "".join(chr(i) for i in range(128) if not chr(i).isalnum())
# Of a UTF-8 byte: its small letter, and whether it is part of a letter (1), of a word (2) or a look-alike (4).
_SMALL = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_KIND = np.array([(chr(b).isalpha() or b > 127) + 2 * (chr(b).isalnum() or b > 127) + 4 * (chr(b) in STANDS_FOR)
                  for b in range(256)], np.uint8)


def _classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return _CLASS_OF_CODE[np.minimum(codes, len(_CLASS_OF_CODE) - 1)]


def _texts(batches, column: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in batches:
        for begin in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(begin, ROWS_AT_ONCE)
            yield part, [x or "" for x in part.column(column).to_pylist()]


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of a character class after the two before it, from all of ``docs``' texts.

    The table has one entry per three classes, so it is the same small size for any corpus.
    """
    def count(batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CLASSES**3, np.int64)
        for _, texts in _texts(batches, "text"):
            c = _classes("  " + "  ".join(texts) + "  ")
            counts += np.bincount((c[:-2] * _CLASSES + c[1:-1]) * _CLASSES + c[2:], minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["place", "n"])

    found = (docs.select("text").mapInArrow(count, "place long, n long")
             .groupBy("place").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(_CLASSES**3)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    counts = counts.reshape((_CLASSES,) * 3)
    share = np.full(_CLASSES, 1 / _CLASSES)
    for level in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        share = (level + 5 * share) / (level.sum(axis=-1, keepdims=True) + 5)
    return np.log(share).astype(np.float32)


def restore(stretch: str, model: np.ndarray) -> str:
    """The likeliest spelling of a possibly disguised stretch: Viterbi over the letters it can stand for.

    Single signs with something between them are also read as one word.  Words with
    spaces between them are otherwise left as written.
    """
    letters = stretch.lower()
    readings = [_likeliest(letters, model, as_written=" " in letters)]
    if len(letters) > 4 and not any(c.isalnum() for c in letters[1::2]) and all(c.isalnum() or c in STANDS_FOR for c in letters[::2]):
        readings.append(_likeliest(letters[::2], model))
    return max(readings)[1]


def _likeliest(letters: str, model: np.ndarray, as_written: bool = False) -> tuple[float, str]:
    """(log-probability, text) of the best path."""
    # Each step is a letter as written; a run of three or more may stand for one or two.
    steps: list[list[tuple[str, float]]] = []
    for run in re.finditer(r"(.)\1*", letters, re.DOTALL):
        char, n = run[1], len(run[0])
        if as_written:
            steps.extend([[(char, 0.0)]] * n)
            continue
        options = [(char, MEANT if char.isdigit() else 0.0), *((c, SWAPPED) for c in STANDS_FOR.get(char, ""))]
        if n > 2:
            steps.append([(c * k, cost + STRETCHED) for c, cost in options for k in (1, 2)]
                         + ([(char * n, 0.0)] if char.isdigit() else []))
        else:
            steps.extend([options] * n)
    # A path is kept as (path before, characters), so long stretches take time in their length only.
    paths = {(0, 0): (0.0, ())}
    for options in steps:
        longer: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, path) in paths.items():
            for chars, cost in options:
                x, y, total = a, b, score + cost
                for char in chars:
                    z = _CLASS.get(char, _OTHER if char.isalpha() else 0)
                    total += float(model[x, y, z])
                    x, y = y, z
                if (x, y) not in longer or total > longer[x, y][0]:
                    longer[x, y] = total, (path, chars)
        paths = longer
    score, path = max(((score + float(model[a, b, 0]), path) for (a, b), (score, path) in paths.items()), key=lambda p: p[0])
    out = []
    while path:
        path, chars = path
        out.append(chars)
    return score, "".join(out[::-1])


def _marks(data: np.ndarray) -> np.ndarray:
    """Where UTF-8 bytes hint at a disguise.

    That is in a word with both letters and look-alikes, at three equal letters, and at
    three single letters or look-alikes with a letter among them.
    """
    kind, small = _KIND[data], _SMALL[data]
    letter, word = (kind & 1).astype(bool), kind & 2
    mark = np.zeros(len(data), bool)
    if len(data):
        begins = np.flatnonzero((data == 32) | (data == 10))
        begins = begins if len(begins) and begins[0] == 0 else np.concatenate([[0], begins])
        # Such a word has two bytes or more, so the place after its begin lies in it.
        mark[begins[np.bitwise_or.reduceat(kind, begins) & 5 == 5] + 1] = True
    mark[2:] |= (small[2:] == small[1:-1]) & (small[2:] == small[:-2]) & letter[2:] & (data[2:] < 128)
    single = (kind & 5).astype(bool)
    single[1:] &= word[:-1] == 0
    single[:-1] &= word[1:] == 0
    mark[4:] |= single[4:] & single[2:-2] & single[:-4] & (letter[4:] | letter[2:-2] | letter[:-4])
    return mark


class Restorer:
    """Restores whole texts; keeps the spellings it has seen."""

    def __init__(self, model: np.ndarray):
        self.model, self.known = model, {}

    def _spelling(self, stretch: str) -> str:
        if not _LETTER.search(stretch):
            return stretch
        found = self.known.get(stretch)
        if found is None:
            if len(self.known) > 100_000:
                self.known.clear()
            found = self.known[stretch] = restore(stretch, self.model)
        return found

    def __call__(self, text: str) -> str:
        """``text`` with each word that has a mark, and each row of single letters or look-alikes, in its likeliest spelling."""
        text = _SPACED.sub(lambda m: self._spelling(m[0]), text)
        data = text.encode()
        done, out = 0, []
        for at in np.flatnonzero(_marks(np.frombuffer(data, np.uint8))).tolist():
            if at < done:
                continue
            begin = max(done, 1 + max(data.rfind(b" ", done, at), data.rfind(b"\n", done, at)))
            found = _BREAK.search(data, at)
            end = found.start() if found else len(data)
            out += [data[done:begin].decode(), self._spelling(data[begin:end].decode())]
            done = end
        return "".join([*out, data[done:].decode()])

    def all(self, texts: list[str]) -> list[str]:
        """Restored texts; one look over all their bytes finds the few that need it."""
        encoded = [t.encode() for t in texts]
        marks = np.flatnonzero(_marks(np.frombuffer(b"\n\n\n\n".join([b"", *encoded, b""]), np.uint8)))
        begins = np.cumsum([4, *(len(e) + 4 for e in encoded)])
        some = np.diff(np.searchsorted(marks, begins)) > 0
        return [self(t) if s else t for t, s in zip(texts, some.tolist(), strict=True)]


def words_of(text: str) -> set[str]:
    """Distinct words as written; ``features_of`` takes off case and punctuation, once per word."""
    return set(text.split())


def features_of(word: str) -> list[int]:
    """Hashed features of a word: itself and its first four and five letters (inflected forms share them)."""
    word = word.lower().strip(_PUNCTUATION)
    parts = [word] + [f"<{word[:n]}" for n in (4, 5) if len(word) > n]
    return [zlib.crc32(p.encode()) >> (32 - FEATURE_BITS) for p in parts]


class Classifier:
    """Logistic regression on the distinct words of a text, with its scale set on rows kept aside."""

    def __init__(self, features: np.ndarray, lengths: np.ndarray, n_words: np.ndarray, labels: np.ndarray):
        """``features`` holds the features of all rows after each other, ``lengths`` how many each row has."""
        self.weights, self.bias, self.scale = np.zeros(1 << FEATURE_BITS, np.float32), -20.0, 1.0
        aside = np.arange(len(labels)) % 5 == 4
        if labels[~aside].sum() == 0:
            return
        # Only features of three rows or more get a weight, so only these stay in memory.
        common = np.bincount(features, minlength=1 << FEATURE_BITS) >= 3
        kept = common[features]
        row = np.repeat(np.arange(len(labels), dtype=np.int32), lengths)[kept]
        column = (np.cumsum(common, dtype=np.int32) - 1)[features[kept]]
        del features, kept
        value = 1 / np.sqrt(np.maximum(n_words, 1))
        size, n = int(common.sum()), int((~aside).sum())
        weights, bias = np.zeros(size), math.log((labels.mean() + 1e-3) / (1 - labels.mean() + 1e-3))
        mean, spread = np.zeros(size), np.zeros(size)
        for step in range(1, 61):
            logit = np.bincount(row, weights[column], minlength=len(labels)) * value + bias
            error = np.where(aside, 0, 1 / (1 + np.exp(-logit)) - labels) / n
            slope = np.bincount(column, (error * value)[row], minlength=size) + 1e-4 * weights
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            weights -= 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
            bias -= 0.2 * error.sum()
        self.weights[common] = weights
        raw = np.bincount(row, weights[column], minlength=len(labels)) * value
        self._calibrate(raw[aside], labels[aside])

    def _calibrate(self, raw: np.ndarray, labels: np.ndarray) -> None:
        """Scale and offset that fit the rows kept aside (Newton steps, lightly held to scale 1)."""
        x = np.stack([raw, np.ones(len(raw))], axis=1)
        at = np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
            slope = x.T @ (p - labels) + 0.01 * (at - [1, 0])
            at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope).clip(-2, 2)
        self.scale, self.bias = float(at[0]), float(at[1])

    def word_weight(self, word: str) -> float:
        return sum(map(self.weights.item, features_of(word)))

    def score(self, total: float, n_words: int) -> float:
        logit = self.scale * total / math.sqrt(max(n_words, 1)) + self.bias
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))


def fit_classifier(labelled: DataFrame, model: np.ndarray) -> Classifier:
    """Fit on ``labelled`` (text, toxic), which the caller has bounded in size."""
    def features(batches) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model)
        for part, texts in _texts(batches, "text"):
            words = [words_of(t) for t in restorer.all(texts)]
            found = [[f for w in sorted(ws) for f in features_of(w)] for ws in words]
            yield pa.RecordBatch.from_arrays(
                [part.column("toxic").cast(pa.int32()), pa.array([len(w) for w in words], pa.int32()),
                 pa.array(found, pa.list_(pa.int32()))], names=["toxic", "n_words", "features"])

    rows = (labelled.select(F.col("toxic").cast("int").alias("toxic"), "text")
            .mapInArrow(features, "toxic int, n_words int, features array<int>").toArrow())
    if not rows.num_rows:
        return Classifier(np.zeros(0, np.int32), *np.zeros((3, 0), np.int64))
    lists = pa.concat_arrays(rows.column("features").chunks)
    return Classifier(lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()), rows.column("n_words").to_numpy(),
                      rows.column("toxic").to_numpy())


def bounded_sample(docs: DataFrame, labels: DataFrame, rows: int = FITTED_ROWS) -> DataFrame:
    """(text, toxic) of at most ``rows`` labelled documents, picked by a hash of their ids."""
    chosen = (labels.filter("toxic in (0, 1)").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic) to every row of ``docs`` by its whole text.

    The character model comes from all of ``docs``; the classifier from at most
    ``FITTED_ROWS`` rows of ``labels`` (doc_id, toxic), whose texts are in ``docs``.
    Only the text is scored.  A null text counts as empty and gets the score of a
    text without evidence.  Without toxic labels every score is near 0.  Equal texts
    get equal scores.  An existing column ``score`` is replaced.
    """
    model = character_model(docs)
    classifier = fit_classifier(bounded_sample(docs, labels), model)
    others = [c for c in docs.columns if c != "score"]
    docs = docs.select(*others)

    def score(batches) -> Iterator[pa.RecordBatch]:
        restorer, known = Restorer(model), {}
        for part, texts in _texts(batches, "text"):
            scores = []
            for text in restorer.all(texts):
                words = words_of(text)
                if len(known) > 400_000:
                    known.clear()
                for word in words.difference(known):
                    known[word] = classifier.word_weight(word)
                scores.append(classifier.score(math.fsum(map(known.__getitem__, words)), len(words)))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], names=[*others, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
