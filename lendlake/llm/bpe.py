"""Byte-pair encoding and decoding by dynamic programming over the prefixes of each word.

The encoding of a prefix ends in exactly one token, and removing that token leaves
the encoding of the shorter prefix.  So for each prefix it is enough to store the
last token: among the tokens that match there, the one that is compatible with the
last token of the prefix before it.  Two tokens are compatible if no merge across
their border comes before the merges that build them.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Stands for the end of a word in the vocabulary's keys; bytes are written as the characters U+0000 to U+00FF.
END = "Ā"
_NEVER = 1 << 60
#: Words whose encoding a worker keeps; beyond it, the worker starts afresh, which costs time and not memory.
KEPT_WORDS = 400_000
ROWS_AT_ONCE = 256


def _byte_of_character() -> dict[str, str]:
    """Vocabulary files write printable Latin-1 bytes as themselves and the others as U+0100 onwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): chr(b) for b in printable} | {chr(256 + i): chr(b) for i, b in enumerate(hidden)}


class WordEncoder:
    """Token ids of single words under one vocabulary, and the text of ids."""

    def __init__(self, definition: dict):
        model = definition["model"]
        suffix = model["end_of_word_suffix"]
        plain = _byte_of_character()
        key = lambda token: ("".join(plain[c] for c in token.removesuffix(suffix)) + END * token.endswith(suffix))
        ids = {key(token): i for token, i in model["vocab"].items()}
        rank, built = {}, {}
        for order, (left, right) in enumerate(model["merges"]):
            pair = (ids[key(left)], ids[key(right)])
            rank[pair] = order
            built.setdefault(model["vocab"][left + right], pair)
        self.merge_rank = rank
        self.built = built
        self.matches = ahocorasick.Automaton()
        for token, i in ids.items():
            self.matches.add_word(token, (len(token), i))
        self.matches.make_automaton()
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.text_of = {i: token for token, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self._edges: tuple[dict, dict] = ({}, {})
        self._compatible: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts of ``token`` on its left (0) or right (1) border, smallest first, each with the merge that ends it."""
        found = self._edges[side].get(token)
        if found is None:
            found, ends = [(token, _NEVER)], token
            while pair := self.built.get(ends):
                ends = pair[side]
                found.append((ends, self.merge_rank[pair]))
            found.reverse()
            self._edges[side][token] = found
        return found

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between ``left`` and ``right`` alone."""
        known = self._compatible.get((left, right))
        if known is None:
            if len(self._compatible) > 4 * KEPT_WORDS:
                self._compatible.clear()
            known = self._compatible[left, right] = self._border_holds(self._edge(left, 1), self._edge(right, 0))
        return known

    def _border_holds(self, left: list[tuple[int, int]], right: list[tuple[int, int]]) -> bool:
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.merge_rank.get((a, b), _NEVER)
            # Of equal merges, the one further left comes first.
            if across < a_ends and across <= b_ends and across < _NEVER:
                return False
            if a_ends == b_ends == _NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def last_tokens(self, word: str) -> tuple[list[int], list[int]]:
        """For each prefix of ``word`` (as bytes), its encoding's last token (-1: none) and that token's length."""
        units = word.encode("utf-8", "replace").decode("latin-1") + END
        last, length = [-1] * (len(units) + 1), [0] * (len(units) + 1)
        for end, (size, token) in self.matches.iter(units):
            end += 1
            if last[end] < 0:
                before = end - size
                if before == 0 or last[before] >= 0 and self.compatible(last[before], token):
                    last[end], length[end] = token, size
        return last, length

    def encode(self, word: str) -> list[int]:
        last, length = self.last_tokens(word)
        ids, at = [], len(last) - 1
        while at:
            ids.append(last[at])
            at -= length[at]
        return ids[::-1]

    def count(self, word: str) -> int:
        """The number of tokens of ``word``: the length of the chain of last tokens, without its ids."""
        _, length = self.last_tokens(word)
        pieces, at = 0, len(length) - 1
        while at:
            pieces, at = pieces + 1, at - length[at]
        return pieces


class WordSplitter:
    """Cuts a text into the words that are encoded one by one, as the vocabulary file prescribes."""

    def __init__(self, definition: dict):
        split = definition["pre_tokenizer"]["pretokenizers"][0]
        self.words = regex.compile(split["pattern"]["Regex"])
        special = sorted((t["content"] for t in definition["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.definition = definition
        self._assigned: set[str] = set()

    def _knows_all(self, text: str) -> bool:
        """Whether Python's character tables know every character of ``text``."""
        fresh = set(text) - self._assigned
        unknown = {c for c in fresh if unicodedata.category(c) == "Cn"}
        self._assigned |= fresh - unknown
        return not unknown

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(json.dumps(self.definition))

    def _by_newer_tables(self, text: str) -> list[str]:
        """The words of a text with letters newer than Python's tables, as the tokenizers library cuts them."""
        plain = _byte_of_character()
        pieces = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(text))
        return ["".join(plain[c] for c in piece).encode("latin-1").decode() for piece, _ in pieces]

    def plain(self, text: str) -> list[str]:
        if not text.isascii():
            if not self._knows_all(text):
                return self._by_newer_tables(text)
            # A capital sigma becomes the ordinary small one, also at the end of a word.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.words.findall(text.lower())

    def parts(self, text: str) -> list[tuple[str | None, list[str]]]:
        """(special token or null, words that follow it) over the whole text."""
        if self.special is None or "<|" not in text:
            return [(None, self.plain(text))]
        pieces = self.special.split(text)
        return [(None, self.plain(pieces[0])),
                *((pieces[i], self.plain(pieces[i + 1])) for i in range(1, len(pieces), 2))]


class Remembered(dict):
    """Values by word, computed when first asked for; emptied when it holds too many."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, word):
        if len(self) >= KEPT_WORDS:
            self.clear()
        value = self[word] = self.compute(word)
        return value


class Codec:
    """Encodes whole texts to token ids and decodes ids to text."""

    def __init__(self, definition: dict):
        self.encoder = WordEncoder(definition)
        self.splitter = WordSplitter(definition)
        self.ids_of = Remembered(lambda w: np.array(self.encoder.encode(w), "<u4").tobytes())

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        out = []
        for special, words in self.splitter.parts(text):
            if special is not None:
                out.append(np.uint32(self.encoder.special[special]).astype("<u4").tobytes())
            out.extend(map(self.ids_of.__getitem__, words))
        return b"".join(out)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' texts as the vocabulary writes them, with a space between two tokens."""
        return " ".join(map(self.encoder.text_of.__getitem__, ids))


_loaded: dict[tuple[str, str], object] = {}


def on_worker(kind, name: str):
    """``kind`` built from the vocabulary file that was sent out as ``name``; once per Python worker."""
    if (kind.__name__, name) not in _loaded:
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            _loaded[kind.__name__, name] = kind(json.load(file))
    return _loaded[kind.__name__, name]


def send_vocabulary(spark, path: str) -> str:
    """Make the vocabulary file at ``path`` available on every executor; returns its name there."""
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encode_decode(docs: DataFrame, vocabulary: str, keep_values: bool = True) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text) and decode the ids again.

    ``vocabulary`` is the path of a byte-level BPE file with word ends.  Returns
    doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    integers), decoded_sha256 (of the decoded text in UTF-8) and, unless
    ``keep_values`` is false, ids and decoded.

    A null or empty text has no tokens.  Rows are independent of each other, so
    repeated rows and null ids pass through.
    """
    name = send_vocabulary(docs.sparkSession, vocabulary)

    def code(batches) -> Iterator[pa.RecordBatch]:
        codec = on_worker(Codec, name)
        for part in chain.from_iterable(
                (b.slice(i, ROWS_AT_ONCE) for i in range(0, b.num_rows, ROWS_AT_ONCE)) for b in batches):
            ids = [codec.encode(text or "") for text in part.column("text").to_pylist()]
            numbers = [np.frombuffer(x, "<u4") for x in ids]
            decoded = [codec.decode(x.tolist()) for x in numbers]
            columns = [part.column("doc_id"), pa.array([len(x) for x in numbers], pa.int64()),
                       pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                       pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded])]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_values:
                columns += [pa.array([x.astype(np.int32) for x in numbers], pa.list_(pa.int32())), pa.array(decoded)]
                names += ["ids", "decoded"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        code, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
        + ", ids array<int>, decoded string" * keep_values)
