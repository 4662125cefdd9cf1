"""Token counts of whole texts without encoding them.

The vocabulary cuts a text into words that are encoded one by one, so a word has the
same number of pieces everywhere.  A block of documents is reduced to its distinct
words and their frequencies per document; each distinct word's pieces are counted
once, joined to the frequencies and summed.  No token ids are made.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lendlake.llm.bpe import Remembered, WordEncoder, WordSplitter, on_worker, send_vocabulary
from lendlake.llm.text import chunks


class PieceCounter:
    """Counts pieces; a Python worker keeps the counts of words it has met."""

    def __init__(self, definition: dict):
        self.splitter = WordSplitter(definition)
        self.pieces = Remembered(WordEncoder(definition).count)

    def totals(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        parts = [self.splitter.parts(t) for t in texts]
        special = np.array([sum(s is not None for s, _ in p) for p in parts], np.int64)
        words = [list(chain.from_iterable(w for _, w in p)) for p in parts]
        numbers: dict[str, int] = {}
        fresh = count()
        columns = np.fromiter((numbers[w] if w in numbers else numbers.setdefault(w, next(fresh))
                               for w in chain.from_iterable(words)), np.int64)
        rows = np.repeat(np.arange(len(texts)), [len(w) for w in words])
        # Frequencies of distinct words per document, joined to the pieces of each distinct word.
        pairs, frequency = np.unique(rows * max(len(numbers), 1) + columns, return_counts=True)
        pieces = np.fromiter(map(self.pieces.__getitem__, numbers), np.int64, len(numbers))
        document, word = np.divmod(pairs, max(len(numbers), 1))
        return special + np.bincount(document, pieces[word] * frequency, len(texts)).astype(np.int64)


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``docs`` (doc_id, text); bytes are those of the text in UTF-8.

    ``vocabulary`` is the path of a byte-level BPE file with word ends.  The
    strings of its special tokens count as one token inside a text.  A null text
    counts as empty, with no bytes and no tokens.  Repeated rows and null ids pass
    through.
    """
    name = send_vocabulary(docs.sparkSession, vocabulary)

    def counted(batches) -> Iterator[pa.RecordBatch]:
        counter = on_worker(PieceCounter, name)
        for batch in batches:
            for begin, end in chunks(batch.column("text")):
                part = batch.slice(begin, end - begin)
                texts = pc.fill_null(part.column("text"), "")
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(counter.totals(texts.to_pylist()))],
                    names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long")
