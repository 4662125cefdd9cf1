"""Words and word shingles of whole Arrow batches of text, as 64-bit hashes.

A word is a maximal run of digits, ASCII letters (case folded) and non-ASCII
characters.  All of these can be told apart on UTF-8 bytes, so a batch is hashed
with a few array operations over its bytes and no per-word Python work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20

_U64 = np.uint64
_rng = np.random.default_rng(20240501)
_odd = lambda n: _rng.integers(0, 2**63, n, dtype=np.int64).astype(_U64) * _U64(2) + _U64(1)
_BYTE_CODES = _odd(256)
_BYTE_CODES[[b for b in range(128) if not chr(b).isalnum()]] = 0
_BYTE_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_BASE = int(_odd(1)[0])
_PLACES = _odd(64)
_powers = [np.ones(1, _U64), np.ones(1, _U64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, CHUNK_BYTES), base, _U64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=_U64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a finalizer, one to one)."""
    x = x ^ (x >> _U64(33))
    x *= _U64(0xFF51AFD7ED558CCD)
    x ^= x >> _U64(33)
    x *= _U64(0xC4CEB9FE1A85EC53)
    x ^= x >> _U64(33)
    return x


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` holding about ``size`` bytes each (one long text may be more)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    row = 0
    while row < len(texts):
        done = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield row, stop
        row = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` (none null), and where each text begins (one entry more than texts)."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def run_hashes(data: np.ndarray, firsts: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of bytes whose code is not zero, and where it begins; no run crosses one of ``firsts``."""
    code = codes[data]
    inside = code != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[firsts] = inside[firsts]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.zeros(0, _U64), at
    powers, inverses = _power_tables(len(data))
    code *= powers[:len(data)]
    return mix(np.add.reduceat(code, at) * inverses[at]), at


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and where each text's words begin (one entry more than texts).

    Null texts have no words.
    """
    data, offsets = text_bytes(pc.fill_null(texts, ""))
    words, at = run_hashes(data, offsets[:-1][offsets[:-1] < offsets[1:]])
    return words, np.searchsorted(at, offsets)


def ngrams(words: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and where each text's runs begin.

    A text with fewer words, but not none, has one run of all its words.
    """
    counts = np.diff(offsets)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    run_offsets = np.concatenate(([0], np.cumsum(runs)))
    if not run_offsets[-1]:
        return np.zeros(0, _U64), run_offsets
    at = np.arange(run_offsets[-1]) + np.repeat(offsets[:-1] - run_offsets[:-1], runs)
    total = words[at] * _PLACES[0]
    short = np.repeat(counts < size, runs).any()
    ends = np.repeat(offsets[1:], runs) if short else None
    for place in range(1, size):
        there = at + place
        if short:
            total += np.where(there < ends, words[np.minimum(there, len(words) - 1)], _U64(0)) * _PLACES[place]
        else:
            total += words[there] * _PLACES[place]
    return mix(total), run_offsets


def sequence_hashes(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash for the whole sequence of words of each text that has any; equal texts have equal ones."""
    counts = np.diff(offsets)
    full = counts > 0
    if not full.any():
        return np.zeros(0, _U64)
    powers = np.cumprod(np.full(int(counts.max()), _PLACES[-1], _U64), dtype=_U64)
    position = np.arange(len(words)) - np.repeat(offsets[:-1], counts)
    return mix(np.add.reduceat(words * powers[position], offsets[:-1][full]))
