"""Vectorised words and word n-grams of text batches.

A word is a maximal run of bytes other than the six ASCII white-space
characters (``[^\\x20\\x09-\\x0D]+``).  Words and n-grams are represented by
64-bit hashes, computed with numpy over a whole block of documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; a longer document forms a block of its own.
BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# A-Z as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Lower case, and spaces for ASCII punctuation.
PLAIN = LOWER.copy()
PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LEFT = np.uint64(0xBF58476D1CE4E5B9)
_RIGHT = np.uint64(0x94D049BB133111EB)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * _LEFT
    h = (h ^ (h >> np.uint64(27))) * _RIGHT
    return h ^ (h >> np.uint64(31))


@dataclass
class Block:
    """Words of consecutive documents.

    ``first``/``until`` are the rows of the batch covered; ``word`` holds one
    hash per word and ``bounds`` the index of each document's first word, with
    the total at the end.  ``data`` is the raw text, ``offsets`` the documents'
    byte bounds in it, ``at`` and ``size`` each word's byte position and length.
    """

    first: int
    until: int
    data: np.ndarray
    offsets: np.ndarray
    at: np.ndarray
    size: np.ndarray
    word: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _STEP, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def blocks(texts: pa.Array, letters: np.ndarray | None = None) -> Iterator[Block]:
    """Split an array of texts into blocks of words; a null text has none.

    ``letters`` replaces every byte first, such as ``LOWER`` or ``PLAIN``.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, raw_offsets, raw = texts.buffers()
    bounds = np.frombuffer(raw_offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        until = int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1
        until = min(max(until, first + 1), len(texts))
        data = raw[bounds[first] : bounds[until]]
        if letters is not None:
            data = letters[data]
        yield _block(first, until, data, bounds[first : until + 1] - bounds[first])
        first = until


def _block(first: int, until: int, data: np.ndarray, offsets: np.ndarray) -> Block:
    solid = ~SPACE[data]
    # A word begins at a solid byte after a space or at a document's first byte.
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = solid[heads]
    at = np.flatnonzero(begins)
    letters = data[solid]
    rank = np.flatnonzero(begins[solid])
    size = np.diff(np.append(rank, len(letters)))
    if len(at):
        place = np.arange(len(letters)) - np.repeat(rank, size)
        value = (letters.astype(np.uint64) + np.uint64(1)) * _powers(int(size.max()))[place]
        word = mix(np.add.reduceat(value, rank))
    else:
        word = np.zeros(0, np.uint64)
    return Block(first, until, data, offsets, at, size, word, np.searchsorted(at, offsets))


def ngrams(word: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` consecutive words, by doubling their length.

    Runs that cross from one document to the next are included; see ``starts``.
    """
    n = len(word) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, covered, run, length = None, 0, word, 1
    while True:
        if k & length:
            part = run[covered : covered + n]
            out = part if out is None else mix(out * _STEP + part)
            covered += length
        if covered == k:
            return out
        run = mix(run[:-length] * _STEP + run[length:])
        length *= 2


def starts(bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the k-word runs inside one document, and each run's document."""
    runs = np.maximum(np.diff(bounds) - k + 1, 0)
    doc = np.repeat(np.arange(len(runs)), runs)
    before = np.cumsum(runs) - runs
    return np.arange(int(runs.sum())) - before[doc] + bounds[:-1][doc], doc
