"""Removal of long passages that an earlier document holds as well.

Every passage of 50 words that also starts in a document with a smaller id is
removed.  Comparing all such windows would move every word; instead, 20-word
anchors are compared first, and only at positions that fall, modulo 31, on a
difference cover: any two positions reach the cover together after at most 30
steps, so two equal windows share at least one anchor.  Windows are then
hashed only around shared anchors.

Null, empty and short texts lose nothing.  Rows with one ``doc_id`` are one
document, of which the first text in order counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ritma.llm import words as W
from ritma.llm.sharing import Places, one_text_each, places_by_document

WINDOW = 50
PERIOD = 31
# Differences of these residues give every residue modulo 31.
COVER = (1, 5, 11, 24, 25, 27)
ANCHOR = WINDOW - PERIOD + 1

_IN_COVER = np.isin(np.arange(PERIOD), COVER)


def _anchors(batch: pa.RecordBatch) -> Iterator[Places]:
    ids = batch.column(0).to_numpy()
    for block in W.blocks(batch.column(1)):
        at, doc = W.starts(block.bounds, ANCHOR)
        place = at - block.bounds[:-1][doc]
        # Only documents that hold a whole window matter.
        use = _IN_COVER[place % PERIOD] & (block.counts()[doc] >= WINDOW)
        keys = W.ngrams(block.word, ANCHOR)[at[use]]
        yield keys, ids[block.first + doc[use]], place[use].astype(np.int32)


def _windows(batch: pa.RecordBatch) -> Iterator[Places]:
    """Windows that hold a shared anchor; columns are doc_id, text and the anchors' positions."""
    ids, marks = batch.column(0).to_numpy(), batch.column(2)
    for block in W.blocks(batch.column(1)):
        own = marks.slice(block.first, block.until - block.first)
        n = own.value_lengths().to_numpy()
        anchor = own.flatten().to_numpy() + np.repeat(block.bounds[:-1], n)
        change = np.zeros(len(block.word) + 1, np.int32)
        low = np.maximum(anchor - (PERIOD - 1), np.repeat(block.bounds[:-1], n))
        np.add.at(change, low, 1)
        np.add.at(change, anchor + 1, -1)
        at, doc = W.starts(block.bounds, WINDOW)
        use = np.cumsum(change)[at] > 0
        at, doc = at[use], doc[use]
        keys = W.ngrams(block.word, WINDOW)[at]
        yield keys, ids[block.first + doc], (at - block.bounds[:-1][doc]).astype(np.int32)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``places``: first words of its windows that an earlier document holds."""
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    anchors = places_by_document(texts, _anchors, smaller_only=False)
    return places_by_document(texts.join(anchors, "doc_id"), _windows, smaller_only=True)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``n_words``, ``n_removed`` and ``kept_text``, the words left joined by single spaces."""
    return _cut(docs, digest=False)


def repeat_digests(docs: DataFrame) -> DataFrame:
    """As ``without_repeats``, with the SHA-256 of the kept text in its place."""
    return _cut(docs, digest=True)


def _cut(docs: DataFrame, digest: bool) -> DataFrame:
    name = "kept_sha256" if digest else "kept_text"
    texts = one_text_each(docs)
    rows = texts.join(repeated_windows(texts), "doc_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, places in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if places.is_valid:
                    change = np.zeros(len(words) + 1, np.int32)
                    at = places.values.to_numpy()
                    np.add.at(change, at, 1)
                    np.add.at(change, at + WINDOW, -1)
                    left = np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()
                    words = [words[i] for i in left]
                removed.append(total[-1] - len(words))
                out = b" ".join(words)
                kept.append(hashlib.sha256(out).hexdigest() if digest else out.decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", name],
            )

    return rows.mapInArrow(run, f"doc_id long, n_words long, n_removed long, {name} string")
