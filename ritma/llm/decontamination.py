"""Benchmark passages in documents, paraphrased ones included.

Passages are compared in a latent space: a randomised singular value
decomposition of their TF-IDF vectors, computed over all documents by subspace
iteration.  Places whose latent vector is close to a benchmark item's are then
aligned with the item word by word, and reported if the longest common
subsequence covers most of the item and enough of its answer, the last
sentence.

Only the benchmark's own words can make a passage similar to an item, so the
matrix has a column for each of them.  The benchmark is handled in blocks of
bounded size, each against all documents.  Null and empty texts match nothing;
an item without words is never found.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ritma.llm import words as W
from ritma.session import freeze

# Benchmark items searched for at a time.
ITEMS_AT_ONCE = 4000
# Words of a passage when the latent space is computed.
PASSAGE = 64
# Passages compared with an item are as long as the item or shorter by less than this factor.
STEP = 1.25
# Dimensions of the latent space, and passes of the iteration that finds it.
DIMENSIONS = 96
PASSES = 2
# Words in a larger share of the passages have no weight, but each item's rarest few always have.
COMMON = 0.01
RAREST = 6
# Least cosine of a candidate, in the latent space.
CLOSE = 0.4
# Shares of the item's and of its answer's words that must appear in order.
COVERED = 0.7
ANSWERED = 0.5

_MARKS = re.compile(rb"[!-/:-@\[-`{-~]")


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return _MARKS.sub(b" ", text).lower().split()


@dataclass
class Items:
    """A block of the benchmark: ids, words, answers, and each word's hash in ``vocabulary``."""

    ids: list[int]
    words: list[list[bytes]]
    answers: list[list[bytes]]
    vocabulary: np.ndarray
    rows: np.ndarray  # item of each occurrence
    columns: np.ndarray  # word of each occurrence

    def columns_of(self, word: np.ndarray) -> np.ndarray:
        """Column of each word hash, -1 for words that no item has."""
        at = np.minimum(np.searchsorted(self.vocabulary, word), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == word, at, -1)


def read_items(rows: list[tuple[int, str | None]]) -> Items | None:
    """Prepare benchmark items; None if none of them has a word."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    texts = [(i, t) for i, t in texts if i is not None and plain_words(t)]
    if not texts:
        return None
    array = pa.array([t.decode() for _, t in texts])
    found = [(b.word, np.repeat(np.arange(b.first, b.until), b.counts())) for b in W.blocks(array, W.PLAIN)]
    word, row = (np.concatenate(x) for x in zip(*found, strict=True))
    vocabulary, column = np.unique(word, return_inverse=True)
    sentences = [[s for s in re.split(rb"[.!?\n]+", t) if plain_words(s)] for _, t in texts]
    return Items(
        [i for i, _ in texts],
        [plain_words(t) for _, t in texts],
        [plain_words(s[-1]) for s in sentences],
        vocabulary,
        row,
        column,
    )


def _hits(batch: pa.RecordBatch, items: Items) -> Iterator[tuple[W.Block, np.ndarray, np.ndarray, np.ndarray]]:
    """Benchmark words in a batch: per occurrence its document, position and column."""
    maybe = np.zeros(1 << 16, bool)
    maybe[(items.vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
    for block in W.blocks(batch.column(1), W.PLAIN):
        at = np.flatnonzero(maybe[(block.word & np.uint64(0xFFFF)).astype(np.int64)])
        column = items.columns_of(block.word[at])
        at, column = at[column >= 0], column[column >= 0]
        doc = np.searchsorted(block.bounds, at, "right") - 1
        yield block, doc, at - block.bounds[doc], column


def _word_weights(docs: DataFrame, items: Items) -> np.ndarray:
    """Inverse document frequency of each column over all passages; 0 for common words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(items.vocabulary)
        count = np.zeros(size + 1, np.int64)  # the last one counts passages
        for batch in batches:
            for block, doc, place, column in _hits(batch, items):
                passages = -(-block.counts() // PASSAGE)
                count[-1] += passages.sum()
                passage = (np.cumsum(passages) - passages)[doc] + place // PASSAGE
                once = np.unique(passage * size + column)
                count[:-1] += np.bincount(once % size, minlength=size)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used])], names=["column", "n"])

    # At most one row per word of the block of items reaches the driver.
    rows = docs.mapInArrow(run, "column long, n long").groupBy("column").agg(F.sum("n").alias("n")).toPandas()
    count = np.zeros(len(items.vocabulary) + 1)
    count[rows["column"].to_numpy()] = rows["n"].to_numpy()
    total, count = max(count[-1], 1), count[:-1]
    weight = np.log((total + 1) / (count + 1)) + 1
    use = count <= COMMON * total
    order = np.lexsort((count[items.columns], items.rows))
    first = np.searchsorted(items.rows[order], items.rows[order])
    use[items.columns[order][np.arange(len(order)) - first < RAREST]] = True
    return np.where(use, weight, 0)


def _weighted_hits(docs: DataFrame, items: Items, weight: np.ndarray) -> DataFrame:
    """``doc_id``, and positions and columns of its weighted benchmark words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, doc, place, column in _hits(batch, items):
                use = weight[column] > 0
                doc, place, column = doc[use], place[use], column[use]
                edges = np.searchsorted(doc, np.arange(block.until - block.first + 1)).astype(np.int32)
                lists = [
                    pa.ListArray.from_arrays(pa.array(edges), pa.array(x.astype(np.int32))) for x in (place, column)
                ]
                full = pa.array(np.diff(edges) > 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.first : block.until], *lists], names=["doc_id", "places", "columns"]
                ).filter(full)

    return docs.mapInArrow(run, "doc_id long, places array<int>, columns array<int>")


def _latent_space(hits: DataFrame, items: Items, weight: np.ndarray) -> np.ndarray:
    """Right singular vectors of the passages' TF-IDF matrix, a row per column of it.

    Each pass multiplies a random basis by the matrix and its transpose; tasks
    return sums of the size of the basis, whatever the number of passages.
    The items themselves are passages too.
    """
    size = len(items.vocabulary)
    k = min(DIMENSIONS, size)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, k)))[0].astype(np.float32)

    def product(passage: np.ndarray, column: np.ndarray, basis: np.ndarray) -> np.ndarray:
        """Transposed matrix times matrix times basis, for occurrences sorted by passage."""
        out = np.zeros(basis.shape, np.float32)
        if not len(passage):
            return out
        value = weight[column].astype(np.float32)[:, None]
        first = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
        mixed = np.add.reduceat(basis[column] * value, first)
        each = mixed[np.cumsum(np.append(True, passage[1:] != passage[:-1])) - 1] * value
        order = np.argsort(column, kind="stable")
        start = np.flatnonzero(np.append(True, column[order][1:] != column[order][:-1]))
        out[column[order][start]] = np.add.reduceat(each[order], start)
        return out

    for _ in range(PASSES):
        def run(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros(basis.shape, np.float32)
            for batch in batches:
                for first in range(0, batch.num_rows, 500):
                    part = batch.slice(first, 500)
                    place = part.column(1).flatten().to_numpy()
                    doc = np.repeat(np.arange(part.num_rows), part.column(1).value_lengths().to_numpy())
                    passage = doc * (1 << 32) + place // PASSAGE
                    total += product(passage, part.column(2).flatten().to_numpy(), basis)
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array([r.tobytes() for r in total[used]], pa.binary())], names=["column", "sums"]
            )

        def add(batches: Iterator[pa.RecordBatch], k: int = k) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for column, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    part = np.frombuffer(part.as_buffer(), np.float32)
                    sums[column] = sums[column] + part if column in sums else part
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                names=["column", "sums"],
            )

        kind = "column long, sums binary"
        rows = hits.mapInArrow(run, kind).repartition("column").mapInArrow(add, kind).toArrow()
        total = product(items.rows, items.columns, basis)
        for column, part in zip(rows["column"].to_pylist(), rows["sums"].to_pylist(), strict=True):
            total[column] += np.frombuffer(part, np.float32)
        basis = np.linalg.qr(total)[0].astype(np.float32)
    return basis


def _windows(items: Items) -> np.ndarray:
    """Words of the passages compared with each item: its length, rounded down to a power of STEP."""
    size = np.array([len(w) for w in items.words])
    return np.maximum(1, np.floor(STEP ** np.floor(np.log(size) / np.log(STEP) + 1e-9))).astype(np.int64)


def _word_bits(words: list[int]) -> dict[int, int]:
    """Each word's places in a text, one bit per place."""
    bits: dict[int, int] = {}
    for i, word in enumerate(words):
        bits[word] = bits.get(word, 0) | 1 << i
    return bits


def common_words(bits: dict[int, int], size: int, text: list[int], least: int = 0) -> int:
    """Length of the longest common subsequence with ``size`` words; 0 if it cannot reach ``least``."""
    hits = [bits[word] for word in text if word in bits]
    if len(hits) < least:
        return 0
    row = full = (1 << size) - 1
    for places in hits:
        if hit := row & places:
            row = ((row + hit) | (row - hit)) & full
    return size - row.bit_count()


def _contaminated(docs: DataFrame, items: Items, weight: np.ndarray, basis: np.ndarray) -> DataFrame:
    """Documents with a place that is close to an item and follows it word by word.

    Places are aligned where they are found, so candidates are never collected
    and a low threshold costs time, not memory.
    """
    vectors = basis * weight[:, None].astype(np.float32)
    wanted = np.zeros((len(items.ids), basis.shape[1]), np.float32)
    np.add.at(wanted, items.rows, vectors[items.columns])
    wanted /= np.maximum(np.linalg.norm(wanted, axis=1, keepdims=True), 1e-9)
    windows, lengths = _windows(items), np.bincount(items.rows, minlength=len(items.ids))
    # An aligned copy lacks few of the item's words, so it has at least so many weighted ones.
    weighted = np.bincount(items.rows, weight[items.columns] > 0, minlength=len(items.ids))
    needed = np.ceil(weighted - (1 - COVERED) * lengths - 1e-6)
    pairs = np.unique(items.rows * len(weight) + items.columns)
    piece = max(1000, 4_000_000 // max(len(items.ids), DIMENSIONS))

    def around(begin: np.ndarray, size: np.ndarray, length: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, ...]:
        """Bounds in ``key`` of the words in reach of the windows that begin in a stretch of ``size`` words."""
        return np.searchsorted(key, begin - length), np.searchsorted(key, begin + 2 * size + length)

    def search(key: np.ndarray, column: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Stretches with windows close to an item: key (document and place), item and highest cosine."""
        for first in range(0, len(key), piece):
            # Windows at a piece's end also look at the words that follow it.
            until = min(first + piece, len(key))
            near = key[first : until + int(windows.max())]
            sums = np.zeros((len(near) + 1, vectors.shape[1]))
            np.cumsum(vectors[column[first : first + len(near)]], axis=0, dtype=np.float64, out=sums[1:])
            for size in np.unique(windows):
                items_here = np.flatnonzero(windows == size)
                begin = near[: until - first] - (near[: until - first] & 0xFFFFFFFF) % size
                low, high = around(begin, size, lengths[items_here].max(), key)
                start = np.flatnonzero(high - low >= needed[items_here].min())
                window = (sums[np.searchsorted(near, near[start] + size)] - sums[start]).astype(np.float32)
                window /= np.maximum(np.linalg.norm(window, axis=1, keepdims=True), 1e-9)
                cosine = window @ wanted[items_here].T
                row, which = np.nonzero(cosine >= CLOSE)
                begin, item, cosine = begin[start[row]], items_here[which], cosine[row, which]
                enough = (high - low)[start[row]] >= needed[item]
                begin, item, cosine = begin[enough], item[enough], cosine[enough]
                # Overlapping windows that begin in the same stretch are aligned together.
                order = np.lexsort((-cosine, begin, item))
                begin, item, cosine = begin[order], item[order], cosine[order]
                new = np.append(True, (begin[1:] != begin[:-1]) | (item[1:] != item[:-1]))[: len(begin)]
                begin, item, cosine = begin[new], item[new], cosine[new]
                low, high = around(begin, size, lengths[item], key)
                count = high - low
                owner = np.repeat(np.arange(len(item)), count)
                word = column[np.arange(len(owner)) - np.repeat(np.cumsum(count) - count - low, count)]
                pair = item[owner] * len(weight) + word
                shared = pairs[np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)] == pair
                enough = np.bincount(owner, shared, minlength=len(item)) >= needed[item]
                yield begin[enough], item[enough], cosine[enough]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.searchsorted(items.rows, np.arange(len(items.ids) + 1))
        words = [items.columns[a:b].tolist() for a, b in itertools.pairwise(edges)]
        bits = [_word_bits(w) for w in words]
        answers = [_word_bits(w[-len(a) :]) for w, a in zip(words, items.answers, strict=True)]
        for batch in batches:
            for block, doc, place, column in _hits(batch, items):
                out: dict[tuple[int, int], tuple[float, float]] = {}
                key = doc * (1 << 32) + place
                use = weight[column] > 0
                for begin, item, cosine in search(key[use], column[use]):
                    found = (begin >> 32, item, cosine, *around(begin, windows[item], lengths[item], key))
                    for d, i, c, a, b in zip(*(x.tolist() for x in found), strict=True):
                        n, least = len(words[i]), COVERED * len(words[i])
                        if b - a < least:
                            continue
                        text = column[a:b].tolist()
                        common = common_words(bits[i], n, text, least)
                        answer = len(items.answers[i])
                        if common >= least and common_words(answers[i], answer, text) >= ANSWERED * answer:
                            out[d, i] = max(out.get((d, i), (0.0, 0.0)), (common / n, c))
                ids = batch.column(0)[block.first : block.until].to_pylist()
                rows = [(ids[d], items.ids[i], c, covered) for (d, i), (covered, c) in out.items()]
                columns = zip(*rows, strict=True) if rows else ([], [], [], [])
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    names=["doc_id", "item_id", "cosine", "covered"],
                )

    return docs.mapInArrow(run, "doc_id long, item_id long, cosine double, covered double")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, latent ``cosine`` and ``covered`` share of every item in a document."""
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    listed = freeze(benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct())
    found, last = None, None
    while True:
        # An item may have several texts, and a block may end between them.
        rest = listed if last is None else listed.where(
            (F.col("item_id") > last[0]) | ((F.col("item_id") == last[0]) & (F.col("text") > last[1]))
        )
        rows = [tuple(r) for r in rest.orderBy("item_id", "text").limit(ITEMS_AT_ONCE).collect()]
        if not rows:
            break
        last = rows[-1]
        if items := read_items(rows):
            weight = _word_weights(texts, items)
            basis = _latent_space(freeze(_weighted_hits(texts, items, weight)), items, weight)
            part = _contaminated(texts, items, weight, basis)
            found = part if found is None else found.union(part)
    if found is None:
        schema = "doc_id long, item_id long, cosine double, covered double"
        return docs.sparkSession.createDataFrame([], schema)
    best = F.max(F.struct("covered", "cosine"))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", "best.cosine", "best.covered"
    )
