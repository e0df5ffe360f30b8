"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors become whole numbers, so scores (inner products) are exact and do not
depend on the order of addition.  Anchors are taken in blocks; every task
multiplies the block with tiles of its rows by Strassen's method and keeps the
best few per anchor.  Those short lists are merged over all tasks: first the
positives, then, for each positive, the rows inside its score window.

Rows without an id, label or vector, or with a null or non-finite component,
take no part.  Shorter vectors count as filled up with zeros.  Rows that repeat
an id with the same score count once.  Scores must fit into 64 bits.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ritma.session import freeze, work_path

# Anchors compared at a time, and rows in a tile.
ANCHORS_AT_ONCE = 2048
TILE_ROWS = 256
# Matrices with a side of at most this are multiplied directly.
LEAF = 32

# Components are multiplied by this and rounded down.
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# Negatives score from this to that percentage of the positive's score.
LOWEST, HIGHEST = 30, 90

_NONE = np.iinfo(np.int64).min


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices by Strassen's seven products of halves."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        # Floating-point products are faster and exact while every sum stays below 2**53.
        largest = [float(np.abs(x).max(initial=0)) for x in (a, b)]
        if largest[0] * largest[1] * k < 2**53:
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    # Odd sides get a row or column of zeros.
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


@dataclass
class Best:
    """The ``size`` best rows of each slot: highest score, then smallest id."""

    slots: int
    size: int

    def __post_init__(self):
        self.slot, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        # A row with a lower score than its slot's limit can't enter.
        self.limit = np.full(self.slots, _NONE)

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(slot):
            return
        slot, score, ids = (np.concatenate(x) for x in ((self.slot, slot), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        new = np.ones(len(slot), bool)
        new[1:] = (slot[1:] != slot[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1])
        slot, score, ids = slot[new], score[new], ids[new]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        last = rank == self.size - 1
        self.limit[slot[last]] = score[last]
        keep = rank < self.size
        self.slot, self.score, self.id = slot[keep], score[keep], ids[keep]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Arrays of whole numbers as rows, filled up with zeros."""
    size = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), max(width, int(size.max(initial=0)))), np.int64)
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = vectors.flatten().to_numpy()
    return out


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` (array<long>) of the rows that take part."""
    x = F.col(vector_column)
    usable = F.forall(x, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")) & ~F.isnan(c))
    return rows.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & x.isNotNull() & usable).select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("long").alias("label"),
        F.transform(x, lambda c: F.floor(c.cast("double") * SCALE)).alias("vector"),
    )


def _search(rows: DataFrame, anchors: pa.Table, lists: pa.Table | None) -> DataFrame:
    """Each task's best rows for the anchors, or for the windows of their positives (``lists``)."""
    ids, label = (anchors[c].to_numpy() for c in ("id", "label"))
    block = _matrix(anchors["vector"].combine_chunks(), 0)
    if lists is not None:
        owner = np.searchsorted(ids, lists["anchor_id"].to_numpy())
        goal = lists["positive_score"].to_numpy()
        # Whole scores inside the window.
        low, high = -(-LOWEST * goal // 100), HIGHEST * goal // 100

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(ids), POSITIVES) if lists is None else Best(len(owner), NEGATIVES)
        for batch in batches:
            for first in range(0, batch.num_rows, TILE_ROWS):
                tile = batch.slice(first, TILE_ROWS)
                row_id, row_label = tile.column(0).to_numpy(), tile.column(1).to_numpy()
                vectors = _matrix(tile.column(2), block.shape[1])
                score = multiply(block, np.ascontiguousarray(vectors[:, : block.shape[1]].T))
                same = label[:, None] == row_label
                if lists is None:
                    slot, at = np.nonzero(same & (ids[:, None] != row_id) & (score >= best.limit[:, None]))
                    best.add(slot, score[slot, at], row_id[at])
                    continue
                for part in np.array_split(np.arange(len(owner)), POSITIVES):
                    mine = score[owner[part]]
                    least = np.maximum(low[part], best.limit[part])[:, None]
                    slot, at = np.nonzero(~same[owner[part]] & (mine >= least) & (mine <= high[part][:, None]))
                    best.add(part[slot], mine[slot, at], row_id[at])
        if lists is None:
            columns = [pa.array(ids[best.slot]), pa.array(best.id), pa.array(best.score)]
            names = ["anchor_id", "positive_id", "positive_score"]
        else:
            slot = pa.array(best.slot)
            columns = [lists[c].combine_chunks().take(slot) for c in ("anchor_id", "positive_id", "positive_score")]
            columns += [pa.array(best.id), pa.array(best.score)]
            names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "anchor_id long, positive_id long, positive_score long"
    return rows.mapInArrow(run, schema if lists is None else schema + ", negative_id long, negative_score long")


def _merged(found: DataFrame, keys: list[str], kind: str, size: int) -> DataFrame:
    """The ``size`` best of each key over all tasks, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= size)


def hard_negatives(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Up to ``NEGATIVES`` rows for each anchor and each of its ``POSITIVES`` best rows of the same label.

    Both tables come from ``whole_vectors``; anchors are usually some of the rows.
    """
    spark = rows.sparkSession
    path = work_path(spark, "hard-negatives", uuid.uuid4().hex)
    anchors = freeze(anchors.dropDuplicates(["id"]))
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long, rank int"
    spark.createDataFrame([], schema).write.parquet(path)
    rest = anchors
    while (block := rest.orderBy("id").limit(ANCHORS_AT_ONCE).toArrow()).num_rows:
        positives = _merged(_search(rows, block, None), ["anchor_id"], "positive", POSITIVES).drop("rank").toArrow()
        negatives = _merged(_search(rows, block, positives), ["anchor_id", "positive_id"], "negative", NEGATIVES)
        negatives.write.mode("append").parquet(path)
        rest = anchors.where(F.col("id") > block["id"][-1].as_py())
    return spark.read.schema(schema).parquet(path)
