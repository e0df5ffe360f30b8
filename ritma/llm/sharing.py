"""Which text positions hold something that other documents hold too.

Positions are described by a 64-bit key.  Each task sorts its own keys first
and answers what it can: a key held by many of its documents leaves the task
once, so a key that a third of all documents hold reaches the task that
gathers it only once per source task.  Keys travel packed in byte strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys sorted at a time by a task.
CHUNK_KEYS = 1_000_000
# Groups of keys per shuffle partition; one is held in memory at a time.
GROUPS_PER_PARTITION = 2
# Answered entries sent in one row.
PIECE = 1 << 17

Places = tuple[np.ndarray, np.ndarray, np.ndarray]
_PACKED = "bucket int, known boolean, keys binary, owners binary, places binary"


_KINDS = (np.uint64, np.int64, np.int32)


def one_text_each(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``; of several rows with one ``doc_id``, only the first text in order.

    Rows without ``doc_id`` all stay.  Texts are moved only if ids repeat.
    """
    docs = docs.select("doc_id", "text")
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    if repeated.isEmpty():
        return docs
    first = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
    return docs.join(repeated, "doc_id", "left_anti").union(first)


def _rows(buckets: list[int], known: bool, packed: list[list[bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array(buckets, pa.int32()),
            pa.array([known] * len(buckets), pa.bool_()),
            *(pa.array(column, pa.binary()) for column in packed),
        ],
        names=["bucket", "known", "keys", "owners", "places"],
    )


def _packed(bucket: np.ndarray, buckets: int, entries: Places) -> pa.RecordBatch:
    """Entries of each bucket as a row, in order of their documents, which compresses well."""
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    used = np.flatnonzero(edges[1:] > edges[:-1])
    columns = [e[order] if len(e) else e for e in entries]
    return _rows(used.tolist(), False, [[c[edges[b] : edges[b + 1]].tobytes() for b in used] for c in columns])


def _unpacked(rows: list[list[bytes]]) -> Places:
    return tuple(
        np.concatenate([np.frombuffer(r[i], kind) for r in rows]) for i, kind in enumerate(_KINDS)
    )


def _groups(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by key and owner; per sorted entry whether its owner is the key's first and only one."""
    order = np.lexsort((owners, keys))
    k, o = keys[order], owners[order]
    new = np.append(True, k[1:] != k[:-1])
    first = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    last = np.append(first[1:], len(k)) - 1
    return order, o == o[first][group], (o[first] == o[last])[group]


def shared_places(
    docs: DataFrame,
    places: Callable[[pa.RecordBatch], Iterator[Places]],
    smaller_only: bool,
    result: Callable[[np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
    keep_keys: bool = True,
) -> DataFrame:
    """Entries whose key another document holds.

    ``places`` gives a batch's keys (uint64), documents (int64) and positions
    (int32, not negative).  With ``smaller_only``, an entry counts only if a
    document with a smaller id holds the key.  ``result`` turns entries, in
    pieces, into rows of ``schema``; without ``keep_keys`` it gets no keys.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = partitions * GROUPS_PER_PARTITION

    def ask(chunk: list[Places]) -> Iterator[pa.RecordBatch]:
        keys, owners, at = (np.concatenate(c) for c in zip(*chunk, strict=True))
        if not len(keys):
            return
        order, is_first, alone = _groups(keys, owners)
        known, open_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
        if smaller_only:
            known[order] = ~is_first
            open_ = ~known
        else:
            known[order] = ~alone
            # One witness stands for entries that are answered already.
            new = np.append(True, keys[order][1:] != keys[order][:-1])
            open_[order] = alone | new
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        witness = np.where(known, -1, at).astype(np.int32)
        yield _packed(bucket[open_], buckets, (keys[open_], owners[open_], witness[open_]))
        told = (keys[known] if keep_keys else keys[:0], owners[known], at[known])
        for first in range(0, len(told[1]), PIECE):
            piece = [[x[first : first + PIECE].tobytes()] for x in told]
            yield _rows([int(owners[first]) % buckets], True, piece)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held = [], 0
        for batch in batches:
            for entries in places(batch):
                chunk.append(entries)
                held += len(entries[0])
                if held >= CHUNK_KEYS:
                    yield from ask(chunk)
                    chunk, held = [], 0
        if chunk:
            yield from ask(chunk)

    def answer(rows: list[list[bytes]]) -> Places:
        keys, owners, at = _unpacked(rows)
        order, is_first, alone = _groups(keys, owners)
        keys, owners, at = keys[order], owners[order], at[order]
        if smaller_only:
            shared = ~is_first
        else:
            new = np.append(True, keys[1:] != keys[:-1])
            told = np.logical_or.reduceat(at < 0, np.flatnonzero(new))[np.cumsum(new) - 1]
            shared = (~alone | told) & (at >= 0)
        return keys[shared] if keep_keys else keys[:0], owners[shared], at[shared]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, done, held = None, [], [], 0
        for batch in batches:
            for bucket, known, *packed in zip(*batch.columns, strict=True):
                packed = [p.as_py() for p in packed]
                if known.as_py():
                    done.append(_unpacked([packed]))
                    held += len(done[-1][1])
                else:
                    if bucket.as_py() != current and rows:
                        done.append(answer(rows))
                        held += len(done[-1][1])
                        rows = []
                    current = bucket.as_py()
                    rows.append(packed)
                if held >= CHUNK_KEYS:
                    yield result(*(np.concatenate(x) for x in zip(*done, strict=True)))
                    done, held = [], 0
        if rows:
            done.append(answer(rows))
        if done:
            yield result(*(np.concatenate(x) for x in zip(*done, strict=True)))

    asked = docs.mapInArrow(local, _PACKED).repartition(partitions, "bucket")
    return asked.sortWithinPartitions("bucket").mapInArrow(gather, schema)


def places_by_document(
    docs: DataFrame,
    places: Callable[[pa.RecordBatch], Iterator[Places]],
    smaller_only: bool,
) -> DataFrame:
    """``doc_id`` and ``places``, the sorted positions that ``shared_places`` finds in it."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = partitions * GROUPS_PER_PARTITION

    def by_owner(keys: np.ndarray, owners: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        return _packed(owners % buckets, buckets, (keys, owners, at)).select(["bucket", "owners", "places"])

    def collect(rows: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        owners = np.concatenate([np.frombuffer(r[0], np.int64) for r in rows])
        at = np.concatenate([np.frombuffer(r[1], np.int32) for r in rows])
        order = np.lexsort((at, owners))
        owners, at = owners[order], at[order]
        first = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(at)).astype(np.int32)), pa.array(at))
        return pa.RecordBatch.from_arrays([pa.array(owners[first]), lists], names=["doc_id", "places"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for bucket, owners, at in zip(*batch.columns, strict=True):
                if bucket.as_py() != current and rows:
                    yield collect(rows)
                    rows = []
                current = bucket.as_py()
                rows.append((owners.as_py(), at.as_py()))
        if rows:
            yield collect(rows)

    found = shared_places(docs, places, smaller_only, by_owner, "bucket int, owners binary, places binary", False)
    found = found.repartition(partitions, "bucket").sortWithinPartitions("bucket")
    return found.mapInArrow(gather, "doc_id long, places array<int>")
