"""Token-id files: documents' ids in blocks of canonical, length-limited Huffman code.

Layout, a Parquet table of one row per block below ``<path>/blocks``:

- ``shard``, ``block``: files' order and the block's place in it; documents run
  in ascending ``doc_id`` through both.
- ``start``: ids of the shard before this block.
- ``doc_ids``, ``sizes``: the block's documents and their numbers of ids.
- ``marks``: bit offset of every 64th id, so that decoding can start there.
- ``bits``: the code words of all ids, most significant bit first.

``<path>/code`` holds the code: a length per id.  Code words follow from the
lengths alone (canonical code).  ``<path>/shards`` holds each shard's first
position in the whole sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ritma.llm.bpe import encoder

# Longest code word; decoding looks up this many bits at once.
LONGEST_CODE = 20
# Ids from one bit-offset checkpoint to the next.
MARK_EVERY = 64
# Ids after which a block is closed; a longer document has a block of its own.
BLOCK_IDS = 1 << 17

_PLAIN = "shard int, block int, start long, doc_ids array<long>, sizes array<long>, ids binary"
_CODED = (
    "shard int, block int, start long, doc_ids array<long>, sizes array<long>, "
    "marks array<long>, bits binary"
)


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for symbols with these counts.

    Package-merge: at each level the leaves join the pairs made one level
    below; a symbol's length is the number of levels that choose its leaf.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols need code words longer than {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    levels, pairs = [], np.zeros(0)
    for _ in range(longest):
        both = np.concatenate([leaves, pairs])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < len(leaves))
        both = both[rank]
        even = len(both) // 2 * 2
        pairs = both[:even:2] + both[1:even:2]
    chosen = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:chosen].sum())
        lengths[order[:n]] += 1
        chosen = 2 * (chosen - n)
    return lengths


def code_words(lengths: np.ndarray) -> np.ndarray:
    """Canonical code words: ascending by length, then by id."""
    words = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    size = lengths[order].astype(np.uint64)
    # Each word is the sum of what the words before it take of the code space.
    share = np.uint64(1) << (np.uint64(LONGEST_CODE) - size)
    words[order] = (np.cumsum(share) - share) >> (np.uint64(LONGEST_CODE) - size)
    return words


def pack(ids: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Bit offsets of every ``MARK_EVERY``-th id, and the code words as bytes."""
    size = lengths[ids].astype(np.int64)
    end = np.cumsum(size)
    at = end - size
    slot = at >> 5
    window = words[ids] << (64 - size - (at & 31)).astype(np.uint64)
    n = int(end[-1] >> 5) + 2 if len(ids) else 0
    # Code words do not overlap, so adding their 32-bit halves joins their bits exactly.
    high = np.bincount(slot, (window >> np.uint64(32)).astype(np.float64), n)
    low = np.bincount(slot + 1, (window & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
    return at[::MARK_EVERY], (high + low).astype(">u4").tobytes()


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """For every ``LONGEST_CODE`` bits, the id they begin with, times 32, plus its length."""
    table = np.zeros(1 << LONGEST_CODE, np.uint32)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    entry = order.astype(np.uint32) * np.uint32(32) + lengths[order]
    filled = np.repeat(entry, 1 << (LONGEST_CODE - lengths[order].astype(np.int64)))
    table[: len(filled)] = filled
    return table


def unpack(bits: bytes, marks: np.ndarray, n: int, table: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block; all its checkpoints are decoded side by side."""
    if not n:
        return np.zeros(0, np.uint32)
    data = np.frombuffer(bits, ">u4").astype(np.uint64)
    data = np.append((data[:-1] << np.uint64(32)) | data[1:], np.uint64(0))
    at = np.array(marks, np.int64)
    out = np.empty((MARK_EVERY, len(at)), np.uint32)
    last = len(data) - 1
    for i in range(MARK_EVERY):
        window = data[np.minimum(at >> 5, last)] << (at & 31).astype(np.uint64)
        found = table[(window >> np.uint64(64 - LONGEST_CODE)).astype(np.int64)]
        out[i] = found >> np.uint32(5)
        at += found & np.uint32(31)
    return out.T.reshape(-1)[:n]


def _tokenised(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Blocks of plain ids, in ascending order of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, shard = encoder(tokenizer_path), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        block, start, docs_in, sizes, parts, held = 0, 0, [], [], [], 0

        def close() -> pa.RecordBatch:
            columns = [[shard], [block], [start], [docs_in], [sizes], [b"".join(parts)]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["shard", "block", "start", "doc_ids", "sizes", "ids"],
            )

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = own.encode(text.as_py()) + end
                docs_in.append(doc_id)
                sizes.append(len(ids) // 4)
                parts.append(ids)
                held += len(ids) // 4
                if held >= BLOCK_IDS:
                    yield close()
                    block, start, docs_in, sizes, parts, held = block + 1, start + held, [], [], [], 0
        if docs_in:
            yield close()

    return docs.mapInArrow(run, _PLAIN)


def _id_counts(blocks: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id occurs in all documents; at most one row per id reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                counts += np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=vocabulary)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])

    found = blocks.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    table = found.toPandas()
    counts = np.zeros(vocabulary, np.int64)
    counts[table["id"].to_numpy()] = table["n"].to_numpy()
    return counts


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0
) -> None:
    """Write the ids of every text, each document closed by ``end_id``, in ascending ``doc_id``.

    ``path`` is a new folder that every executor can reach.  Null texts hold
    the end id only; documents without ``doc_id`` come first.  Rows with equal
    ``doc_id`` follow each other by their text.
    """
    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    _tokenised(ordered, tokenizer_path, end_id).write.parquet(f"{path}/plain", compression="zstd")
    plain = spark.read.parquet(f"{path}/plain")

    vocabulary = max(len(encoder(tokenizer_path).vocabulary), end_id + 1)
    lengths = code_lengths(_id_counts(plain, vocabulary))
    words = code_words(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [
                pack(np.frombuffer(ids.as_buffer(), "<u4"), words, lengths)
                for ids in batch.column("ids")
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:5],
                    pa.array([marks for marks, _ in packed], pa.list_(pa.int64())),
                    pa.array([bits for _, bits in packed], pa.binary()),
                ],
                names=["shard", "block", "start", "doc_ids", "sizes", "marks", "bits"],
            )

    plain.mapInArrow(run, _CODED).write.parquet(f"{path}/blocks", compression="zstd")
    used = np.flatnonzero(lengths)
    spark.createDataFrame(
        [(int(i), int(lengths[i])) for i in used], "id int, length int"
    ).coalesce(1).write.parquet(f"{path}/code")
    # One row per shard: a running sum over them is small whatever the number of documents.
    totals = plain.groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals.select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")
    ).write.parquet(f"{path}/shards")


def _code_of(spark: SparkSession, path: str) -> np.ndarray:
    rows = spark.read.parquet(f"{path}/code").toPandas()
    lengths = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.uint8)
    lengths[rows["id"].to_numpy()] = rows["length"].to_numpy()
    return lengths


def _read(spark: SparkSession, path: str, schema: str, result) -> DataFrame:
    """Decode every block; ``result(doc_ids, starts, sizes, ids)`` makes its rows."""
    lengths = _code_of(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/shards"), "shard")
    blocks = blocks.select((F.col("shard_start") + F.col("start")).alias("start"), "doc_ids", "sizes", "marks", "bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in batches:
            for start, docs, sizes, marks, bits in zip(*batch.columns, strict=True):
                sizes = sizes.values.to_numpy()
                ids = unpack(bits.as_py(), marks.values.to_numpy(), int(sizes.sum()), table)
                first = start.as_py() + np.cumsum(sizes) - sizes
                yield result(docs.values, first, sizes, ids)

    return blocks.mapInArrow(run, schema)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place in the sequence and its ids."""

    def result(docs, starts, sizes, ids):
        ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
        values = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)))
        return pa.RecordBatch.from_arrays(
            [docs, pa.array(starts), values], names=["doc_id", "start", "token_ids"]
        )

    return _read(spark, path, "doc_id long, start long, token_ids array<int>", result)


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place, number of ids, and the CRC-32 of its ids as stored integers."""

    def result(docs, starts, sizes, ids):
        data, ends = memoryview(ids.astype("<u4").tobytes()), np.cumsum(sizes) * 4
        sums = [zlib.crc32(data[e - 4 * n : e]) for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
        return pa.RecordBatch.from_arrays(
            [docs, pa.array(starts), pa.array(sizes), pa.array(sums, pa.int64())],
            names=["doc_id", "start", "n_tokens", "ids_crc32"],
        )

    return _read(spark, path, "doc_id long, start long, n_tokens long, ids_crc32 long", result)
