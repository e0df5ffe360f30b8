"""Near-duplicate documents by exact Jaccard similarity of their word 5-grams.

All n-grams share one global order, frequent ones last.  Two sets that are 80%
alike have n-grams in common among the first fifth of both (their prefixes).
The order is cut into fragments, each handled by one task: it finds the
n-grams of its range that several prefixes hold.  Overlaps are counted per
fragment and summed per pair, first over prefixes, which rules out most pairs,
then over the whole sets, which decides.

Groups of copies are not expanded into pairs.  Equal sets fold into one
representative.  Then every n-gram names its least changed holder, and each document
is compared with the one named most often by its n-grams.  Only pairs that are
still in different groups are then compared, and all of those are.

A text with fewer than five words has its whole word sequence as its only
n-gram; one without words has none and is linked with nothing.  Rows with one
``doc_id`` are one document, of which the first text in order counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ritma.llm import words as W
from ritma.llm.components import connected_components
from ritma.llm.sharing import Places, one_text_each, shared_places
from ritma.session import broadcast_if_small, freeze, work_path

SHINGLE = 5
# Sets are linked if 100 * intersection >= PERCENT * union.
PERCENT = 80
# N-grams that go last in the global order at most; which ones do changes only the time.
FREQUENT_NGRAMS = 1_000_000
# N-grams counted at a time by a task, and the documents that make one frequent there.
COUNTED_NGRAMS = 2_000_000
FREQUENT_IN = 3
# Ranges of the n-gram order in which the overlap of whole sets is counted.
FRAGMENTS = 3


def _sets(block: W.Block, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the block's documents, and each one's document; in the global order."""
    at, doc = W.starts(block.bounds, SHINGLE)
    grams = [W.ngrams(block.word, SHINGLE)[at]]
    docs = [doc]
    count = block.counts()
    for k in range(1, SHINGLE):
        short = np.flatnonzero(count == k)
        grams.append(W.mix(W.ngrams(block.word, k)[block.bounds[:-1][short]] + np.uint64(k)) if len(short) else grams[0][:0])
        docs.append(short)
    gram, doc = np.concatenate(grams), np.concatenate(docs)
    late = np.zeros(len(gram), np.uint64)
    if len(frequent):
        near = np.minimum(np.searchsorted(frequent, gram), len(frequent) - 1)
        late = (frequent[near] == gram).astype(np.uint64)
    place = (doc.astype(np.uint64) << np.uint64(44)) | (late << np.uint64(43)) | (gram >> np.uint64(21))
    order = np.argsort(place)
    gram, doc = gram[order], doc[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (doc[1:] != doc[:-1])
    return gram[new], doc[new]


def _signatures(docs: DataFrame) -> DataFrame:
    """One row per document (set size and two fingerprints) and per frequent n-gram of a task."""

    def frequent(held: list[np.ndarray]) -> pa.RecordBatch:
        gram = np.sort(np.concatenate(held))
        first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
        count = np.diff(np.append(first, len(gram)))
        often = count >= FREQUENT_IN
        return rows(None, count[often], gram[first][often], gram[first][often])

    def rows(ids, size: np.ndarray, one: np.ndarray, two: np.ndarray) -> pa.RecordBatch:
        ids = pa.nulls(len(size), pa.int64()) if ids is None else ids
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(size.astype(np.int64)), pa.array(one.view(np.int64)), pa.array(two.view(np.int64))],
            names=["doc_id", "size", "one", "two"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for block in W.blocks(batch.column(1), W.LOWER):
                gram, doc = _sets(block, np.zeros(0, np.uint64))
                ends = np.searchsorted(doc, np.arange(block.until - block.first + 1))
                sums = [
                    np.diff(np.append(np.uint64(0), np.cumsum(W.mix(gram ^ np.uint64(salt))))[ends])
                    for salt in (1, 2)
                ]
                yield rows(batch.column(0)[block.first : block.until], np.diff(ends), *sums)
                held.append(gram)
                n += len(gram)
                if n >= COUNTED_NGRAMS:
                    yield frequent(held)
                    held, n = [], 0
        if n:
            yield frequent(held)

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        run, "doc_id long, size long, one long, two long"
    )


def _prefixes(frequent: np.ndarray):
    """Keys of the n-grams in each document's prefix, and their ranks in its set."""

    def places(batch: pa.RecordBatch) -> Iterator[Places]:
        ids = batch.column(0).to_numpy()
        for block in W.blocks(batch.column(1), W.LOWER):
            gram, doc = _sets(block, frequent)
            first = np.searchsorted(doc, np.arange(block.until - block.first + 1))
            size = np.diff(first)
            length = size - -(-PERCENT * size // 100) + 1
            rank = np.arange(len(gram)) - first[doc]
            use = rank < length[doc]
            yield gram[use], ids[block.first + doc[use]], rank[use].astype(np.int32)

    return places


def _postings(keys: np.ndarray, owners: np.ndarray, ranks: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array(owners), pa.array(ranks)], names=["gram", "doc_id", "rank"]
    )


def _segments(docs: DataFrame) -> DataFrame:
    """Each document's set, cut into fragments of the n-gram order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch.column(1), W.LOWER):
                gram, doc = _sets(block, np.zeros(0, np.uint64))
                part = doc * FRAGMENTS + ((gram >> np.uint64(32)) * np.uint64(FRAGMENTS) >> np.uint64(32)).astype(np.int64)
                # Sets are sorted by n-gram, so fragments already lie one after another.
                first = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else part
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(first, len(gram)).astype(np.int32)), pa.array(gram.view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(block.first + doc[first])),
                        pa.array((part[first] % FRAGMENTS).astype(np.int32)),
                        lists,
                    ],
                    names=["doc_id", "fragment", "grams"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fragment int, grams array<long>")


def _linked(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``, ``size_a``, ``size_b``) whose whole sets are alike enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = freeze(_segments(docs.join(broadcast_if_small(ids), "doc_id", "left_semi")))
    left = sets.select(F.col("doc_id").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    right = sets.select(F.col("doc_id").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    overlaps = (
        pairs.join(left, "a")
        .join(right, ["b", "fragment"])
        .select("a", "b", "size_a", "size_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("part"))
    )
    both = overlaps.groupBy("a", "b", "size_a", "size_b").agg(F.sum("part").alias("both"))
    return both.where(f"100 * both >= {PERCENT} * (size_a + size_b - both)").select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    spark = docs.sparkSession
    path = work_path(spark, "near-duplicates", uuid.uuid4().hex)
    texts = one_text_each(docs).where("doc_id is not null")

    _signatures(texts).write.parquet(f"{path}/signatures")
    rows = spark.read.parquet(f"{path}/signatures")
    signatures = rows.where("doc_id is not null")
    frequent = (
        rows.where("doc_id is null").groupBy("one").agg(F.sum("size").alias("n"))
        .orderBy(F.desc("n"), "one").limit(FREQUENT_NGRAMS).select("one").toArrow()
    )
    frequent = np.sort(frequent["one"].to_numpy().view(np.uint64))

    # Equal sets: the smallest id represents them.
    same = signatures.where("size > 0").groupBy("size", "one", "two").agg(F.min("doc_id").alias("first"))
    first_of = signatures.join(same, ["size", "one", "two"]).select("doc_id", "first")
    copies = freeze(first_of.where("doc_id <> first").distinct())

    shared_places(
        texts, _prefixes(frequent), False, _postings, "gram long, doc_id long, rank int"
    ).write.parquet(f"{path}/postings")
    postings = spark.read.parquet(f"{path}/postings").join(copies.select("doc_id"), "doc_id", "left_anti")
    postings = freeze(postings.join(signatures.select("doc_id", "size"), "doc_id"))

    links = _close_to_named(texts, postings)
    links = links.union(_across_groups(texts, _placed(postings, connected_components(links))))
    links = links.union(copies.select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    groups = connected_components(links)
    return signatures.select("doc_id", F.col("size").alias("n_shingles")).join(
        groups.withColumnRenamed("id", "doc_id"), "doc_id", "left"
    ).select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _placed(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """N-grams held by several groups so far, with each holder's group."""
    placed = postings.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "gram", "doc_id", "size", "rank", F.coalesce("component", "doc_id").alias("group")
    )
    mixed = placed.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    return freeze(placed.join(mixed.where("low < high").select("gram"), "gram", "left_semi"))


def _close_to_named(texts: DataFrame, postings: DataFrame) -> DataFrame:
    """Links of documents with the other one that most of their n-grams name."""
    # Sets of similar size only: bands of a quarter.
    band = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(1.25)))
    banded = postings.withColumn("band", band)
    # The holder with the fewest rarer n-grams is the copy with the fewest changes, which most
    # others are closest to.
    holder = F.struct("rank", "doc_id", "size")
    holders = banded.groupBy("gram", "band").agg(F.min(holder).alias("holder"), F.count("*").alias("n"))
    pairs = (
        banded.join(holders.where("n > 1"), ["gram", "band"])
        .where("doc_id <> holder.doc_id")
        .groupBy(F.col("doc_id").alias("b"), F.col("size").alias("size_b"), "holder.doc_id", "holder.size")
        .agg(F.count("*").alias("n"))
        .groupBy("b", "size_b")
        .agg(F.max(F.struct("n", F.col("doc_id").alias("a"), F.col("size").alias("size_a"))).alias("best"))
        .select("best.a", "b", "best.size_a", "size_b", "best.n")
    )
    # Too few common n-grams make a link unlikely; the later comparison covers those pairs.
    return freeze(_linked(texts, freeze(pairs.where("n >= size_b * 0.03").drop("n"))))


def _across_groups(texts: DataFrame, placed: DataFrame) -> DataFrame:
    """Links between documents of different groups."""
    a, b = (
        placed.select("gram", *(F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "size", "rank", "group")))
        for side in "ab"
    )
    # The first n-gram that two similar sets share has the whole overlap still to come in both.
    needed = f"{PERCENT} * (size_a + size_b)"
    pairs = (
        a.join(b, "gram")
        .where(
            "doc_id_a < doc_id_b and group_a <> group_b "
            f"and {100 + PERCENT} * (size_a - rank_a) >= {needed} "
            f"and {100 + PERCENT} * (size_b - rank_b) >= {needed}"
        )
        .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"), "size_a", "size_b")
        .distinct()
    )
    # Beyond the prefixes, two sets share at most the longer rest; prefixes hold the rare n-grams,
    # so their overlap alone rules out most pairs.
    held = placed.groupBy("doc_id").agg(F.collect_list("gram").alias("grams"))
    for side in "ab":
        pairs = pairs.join(held.toDF(side, f"grams_{side}"), side)
    rest = f"ceil({PERCENT} * greatest(size_a, size_b) / 100) - 1"
    pairs = pairs.where(f"{100 + PERCENT} * (size(array_intersect(grams_a, grams_b)) + {rest}) >= {needed}")
    return freeze(_linked(texts, freeze(pairs.drop("grams_a", "grams_b"))))
