"""WARC records and the comparison of archive replicas by hash trees.

Archives are tables of records: ``file``, ``offset`` and ``record`` (bytes).
Every record is hashed once.  Tree nodes stand for byte ranges of a file, so
replicas stay aligned when records are missing: a leaf covers ``LEAF_BYTES``
bytes of offsets, a node above it ``FANOUT`` nodes.  Replicas are compared
from the roots down, and only below nodes that differ.

Rows without a file, offset or record are ignored.  Rows that repeat an offset
are all part of its range's hash, so a repeated record is reported as damage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ritma.session import freeze

# Offsets that one leaf covers, and nodes below each node.
LEAF_BYTES = 1 << 16
FANOUT = 16


def warc_records(pages: DataFrame, pages_per_file: int = 1000) -> DataFrame:
    """Pages (``page_id``, ``url``, ``html``) as WARC/1.1 resource records with their offsets.

    Pages without an id are left out; a null url or html counts as empty.
    """
    html = F.coalesce("html", F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.col("page_id").cast("string"),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
        F.lit("\r\n\r\n"),
    )
    rows = pages.where("page_id is not null").select(
        "page_id",
        F.floor(F.col("page_id") / pages_per_file).alias("file"),
        F.encode(F.concat(head, html, F.lit("\r\n\r\n")), "UTF-8").alias("record"),
    )
    # A file holds a bounded number of pages, and only lengths are summed.
    before = Window.partitionBy("file").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.select("page_id", "file", F.octet_length("record").alias("n")).select(
        "page_id", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    return rows.join(offsets, "page_id").select("file", "offset", "page_id", "record")


def _leaves(records: DataFrame) -> DataFrame:
    rows = records.where("file is not null and offset is not null and record is not null")
    return freeze(
        rows.select(
            "file",
            F.col("offset").cast("long").alias("offset"),
            F.octet_length("record").alias("length"),
            F.sha2("record", 256).alias("digest"),
        )
    )


def _tree(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Nodes of each level (``file``, ``node``, ``digest``), from the leaf ranges to the roots."""
    entry = F.concat_ws(":", F.lpad(F.col("offset").cast("string"), 20, "0"), "length", "digest")
    level = leaves.groupBy("file", F.floor(F.col("offset") / LEAF_BYTES).alias("node")).agg(
        F.sha2(F.concat_ws(",", F.sort_array(F.collect_list(entry))), 256).alias("digest")
    )
    levels = [freeze(level)]
    for _ in range(height):
        entry = F.concat_ws(":", F.lpad(F.col("node").cast("string"), 20, "0"), "digest")
        level = levels[-1].groupBy("file", F.floor(F.col("node") / FANOUT).alias("parent")).agg(
            F.sha2(F.concat_ws(",", F.sort_array(F.collect_list(entry))), 256).alias("digest")
        )
        levels.append(level.withColumnRenamed("parent", "node"))
    return levels


def _differing(original: DataFrame, replica: DataFrame, keys: list[str]) -> DataFrame:
    a = original.withColumnRenamed("digest", "original_digest")
    b = replica.withColumnRenamed("digest", "replica_digest")
    return a.join(b, keys, "full").where("not (original_digest <=> replica_digest)")


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas.

    Columns: ``file``, ``offset``, ``length``, both digests, and ``status``:
    ``missing`` or ``extra`` in the replica, or ``changed``.  A record whose
    length changed is one row of each kind.
    """
    leaves = [_leaves(original), _leaves(replica)]
    ends = reduce(DataFrame.union, leaves).agg(F.max("offset")).first()[0] or 0
    height, nodes = 0, ends // LEAF_BYTES + 1
    while nodes > 1:
        height, nodes = height + 1, -(-nodes // FANOUT)
    trees = [_tree(x, height) for x in leaves]

    differing = _differing(trees[0][height], trees[1][height], ["file", "node"]).select("file", "node")
    for level in range(height - 1, -1, -1):
        parent = differing.withColumnRenamed("node", "parent")
        below = [
            tree[level]
            .withColumn("parent", F.floor(F.col("node") / FANOUT))
            .join(parent, ["file", "parent"], "left_semi")
            .drop("parent")
            for tree in trees
        ]
        differing = _differing(*below, ["file", "node"]).select("file", "node")
    differing = freeze(differing)
    records = [
        x.withColumn("node", F.floor(F.col("offset") / LEAF_BYTES))
        .join(differing, ["file", "node"], "left_semi")
        .groupBy("file", "offset", "length")
        .agg(F.concat_ws(",", F.sort_array(F.collect_list("digest"))).alias("digest"))
        for x in leaves
    ]
    status = (
        F.when(F.col("replica_digest").isNull(), "missing")
        .when(F.col("original_digest").isNull(), "extra")
        .otherwise("changed")
    )
    return _differing(*records, ["file", "offset", "length"]).withColumn("status", status)
