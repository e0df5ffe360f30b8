"""Conversations from messages that quote each other.

Lines that begin with ``>`` quote earlier messages, ``> >`` what those had
quoted, and so on.  A message replies to the one that wrote what it quotes:

- the whole text of a level, together with the deeper levels if they are the
  writer's own quotes, so that equal texts in several conversations are told apart;
- or else single paragraphs and lines, for replies that quote a part.  The
  writer of the most quoted text counts.

The least nested level with a match decides.  Among several writers of the same
text, the latest before the reply counts.  Texts are compared by hashes without
regard to case and white space.  Messages only reply to earlier ones (smaller
ids).  Null and empty texts quote nothing and are not found by quotes.  Rows
that repeat a ``message_id`` are one message.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import md5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ritma.session import freeze

_MARKS = re.compile(r"(?:[ \t]*>)+[ \t]?")
# How well a key tells writers apart: a part, a part above the same quotes, a whole text, a text and all below it.
_PART, _PLACED_PART, _WHOLE, _CHAIN = range(4)


def _normal(text: str) -> str:
    return " ".join(text.lower().split())


def _levels(text: str | None) -> list[list[str]]:
    """Lines of each level, the message's own words first."""
    levels: list[list[str]] = [[]]
    for line in re.split("\r?\n", text or ""):
        marks = _MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        levels += [[] for _ in range(level + 1 - len(levels))]
        levels[level].append(line[marks.end() :] if marks else line)
    return levels


def _keys(levels: list[list[str]]) -> Iterator[tuple[bytes, int, int, int]]:
    """(hash, level, kind, size) of what a message wrote (level 0) and quotes."""
    whole = [_normal("\n".join(lines)) for lines in levels]
    while whole and not whole[-1]:
        whole.pop()

    def key(kind: int, *texts: str) -> bytes:
        return md5("\n".join([str(kind), *texts]).encode()).digest()

    for level, text in enumerate(whole):
        if not text:
            continue
        yield key(_WHOLE, text), level, _WHOLE, len(text)
        if level:
            if level + 1 < len(whole):
                yield key(_CHAIN, *whole[level:]), level, _CHAIN, len(text)
        else:
            # Replies may leave out the deepest quotes.
            for end in range(2, len(whole) + 1):
                if whole[end - 1]:
                    yield key(_CHAIN, *whole[:end]), 0, _CHAIN, len(text)
        lines = levels[level]
        parts = {_normal(p) for p in [*lines, *re.split(r"\n\s*\n", "\n".join(lines))]} - {""}
        below = whole[level + 1] if level + 1 < len(whole) else ""
        for part in parts:
            yield key(_PART, part), level, _PART, len(part)
            if below:
                yield key(_PLACED_PART, part, below), level, _PLACED_PART, len(part)


def _latest_writers(keys: DataFrame) -> DataFrame:
    """Each quote's latest earlier writer.

    Rows are dealt out by ranges of key and message, so a text that many share
    spreads over tasks; each task is told the last writer before its range.
    """
    placed = freeze(
        keys.repartitionByRange("key", "message_id").sortWithinPartitions("key", "message_id", F.col("level") == 0)
    )

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, writer = None, None
        for batch in batches:
            for key, message, level in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if key != last:
                    last, writer = key, None
                if level == 0:
                    writer = message
        if writer is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([writer])], names=["key", "writer"])

    before: dict[bytes, list[int]] = {}
    # One row per task at most.
    for key, writer in placed.mapInArrow(ends, "key binary, writer long").collect():
        before.setdefault(bytes(key), []).append(writer)
    before = {key: sorted(writers) for key, writers in before.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, writer = None, None
        for batch in batches:
            rows, writers = [], []
            for i, (key, message, level) in enumerate(
                zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
            ):
                if key != last:
                    last, known = key, before.get(key, [])
                    at = bisect_left(known, message)
                    writer = known[at - 1] if at else None
                if level == 0:
                    writer = message
                elif writer is not None:
                    rows.append(i)
                    writers.append(writer)
            found = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*found.columns[1:], pa.array(writers, pa.int64())], names=["message_id", "level", "kind", "size", "writer"]
            )

    return placed.mapInArrow(run, "message_id long, level int, kind int, size long, writer long")


def link_replies(messages: DataFrame) -> DataFrame:
    """``message_id``, ``parent_id`` (null: starts a conversation) and ``text`` without quotes."""
    messages = messages.where("message_id is not null").select(F.col("message_id").cast("long"), "text")
    messages = freeze(messages.dropDuplicates(["message_id"]))

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(_levels(t)[0]).strip(" ") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["message_id", "text"])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int64())
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                rows = [
                    (key, message, *rest)
                    for message, text in zip(*(c.to_pylist() for c in part.columns), strict=True)
                    for key, *rest in _keys(_levels(text))
                ]
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    names=["key", "message_id", "level", "kind", "size"],
                )

    found = _latest_writers(
        messages.mapInArrow(keys, "key binary, message_id long, level int, kind int, size long")
    )
    parents = (
        found.groupBy("message_id", "level", "kind", "writer")
        .agg(F.sum("size").alias("size"))
        .groupBy("message_id")
        .agg(F.max(F.struct(-F.col("level"), "kind", "size", "writer"))["writer"].alias("parent_id"))
    )
    return messages.mapInArrow(own, "message_id long, text string").join(parents, "message_id", "left").select(
        "message_id", "parent_id", "text"
    )


def order_conversations(replies: DataFrame) -> DataFrame:
    """Add ``conversation_id`` (its first message) and ``depth``, the replies above a message.

    Ancestors are followed by doubling steps, so long threads take few passes.
    Rows are laid out by conversation, depth and message.
    """
    up = freeze(
        replies.select(
            "message_id",
            F.coalesce("parent_id", "message_id").alias("top"),
            F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("depth"),
        )
    )
    while True:
        above = up.where("depth > 0").select(
            F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more")
        )
        moved = freeze(
            up.join(above, "top", "left").select(
                "message_id",
                F.coalesce("next", "top").alias("top"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.col("next").isNotNull().alias("moved"),
            )
        )
        up = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    placed = replies.join(up.withColumnRenamed("top", "conversation_id"), "message_id")
    return placed.select("conversation_id", "depth", "message_id", "parent_id", "text").repartitionByRange(
        "conversation_id", "depth", "message_id"
    ).sortWithinPartitions("conversation_id", "depth", "message_id")


def conversations(messages: DataFrame) -> DataFrame:
    """Reply-ordered conversations without quotes from ``message_id`` and ``text``."""
    return order_conversations(freeze(link_replies(messages)))
