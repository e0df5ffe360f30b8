"""Records of received CSV files, whatever their columns.

Commas part fields and any line end closes a record.  A field that starts with
a double quote runs to the closing one and may hold commas, line ends and
doubled quotes; other quotes are plain characters.  Lines without text are
skipped.  The first record names the columns.

A long file is first cut into pieces at the ends of records, which is quick,
and the pieces are then read by many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ritma.functions.parsing import parse_decimal_text, trim_text
from ritma.session import broadcast_if_small

# Characters of a file that one task reads at a time.
PIECE_CHARACTERS = 1 << 18

_QUOTED = r'(?:"[^"]*+(?:""[^"]*+)*+(?:"|\Z))?+'
_FIELD = _QUOTED + r"[^,\r\n]*+"
RECORD = re.compile(rf"{_FIELD}(?:,{_FIELD})*+(?:\r\n|\r|\n|\Z)")
FIELD = re.compile(rf"({_QUOTED})([^,\r\n]*+)(,?)")

# Cell texts that stand for no value.
MISSING_TEXTS = ("", "n/a", "NaN")


def fields_of(record: str) -> list[str | None]:
    """The fields of one record; empty ones are null."""
    found = []
    for match in FIELD.finditer(record):
        quoted, plain, comma = match.groups()
        if quoted:
            # Only the last field of a file may lack its closing quote.
            inner = quoted[1:] if quoted.count('"') % 2 else quoted[1:-1]
            plain = inner.replace('""', '"') + plain
        found.append(plain or None)
        if not comma:
            break
    return found


def column_names(header: list[str | None]) -> list[str]:
    """Unique column names: ``Unnamed: k`` for empty ones, ``.1``, ``.2`` and so on for repeated ones."""
    given = [name or f"Unnamed: {k}" for k, name in enumerate(header)]
    names: list[str] = []
    for name in given:
        unique, k = name, 0
        while unique in names or (k and unique in given):
            k += 1
            unique = f"{name}.{k}"
        names.append(unique)
    return names


def _cut(text: str) -> Iterator[tuple[list[str], int, str]]:
    """Column names, first record's number and text of each piece; one piece at least if there is a header."""
    names, number, first, start, at = None, 1, 1, 0, 0
    while at < len(text):
        end = RECORD.match(text, at).end()
        if text[at:end].strip():
            if names is None:
                names, start = column_names(fields_of(text[at:end])), end
            else:
                number += 1
        at = end
        if names is not None and at - start >= PIECE_CHARACTERS:
            yield names, first, text[start:at]
            first, start = number, at
    if names is not None and (at > start or first == 1):
        yield names, first, text[start:at]


def file_pieces(files: DataFrame) -> DataFrame:
    """``file_id``, ``names``, ``first`` record number and ``text`` of all pieces of ``file_id, content`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(*batch.columns, strict=True):
                for names, first, text in _cut((content.as_py() or "").removeprefix("﻿")):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file_id.as_py()], pa.int64()), pa.array([names]), pa.array([first], pa.int64()), pa.array([text])],
                        names=["file_id", "names", "first", "text"],
                    )

    return files.select("file_id", "content").mapInArrow(
        run, "file_id long, names array<string>, first long, text string"
    )


def read_records(pieces: DataFrame) -> DataFrame:
    """``file_id``, ``names``, ``record_no`` from 1 and ``fields`` of every record below the header."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, names, first, text in zip(*batch.columns, strict=True):
                records = [fields_of(m[0]) for m in RECORD.finditer(text.as_py()) if m[0].strip()]
                n = len(records)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([file_id.as_py()] * n, pa.int64()),
                        pa.array([names.as_py()] * n, pa.list_(pa.string())),
                        pa.array(range(first.as_py(), first.as_py() + n), pa.int64()),
                        pa.array(records, pa.list_(pa.string())),
                    ],
                    names=["file_id", "names", "record_no", "fields"],
                )

    # One file may hold a large part of all records; its pieces go to many tasks.
    spread = pieces.repartition("file_id", "first")
    return spread.mapInArrow(run, "file_id long, names array<string>, record_no long, fields array<string>")


def too_wide(records: DataFrame) -> DataFrame:
    """Records with more fields than the header."""
    return records.where(F.size("fields") > F.size("names"))


def cells(records: DataFrame) -> DataFrame:
    """One row per record and column: ``file_id, record_no, column_no, column_name, value``; no too wide records."""
    fitting = records.where(F.size("fields") <= F.size("names"))
    return fitting.select("file_id", "record_no", "fields", F.posexplode("names").alias("at", "column_name")).select(
        "file_id", "record_no", (F.col("at") + 1).alias("column_no"), "column_name", F.get("fields", F.col("at")).alias("value")
    )


def numeric_columns(cells_: DataFrame) -> DataFrame:
    """``file_id``, ``column_no`` and ``is_numeric``: some value is present and all present ones are numbers."""
    present = F.col("value").isNotNull() & ~trim_text("value").isin(*MISSING_TEXTS)
    number = parse_decimal_text("value").isNotNull()
    return cells_.groupBy("file_id", "column_no").agg(
        ((F.count_if(present) > 0) & (F.count_if(present & ~number) == 0)).alias("is_numeric")
    )


def typed_cells(cells_: DataFrame) -> DataFrame:
    """Cells with their column's ``is_numeric``."""
    return cells_.join(broadcast_if_small(numeric_columns(cells_)), ["file_id", "column_no"])
