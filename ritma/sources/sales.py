"""Uploaded CSV lines: de-duplication, typing and the long series layout.

``sales_rows`` holds one row per data line of an uploaded CSV file.  A line may
have been delivered more than once; copies are equal in every column, so one
copy per ``(dataset_id, line_no)`` is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ritma.functions.parsing import measure_value, parse_date_text
from ritma.session import broadcast_if_small

# Measure columns of an upload, in their column order (ordinal 1 to 8).
MEASURES = (
    "qty",
    "harga",
    "total",
    "banyak_penjualan",
    "penjualan_kotor",
    "diskon",
    "penjualan_bersih",
    "total_uang_diterima",
)
# Text columns that may hold the date of a line.
TEXT_COLUMNS = ("tanggal", "id_produk", "kategori", "qty")
# The data columns of an upload (file layout after the header line).
DATA_COLUMNS = ("tanggal", "id_produk", "kategori", *MEASURES)
LINE_KEY = ("dataset_id", "line_no")
SERIES_KEYS = ("dataset_id", "column_name")
SERIES_ORDER = ("ts", "line_no")
# So many uploads are looked up by their ids in files sorted by upload; the lines of more are read whole.
LOOKED_UP = 1_000


def distinct_lines(raw: DataFrame, by: tuple[int | str, ...] = LINE_KEY) -> DataFrame:
    """One copy of every ``(dataset_id, line_no)``.

    The shuffle is keyed by the line, so a file holding a large share of all
    lines still spreads over every task; ``by`` are other arguments for
    ``repartition``, to keep small uploads together.  Copies are few, so they are dropped after the shuffle: before
    it, a task would hold nearly every line of its file in memory.
    """
    return raw.repartition(*by).dropDuplicates(list(LINE_KEY))


def lines_of_uploads(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The stored lines of the uploads that occur in ``wanted``.

    The ids of a few uploads become a filter, with which Spark skips the other
    uploads' pages of Parquet files that are sorted by ``dataset_id``.
    """
    uploads = wanted.select("dataset_id").distinct()
    ids = [row[0] for row in uploads.limit(LOOKED_UP + 1).collect()]
    if len(ids) <= LOOKED_UP:
        return lines.where(F.col("dataset_id").isin(ids))
    return lines.join(broadcast_if_small(uploads), "dataset_id", "left_semi")


def typed_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``ts`` parsed from ``tanggal`` and every measure as double.

    Keeps ``tanggal`` (raw), ``id_produk``, ``kategori`` and ``ingested_at``.
    Unreadable dates and values become null; nothing is dropped.
    """
    types = {f.name: f.dataType for f in lines.schema.fields}
    measures = [measure_value(m, types[m]).alias(m) for m in MEASURES]
    return lines.select(
        "dataset_id",
        "line_no",
        "tanggal",
        parse_date_text("tanggal").alias("ts"),
        "id_produk",
        "kategori",
        *measures,
        "ingested_at",
    )


def dated_lines(lines: DataFrame) -> DataFrame:
    """Typed lines whose date could be read."""
    return typed_lines(lines).where(F.col("ts").isNotNull())


def long_measures(typed: DataFrame) -> DataFrame:
    """Eight rows per line: ``dataset_id, line_no, ts, column_name, value``.

    Unlike ``unpivot``, ``stack`` keeps the partitioning of the lines.
    """
    cells = [x for m in MEASURES for x in (F.lit(m), F.col(m))]
    measures = F.stack(F.lit(len(MEASURES)), *cells).alias("column_name", "value")
    return typed.select("dataset_id", "line_no", "ts", measures)


def series_rows(typed: DataFrame) -> DataFrame:
    """The series rows: line-measure pairs with both a valid date and value.

    Columns ``dataset_id, column_name, line_no, ts, value``; repeated dates stay
    as separate rows.
    """
    return (
        long_measures(typed.where(F.col("ts").isNotNull()))
        .where(F.col("value").isNotNull())
        .select("dataset_id", "column_name", "line_no", "ts", "value")
    )


def load_series(raw: DataFrame) -> DataFrame:
    """Raw ``sales_rows`` straight to series rows."""
    return series_rows(typed_lines(distinct_lines(raw)))
