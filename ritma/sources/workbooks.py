"""Uploaded ``.xlsx`` workbooks, landed as one row per non-empty cell.

A workbook becomes typed data rows in three steps: pick the chosen sheet of
each upload, read the header row (row 1), and pivot the cells of every later
row under the known headers.  All steps are joins and grouped aggregates keyed
by upload and row, so one very large workbook still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ritma.functions.parsing import parse_date_text, parse_decimal_text
from ritma.session import broadcast_if_small
from ritma.sources.sales import MEASURES

CELL_KEY = ("dataset_id", "sheet_index", "row_idx", "col_idx")
# Day zero of spreadsheet date serials.
SERIAL_EPOCH = "1899-12-30 00:00:00"
# Headers that carry data, after lower-casing and turning spaces into '_'.
KNOWN_HEADERS = ("tanggal", "id_produk", "kategori", *MEASURES)


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One copy of every cell (copies share upload, sheet, row and column)."""
    return cells.dropDuplicates(list(CELL_KEY))


def workbook_sheets(cells: DataFrame) -> DataFrame:
    """Sheets of every workbook in order: ``dataset_id, sheet_index, sheet_name``.

    Sheets without cells cannot be seen and are absent.
    """
    return cells.groupBy("dataset_id", "sheet_index").agg(F.min("sheet_name").alias("sheet_name"))


def chosen_sheets(cells: DataFrame, datasets: DataFrame) -> DataFrame:
    """``dataset_id, sheet_index`` of the sheet each workbook is analysed from.

    The registry's ``sheet_name`` when it names a sheet of the file, else the
    first sheet (index 0).
    """
    sheets = workbook_sheets(cells)
    named = sheets.join(
        datasets.select("dataset_id", F.col("sheet_name").alias("_wanted")), "dataset_id"
    ).where(F.col("sheet_name") == F.col("_wanted"))
    by_name = named.groupBy("dataset_id").agg(F.min("sheet_index").alias("_named_index"))
    books = sheets.select("dataset_id").distinct().join(by_name, "dataset_id", "left")
    return books.select(
        "dataset_id", F.coalesce(F.col("_named_index"), F.lit(0)).cast("int").alias("sheet_index")
    )


def chosen_sheet_cells(cells: DataFrame, datasets: DataFrame) -> DataFrame:
    """The distinct cells of each workbook's chosen sheet."""
    cells = distinct_cells(cells)
    chosen = broadcast_if_small(chosen_sheets(cells, datasets))
    return cells.join(chosen, ["dataset_id", "sheet_index"], "left_semi")


def header_name(value: Column) -> Column:
    """Header text lower-cased with spaces turned into '_'."""
    return F.regexp_replace(F.lower(value), " ", "_")


def serial_date(value: Column) -> Column:
    """Timestamp of a spreadsheet day serial (days after 1899-12-30, fractions are time)."""
    micros = F.round(value.try_cast("double") * F.lit(86_400_000_000.0)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, F.lit(SERIAL_EPOCH).cast("timestamp_ntz"))


def is_date_format(number_format: Column) -> Column:
    """A number format shows a date when it holds y, m and d."""
    f = F.lower(number_format)
    return f.contains("y") & f.contains("m") & f.contains("d")


def cell_timestamp() -> Column:
    """Timestamp of a date cell: a date-formatted number, or readable date text."""
    number = F.col("cell_type") == "n"
    return F.when(number & is_date_format(F.col("number_format")), serial_date(F.col("value"))).when(
        F.col("cell_type") == "s", parse_date_text(F.col("value"))
    )


def cell_number() -> Column:
    """Double of a measure cell: number cells as they are, text read as a decimal number."""
    return F.when(F.col("cell_type") == "n", F.col("value").try_cast("double")).otherwise(
        parse_decimal_text(F.col("value"))
    )


def workbook_rows(cells: DataFrame, datasets: DataFrame) -> DataFrame:
    """Typed data rows of every workbook's chosen sheet.

    One row per ``row_idx`` above 1 with a cell under a known header:
    ``dataset_id, row_idx, ts, id_produk, kategori`` and the eight measures.
    Missing cells give null.  When a header repeats, its leftmost column wins.
    """
    chosen = broadcast_if_small(chosen_sheets(cells, datasets))
    # Header cells are read on their own (row 1 reaches the Parquet scan), so
    # sizing them does not de-duplicate the whole sheet.
    headers = (
        cells.where(F.col("row_idx") == 1)
        .join(chosen, ["dataset_id", "sheet_index"], "left_semi")
        .select("dataset_id", "col_idx", header_name(F.col("value")).alias("header"))
        .where(F.col("header").isin(*KNOWN_HEADERS))
        .distinct()
    )
    body = distinct_cells(cells.where(F.col("row_idx") > 1)).join(
        chosen, ["dataset_id", "sheet_index"], "left_semi"
    )
    data = body.join(broadcast_if_small(headers), ["dataset_id", "col_idx"])
    number = cell_number()
    nan_free = F.when(~F.isnan(number), number)
    specs = [
        ("tanggal", "ts", cell_timestamp()),
        ("id_produk", "id_produk", F.col("value")),
        ("kategori", "kategori", F.col("value")),
        *[(m, m, nan_free) for m in MEASURES],
    ]
    aggs = [
        F.min_by(
            F.when(F.col("header") == header, expr), F.when(F.col("header") == header, F.col("col_idx"))
        ).alias(name)
        for header, name, expr in specs
    ]
    rows = data.groupBy("dataset_id", "row_idx").agg(*aggs)
    return rows.select(
        "dataset_id", F.col("row_idx").cast("int"), "ts", "id_produk", "kategori", *MEASURES
    )
