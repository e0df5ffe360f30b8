"""Uploaded CSV files as sales lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ritma.session import broadcast_if_small, freeze
from ritma.sources.sales import DATA_COLUMNS

# A quoted cell that ends on its line, with the comma before it.
_WHOLE_CELL = r'(^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|$)'


def has_one_record_per_line(spark: SparkSession, path: str) -> bool:
    """Whether no record of a CSV file spans lines, so that it can be read in pieces.

    That is certain if every quote belongs to a cell that ends on its line.
    Lines of white space only are read differently in pieces and count against it.
    """
    line = F.col("value")
    open_quote = line.contains('"') & F.regexp_replace(line, _WHOLE_CELL, "$1").contains('"')
    blank = (line != "") & ~line.rlike(r"[^\x00-\x20]")
    return not spark.read.text(path).agg(F.bool_or(open_quote | blank)).first()[0]


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows with ``line_no``, from 2 on in the order of the file; ``_piece`` is where a row's piece starts.

    Ids grow by one from row to row of a piece, so counting the pieces' rows is
    enough; nothing is sorted.
    """
    rows = freeze(rows.withColumn("_id", F.monotonically_increasing_id()))
    pieces = rows.groupBy("_piece").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    # The window holds one row per piece, not the file's rows.
    earlier = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("_piece", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    line_no = F.col("_before") + F.col("_id") - F.col("_first") + 2
    return rows.join(broadcast_if_small(starts), "_piece").withColumn("line_no", line_no)


def read_csv_upload(spark: SparkSession, path: str, dataset_id: int) -> DataFrame:
    """An uploaded file's records in the layout of ``sales_rows``, all data columns as text.

    The first record names the columns; case, and spaces for underscores, do
    not matter.  Quoted line breaks stay in their cell.  ``line_no`` counts
    records from 2 on.  Columns that sales lines lack are left out, missing
    ones are null.

    A file without quoted line breaks is read by many tasks; only one with them
    has to be read from its start by a single task.
    """
    in_pieces = has_one_record_per_line(spark, path)
    rows = spark.read.csv(path, header=True, multiLine=not in_pieces, escape='"')
    names = {c.strip().lower().replace(" ", "_"): str(i) for i, c in enumerate(rows.columns)}
    rows = rows.toDF(*map(str, range(len(rows.columns))))

    def cell(column: str) -> Column:
        return F.col(names[column]) if column in names else F.lit(None).cast("string")

    cells = [cell(c).alias(c) for c in DATA_COLUMNS]
    if in_pieces:
        rows = _numbered(rows.select(*cells, F.col("_metadata.file_block_start").alias("_piece")))
    else:
        rows = rows.select(*cells, (F.monotonically_increasing_id() + 2).alias("line_no"))
    return rows.select(
        F.lit(dataset_id).cast("long").alias("dataset_id"),
        "line_no",
        *DATA_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("ingested_at"),
    )
