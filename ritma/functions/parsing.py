"""Parsing of raw cells: date text, decimal text and numbers with NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

# Accepted date layouts: ISO date, ISO date with time, and month-first US dates.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy")

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d$"
_US = r"^\d{1,2}/\d{1,2}/\d{4}$"
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


# White space that may surround a cell's text.
_BLANKS = " \t\n\x0b\f\r"


def trim_text(col: Column | str) -> Column:
    """A cell's text without white space around it."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(_BLANKS))


def _int(col: Column) -> Column:
    return col.try_cast("int")


def parse_date_text(col: Column | str) -> Column:
    """Timestamp (zone-less) of a date cell, or null when unreadable.

    The cell is trimmed and read as ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or
    ``M/d/yyyy`` (month first).  Impossible dates such as ``2024-02-30`` and
    other text give null.  Each layout is recognised by one anchored pattern
    and then cut into fields, which keeps the per-row cost low.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = trim_text(c.cast("string"))
    n = F.length(text)

    def field(pos: int, size: int) -> Column:
        return _int(F.substring(text, pos, size))

    iso = F.try_make_timestamp_ntz(
        field(1, 4), field(6, 2), field(9, 2),
        F.when(n == 19, field(12, 2)).otherwise(F.lit(0)),
        F.when(n == 19, field(15, 2)).otherwise(F.lit(0)),
        F.when(n == 19, field(18, 2)).otherwise(F.lit(0)),
    )
    parts = F.split(text, "/")
    us = F.try_make_timestamp_ntz(
        _int(parts.getItem(2)), _int(parts.getItem(0)), _int(parts.getItem(1)), F.lit(0), F.lit(0), F.lit(0)
    )
    return (
        F.when((n == 10) & text.rlike(_ISO_DATE), iso)
        .when((n == 19) & text.rlike(_ISO_TIME), iso)
        .when((n >= 8) & (n <= 10) & text.rlike(_US), us)
    )


def parse_decimal_text(col: Column | str) -> Column:
    """Double of a trimmed decimal-number text cell; anything else is null.

    ``' 54 '`` and ``'54.0'`` give 54; ``'n/a'``, ``'-'``, ``'1.234,5'``,
    ``'12 pcs'``, ``'NaN'``, empty text and null give null.
    """
    text = trim_text(col)
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def clean_double(col: Column | str) -> Column:
    """A numeric column as double with NaN turned into null."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    return F.when(~F.isnan(c), c)


def measure_value(name: str, data_type) -> Column:
    """Parse one measure column of a line to double, by its stored type."""
    if isinstance(data_type, StringType):
        return parse_decimal_text(name)
    if isinstance(data_type, NumericType):
        return clean_double(name)
    return parse_decimal_text(F.col(name).cast("string"))


def round_half_up(col: Column, places: int) -> Column:
    """Round to ``places`` decimals with ties toward +infinity."""
    scale = float(10**places)
    # Doubles from 2^52 on have no fraction, and floor() would not fit a long.
    scaled = col * scale
    return F.when(F.abs(scaled) < float(2**52), F.floor(scaled + F.lit(0.5)) / F.lit(scale)).otherwise(col)
