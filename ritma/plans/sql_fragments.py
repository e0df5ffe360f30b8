"""Shared SQL building blocks for the expected-result queries that test the jobs.

Each statement says in plain SQL (DuckDB dialect, over the stored
tables registered as views under their own names) what a job returns; tests
compare each job with its query.  These fragments are the common ``WITH``
clauses: one copy per line, typed dates and measures, and the series rows.
"""

# Date text of a line read as ISO date, ISO date-time or month-first US date.
TS_FROM_TANGGAL = r"""CASE
      WHEN regexp_full_match(trim(tanggal, E' \t\n\r\f'), '\d{4}-\d{2}-\d{2}')
        THEN try_strptime(trim(tanggal, E' \t\n\r\f'), '%Y-%m-%d')
      WHEN regexp_full_match(trim(tanggal, E' \t\n\r\f'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_strptime(trim(tanggal, E' \t\n\r\f'), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(trim(tanggal, E' \t\n\r\f'), '\d{1,2}/\d{1,2}/\d{4}')
        THEN try_strptime(trim(tanggal, E' \t\n\r\f'), '%m/%d/%Y')
    END"""

# qty text read as a decimal number.
QTY_FROM_TEXT = r"""CASE WHEN regexp_full_match(trim(qty, E' \t\n\r\f'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
      THEN TRY_CAST(trim(qty, E' \t\n\r\f') AS DOUBLE) END"""


def _num(col: str) -> str:
    return f"CASE WHEN isnan(CAST({col} AS DOUBLE)) THEN NULL ELSE CAST({col} AS DOUBLE) END"


def measure_sql(col: str) -> str:
    """A measure cell as double: ``qty`` text read as a decimal number, others with NaN cleared."""
    return QTY_FROM_TEXT if col == "qty" else _num(col)


def ts_sql(col: str) -> str:
    """A text cell read as a date, like ``tanggal``."""
    return TS_FROM_TANGGAL.replace("tanggal", col)


# Lines: one copy per (dataset_id, line_no), with ts and the eight measures typed.
TYPED_LINES_CTE = f"""lines AS (
  SELECT DISTINCT ON (dataset_id, line_no) * FROM sales_rows
),
typed AS (
  SELECT dataset_id, line_no, tanggal, {TS_FROM_TANGGAL} AS ts,
    id_produk, kategori,
    {QTY_FROM_TEXT} AS qty,
    {_num('harga')} AS harga,
    {_num('total')} AS total,
    {_num('banyak_penjualan')} AS banyak_penjualan,
    {_num('penjualan_kotor')} AS penjualan_kotor,
    {_num('diskon')} AS diskon,
    {_num('penjualan_bersih')} AS penjualan_bersih,
    {_num('total_uang_diterima')} AS total_uang_diterima,
    ingested_at
  FROM lines
),
dated AS (
  SELECT * FROM typed WHERE ts IS NOT NULL
)"""

MEASURE_LIST = (
    "qty, harga, total, banyak_penjualan, penjualan_kotor, diskon, penjualan_bersih, "
    "total_uang_diterima"
)

# Series rows: line-measure pairs with a date and a value.
SERIES_CTE = f"""{TYPED_LINES_CTE},
series AS (
  SELECT dataset_id, column_name, line_no, ts, value
  FROM (SELECT dataset_id, line_no, ts, {MEASURE_LIST} FROM dated)
  UNPIVOT (value FOR column_name IN ({MEASURE_LIST}))
  WHERE value IS NOT NULL
)"""

# Holiday dates, one row per date with the names sorted and joined.
HOLIDAYS_CTE = """hol AS (
  SELECT holiday_date AS hdate, array_to_string(list_sort(list(holiday_name)), ', ') AS hname
  FROM holiday_calendar GROUP BY holiday_date
)"""

# Series rows in both analysis modes: all of them, and again those on working days.
MODES_CTE = f"""{SERIES_CTE}, {HOLIDAYS_CTE},
modes AS (
  SELECT *, 'full' AS analysis_mode FROM series
  UNION ALL
  SELECT s.*, 'working_day' AS analysis_mode FROM series s LEFT JOIN hol ON CAST(s.ts AS DATE) = hdate
  WHERE isodow(s.ts) < 6 AND hdate IS NULL
)"""

# Steps of every series over its rows in (ts, line_no) order.
STEPS_CTE = """steps AS (
  SELECT *, row_number() OVER w - 1 AS pos, lag(value) OVER w AS prev,
         value - lag(value) OVER w AS diff
  FROM series
  WINDOW w AS (PARTITION BY dataset_id, column_name ORDER BY ts, line_no)
)"""

# Per-series aggregates of the kernel, given a `steps` relation keyed by `{keys}`.
STATS_CTE_TEMPLATE = """stats AS (
  SELECT {keys}, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS std,
    min(value) AS min, max(value) AS max, stddev_pop(diff) AS sd,
    CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(value, pos) END AS slope,
    CASE WHEN count(*) = 1 THEN avg(value) ELSE regr_intercept(value, pos) END AS intercept
  FROM steps GROUP BY {keys}
)"""


def trend_sql(n: str = "n", mean: str = "mean", std: str = "std", slope: str = "slope") -> str:
    """The trend label as a SQL expression."""
    s = f"(CASE WHEN {std} = 0 THEN 0 ELSE abs({slope}) / {std} END)"
    return f"""CASE WHEN {n} < 3 OR {std} = 0 OR {mean} = 0 THEN 'Sideways'
      WHEN {s} >= 0.002 THEN CASE WHEN {slope} > 0 THEN 'Naik' ELSE 'Turun' END
      WHEN {s} >= 0.0008 THEN CASE WHEN {slope} > 0 THEN 'Mendatar (Naik)' ELSE 'Mendatar (Turun)' END
      ELSE 'Mendatar' END"""


def anomaly_sql(diff: str = "diff", sd: str = "sd", n: str = "n", threshold: float = 1.5) -> str:
    """The jump-anomaly flag as a SQL expression (false at position 0)."""
    return f"coalesce({n} >= 3 AND {sd} <> 0 AND abs({diff}) > {threshold} * {sd}, false)"


def round_half_up_sql(expr: str, places: int) -> str:
    """Rounding with ties toward +infinity, as the jobs round."""
    scale = 10**places
    return f"(floor(({expr}) * {scale} + 0.5) / {scale})"
