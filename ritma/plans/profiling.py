"""Profiling of uploads: candidate date columns, numeric measures, file shape,
cleaning losses, and the automatic overview that picks a date column and a
measure per upload and summarises that series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ritma.functions.parsing import measure_value, parse_date_text, trim_text
from ritma.plans.sql_fragments import QTY_FROM_TEXT, SERIES_CTE, TS_FROM_TANGGAL, measure_sql, ts_sql
from ritma.session import broadcast_if_small, freeze
from ritma.sources.sales import DATA_COLUMNS, MEASURES, TEXT_COLUMNS, distinct_lines
from ritma.sources.tables import read_table
from ritma.sources.workbooks import chosen_sheet_cells

# A text column is a date column when this share of all lines reads as a date ...
DATE_MIN_VALID_RATIO = 0.7
# ... and it holds more than this many distinct timestamps.
DATE_MIN_DISTINCT = 5
# Cell texts that mean "no value" when deciding whether a column is numeric.
MISSING_TEXTS = ("", "n/a", "NaN")


def _raw_lines(spark, source_dir, *cols) -> DataFrame:
    raw = read_table(spark, source_dir, "sales_rows")
    return distinct_lines(raw.select("dataset_id", "line_no", *cols))


def date_column_candidates(lines: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Per upload and text column: line count, readable dates, distinct dates, candidacy."""
    cells = lines.select(
        "dataset_id", *[F.col(c).cast("string").alias(c) for c in columns]
    ).unpivot(["dataset_id"], list(columns), "column_name", "cell")
    parsed = cells.withColumn("ts", parse_date_text("cell"))
    out = parsed.groupBy("dataset_id", "column_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("ts").alias("parsed_rows"),
        F.count_distinct("ts").alias("distinct_ts"),
    )
    return out.withColumn(
        "is_candidate",
        (F.col("parsed_rows") >= F.lit(DATE_MIN_VALID_RATIO) * F.col("total_rows"))
        & (F.col("distinct_ts") > DATE_MIN_DISTINCT),
    )


def detect_date_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which text columns of every upload qualify as its date column."""
    return date_column_candidates(_raw_lines(spark, source_dir, *TEXT_COLUMNS))


DETECT_DATE_COLUMNS_SQL = f"""WITH lines AS (SELECT DISTINCT ON (dataset_id, line_no) * FROM sales_rows),
cells AS (
  SELECT dataset_id, column_name, cell FROM (
    SELECT dataset_id, tanggal, id_produk, kategori, qty FROM lines)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (tanggal, id_produk, kategori, qty))
),
p AS (SELECT dataset_id, column_name, {TS_FROM_TANGGAL.replace("tanggal", "cell")} AS ts FROM cells)
SELECT dataset_id, column_name, count(*) AS total_rows, count(ts) AS parsed_rows,
  count(DISTINCT ts) AS distinct_ts,
  count(ts) >= 0.7 * count(*) AND count(DISTINCT ts) > 5 AS is_candidate
FROM p GROUP BY ALL"""


def _present_and_numeric(name: str, data_type):
    """(cell present, cell reads as a number) for one measure column."""
    col = F.col(name)
    if isinstance(data_type, StringType):
        present = col.isNotNull() & ~trim_text(col).isin(*MISSING_TEXTS)
        return present, measure_value(name, data_type).isNotNull()
    if isinstance(data_type, NumericType):
        present = col.isNotNull() & ~F.isnan(col.cast("double"))
        return present, present
    return col.isNotNull(), measure_value(name, data_type).isNotNull()


def measure_types(lines: DataFrame) -> DataFrame:
    """Per upload and measure: ``ordinal``, ``is_numeric`` and ``is_default``."""
    types = {f.name: f.dataType for f in lines.schema.fields}
    aggs = []
    for m in MEASURES:
        present, numeric = _present_and_numeric(m, types[m])
        aggs += [
            F.count_if(present).alias(f"{m}__present"),
            F.count_if(present & ~numeric).alias(f"{m}__bad"),
        ]
    wide = lines.groupBy("dataset_id").agg(*aggs)
    per_measure = F.array(
        *[
            F.struct(
                F.lit(m).alias("column_name"),
                F.lit(i + 1).alias("ordinal"),
                ((F.col(f"{m}__present") > 0) & (F.col(f"{m}__bad") == 0)).alias("is_numeric"),
            )
            for i, m in enumerate(MEASURES)
        ]
    )
    long = wide.select("dataset_id", F.inline(per_measure))
    first_numeric = F.min(F.when(F.col("is_numeric"), F.col("ordinal"))).over(
        Window.partitionBy("dataset_id")
    )
    return long.withColumn(
        "is_default", F.coalesce(F.col("ordinal") == first_numeric, F.lit(False))
    )


def numeric_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which measure columns of every upload are numeric, and which is the default measure."""
    return measure_types(_raw_lines(spark, source_dir, *MEASURES)).select(
        "dataset_id", "column_name", "ordinal", "is_numeric", "is_default"
    )


def _numeric_sql() -> str:
    parts = []
    for i, m in enumerate(MEASURES, start=1):
        if m == "qty":
            present = "qty IS NOT NULL AND trim(qty, E' \\t\\n\\r\\f') NOT IN ('', 'n/a', 'NaN')"
            numeric = QTY_FROM_TEXT + " IS NOT NULL"
        else:
            present = f"{m} IS NOT NULL AND NOT isnan(CAST({m} AS DOUBLE))"
            numeric = "true"
        parts.append(
            f"SELECT dataset_id, '{m}' AS column_name, {i} AS ordinal, "
            f"count(*) FILTER (WHERE {present}) > 0 AND count(*) FILTER (WHERE ({present}) AND NOT ({numeric})) = 0 "
            f"AS is_numeric FROM lines GROUP BY dataset_id"
        )
    return "\nUNION ALL\n".join(parts)


NUMERIC_MEASURES_SQL = f"""WITH lines AS (SELECT DISTINCT ON (dataset_id, line_no) * FROM sales_rows),
m AS (
{_numeric_sql()}
)
SELECT dataset_id, column_name, ordinal, is_numeric,
  coalesce(ordinal = min(CASE WHEN is_numeric THEN ordinal END) OVER (PARTITION BY dataset_id), false)
    AS is_default
FROM m"""


def dataset_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns of every registered upload.

    CSV files: distinct lines, and the data columns filled in at least one line.
    Workbooks: data rows (row 2 and below) and distinct columns of the chosen
    sheet.  Files without rows or cells give 0 and 0.
    """
    datasets = read_table(spark, source_dir, "datasets")
    lines = _raw_lines(spark, source_dir, *DATA_COLUMNS)
    csv = lines.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("csv_rows"),
        sum(
            (F.count(F.col(c)) > 0).cast("int") for c in DATA_COLUMNS
        ).alias("csv_columns"),
    )
    cells = chosen_sheet_cells(read_table(spark, source_dir, "workbook_cells"), datasets)
    book = cells.groupBy("dataset_id").agg(
        F.count_distinct(F.when(F.col("row_idx") > 1, F.col("row_idx"))).alias("xlsx_rows"),
        F.count_distinct("col_idx").cast("int").alias("xlsx_columns"),
    )
    ext = F.lower(F.regexp_extract("filename", r"(\.[^.]*)$", 1))
    out = datasets.select("dataset_id", "filename", ext.alias("_ext"))
    out = out.join(csv, "dataset_id", "left").join(book, "dataset_id", "left")
    is_csv, is_xlsx = F.col("_ext") == ".csv", F.col("_ext") == ".xlsx"
    return out.select(
        "dataset_id",
        "filename",
        F.coalesce(
            F.when(is_csv, F.col("csv_rows")).when(is_xlsx, F.col("xlsx_rows")), F.lit(0)
        ).cast("bigint").alias("total_rows"),
        F.coalesce(
            F.when(is_csv, F.col("csv_columns")).when(is_xlsx, F.col("xlsx_columns")), F.lit(0)
        ).cast("int").alias("total_columns"),
    )


def cleaning_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per upload and measure: raw rows, distinct lines, dated lines, valid rows and drops."""
    raw = read_table(spark, source_dir, "sales_rows")
    raw_counts = raw.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    types = {f.name: f.dataType for f in raw.schema.fields}
    typed = distinct_lines(
        raw.select(
            "dataset_id", "line_no", parse_date_text("tanggal").alias("ts"),
            *[measure_value(m, types[m]).alias(m) for m in MEASURES],
        )
    )
    dated = F.col("ts").isNotNull()
    per = typed.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(dated).alias("dated_lines"),
        *[F.count_if(dated & F.col(m).isNotNull()).alias(m) for m in MEASURES],
    )
    long = per.unpivot(["dataset_id", "lines", "dated_lines"], list(MEASURES), "column_name", "valid_rows")
    return long.join(raw_counts, "dataset_id").select(
        "dataset_id", "column_name", "raw_rows", "lines", "dated_lines", "valid_rows",
        (F.col("lines") - F.col("valid_rows")).alias("dropped_rows"),
    )


CLEANING_REPORT_SQL = f"""WITH {SERIES_CTE},
r AS (SELECT dataset_id, count(*) AS raw_rows FROM sales_rows GROUP BY ALL),
l AS (SELECT dataset_id, count(*) AS lines, count(ts) AS dated_lines FROM typed GROUP BY ALL),
v AS (SELECT dataset_id, column_name, count(*) AS valid_rows FROM series GROUP BY ALL),
g AS (SELECT l.*, c.column_name FROM l, (VALUES ('qty'), ('harga'), ('total'), ('banyak_penjualan'),
      ('penjualan_kotor'), ('diskon'), ('penjualan_bersih'), ('total_uang_diterima')) c(column_name))
SELECT g.dataset_id, g.column_name, r.raw_rows, g.lines, g.dated_lines,
  coalesce(v.valid_rows, 0) AS valid_rows, g.lines - coalesce(v.valid_rows, 0) AS dropped_rows
FROM g JOIN r USING (dataset_id) LEFT JOIN v USING (dataset_id, column_name)"""


def auto_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every CSV upload: pick the date column and default measure, summarise that series.

    The date column is the single candidate among the text columns (none or
    several give ``no_date``); the measure is the first numeric measure (none
    gives ``no_measure``).  ``ok`` rows carry the series' count and mean.
    """
    datasets = read_table(spark, source_dir, "datasets")
    csv_ids = datasets.where(F.lower(F.col("filename")).endswith(".csv")).select("dataset_id")
    raw = read_table(spark, source_dir, "sales_rows").join(broadcast_if_small(csv_ids), "dataset_id", "left_semi")
    lines = distinct_lines(raw.select("dataset_id", "line_no", *TEXT_COLUMNS, *MEASURES[1:]))

    cands = date_column_candidates(lines).where("is_candidate").groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("_n_candidates"), F.first("column_name").alias("_date_col")
    )
    default = measure_types(lines).where("is_default").select(
        "dataset_id", F.col("column_name").alias("_measure")
    )
    choice = (
        lines.select("dataset_id").distinct()
        .join(cands, "dataset_id", "left")
        .join(default, "dataset_id", "left")
        .select(
            "dataset_id",
            F.when(F.col("_n_candidates") == 1, F.col("_date_col")).alias("date_col"),
            F.col("_measure").alias("measure"),
        )
        .withColumn(
            "status",
            F.when(F.col("date_col").isNull(), "no_date").when(F.col("measure").isNull(), "no_measure").otherwise("ok"),
        )
    )
    choice = freeze(choice)
    types = {f.name: f.dataType for f in lines.schema.fields}
    ts = F.coalesce(*[F.when(F.col("date_col") == c, parse_date_text(c)) for c in TEXT_COLUMNS])
    value = F.coalesce(*[F.when(F.col("measure") == m, measure_value(m, types[m])) for m in MEASURES])
    ok = choice.where(F.col("status") == "ok")
    series = lines.join(broadcast_if_small(ok), "dataset_id").select("dataset_id", ts.alias("ts"), value.alias("value"))
    stats = series.where(F.col("ts").isNotNull() & F.col("value").isNotNull()).groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean")
    )
    out = choice.join(stats, "dataset_id", "left")
    return out.select(
        "dataset_id", "date_col", "measure", "status",
        F.when(F.col("status") == "ok", F.coalesce(F.col("count"), F.lit(0))).cast("bigint").alias("count"),
        "mean",
    )


def _chosen_sheet_sql() -> str:
    return """cells AS (SELECT DISTINCT ON (dataset_id, sheet_index, row_idx, col_idx) * FROM workbook_cells),
sheets AS (SELECT dataset_id, sheet_index, min(sheet_name) AS sheet_name FROM cells GROUP BY ALL),
named AS (SELECT s.dataset_id, min(s.sheet_index) AS idx FROM sheets s JOIN datasets d
          ON s.dataset_id = d.dataset_id AND s.sheet_name = d.sheet_name GROUP BY ALL),
chosen AS (SELECT b.dataset_id, coalesce(n.idx, 0) AS sheet_index
           FROM (SELECT DISTINCT dataset_id FROM sheets) b LEFT JOIN named n USING (dataset_id)),
sheet AS (SELECT c.* FROM cells c JOIN chosen USING (dataset_id, sheet_index))"""


DATASET_PROFILE_SQL = f"""WITH lines AS (SELECT DISTINCT ON (dataset_id, line_no) * FROM sales_rows),
csv AS (
  SELECT dataset_id, count(*) AS r,
    {" + ".join(f"CAST(count({c}) > 0 AS INTEGER)" for c in DATA_COLUMNS)} AS c
  FROM lines GROUP BY ALL
),
{_chosen_sheet_sql()},
book AS (SELECT dataset_id, count(DISTINCT row_idx) FILTER (WHERE row_idx > 1) AS r,
           count(DISTINCT col_idx) AS c FROM sheet GROUP BY ALL)
SELECT d.dataset_id, d.filename,
  CAST(coalesce(CASE WHEN lower(filename) LIKE '%.csv' THEN csv.r
                     WHEN lower(filename) LIKE '%.xlsx' THEN book.r END, 0) AS BIGINT) AS total_rows,
  CAST(coalesce(CASE WHEN lower(filename) LIKE '%.csv' THEN csv.c
                     WHEN lower(filename) LIKE '%.xlsx' THEN book.c END, 0) AS INTEGER) AS total_columns
FROM datasets d LEFT JOIN csv USING (dataset_id) LEFT JOIN book USING (dataset_id)"""


AUTO_OVERVIEW_SQL = f"""WITH lines AS (
  SELECT DISTINCT ON (dataset_id, line_no) * FROM sales_rows
  WHERE dataset_id IN (SELECT dataset_id FROM datasets WHERE lower(filename) LIKE '%.csv')
),
cells AS (
  SELECT dataset_id, column_name, cell FROM (
    SELECT dataset_id, tanggal, id_produk, kategori, qty FROM lines)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (tanggal, id_produk, kategori, qty))
),
p AS (SELECT dataset_id, column_name, {ts_sql("cell")} AS ts FROM cells),
det AS (SELECT dataset_id, column_name FROM p GROUP BY ALL
        HAVING count(ts) >= 0.7 * count(*) AND count(DISTINCT ts) > 5),
dc AS (SELECT dataset_id, CASE WHEN count(*) = 1 THEN min(column_name) END AS date_col FROM det GROUP BY ALL),
num AS (
{_numeric_sql()}
),
mm AS (SELECT dataset_id, arg_min(column_name, ordinal) AS measure FROM num WHERE is_numeric GROUP BY ALL),
ids AS (SELECT DISTINCT dataset_id FROM lines),
ch AS (
  SELECT ids.dataset_id, dc.date_col, mm.measure,
    CASE WHEN dc.date_col IS NULL THEN 'no_date' WHEN mm.measure IS NULL THEN 'no_measure' ELSE 'ok' END
      AS status
  FROM ids LEFT JOIN dc USING (dataset_id) LEFT JOIN mm USING (dataset_id)
),
vals AS (
  SELECT l.dataset_id,
    CASE ch.date_col {" ".join(f"WHEN '{c}' THEN {ts_sql(c)}" for c in TEXT_COLUMNS)} END AS ts,
    CASE ch.measure {" ".join(f"WHEN '{m}' THEN {measure_sql(m)}" for m in MEASURES)} END AS v
  FROM lines l JOIN ch USING (dataset_id) WHERE ch.status = 'ok'
),
st AS (SELECT dataset_id, count(*) AS c, avg(v) AS m FROM vals
       WHERE ts IS NOT NULL AND v IS NOT NULL GROUP BY ALL)
SELECT ch.dataset_id, date_col, measure, status,
  CASE WHEN status = 'ok' THEN coalesce(st.c, 0) END AS count, st.m AS mean
FROM ch LEFT JOIN st USING (dataset_id)"""
