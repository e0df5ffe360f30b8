"""Landing uploads as clean typed tables: CSV lines, workbook rows, or both.

Clean rows keep every line with a readable date; lines without one go to a
quarantine table.  Outputs are written as new snapshots (see
``ritma.sources.snapshots``) under a folder given by the caller, or under the
session's shared checkpoint folder when run as a query.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ritma.session import freeze, work_path
from ritma.sources import snapshots
from ritma.sources.sales import MEASURES, distinct_lines, typed_lines
from ritma.sources.tables import read_table
from ritma.sources.workbooks import workbook_rows, workbook_sheets as sheets_of
from ritma.plans.sql_fragments import TYPED_LINES_CTE

CLEAN_COLUMNS = ["dataset_id", "line_no", "ts", "id_produk", "kategori", *MEASURES]


def _slices(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def distinct_typed_lines(raw: DataFrame) -> DataFrame:
    """Typed lines, one copy each, range-partitioned by ``(dataset_id, line_no)``.

    Copies are removed first, so they collapse map-side before any shuffle
    (even a line delivered a huge number of times reaches a reducer once per
    map task).  The now unique keys are then range-partitioned, which keeps
    each output file to a narrow band of uploads while a large upload is still
    cut into many slices.
    """
    lines = typed_lines(raw).dropDuplicates(["dataset_id", "line_no"])
    return lines.repartitionByRange(_slices(raw.sparkSession), "dataset_id", "line_no")


def land_csv(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the clean table (partitioned by ``dataset_id``) and the quarantine.

    Returns the snapshot paths as ``{"clean": ..., "quarantine": ...}``.
    """
    lines = freeze(distinct_typed_lines(raw))
    clean = lines.where(F.col("ts").isNotNull()).select(*CLEAN_COLUMNS, "ingested_at")
    quarantine = lines.where(F.col("ts").isNull()).select("dataset_id", "line_no", "tanggal")
    return {
        "clean": snapshots.write_snapshot(clean, f"{out_dir}/clean", ["dataset_id"]),
        "quarantine": snapshots.write_snapshot(quarantine, f"{out_dir}/quarantine"),
    }


def read_clean(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a clean snapshot back in the given column order."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("bigint") if c == "dataset_id" else F.col(c) for c in columns])


def _default_out(spark: SparkSession, job: str, source_dir: str) -> str:
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, job, tag)


def csv_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land uploaded CSV lines as one clean typed table; bad-date lines go to quarantine."""
    out = out_dir or _default_out(spark, "csv_ingest", source_dir)
    paths = land_csv(read_table(spark, source_dir, "sales_rows"), out)
    return read_clean(spark, paths["clean"], [*CLEAN_COLUMNS, "ingested_at"])


CSV_INGEST_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT dataset_id, line_no, ts, id_produk, kategori, qty, harga, total, banyak_penjualan, penjualan_kotor,
  diskon, penjualan_bersih, total_uang_diterima, ingested_at FROM dated"""


def workbook_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sheets of every uploaded workbook, in order."""
    return sheets_of(read_table(spark, source_dir, "workbook_cells"))


WORKBOOK_SHEETS_SQL = """SELECT dataset_id, sheet_index, min(sheet_name) AS sheet_name
FROM workbook_cells GROUP BY dataset_id, sheet_index"""


def workbook_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chosen sheet of every uploaded workbook as typed data rows."""
    return workbook_rows(
        read_table(spark, source_dir, "workbook_cells"), read_table(spark, source_dir, "datasets")
    )


def _cell_number_sql() -> str:
    return r"""CASE WHEN cell_type = 'n' THEN TRY_CAST(value AS DOUBLE)
      WHEN regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
        THEN TRY_CAST(trim(value) AS DOUBLE) END"""


def _workbook_sql() -> str:
    ts_text = r"""CASE
      WHEN regexp_full_match(trim(value), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(value), '%Y-%m-%d')
      WHEN regexp_full_match(trim(value), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_strptime(trim(value), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(trim(value), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(value), '%m/%d/%Y')
    END"""
    ts = f"""CASE WHEN cell_type = 'n' AND lower(number_format) LIKE '%y%' AND lower(number_format) LIKE '%m%'
        AND lower(number_format) LIKE '%d%'
      THEN TIMESTAMP '1899-12-30' + to_microseconds(CAST(round(TRY_CAST(value AS DOUBLE) * 86400000000) AS BIGINT))
      WHEN cell_type = 's' THEN {ts_text} END"""
    num = _cell_number_sql()
    measures = ",\n    ".join(
        f"arg_min(CASE WHEN header = '{m}' AND NOT isnan({num}) THEN {num} END, "
        f"CASE WHEN header = '{m}' THEN col_idx END) AS {m}"
        for m in MEASURES
    )
    return f"""WITH cells AS (SELECT DISTINCT ON (dataset_id, sheet_index, row_idx, col_idx) * FROM workbook_cells),
sheets AS (SELECT dataset_id, sheet_index, min(sheet_name) AS sheet_name FROM cells GROUP BY ALL),
named AS (SELECT s.dataset_id, min(s.sheet_index) AS idx FROM sheets s JOIN datasets d
          ON s.dataset_id = d.dataset_id AND s.sheet_name = d.sheet_name GROUP BY ALL),
chosen AS (SELECT b.dataset_id, coalesce(n.idx, 0) AS sheet_index
           FROM (SELECT DISTINCT dataset_id FROM sheets) b LEFT JOIN named n USING (dataset_id)),
sheet AS (SELECT c.* FROM cells c JOIN chosen USING (dataset_id, sheet_index)),
headers AS (SELECT dataset_id, col_idx, replace(lower(value), ' ', '_') AS header FROM sheet
            WHERE row_idx = 1 AND replace(lower(value), ' ', '_') IN
              ('tanggal', 'id_produk', 'kategori', 'qty', 'harga', 'total', 'banyak_penjualan',
               'penjualan_kotor', 'diskon', 'penjualan_bersih', 'total_uang_diterima')),
data AS (SELECT s.*, h.header FROM sheet s JOIN headers h USING (dataset_id, col_idx) WHERE s.row_idx > 1)
SELECT dataset_id, CAST(row_idx AS INTEGER) AS row_idx,
    arg_min(CASE WHEN header = 'tanggal' THEN {ts} END, CASE WHEN header = 'tanggal' THEN col_idx END) AS ts,
    arg_min(CASE WHEN header = 'id_produk' THEN value END, CASE WHEN header = 'id_produk' THEN col_idx END)
      AS id_produk,
    arg_min(CASE WHEN header = 'kategori' THEN value END, CASE WHEN header = 'kategori' THEN col_idx END)
      AS kategori,
    {measures}
FROM data GROUP BY dataset_id, row_idx"""


WORKBOOK_SCAN_SQL = _workbook_sql()


def land_all_uploads(raw: DataFrame, cells: DataFrame, datasets: DataFrame, out_dir: str) -> dict[str, str]:
    """Write CSV lines and workbook rows of every upload as one clean table and a quarantine.

    Workbook rows take their ``row_idx`` as ``line_no``.
    """
    csv_lines = distinct_lines(typed_lines(raw)).select(*CLEAN_COLUMNS, F.lit("csv").alias("source"))
    book = workbook_rows(cells, datasets).select(
        "dataset_id", F.col("row_idx").cast("bigint").alias("line_no"), *CLEAN_COLUMNS[2:],
        F.lit("xlsx").alias("source"),
    )
    rows = freeze(csv_lines.unionByName(book))
    clean = rows.where(F.col("ts").isNotNull()).select(*CLEAN_COLUMNS)
    quarantine = rows.where(F.col("ts").isNull()).select("dataset_id", "line_no", "source")
    return {
        "clean": snapshots.write_snapshot(clean, f"{out_dir}/clean"),
        "quarantine": snapshots.write_snapshot(quarantine, f"{out_dir}/quarantine"),
    }


def all_uploads_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land CSV lines and workbook rows of every upload into one clean table of dated rows."""
    out = out_dir or _default_out(spark, "all_uploads_ingest", source_dir)
    paths = land_all_uploads(
        read_table(spark, source_dir, "sales_rows"),
        read_table(spark, source_dir, "workbook_cells"),
        read_table(spark, source_dir, "datasets"),
        out,
    )
    return read_clean(spark, paths["clean"], CLEAN_COLUMNS)


ALL_UPLOADS_INGEST_SQL = f"""WITH {TYPED_LINES_CTE},
book AS ({WORKBOOK_SCAN_SQL})
SELECT dataset_id, line_no, ts, id_produk, kategori, qty, harga, total, banyak_penjualan, penjualan_kotor,
  diskon, penjualan_bersih, total_uang_diterima FROM dated
UNION ALL
SELECT dataset_id, CAST(row_idx AS BIGINT), ts, id_produk, kategori, qty, harga, total, banyak_penjualan,
  penjualan_kotor, diskon, penjualan_bersih, total_uang_diterima FROM book WHERE ts IS NOT NULL"""
