"""Jobs on received CSV files: their cells, their registration as uploads, and a report of each."""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ritma.functions.parsing import parse_date_text, parse_decimal_text, round_half_up
from ritma.operators import kernel
from ritma.operators.positions import sequence_rows
from ritma.plans.common import split_series
from ritma.plans.profiling import DATE_MIN_DISTINCT, DATE_MIN_VALID_RATIO
from ritma.plans.store import output_dir
from ritma.session import broadcast_if_small, work_path
from ritma.sources import received, snapshots
from ritma.sources.tables import read_table


def _is_csv() -> Column:
    return F.lower("filename").endswith(".csv")


def _land(spark: SparkSession, source_dir: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Pieces and records of all received CSV files, each written once; later steps read only these."""
    files = read_table(spark, source_dir, "upload_files").where(_is_csv())
    received.file_pieces(files).write.parquet(f"{path}/pieces")
    pieces = spark.read.parquet(f"{path}/pieces")
    received.read_records(pieces).write.parquet(f"{path}/records")
    return pieces, spark.read.parquet(f"{path}/records")


def csv_scan(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every received CSV file, whatever its columns, as one table of cells.

    Records with more fields than the header are written to ``set_aside`` below
    ``out_dir`` instead, with their file and number.
    """
    out = output_dir(spark, "csv_scan", source_dir, out_dir)
    _, records = _land(spark, source_dir, f"{out}/work/{uuid.uuid4().hex}")
    snapshots.write_snapshot(received.too_wide(records).drop("names"), f"{out}/set_aside")
    return received.typed_cells(received.cells(records)).select(
        "file_id", "record_no", "column_no", "column_name", "value", "is_numeric"
    )


@F.pandas_udf(StringType())
def _decomposed(names: pd.Series) -> pd.Series:
    """Accents apart from their letters."""
    return names.str.normalize("NFKD")


def safe_filename(name: str) -> Column:
    """A sent file name without folders, accents, spaces and signs."""
    text = F.regexp_replace(_decomposed(name), r"[^\x00-\x7F]", "")
    text = F.regexp_replace(F.replace(text, F.lit("/"), F.lit(" ")), r"\s+", "_")
    return F.btrim(F.regexp_replace(text, r"[^A-Za-z0-9_.-]", ""), F.lit("._"))


def unique_names(files: DataFrame, datasets: DataFrame) -> DataFrame:
    """``nama_dataset`` of ``file_id, owner_id, name, received_at`` rows: ``name``, or the first free ``name(1)``, ``name(2)``...

    An owner's names are taken in order of arrival.  ``name`` has no brackets,
    so a number added to one name never makes another one.
    """
    pattern = r"^(.*)\(([1-9][0-9]{0,17})\)$"
    used = datasets.where("nama_dataset is not null").select("owner_id", "nama_dataset")
    plain = used.select("owner_id", F.col("nama_dataset").alias("name"), F.lit(0).cast("long").alias("number"))
    numbered = used.where(F.col("nama_dataset").rlike(pattern)).select(
        "owner_id",
        F.regexp_extract("nama_dataset", pattern, 1).alias("name"),
        F.regexp_extract("nama_dataset", pattern, 2).cast("long").alias("number"),
    )
    taken = plain.union(numbered).groupBy("owner_id", "name").agg(F.array_sort(F.collect_set("number")).alias("_taken"))
    # How many numbers are free below each taken one.
    taken = taken.withColumn("_taken", F.transform("_taken", lambda number, i: number - i))
    ranked = sequence_rows(files, ["owner_id", "name"], ["received_at", "file_id"], pos_col="_rank", size_col=None)
    before = F.filter(F.coalesce("_taken", F.array()), lambda free: free <= F.col("_rank"))
    number = F.col("_rank") + F.size(before)
    named = F.when(number == 0, F.col("name")).otherwise(F.concat("name", F.lit("("), number.cast("string"), F.lit(")")))
    return ranked.join(taken, ["owner_id", "name"], "left").select("file_id", named.alias("nama_dataset"))


def _register(spark: SparkSession, source_dir: str, files: DataFrame, datasets: DataFrame) -> DataFrame:
    """The registration of each file, with the ``dataset_id`` it gets."""
    pieces, records = _land(spark, source_dir, work_path(spark, "received", uuid.uuid4().hex))
    headers = pieces.where("first = 1").select("file_id", F.size("names").alias("total_columns"))
    rows = records.where(F.size("fields") <= F.size("names")).groupBy("file_id").agg(F.count("*").alias("total_rows"))
    status = F.when(~_is_csv(), "rejected").when(F.col("total_columns").isNull(), "empty").otherwise("registered")
    megabytes = F.octet_length("content") / F.lit(1024.0**2)
    known = (
        files.withColumn("size_mb", round_half_up(megabytes, 2))
        .drop("content")
        .join(headers, "file_id", "left")
        .join(rows, "file_id", "left")
        .withColumn("status", status)
    )
    new = known.where("status = 'registered'").withColumn("safe", safe_filename("filename"))
    new = new.withColumn("name", F.regexp_replace("safe", r"(?<=.)\.[^.]*$", ""))
    names = unique_names(new.select("file_id", "owner_id", "name", "received_at"), datasets)
    last = datasets.agg(F.coalesce(F.max("dataset_id"), F.lit(0))).first()[0]
    lowest = files.agg(F.coalesce(F.min("file_id"), F.lit(0))).first()[0]
    path = F.concat(F.lit("static/uploads/user"), F.col("owner_id").cast("string"), F.lit("_"), "nama_dataset", F.lit(".csv"))
    new = new.join(names, "file_id").select(
        "file_id", F.col("safe").alias("safe_name"), "nama_dataset", path.alias("path_file"),
        (F.col("file_id") - lowest + last + 1).alias("dataset_id"),
    )
    registered = F.col("status") == "registered"
    return known.join(new, "file_id", "left").select(
        "file_id", "owner_id", "received_at", "status", F.col("safe_name").alias("filename"), "nama_dataset", "path_file",
        F.when(registered, F.coalesce("total_rows", F.lit(0))).alias("total_rows"),
        F.when(registered, F.col("total_columns")).alias("total_columns"),
        F.when(registered, F.col("size_mb")).alias("size_mb"),
        "dataset_id",
    )


def upload_registration(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register received files as uploads and report on each.

    The report is the record of what is registered: a later run adds only files
    that it lacks.  The registry, a new snapshot of ``datasets`` below
    ``out_dir``, is made from the given one and the report, so it is right
    after a stop at any point.
    """
    out = output_dir(spark, "upload_registration", source_dir, out_dir)
    files, datasets = (read_table(spark, source_dir, t) for t in ("upload_files", "datasets"))

    def with_registered(report: DataFrame) -> DataFrame:
        added = report.where("status = 'registered'").withColumn("uploaded_at", F.col("received_at"))
        return datasets.unionByName(
            added.select(*(c for c in datasets.columns if c in added.columns)), allowMissingColumns=True
        )

    earlier = snapshots.latest_snapshot(spark, f"{out}/report")
    if earlier:
        report = spark.read.parquet(earlier)
        files = files.join(report.select("file_id"), "file_id", "left_anti")
    if not earlier or not files.isEmpty():
        registry = with_registered(report) if earlier else datasets
        new = _register(spark, source_dir, files, registry)
        new = report.unionByName(new) if earlier else new
        report = spark.read.parquet(snapshots.write_snapshot(new, f"{out}/report"))
    snapshots.write_snapshot(with_registered(report), f"{out}/datasets")
    return report.select(
        "file_id", "status", "filename", "nama_dataset", "path_file", "total_rows", "total_columns", "size_mb"
    )


def choose_columns(cells: DataFrame) -> DataFrame:
    """Per file with records: number and name of its date column and of its first numeric column.

    The date column is the only column without numbers in which most records
    hold a date, with enough different ones.
    """
    numeric = received.numeric_columns(cells)
    dates = cells.withColumn("ts", parse_date_text("value")).groupBy("file_id", "column_no", "column_name").agg(
        F.count("*").alias("n"), F.count("ts").alias("dated"), F.count_distinct("ts").alias("different")
    )
    is_date = (
        ~F.col("is_numeric")
        & (F.col("dated") >= F.lit(DATE_MIN_VALID_RATIO) * F.col("n"))
        & (F.col("different") > DATE_MIN_DISTINCT)
    )
    column = F.struct("column_no", "column_name")
    chosen = dates.join(numeric, ["file_id", "column_no"]).groupBy("file_id").agg(
        F.count_if(is_date).alias("date_columns"),
        F.min(F.when(is_date, column)).alias("date"),
        F.min(F.when(F.col("is_numeric"), column)).alias("measure"),
    )
    only = F.when(F.col("date_columns") == 1, F.col("date"))
    return chosen.select("file_id", only.alias("date"), "measure")


def uploaded_file_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every received CSV file: find its date column and measure, and analyse that series."""
    _, records = _land(spark, source_dir, work_path(spark, "received", uuid.uuid4().hex))
    path = work_path(spark, "received", uuid.uuid4().hex)
    choose_columns(received.cells(records)).write.parquet(path)
    choice = spark.read.parquet(path)
    fitting = records.where(F.size("fields") <= F.size("names"))
    usable = broadcast_if_small(choice.where("date is not null and measure is not null"))
    series = fitting.join(usable, "file_id").select(
        F.col("file_id").alias("dataset_id"),
        F.col("record_no").alias("line_no"),
        parse_date_text(F.get("fields", F.col("date.column_no") - 1)).alias("ts"),
        parse_decimal_text(F.get("fields", F.col("measure.column_no") - 1)).alias("value"),
    ).where("ts is not null and value is not null")
    stats = kernel.summarize_parts(split_series(series), ["dataset_id"], with_median=True)
    status = (
        F.when(F.col("known").isNull(), "empty")
        .when(F.col("date").isNull(), "no_date")
        .when(F.col("measure").isNull(), "no_measure")
        .when(F.col("n").isNull(), "no_data")
        .otherwise("ok")
    )
    files = read_table(spark, source_dir, "upload_files").where(_is_csv()).select("file_id")
    return (
        files.join(choice.withColumn("known", F.lit(True)), "file_id", "left")
        .join(stats.withColumnsRenamed({"dataset_id": "file_id", "min": "least", "max": "most"}), "file_id", "left")
        .select(
            "file_id", status.alias("status"),
            F.col("date.column_name").alias("date_column"), F.col("measure.column_name").alias("measure"),
            "mean", "median", "std", F.col("least").alias("min"), F.col("most").alias("max"), F.col("n").alias("count"),
            "anomaly_count", "trend", "total_increase", "total_decrease",
        )
    )
