"""Structured Streaming over arriving sales lines.

Five streams consume a folder of Parquet files in which sales lines land:

- :func:`run_clean_ingest` keeps every line once, dated or not;
- :func:`run_daily_totals` keeps per-day sums of every series;
- :func:`run_jump_alerts` keeps the list of unusual jumps in those sums;
- :func:`run_results_refresh` keeps every series' full-mode summary and the
  stored results current;
- :func:`run_report_refresh` keeps yearly or monthly reports current.

A line counts once, however often and however late it arrives: each micro-batch
is compared by key with the lines that earlier batches kept, without a time
limit.  Every table is a folder of batches, and full sets of them are merged, so
that a stream's plans stay small however long it runs.  A batch that is run again after a
stop writes a new attempt, built from earlier batches only, and readers take
the newest finished attempt of each batch; so a restart neither loses nor
repeats rows, wherever the last run stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ritma.functions import calendar as cal
from ritma.operators import kernel
from ritma.plans.common import SERIES, TASK_LINES, Split, deal_by_upload
from ritma.sources import results as store_ops
from ritma.sources import snapshots
from ritma.sources.sales import LINE_KEY, MEASURES, distinct_lines, lines_of_uploads, long_measures, typed_lines

# Parts of a table that are merged into one; a part of the next level holds so many of this one.
FOLD = 10

CLEAN_COLUMNS = ["dataset_id", "line_no", "ts", "id_produk", "kategori", *MEASURES, "ingested_at"]

# Typed lines as the streams keep them; a batch without new lines has no file to tell.
LINES = (
    "dataset_id long, line_no long, tanggal string, ts timestamp_ntz, id_produk string, kategori string, "
    + "".join(f"{m} double, " for m in MEASURES)
    + "ingested_at timestamp_ntz"
)

LINE_COLUMNS = ["dataset_id", "line_no", "tanggal", "ts", "id_produk", "kategori", *MEASURES, "ingested_at"]
# What series are made of. Without text, copies are found by hashing instead of sorting.
SERIES_COLUMNS = ["dataset_id", "line_no", "ts", *MEASURES]

# Daily totals in folders by year.
DAYS = "dataset_id long, column_name string, date date, total double, row_count long, year int"


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw lines from ``path``, a folder of Parquet files or a single one."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Only a pattern may match a file instead of a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _group(root: str, level: int, number: int) -> str:
    """The folder of a part and its neighbours, at most ``FOLD`` in all."""
    return f"{root}/{level}/{number // FOLD:010d}"


def _write_part(df: DataFrame, root: str, level: int, number: int, partition_by: tuple[str, ...]) -> str:
    path = f"{_group(root, level, number)}/{number:010d}-{snapshots.new_snapshot_name()}"
    df.write.partitionBy(*partition_by).parquet(path)
    return path


def _finished(spark: SparkSession, group: str) -> dict[int, str]:
    """The newest finished attempt at each part in a folder."""
    return {int(p.rstrip("/").rsplit("/", 1)[-1].split("-", 1)[0]): p for p in snapshots.finished_snapshots(spark, group)}


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> str:
    """Write a new attempt at a micro-batch's part of the table at ``root``; returns its path."""
    return _write_part(df, root, 0, batch_id, partition_by)


def fold(
    spark: SparkSession,
    root: str,
    batch_id: int,
    merge: Callable[[list[str]], DataFrame],
    partition_by: tuple[str, ...] = (),
) -> None:
    """Before ``batch_id``, merge each full set of ``FOLD`` parts into one of the next level."""
    level, until = 1, batch_id // FOLD
    while until and batch_id % FOLD**level == 0:
        if until - 1 not in _finished(spark, _group(root, level, until - 1)):
            below = _parts(spark, root, level - 1, range((until - 1) * FOLD, until * FOLD))
            _write_part(merge(below), root, level, until - 1, partition_by)
        level, until = level + 1, until // FOLD


def _parts(spark: SparkSession, root: str, level: int, numbers: range) -> list[str]:
    """Paths of parts of one group; those of the level below where a part is not merged yet."""
    if not numbers:
        return []
    done, paths = _finished(spark, _group(root, level, numbers[0])), []
    for number in numbers:
        if number in done:
            paths.append(done[number])
        elif level:
            paths += _parts(spark, root, level - 1, range(number * FOLD, (number + 1) * FOLD))
    return paths


def last_batch(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, str] | None:
    """Id and path of the newest finished batch (with an id below ``before``)."""
    groups = snapshots.folders(spark, f"{root}/0") if before is None else [_group(root, 0, max(before - 1, 0))]
    for group in reversed(groups):
        done = {i: path for i, path in _finished(spark, group).items() if before is None or i < before}
        if done:
            return max(done.items())
    return None


def batches(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """Parts that hold every batch (with an id below ``before``) once, oldest first.

    Their number grows with the logarithm of the number of batches.
    """
    if before is None:
        last = last_batch(spark, root)
        before = last[0] + 1 if last else 0
    paths, level, until = [], 0, before
    while until:
        paths = _parts(spark, root, level, range(until // FOLD * FOLD, until)) + paths
        level, until = level + 1, until // FOLD
    return paths


def read_lines(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The lines kept at ``root``, or None if there are none yet."""
    paths = batches(spark, root, before)
    return _lines_at(spark, paths) if paths else None


def _lines_at(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(LINES).parquet(*paths)


def keep_new_lines(raw: DataFrame, root: str, batch_id: int, columns: list[str] = LINE_COLUMNS) -> DataFrame:
    """Keep ``columns`` of the micro-batch's lines that no earlier batch has, typed, and return them.

    The number of files does not depend on that of the uploads; in each file
    lines are sorted by upload (see ``ritma.sources.sales.lines_of_uploads``).
    """
    spark = raw.sparkSession
    fold(spark, root, batch_id, lambda paths: _lines_at(spark, paths).select(*columns).sortWithinPartitions("dataset_id"))
    tasks = raw.count() // TASK_LINES + 1
    lines = distinct_lines(typed_lines(raw).select(*columns), (tasks, *LINE_KEY))
    kept = read_lines(spark, root, before=batch_id)
    if kept is not None:
        lines = lines.join(kept.select("dataset_id", "line_no"), ["dataset_id", "line_no"], "left_anti")
    path = write_batch(lines.sortWithinPartitions("dataset_id"), root, batch_id)
    return _lines_at(spark, [path]).select(*columns)


def _run(lines: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    """Process what has landed, then stop."""
    query = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    query.trigger(availableNow=True).start().awaitTermination()


def run_clean_ingest(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Keep every line once below ``out_dir``."""
    _run(lines, lambda batch, batch_id: keep_new_lines(batch, out_dir, batch_id) and None, checkpoint_dir)


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """Dated lines kept by :func:`run_clean_ingest`."""
    return read_lines(spark, out_dir).where("ts is not null").select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines without a readable date kept by :func:`run_clean_ingest`."""
    lines = read_lines(spark, out_dir).where("ts is null")
    return lines.select("dataset_id", "line_no", "tanggal", "ingested_at")


def stream_series(lines: DataFrame) -> DataFrame:
    """Series rows of typed lines."""
    dated = lines.where(F.col("ts").isNotNull()).select("dataset_id", "line_no", "ts", *MEASURES)
    return (
        long_measures(dated)
        .where(F.col("value").isNotNull())
        .select("dataset_id", "column_name", "line_no", "ts", "value")
    )


def run_daily_totals(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Keep what each micro-batch adds to the days' sums and row counts.

    Late lines add to their own day, however late.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = keep_new_lines(batch, f"{out_dir}/lines", batch_id, SERIES_COLUMNS)
        _add_totals(new, f"{out_dir}/totals", batch_id)

    _run(lines, sink, checkpoint_dir)


def read_daily_totals(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """Current per-day totals kept by :func:`run_daily_totals` (as of the batches below ``before``)."""
    return _summed(spark, batches(spark, f"{out_dir}/totals", before))


def _summed(spark: SparkSession, paths: list[str]) -> DataFrame:
    days = spark.read.parquet(*paths)
    if len(paths) == 1:  # a part holds every day of a series once
        return days
    return days.groupBy(*SERIES, "date").agg(
        F.sum("total").alias("total"), F.sum("row_count").alias("row_count")
    )


def _daily_totals(lines: DataFrame) -> DataFrame:
    """Sums and row counts of typed lines by day and series.

    An upload's measures are summed side by side and become rows only then:
    there are far fewer days of uploads than values.
    """
    days = lines.where("ts is not null").groupBy("dataset_id", F.to_date("ts").alias("date")).agg(
        *[F.sum(m).alias(m) for m in MEASURES], *[F.count(m).alias(f"{m}_rows") for m in MEASURES]
    )
    cells = [x for m in MEASURES for x in (F.lit(m), F.col(m), F.col(f"{m}_rows"))]
    measures = F.stack(F.lit(len(MEASURES)), *cells).alias("column_name", "total", "row_count")
    return days.select("dataset_id", "date", measures).where("row_count > 0").select(*SERIES, "date", "total", "row_count")


def _add_totals(new: DataFrame, root: str, batch_id: int) -> str:
    """Keep what a micro-batch adds to the daily totals."""
    spark = new.sparkSession
    fold(spark, root, batch_id, lambda paths: _summed(spark, paths))
    return write_batch(_daily_totals(new), root, batch_id)


def _renewed_days(earlier: DataFrame | None, added: DataFrame, keys: list[str]) -> DataFrame:
    """Daily totals, with ``added`` counted in, of the groups of ``keys`` that it adds to.

    They are dealt by series, so that nothing done to each series shuffles them again.
    """
    if earlier is None:
        return added.repartition(*SERIES)
    days = earlier.withColumn("_added", F.lit(False)).unionByName(added.withColumn("_added", F.lit(True)))
    days = days.repartition(*SERIES).groupBy(*keys, "date").agg(
        F.sum("total").alias("total"), F.sum("row_count").alias("row_count"), F.max("_added").alias("_added")
    )
    return days.withColumn("_added", F.max("_added").over(Window.partitionBy(*keys))).where("_added").drop("_added")


def run_jump_alerts(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Keep a list of the days whose total jumped unusually far from the day before.

    A micro-batch recomputes the alerts of the series that it touches, so lines
    that arrive late also withdraw alerts that no longer hold.
    """
    spark = lines.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = keep_new_lines(batch, f"{out_dir}/lines", batch_id, SERIES_COLUMNS)
        added = _add_totals(new, f"{out_dir}/totals", batch_id)
        before = batches(spark, f"{out_dir}/totals", batch_id)
        days = _renewed_days(spark.read.parquet(*before) if before else None, spark.read.parquet(added), SERIES)
        days = days.withColumnRenamed("total", "value")
        days = kernel.annotate_bounded(days, SERIES, ["date"], carry=["date"]).where("is_anomaly")
        alerts = days.select(*SERIES, "date", "prev_date", F.col("value").alias("total"), F.col("diff").alias("change"))
        earlier = last_batch(spark, f"{out_dir}/alerts", before=batch_id)
        if earlier:
            touched = spark.read.parquet(added).select(*SERIES).distinct()
            others = spark.read.parquet(earlier[1]).join(touched, SERIES, "left_anti")
            alerts = others.unionByName(alerts)
        write_batch(alerts, f"{out_dir}/alerts", batch_id)

    _run(lines, sink, checkpoint_dir)


def read_jump_alerts(spark: SparkSession, out_dir: str, holidays: DataFrame, ramadan: DataFrame) -> DataFrame:
    """The current alerts of :func:`run_jump_alerts`, with calendar facts that may explain them."""
    alerts = spark.read.parquet(last_batch(spark, f"{out_dir}/alerts")[1])
    alerts = cal.with_ramadan(cal.with_holidays(alerts, holidays), ramadan)
    before = cal.holiday_dates(holidays).select(F.col("date").alias("prev_date"), F.lit(True).alias("_prev_holiday"))
    return alerts.join(before, "prev_date", "left").select(
        *SERIES, "date", "prev_date", "total", "change",
        (~cal.is_weekend("date") & ~F.col("is_holiday")).alias("is_working_day"),
        (~cal.is_weekend("prev_date") & F.col("_prev_holiday").isNull()).alias("prev_is_working_day"),
        F.coalesce("holiday_name", F.lit("")).alias("holiday_name"), "is_ramadan",
    )


def run_results_refresh(
    lines: DataFrame,
    work_dir: str,
    checkpoint_dir: str,
    initial_store: DataFrame,
    summarize: Callable[[Split], DataFrame],
) -> None:
    """Keep every series' full-mode summary current as lines stream in.

    Per micro-batch: keep its lines, recompute the series of the uploads it
    touched from all their lines so far (``summarize`` maps series rows, split
    by upload size, to one row per series with the stored-result metrics), and
    merge them into the stored results of the batch before.
    """
    spark = lines.sparkSession
    lines_dir, summaries_dir, store_dir = (f"{work_dir}/{p}" for p in ("lines", "summaries", "store"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = keep_new_lines(batch, lines_dir, batch_id, SERIES_COLUMNS)
        earlier = read_lines(spark, lines_dir, before=batch_id)
        history = new if earlier is None else new.unionByName(lines_of_uploads(earlier.select(*SERIES_COLUMNS), new))
        (small, large), by = deal_by_upload(history)
        series = Split(stream_series(small.repartition(*by)), None if large is None else stream_series(large))
        fresh = summarize(series).withColumn("analysis_mode", F.lit("full"))
        fold(spark, summaries_dir, batch_id, lambda paths: _newest(spark, paths))
        path = write_batch(fresh.withColumn("batch", F.lit(batch_id)), summaries_dir, batch_id)
        before = last_batch(spark, store_dir, before=batch_id)
        current = spark.read.parquet(before[1]) if before else initial_store
        merged = store_ops.merge_results(current, spark.read.parquet(path).drop("batch"), store_ops.run_time())
        write_batch(merged, store_dir, batch_id)

    _run(lines, sink, checkpoint_dir)


def read_current_summaries(spark: SparkSession, work_dir: str) -> DataFrame:
    """The newest summary of every series kept by :func:`run_results_refresh`."""
    return _newest(spark, batches(spark, f"{work_dir}/summaries")).drop("batch")


def _newest(spark: SparkSession, paths: list[str], keys: tuple[str, ...] = tuple(SERIES)) -> DataFrame:
    """The rows that the last batch to report on each group of ``keys`` wrote."""
    rows = spark.read.parquet(*paths)
    if len(paths) == 1:  # a part holds one report on each group
        return rows
    newest = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return rows.withColumn("_rank", F.rank().over(newest)).where("_rank = 1").drop("_rank")


def read_store(spark: SparkSession, work_dir: str) -> DataFrame:
    """The stored results after the last micro-batch."""
    return spark.read.parquet(last_batch(spark, f"{work_dir}/store")[1])


def run_report_refresh(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, report: Callable[[DataFrame], DataFrame]
) -> None:
    """Keep a report on every series and year current as lines stream in, however late.

    ``report`` maps daily totals (``dataset_id, column_name, date, total,
    row_count``) to rows with at least ``dataset_id, column_name, year`` and may
    look at one series and year at a time.  A micro-batch reports anew on the
    series and years that it adds lines to.  It reads the days of those years
    only, and no earlier lines but their keys.
    """
    spark = lines.sparkSession
    days_dir, reports_dir = f"{out_dir}/days", f"{out_dir}/reports"

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = keep_new_lines(batch, f"{out_dir}/lines", batch_id, SERIES_COLUMNS)
        days = _daily_totals(new).withColumn("year", F.year("date"))
        fold(spark, days_dir, batch_id, lambda paths: _days_at(spark, paths), ("year",))
        added = write_batch(days, days_dir, batch_id, ("year",))
        new_days = spark.read.schema(DAYS).parquet(added)
        years = [row["year"] for row in new_days.select("year").distinct().collect()]
        before = batches(spark, days_dir, batch_id)
        earlier = _day_rows(spark, before).where(F.col("year").isin(years)) if before else None
        days = _renewed_days(earlier, new_days.where(F.col("year").isin(years)), [*SERIES, "year"])
        fresh = report(days.drop("year"))
        fold(spark, reports_dir, batch_id, lambda paths: _newest(spark, paths, (*SERIES, "year")))
        write_batch(fresh.withColumn("batch", F.lit(batch_id)), reports_dir, batch_id)

    _run(lines, sink, checkpoint_dir)


def _day_rows(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The daily totals of some parts, one below the other."""
    return reduce(DataFrame.unionByName, [spark.read.schema(DAYS).parquet(path) for path in paths])


def _days_at(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Daily totals of some parts added up."""
    return _day_rows(spark, paths).groupBy(*SERIES, "year", "date").agg(
        F.sum("total").alias("total"), F.sum("row_count").alias("row_count")
    )


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current report on every series and year kept by :func:`run_report_refresh`."""
    return _newest(spark, batches(spark, f"{out_dir}/reports"), (*SERIES, "year")).drop("batch")
