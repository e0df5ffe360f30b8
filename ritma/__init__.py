"""ritma: calendar-aware time-series analytics for uploaded sales data, on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation that analyses
all uploads and all measures in one Spark job.  Series are keyed by
``(dataset_id, column_name)`` and ordered by ``(ts, line_no)``.
"""

__version__ = "0.1.0"
