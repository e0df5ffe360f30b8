"""Profiling and ingestion jobs against their expected-result SQL."""

import pytest

from ritma.plans import ingest, profiling
from tests.compare import assert_same_rows

CASES = [
    (profiling.detect_date_columns, profiling.DETECT_DATE_COLUMNS_SQL),
    (profiling.numeric_measures, profiling.NUMERIC_MEASURES_SQL),
    (profiling.dataset_profile, profiling.DATASET_PROFILE_SQL),
    (profiling.cleaning_report, profiling.CLEANING_REPORT_SQL),
    (profiling.auto_overview, profiling.AUTO_OVERVIEW_SQL),
    (ingest.workbook_sheets, ingest.WORKBOOK_SHEETS_SQL),
    (ingest.workbook_scan, ingest.WORKBOOK_SCAN_SQL),
    (ingest.csv_ingest, ingest.CSV_INGEST_SQL),
    (ingest.all_uploads_ingest, ingest.ALL_UPLOADS_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sql, sf_small)


def test_csv_ingest_rerun_gives_same_table(spark, sf_small, tmp_path):
    out = str(tmp_path / "landed")
    first = ingest.csv_ingest(spark, sf_small, out_dir=out)
    second = ingest.csv_ingest(spark, sf_small, out_dir=out)
    assert first.exceptAll(second).count() == 0
    assert second.exceptAll(first).count() == 0


def test_auto_overview_statuses(spark, sf_small):
    rows = profiling.auto_overview(spark, sf_small).collect()
    assert rows
    for r in rows:
        assert r["status"] in ("ok", "no_date", "no_measure")
        if r["status"] == "ok":
            assert r["date_col"] and r["measure"] and r["count"] >= 0
        else:
            assert r["count"] is None
