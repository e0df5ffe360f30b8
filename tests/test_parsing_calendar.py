"""Cell parsing, calendar flags and size-checked lookups."""

import datetime as dt

from pyspark.sql import functions as F

from ritma.functions import calendar as cal
from ritma.functions.parsing import clean_double, parse_date_text, parse_decimal_text, round_half_up


def test_date_text(spark):
    cases = {
        " 2024-01-05 ": dt.datetime(2024, 1, 5),
        "4/1/2025": dt.datetime(2025, 4, 1),
        "04/01/2025": dt.datetime(2025, 4, 1),
        "2024-01-05 13:04:05": dt.datetime(2024, 1, 5, 13, 4, 5),
        "2024-02-29": dt.datetime(2024, 2, 29),
        "31/12/2024": None,
        "2024-13-45": None,
        "2024-02-30": None,
        "2023-02-29": None,
        "2024-1-5": None,
        "#REF!": None,
        "TOTAL": None,
        "": None,
        "   ": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_date_text("t").alias("ts")).collect()}
    assert got == cases


def test_decimal_text_and_nan(spark):
    cases = {" 54 ": 54.0, "54.0": 54.0, "-3": -3.0, "n/a": None, "-": None, "1.234,5": None,
             "12 pcs": None, "NaN": None, "": None, None: None, "Infinity": None}
    df = spark.createDataFrame([(k,) for k in cases], "q string")
    got = {r["q"]: r["v"] for r in df.select("q", parse_decimal_text("q").alias("v")).collect()}
    assert got == cases
    nums = spark.createDataFrame([(1.5,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in nums.select(clean_double("x")).collect()] == [1.5, None, None]


def test_round_half_up(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (-0.125,), (1.005,)], "x double")
    got = [r[0] for r in df.select(round_half_up(F.col("x"), 2)).collect()]
    assert got[1] == 0.13 and got[2] == -0.12


def test_calendar_flags_keep_rows(spark):
    # Invented holiday rows for the test: one date with two names, one on a Saturday.
    holidays = spark.createDataFrame(
        [(dt.date(2024, 3, 11), "B"), (dt.date(2024, 3, 11), "A"), (dt.date(2024, 3, 16), "C")],
        "holiday_date date, holiday_name string")
    ramadan = spark.createDataFrame([(1445, dt.date(2024, 3, 11), dt.date(2024, 4, 9))],
                                    "hijri_year int, start_date date, end_date date")
    rows = [(i, dt.datetime(2024, 3, 8) + dt.timedelta(days=i)) for i in range(10)] + [(99, dt.datetime(2024, 3, 11, 9))]
    df = spark.createDataFrame(rows, "line_no long, ts timestamp_ntz")
    out = {r["line_no"]: r for r in cal.enrich_calendar(df, holidays, ramadan).collect()}
    assert len(out) == len(rows)
    assert out[3]["holiday_name"] == "A, B" and out[3]["is_holiday"] and not out[3]["is_working_day"]
    assert out[99]["holiday_name"] == "A, B"
    assert out[1]["is_weekend"] and out[2]["is_weekend"] and not out[1]["is_working_day"]
    assert out[8]["is_holiday"] and out[8]["is_weekend"]
    assert out[4]["is_working_day"] and out[4]["is_ramadan"] and not out[2]["is_ramadan"]
    assert out[0]["holiday_name"] == ""
    parts = cal.date_parts("ts")
    row = df.where("line_no = 0").select(*[v.alias(k) for k, v in parts.items()]).first()
    assert (row["year"], row["month"], row["day"], row["days_in_month"]) == (2024, 3, 8, 31)
    assert df.select(cal.month_name("ts")).first()[0] == "March"


def test_working_days_only(spark):
    holidays = spark.createDataFrame([(dt.date(2024, 1, 1), "New year")], "holiday_date date, holiday_name string")
    df = spark.createDataFrame([(dt.datetime(2024, 1, d),) for d in range(1, 8)], "ts timestamp_ntz")
    kept = sorted(r[0].day for r in cal.working_days_only(df, holidays).collect())
    assert kept == [2, 3, 4, 5]
