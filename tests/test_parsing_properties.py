"""Generated cell texts: the Spark parsers agree with plain-Python statements of the rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from ritma.functions.parsing import parse_date_text, parse_decimal_text, round_half_up

digits = st.text(alphabet="0123456789", min_size=1, max_size=5)
sep = st.sampled_from(["-", "/", " ", ".", ""])
pad = st.sampled_from(["", " ", "  ", "\t"])


@st.composite
def date_like(draw):
    parts = [draw(digits), draw(sep), draw(digits), draw(sep), draw(digits)]
    if draw(st.booleans()):
        parts += [" ", draw(digits), ":", draw(digits), ":", draw(digits)]
    return draw(pad) + "".join(parts) + draw(pad)


def expected_date(text):
    s = text.strip()
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?", s)
    try:
        if m:
            y, mo, d = int(m[1]), int(m[2]), int(m[3])
            h, mi, se = (int(m[4]), int(m[5]), int(m[6])) if m[4] else (0, 0, 0)
            return dt.datetime(y, mo, d, h, mi, se)
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", s)
        if m:
            return dt.datetime(int(m[3]), int(m[1]), int(m[2]))
    except ValueError:
        return None
    return None


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(date_like(), min_size=50, max_size=150))
def test_date_parser_matches_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_date_text("t").alias("ts")).collect()}
    for t in texts:
        assert got[t] == expected_date(t), t


def test_white_space_and_second_sixty(spark):
    texts = ["\t2024-01-01", "2024-01-01\n", "2024-01-01 10:00:59", "2024-01-01 10:00:60"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = [r["ts"] for r in df.orderBy("i").select(parse_date_text("t").alias("ts")).collect()]
    day = dt.datetime(2024, 1, 1)
    assert got == [day, day, dt.datetime(2024, 1, 1, 10, 0, 59), None]


def test_rounding_keeps_large_and_infinite_values(spark):
    df = spark.createDataFrame([(1e17,), (float("inf"),), (2.345,), (-2.5,)], "x double")
    got = [r[0] for r in df.select(round_half_up(F.col("x"), 2)).collect()]
    assert got == [1e17, float("inf"), 2.35, -2.5]


number_like = st.one_of(
    st.from_regex(r"\A[ ]{0,2}[+-]?[0-9]{0,4}([.,][0-9]{0,3})?[ ]{0,2}\Z"),
    st.sampled_from(["n/a", "NaN", "-", "12 pcs", "1.234,5", "", " ", "inf", "1e3"]),
)


def expected_number(text):
    s = text.strip()
    if re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", s):
        return float(s)
    return None


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(number_like, min_size=50, max_size=150))
def test_decimal_parser_matches_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_decimal_text("t").alias("v")).collect()}
    for t in texts:
        assert got[t] == expected_number(t), t
