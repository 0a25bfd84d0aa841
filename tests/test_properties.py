"""Property checks of text parsing against plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airlayer.functions import parse_measure, parse_time

_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_measure(text):
    if text is None:
        return None
    t = text.strip(" ")
    if t == "NaN":
        return "NaN"
    if _NUMBER.fullmatch(t):
        return float(t)
    return None


def expected_time(text):
    if text is None:
        return None
    for pattern, fmt in ((r"\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}", "%d-%m-%Y %H:%M:%S"),
                         (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S")):
        if re.fullmatch(pattern, text, flags=re.ASCII):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                continue
    return None


measure_text = st.one_of(
    st.none(),
    st.sampled_from(["NA", "", " ", "NaN", "--", "12d", "inf", "1e2", " 12 ", "-999", ".5", "5."]),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(lambda x: f"{x}"),
    st.integers(-10**6, 10**6).map(lambda x: f"  {x} "),
    st.text(alphabet="0123456789.eE+- aN", max_size=8),
)

time_text = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)).map(
        lambda d: d.strftime("%d-%m-%Y %H:%M:%S")
    ),
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)).map(
        lambda d: d.strftime("%Y-%m-%d %H:%M:%S")
    ),
    st.tuples(st.integers(0, 39), st.integers(0, 19), st.integers(1999, 2031), st.integers(0, 29)).map(
        lambda t: f"{t[0]}-{t[1]}-{t[2]} {t[3]}:00:00"
    ),
    st.sampled_from(["31-02-2026 05:00:00", "4-3-2026 5:00:00", "NA", "--", "01/09/2026 10:00", "2016-13-01 00:00:00"]),
)


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


@settings(max_examples=5, deadline=None)
@given(st.lists(measure_text, min_size=1, max_size=60))
def test_parse_measure_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [_norm(r[0]) for r in df.select(parse_measure(F.col("x"))).collect()]
    assert got == [expected_measure(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(time_text, min_size=1, max_size=60))
def test_parse_time_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(parse_time(F.col("x"))).collect()]
    assert got == [expected_time(v) for v in values]
