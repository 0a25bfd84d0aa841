"""Column functions: number and time parsing, rounding, path keys."""

from __future__ import annotations

import datetime as dt
import math
import re

from pyspark.sql import functions as F

from airlayer.functions import (
    file_key,
    landing_keys,
    parse_measure,
    parse_time,
    partition_value,
    poll_time_from_name,
    round_half_up,
)
from airlayer.functions.names import fold_name


def _one_col(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_parse_measure_accepts_numbers_only(spark):
    got = _one_col(spark, [" 12 ", "12e0", "1e2", "12.0", "-999", ".5", "NA", "", None, "--", "12d", "0x1p3", "1,5"], parse_measure)
    assert got[:6] == [12.0, 12.0, 100.0, 12.0, -999.0, 0.5]
    assert got[6:] == [None] * 7


def test_parse_measure_keeps_nan(spark):
    (v,) = _one_col(spark, ["NaN"], parse_measure)
    assert math.isnan(v)


def test_parse_time_formats_and_strictness(spark):
    got = _one_col(
        spark,
        ["01-09-2026 10:00:00", "2026-09-01 11:00:00", "4-3-2026 5:00:00", "31-02-2026 05:00:00", "junk", "01/09/2026 10:00"],
        lambda c: parse_time(c),
    )
    assert got[0] == dt.datetime(2026, 9, 1, 10, 0)
    assert got[1] == dt.datetime(2026, 9, 1, 11, 0)
    assert got[2:] == [None] * 4


def test_round_half_up_on_decimal_value(spark):
    got = _one_col(spark, [0.125, 2.675, 80.004, -1.005, None], round_half_up, "double")
    assert got == [0.13, 2.68, 80.0, -1.01, None]
    (nan,) = _one_col(spark, [float("nan")], round_half_up, "double")
    assert math.isnan(nan)


def test_file_key_removes_every_csv_case_sensitively(spark):
    got = _one_col(
        spark, ["archive/d1/DL001.csv", "archive/d2/a.csv.b.csv", "archive/d3/X1.CSV", "archive/d4/a b.csv"], file_key
    )
    assert got == ["DL001", "a.b", "X1.CSV", "a b"]


def test_landing_path_keys(spark):
    path = "feed_raw/year=2026/month=01/day=02/aq_feed_20260102_093101_n00.json"
    df = spark.createDataFrame([(path, dt.datetime(2026, 1, 2, 9, 31, 16))], "p string, t timestamp_ntz")
    keys = landing_keys("t")
    row = df.select(
        partition_value("p", "month").alias("m"),
        poll_time_from_name("p").alias("poll"),
        *[c.alias(k) for k, c in keys.items()],
    ).first()
    assert row["m"] == "01"
    assert row["poll"] == dt.datetime(2026, 1, 2, 9, 31, 1)
    assert (row["year"], row["month"], row["day"], row["file_stamp"]) == ("2026", "01", "02", "20260102_093116")


def test_strict_double_fails_on_text(spark):
    import pytest

    from airlayer.functions import strict_double

    assert _one_col(spark, [" 12 ", "1e2", None], strict_double) == [12.0, 100.0, None]
    with pytest.raises(Exception, match="not a number"):
        _one_col(spark, ["12", "NA"], strict_double)


def test_fold_name_trims_all_white_space_without_a_pattern(spark):
    spaces = [c for c in map(chr, range(0xD800)) if re.match(r"\s", c) and not "\x1c" <= c <= "\x1f"]
    assert len(spaces) == 25
    assert _one_col(spark, [f"{c}{c}Old Town{c}" for c in spaces], fold_name) == ["old town"] * 25
    assert _one_col(spark, ["", " ", None, "\x1cA"], fold_name) == ["", "", None, "\x1ca"]
    # A pattern would be searched for in every name of every reading.
    assert "regexp" not in str(fold_name(F.col("x")))
