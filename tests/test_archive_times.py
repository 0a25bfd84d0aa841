"""Archive times are read in Spark's own notation, which needs no formatter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airlayer.streaming.quarantine import quarantine_lines
from airlayer.streaming.typed import typed


def test_typed_cells(spark):
    assert "to_timestamp" not in str(typed(F.col("x"), "timestamp"))
    cells = [" 2016-02-29 05:00:00 ", "2015-02-29 05:00:00", "2016-02-29", "2016-02-29 24:00:00", "NA"]
    rows = spark.createDataFrame([(c,) for c in cells], "x string").select(typed(F.col("x"), "timestamp")).collect()
    assert [r[0] for r in rows] == [dt.datetime(2016, 2, 29, 5), None, None, None, None]


def test_quarantined_lines(spark):
    lines = ["From Date,NO2 (ug/m3)", "2016-02-29 05:00:00,1", "2015-02-29 05:00:00,1", "2016-02-29 05:00:00"]
    found = quarantine_lines(spark.createDataFrame(
        [("a/s.csv", n, line, dt.datetime(2024, 1, 1)) for n, line in enumerate(lines)],
        "file_path string, line_no long, line string, landed_at timestamp",
    ))
    assert "to_timestamp" not in found._jdf.queryExecution().analyzed().toString()
    assert sorted((r["line_no"], r["reason"]) for r in found.collect()) == [(2, "bad_time"), (3, "cell_count")]
