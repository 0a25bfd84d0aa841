"""Hand-made inputs (made up for these tests) with the rows they must give."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from airlayer.sources.files import station_file_rows
from airlayer.sources.landing import json_object
from airlayer.streaming import archive as arch


@pytest.mark.parametrize(
    ("text", "valid"),
    [
        ('{"a": 1}', True), (' {"a": [1, {"b": "}"}]}\n', True), ("{}", True),
        ('{"a":1} junk}', False), ('{"a":1} {"b":2}', False), ('{"a":1},{"b":2}', False),
        ('{"a":1},"end",{"b":1}', False), ('{"a":', False), ("[1]", False), ("", False),
    ],
)
def test_exactly_one_json_object(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(json_object(F.col("t")).isNotNull())
    assert row.first()[0] is valid


def test_station_files_are_read_by_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("file_name,state,city,station_location\nk1,S,C,\"Park, East\"\n")
    (tmp_path / "b.csv").write_text("city,agency,file_name,station_location ,state\nC2,Board,k2,Hill,S2\n\n")
    want = {("k1", "S", "C", "Park, East", ()), ("k2", "S2", "C2", "Hill", (("agency", "Board"),))}

    def seen(df):
        names = ("file_name", "state", "city", "station_location")
        return {(*(r[n] for n in names), tuple(sorted(r["other_columns"].items()))) for r in df.collect()}

    assert seen(station_file_rows(spark, str(tmp_path))) == want
    stream = arch.station_folder_stream(spark, str(tmp_path))
    query = stream.writeStream.format("memory").queryName("stations_read").trigger(availableNow=True).start()
    query.awaitTermination()
    assert seen(spark.table("stations_read")) == want
