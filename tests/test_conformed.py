"""The clean fact table, what is built on it, and the accounts of all input files."""

from __future__ import annotations

import datetime as dt

import pytest

from airlayer.plans import archive, conformed, reconciliation
from airlayer.sources.raw import read_raw
from airlayer.sources.stations import station_details
from tests.conftest import scale_dir

READING = (
    "state string, city string, station string, latitude double, longitude double, "
    "pollutant_id string, observation_time timestamp, pollutant_avg double"
)


def test_rows_of_one_reading_are_brought_together_once(spark):
    rows = spark.createDataFrame([("S", "C", "Alpha", None, None, "CO", dt.datetime(2026, 1, 5, 10), 2.0)], READING)
    plan = conformed.conform(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_variants_repeats_and_fill_values_are_resolved(spark):
    t = dt.datetime(2026, 1, 5, 10)
    rows = [
        ("Delhi", "Delhi", " Alpha", None, None, "CO", t, 2.0),
        ("DELHI", "Delhi ", "alpha", 28.0, 77.0, "CO", t, 4.0),
        ("Delhi", "Delhi", "Alpha", None, None, "CO", t, 4.0),
        ("Delhi", "Delhi", "Alpha", 29.0, None, "CO", t, -999.0),
        ("Delhi", "Delhi", "Alpha", 30.0, 70.0, "CO", None, 9.0),
        (None, "Delhi", "Alpha", None, None, "CO", t, 7.0),
        ("Delhi", "Delhi", "Alpha", None, None, "NO2", t, float("nan")),
    ]
    got = conformed.conform(spark.createDataFrame(rows, READING)).collect()
    assert sorted(((r["state"], r["station"], r["latitude"], r["pollutant_avg"], r["reading_count"]) for r in got), key=str) == [
        ("delhi", "alpha", 28.0, 3.0, 3),
        (None, "alpha", None, 7.0, 1),
    ]


def test_history_is_the_same_month_of_earlier_years(spark):
    days = [((2020, 1, 1), 10.0), ((2020, 1, 2), 30.0), ((2020, 2, 1), 99.0), ((2021, 1, 9), 20.0), ((2022, 1, 1), 30.0)]
    rows = [("S", "C", "A", None, None, "CO", dt.datetime(*day, 5), level) for day, level in days]
    got = conformed.compare_with_history(spark.createDataFrame(rows, READING)).orderBy("date").collect()
    assert [(r["history_days"], r["history_avg"], r["pct_below"]) for r in got] == [
        (0, None, None), (0, None, None), (0, None, None), (2, 20.0, 50.0), (3, 20.0, pytest.approx(200 / 3)),
    ]


def test_hotspots_match_the_formula(spark):
    # Cells (10, 20) and (12, 22) touch; (40, 60) lies apart and below zero is floored.
    places = [(11.0, 21.0, 90.0), (12.5, 23.0, 70.0), (41.0, 61.0, 10.0), (-0.5, -3.0, 20.0), (float("nan"), 1.0, 500.0)]
    rows = [("S", "C", str(i), lat, lon, "CO", dt.datetime(2026, 3, 4), level) for i, (lat, lon, level) in enumerate(places)]
    got = {(r["lat_cell"], r["lon_cell"]): r for r in conformed.find_hotspots(spark.createDataFrame(rows, READING)).collect()}
    assert set(got) == {(10, 20), (12, 22), (40, 60), (-2, -4)}
    levels = [90.0, 70.0, 10.0, 20.0]
    mean = sum(levels) / 4
    spread = (sum((x - mean) ** 2 for x in levels) / 4) ** 0.5
    for cell, k, near in (((10, 20), 2, 160.0), ((40, 60), 1, 10.0)):
        assert got[cell]["hot_score"] == pytest.approx((near - k * mean) / (spread * (k * (4 - k) / 3) ** 0.5))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_reading_is_accounted_for(spark, scale):
    accounts = reconciliation.source_reconciliation(spark, scale_dir(scale))
    assert reconciliation.unaccounted_files(accounts).isEmpty()
    stored = accounts.where("source = 'archive'").agg({"silver_rows": "sum"}).first()[0]
    assert stored == archive.silver_archive(spark, scale_dir(scale)).count()


def test_late_stations_complete_the_silver_table(spark):
    raw = read_raw(spark, scale_dir("sf0.001"))
    columns = [c for c in archive.SILVER_ARCHIVE_COLUMNS if c != "silver_processed_at"]
    seen = archive.silver_from_lines(raw.archive, raw.registry, as_of=True).select(columns)
    missed = archive.archive_late_station_repair(spark, scale_dir("sf0.001")).select(columns)
    every = archive.silver_archive(spark, scale_dir("sf0.001")).select(columns)
    both = seen.union(missed)
    assert both.exceptAll(every).isEmpty() and every.exceptAll(both).isEmpty()


def test_station_files_are_read_by_header_name(spark):
    lines = [
        ("a.csv", 0, "file_name,state,city,station_location"),
        ("a.csv", 1, 'K1,S,,"Main ""Old"" Road, West"'),
        ("a.csv", 2, "  "),
        ("b.csv", 0, "city ,agency,file_name,station_location,site_type,state"),
        ("b.csv", 1, "C,EPB,K2,Hill,urban,S,surplus"),
        ("b.csv", 2, ",,K3"),
        ("c.csv", 1, "no,header"),
    ]
    got = station_details(spark.createDataFrame(lines, "file_path string, line_no long, line string")).collect()
    assert sorted((tuple(r) for r in got), key=str) == [
        ("a.csv", 1, "K1", "S", None, 'Main "Old" Road, West', []),
        ("b.csv", 1, "K2", "S", "C", "Hill", ["agency=EPB", "site_type=urban"]),
        ("b.csv", 2, "K3", None, None, None, []),
        ("c.csv", 1, None, None, None, None, []),
    ]
