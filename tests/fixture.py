"""A tiny hand-made set of raw tables covering the awkward cases.

All stations, places and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

T = "01-09-2026 10:00:00"


def _rec(state, city, station, lat, lon, last_update, pid, lo, hi, avg):
    return {
        "country": "Testland",
        "state": state,
        "city": city,
        "station": station,
        "latitude": lat,
        "longitude": lon,
        "last_update": last_update,
        "pollutant_id": pid,
        "min_value": lo,
        "max_value": hi,
        "avg_value": avg,
    }


RECORDS = [
    _rec("Delhi", "Delhi", "Alpha", "28.6", "77.2", T, "PM2.5", "60", "140", "100"),
    _rec("Delhi", "Delhi", "Alpha", "28.6", "77.2", T, "NO2", "10", "90", "80"),
    _rec("Delhi", "Delhi", "Beta", "NA", "NA", "2026-09-01 11:00:00", "PM2.5", "70", "95", "80.004"),
    _rec("Bihar", "Patna", "Gamma", "25.6", "85.1", T, "PM10", "NA", "NA", "NA"),
    _rec("Bihar", "Patna", None, "25.6", "85.1", T, "PM10", "1", "999", "500"),
    _rec("Bihar", "Patna", "Gamma", "25.6", "85.1", T, None, "1", "999", "500"),
    _rec("Kerala", "Kochi", "Kappa", "9.9", "76.3", "junk", "CO", "5", "30", "20"),
    _rec("Kerala", "Kochi", None, None, None, T, None, "1", "2", "1"),
]


def _doc(records):
    return json.dumps({"title": "test feed", "total": len(records), "count": len(records), "records": records}, indent=2)


def landing_rows():
    base = "feed_raw/year=2026/month=09/day=01/"
    t0 = dt.datetime(2026, 9, 1, 10, 30)
    return [
        (base + "aq_feed_20260901_103000_n00.json", t0, _doc(RECORDS)),
        (base + "aq_feed_20260901_113000_n00.json", t0 + dt.timedelta(hours=1), _doc(RECORDS[:1])),
        (base + "aq_feed_20260901_123000_n00.json", t0 + dt.timedelta(hours=2), _doc([])),
        # Truncated text, then a rewrite of the first path that must be ignored.
        (base + "aq_feed_20260901_133000_n00.json", t0 + dt.timedelta(hours=3), '{"title": "cut', ),
        (base + "aq_feed_20260901_103000_n00.json", t0 + dt.timedelta(days=1), _doc(RECORDS[:2])),
    ]


ARCHIVE_FILES = {
    "archive/d1/DL001.csv": [
        "From Date,PM2.5 (ug/m3),PM10 (ug/m3),NO2 (ug/m3),CO (mg/m3),Ozone (ug/m3),SO2 (ug/m3)",
        "2020-01-01 00:00:00,50,90,,1.5,,7",
        "2020-01-01 01:00:00,70,,,,,8",
        "2020-01-01 02:00:00,,,,,,9",
    ],
    "archive/d1/BR001.csv": ["From Date,CO (mg/m3),PM2.5 (ug/m3)", "2020-02-01 00:00:00,2,120"],
    "archive/d1/ZZ999.csv": ["From Date,PM2.5 (ug/m3)", "2020-03-01 00:00:00,33"],
}

REGISTRY = [
    ("DL001", "Delhi", "Delhi", "Alpha"),
    ("BR001", "Bihar", "Patna", "Omega"),
    ("KL001", "Kerala", "Kochi", "Kappa"),
]


def write_fixture(spark, folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    landing = [(p, t, len(c.encode()), c) for p, t, c in landing_rows()]
    spark.createDataFrame(
        landing, "path string, modification_time timestamp_ntz, length bigint, content string"
    ).write.mode("overwrite").parquet(f"{folder}/landing_files.parquet")
    landed = dt.datetime(2024, 1, 1)
    lines = [(p, i, line, landed) for p, ls in ARCHIVE_FILES.items() for i, line in enumerate(ls)]
    spark.createDataFrame(
        lines, "file_path string, line_no bigint, line string, landed_at timestamp_ntz"
    ).write.mode("overwrite").parquet(f"{folder}/archive_lines.parquet")
    reg = [(k, s, c, n, "archive/station_info/stations.csv", dt.datetime(2023, 1, 1)) for k, s, c, n in REGISTRY]
    spark.createDataFrame(
        reg,
        "file_name string, state string, city string, station_location string, source_file string, landed_at timestamp_ntz",
    ).write.mode("overwrite").parquet(f"{folder}/station_registry.parquet")
    return folder
