"""Layer tables on the hand-made fixture: counts, rules, alerts, summaries."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from airlayer.operators.quality import LIVE_DROP_RULES
from airlayer.plans import archive, audits, gold, live
from tests.fixture import write_fixture

DAY = dt.date(2026, 9, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


def test_rules_are_counted_before_drops(spark, folder):
    report = {r["rule"]: (r["passed"], r["failed"], r["action"]) for r in live.silver_live_quality_report(spark, folder).collect()}
    assert report == {
        "valid_station": (7, 2, "drop"),
        "valid_pollutant": (7, 2, "drop"),
        "valid_coordinates": (7, 2, "warn"),
    }
    assert set(LIVE_DROP_RULES) == {"valid_station", "valid_pollutant"}


def test_silver_counts(spark, folder):
    assert live.silver_live(spark, folder).count() == 6
    assert archive.silver_archive(spark, folder).count() == 6
    assert gold.gold_unified_telemetry(spark, folder).count() == 12


def test_rewrite_of_ingested_path_is_ignored(spark, folder):
    sources = [r["source_file"] for r in live.silver_live(spark, folder).select("source_file").collect()]
    first = [s for s in sources if s.endswith("103000_n00.json")]
    assert len(first) == 5


def test_alerts_strictly_above_threshold_before_rounding(spark, folder):
    got = sorted((r["station"], r["pollutant_avg"]) for r in gold.gold_critical_alerts(spark, folder).collect())
    assert got == [("Alpha", 100.0), ("Alpha", 100.0), ("Beta", 80.0)]


def test_city_daily_summary(spark, folder):
    rows = {(r["state"], r["date"]): r for r in gold.gold_city_daily_summary(spark, folder).collect()}
    delhi = rows[("Delhi", DAY)]
    assert (delhi["city_daily_avg"], delhi["city_daily_max"], delhi["active_stations_count"]) == (90.0, 140.0, 4)
    bihar = rows[("Bihar", DAY)]
    assert (bihar["city_daily_avg"], bihar["city_daily_max"], bihar["active_stations_count"]) == (None, None, 1)
    kerala = rows[("Kerala", None)]
    assert (kerala["city_daily_avg"], kerala["city_daily_max"]) == (20.0, 30.0)


def test_state_ranking_order(spark, folder):
    got = [(r["rank"], r["state"], r["state_overall_avg"]) for r in gold.gold_state_ranking(spark, folder).collect()]
    assert sorted(got) == [(1, "Delhi", 90.0), (2, "Kerala", 20.0), (3, "Bihar", None)]


def test_archive_join_and_unpivot(spark, folder):
    rows = archive.silver_archive(spark, folder).collect()
    stations = sorted({r["station"] for r in rows})
    assert stations == ["Alpha", "Omega"]
    omega = sorted((r["pollutant_id"], r["pollutant_avg"]) for r in rows if r["station"] == "Omega")
    assert omega == [("CO (mg/m3)", 2.0), ("PM2.5 (ug/m3)", 120.0)]


def test_station_daily_keeps_archive_and_live_apart(spark, folder):
    rows = gold.gold_station_daily(spark, folder).collect()
    alpha_pm = {
        (r["latitude"], r["date"], r["daily_avg"], r["daily_max"])
        for r in rows
        if r["station"] == "Alpha" and r["pollutant_id"].startswith("PM2.5")
    }
    assert alpha_pm == {(28.6, DAY, 100.0, 100.0), (None, dt.date(2020, 1, 1), 60.0, 70.0)}


def test_backfill_fills_archive_coordinates(spark, folder):
    rows = gold.backfill_coordinates(spark, folder).collect()
    assert len(rows) == 12
    alpha_archive = [r for r in rows if r["station"] == "Alpha" and r["source_file"] is None]
    assert len(alpha_archive) == 4 and all(r["latitude"] == 28.6 for r in alpha_archive)
    omega = [r for r in rows if r["station"] == "Omega"]
    assert all(r["latitude"] is None for r in omega)


def test_pollutant_mix_shares(spark, folder):
    mix = {r["pollutant_id"]: r["share_pct"] for r in gold.pollutant_mix(spark, folder).collect()}
    assert mix["PM10"] is None
    assert math.isclose(sum(v for v in mix.values() if v is not None), 100.0, abs_tol=0.05)


def test_corrupt_and_empty_documents(spark, folder):
    corrupt = [r["path"] for r in audits.corrupt_landing_files(spark, folder).collect()]
    assert len(corrupt) == 1 and corrupt[0].endswith("133000_n00.json")
    kept = {r["path"][-20:]: r["record_count"] for r in audits.skip_empty_payloads(spark, folder).collect()}
    assert sorted(kept.values()) == [1, 8]


def test_unmatched_and_unused_keys(spark, folder):
    assert [r["file_key"] for r in audits.unmatched_archive_files(spark, folder).collect()] == ["ZZ999"]
    assert [r["file_name"] for r in audits.stations_without_readings(spark, folder).collect()] == ["KL001"]


def test_odd_record_elements_do_not_cost_their_neighbours(spark):
    from pyspark.sql import functions as F

    from airlayer.operators.reshape import explode_records, flatten_record
    from airlayer.sources.landing import json_object

    # Made-up documents: one odd element (a bare string) and one field holding an object.
    docs = spark.createDataFrame(
        [
            ('{"records": [{"station": "A", "pollutant_id": "CO"}, "oops", null]}',),
            ('{"records": [{"station": {"id": 1}, "pollutant_id": "NO2"}, {"station": "B", "avg_value": 7}]}',),
        ],
        "content string",
    ).withColumn("document", json_object(F.col("content")))
    rows = flatten_record(explode_records(docs), keep=("record_pos",)).collect()
    got = sorted(((r["record_pos"], r["station"], r["pollutant_id"], r["avg_value"]) for r in rows), key=str)
    assert got == [
        (0, "A", "CO", None),
        (0, '{"id":1}', "NO2", None),
        (1, "B", None, "7"),
        (1, None, None, None),
        (2, None, None, None),
    ]
