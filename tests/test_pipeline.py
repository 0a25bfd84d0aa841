"""The all-layers refresh on the hand-made fixture, run twice."""

from __future__ import annotations

import datetime as dt
import os

from airlayer.plans.conformed import conformed_station_readings
from airlayer.streaming import archive as arch
from airlayer.streaming import live
from airlayer.streaming.facts import CLEAN_FACTS, refresh_clean_facts
from airlayer.streaming.pipeline import (
    Arrivals,
    layer_profiles,
    layer_row_counts,
    read_layer_table,
    refresh_all,
)
from airlayer.streaming.store import LayerStore
from tests.fixture import RECORDS, _doc, write_fixture


def test_refresh_all_layers_twice(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path / "raw"))
    store = LayerStore(str(tmp_path / "layers"))

    def arrivals():
        return Arrivals(
            live.listing_stream(spark, f"{folder}/landing_files.parquet"),
            arch.lines_stream(spark, f"{folder}/archive_lines.parquet"),
            arch.registry_stream(spark, f"{folder}/station_registry.parquet"),
        )

    refresh_all(spark, arrivals(), store)
    first = {r["table_name"]: r["row_count"] for r in layer_row_counts(spark, store).collect()}
    assert first["bronze_live"] == 4
    assert first["silver_live"] == 6
    assert first["silver_archive"] == 6
    assert first["gold_unified_telemetry"] == 12
    assert first["gold_critical_alerts"] == 3
    assert first["bronze_stations"] == 3
    # A second run with nothing new adds nothing to the append layers.
    refresh_all(spark, arrivals(), store)
    second = {r["table_name"]: r["row_count"] for r in layer_row_counts(spark, store).collect()}
    assert second == first
    profiles = {r["table_name"]: r for r in layer_profiles(spark, store).collect()}
    assert len(profiles) == 14 and all(r["table_comment"] for r in profiles.values())
    assert profiles["silver_live"]["layer"] == "silver"
    assert profiles["gold_unified_telemetry"]["row_count"] == 12
    for name, row in profiles.items():
        assert spark.table(store.named(name)).count() == row["row_count"]

    pairs = {r["station"]: (r["latitude"], r["longitude"]) for r in read_layer_table(spark, store, "geography_dimension").collect()}
    assert pairs == {"Alpha": (28.6, 77.2), "Gamma": (25.6, 85.1), "Kappa": (9.9, 76.3)}
    filled = read_layer_table(spark, store, "backfill_coordinates")
    assert filled.count() == 12
    assert filled.filter("station = 'Alpha' and latitude is null").count() == 0
    corrupt = read_layer_table(spark, store, "corrupt_landing_files").collect()
    assert [r["path"][-20:] for r in corrupt] == ["0901_133000_n00.json"]

    want = sorted(conformed_station_readings(spark, folder).collect(), key=str)
    for _ in range(2):
        refresh_clean_facts(spark, store)
        assert sorted(spark.table(store.named(CLEAN_FACTS)).drop("observation_date").collect(), key=str) == want


def files_by_day(spark, table: str, day: str) -> dict:
    rows = spark.table(table).selectExpr(day, "_metadata.file_path").distinct().collect()
    return {r[0]: {os.path.basename(x[1]) for x in rows if x[0] == r[0]} for r in rows}


def test_a_new_day_replaces_only_that_day(spark, tmp_path):
    folder, store = write_fixture(spark, str(tmp_path / "raw")), LayerStore(str(tmp_path / "layers"))
    landing = f"{folder}/landing_files.parquet"

    def run():
        refresh_all(spark, Arrivals(
            live.listing_stream(spark, landing), arch.lines_stream(spark, f"{folder}/archive_lines.parquet"),
            arch.registry_stream(spark, f"{folder}/station_registry.parquet"),
        ), store)

    def land(name: str, **changes):
        text = _doc([{**RECORDS[0], "last_update": "05-09-2026 09:00:00", **changes}])
        row = (f"feed_raw/year=2026/month=09/day=05/aq_feed_{name}.json", dt.datetime(2026, 9, 5, 10), len(text), text)
        spark.createDataFrame([row], live.LISTING_SCHEMA).write.mode("append").parquet(landing)

    run()
    tables = {"gold_city_daily_summary": "date", "gold_station_daily": "date", "gold_unified_telemetry": "observation_date"}
    before = {t: files_by_day(spark, store.named(t), day) for t, day in tables.items()}
    land("20260905_093000_n00")
    run()
    new = dt.date(2026, 9, 5)
    for table, day in tables.items():
        after = files_by_day(spark, store.named(table), day)
        assert new in after and new not in before[table]
        assert {d: f for d, f in after.items() if d != new} == before[table]
    assert spark.table(store.named("gold_critical_alerts")).count() == 4

    # The station moves: its rows without coordinates follow on their own days, others' days stay.
    filled = store.named("backfill_coordinates")
    before = files_by_day(spark, filled, "observation_date")
    land("20260905_103000_n00", latitude="30", longitude="80", last_update="05-09-2026 10:00:00")
    run()
    archive = spark.table(filled).where("station = 'Alpha' and source_file is null")
    assert {(r["latitude"], r["longitude"]) for r in archive.collect()} == {(30.0, 80.0)}
    after = files_by_day(spark, filled, "observation_date")
    assert after[dt.date(2020, 2, 1)] == before[dt.date(2020, 2, 1)] and after[dt.date(2020, 1, 1)] != before[dt.date(2020, 1, 1)]
