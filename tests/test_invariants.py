"""Counting invariants between layers, on the smallest table set and the odd one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airlayer.plans import archive, audits, gold, live
from airlayer.plans.live import bronze_live, readings_from_bronze
from tests.conftest import scale_dir


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return scale_dir(request.param)


def test_exploded_rows_equal_summed_array_sizes(spark, folder):
    readings = readings_from_bronze(bronze_live(spark, folder)).count()
    sizes = audits.skip_empty_payloads(spark, folder).agg(F.sum("record_count")).first()[0] or 0
    assert readings == sizes


def test_union_rows_equal_the_inputs(spark, folder):
    assert gold.gold_unified_telemetry(spark, folder).count() == (
        live.silver_live(spark, folder).count() + archive.silver_archive(spark, folder).count()
    )


def test_backfill_keeps_row_count(spark, folder):
    assert gold.backfill_coordinates(spark, folder).count() == gold.gold_unified_telemetry(spark, folder).count()


def test_rules_account_for_every_reading(spark, folder):
    report = {r["rule"]: r for r in live.silver_live_quality_report(spark, folder).collect()}
    total = readings_from_bronze(bronze_live(spark, folder)).count()
    assert all(r["passed"] + r["failed"] == total for r in report.values())


def test_bronze_keeps_fields_added_later(spark):
    from airlayer.operators.reshape import READING_COLUMNS
    from airlayer.sources.landing import bronze_documents

    # Made-up documents: the later one adds a top-level and a record field.
    old = '{"title": "t", "records": [{"station": "A", "pollutant_id": "CO", "avg_value": "1"}]}'
    new = '{"title": "t", "version": "2", "records": [{"station": "A", "pollutant_id": "CO", "avg_value": "2", "unit": "mg"}]}'
    listing = spark.createDataFrame(
        [("a.json", "2026-01-01 00:00:00", len(old), old), ("b.json", "2026-06-01 00:00:00", len(new), new)],
        "path string, modification_time string, length bigint, content string",
    ).withColumn("modification_time", F.to_timestamp_ntz("modification_time"))
    bronze = bronze_documents(listing)
    got = {
        r["source_file"]: (r["version"], r["unit"])
        for r in bronze.select(
            "source_file",
            F.try_variant_get("document", "$.version", "string").alias("version"),
            F.try_variant_get("document", "$.records[0].unit", "string").alias("unit"),
        ).collect()
    }
    assert got == {"a.json": (None, None), "b.json": ("2", "mg")}
    silver = live.silver_from_bronze(bronze)
    assert [c for c in silver.columns][: len(READING_COLUMNS)] == list(READING_COLUMNS)
    assert sorted(r["pollutant_avg"] for r in silver.collect()) == [1.0, 2.0]
