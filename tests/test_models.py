"""Queries without a fixed answer, checked by held-out accuracy and invariants."""

from __future__ import annotations

from pyspark.sql import functions as F

from airlayer.plans import clusters, forecast, imputation
from tests.conftest import scale_dir


def test_imputation_beats_station_mean_on_held_out_hours(spark):
    out = imputation.archive_gap_imputation(spark, scale_dir("sf0.01"))
    errors = out.select("pollutant_id", "holdout_rmse", "baseline_rmse").distinct().collect()
    assert len(errors) == 5
    for row in errors:
        assert row["holdout_rmse"] <= row["baseline_rmse"] * 1.001


def test_forecast_beats_yesterday(spark):
    out = forecast.next_day_forecast(spark, scale_dir("sf0.01"))
    row = out.agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae"),
        F.count_if(F.col("forecast").isNull()).alias("missing"),
    ).first()
    assert row["missing"] == 0
    assert row["mae"] <= row["naive_mae"]


def test_every_station_gets_one_cluster(spark):
    out = clusters.station_clusters(spark, scale_dir("sf0.001"))
    rows = out.collect()
    keys = [(r["state"], r["city"], r["station"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(0 <= r["cluster"] < clusters.CLUSTERS for r in rows)


def test_city_index_is_the_worst_station_index(spark):
    from airlayer.plans import aqi

    folder = scale_dir("sf0.001")
    stations = aqi.station_daily_air_quality_index(spark, folder).filter("meets_coverage")
    cities = aqi.city_daily_air_quality_index(spark, folder)
    want = {
        (r["state"], r["city"], r["date"]): r["m"]
        for r in stations.groupBy("state", "city", "date").agg(F.max("aqi").alias("m")).collect()
    }
    got = {(r["state"], r["city"], r["date"]): r["aqi"] for r in cities.collect()}
    assert got == want
    assert all(0 <= v <= 500 for v in got.values())
