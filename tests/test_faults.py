"""Sensor faults on one hand-made series per case."""

from __future__ import annotations

import datetime as dt

from airlayer.plans.faults import sensor_faults, series_faults

START = dt.datetime(2026, 1, 1)


def found_faults(spark, values: dict[int, float], low: float = 0.0, high: float = 1e6) -> dict[int, str]:
    """Faults by hour, for a series given as values by hour."""
    rows = [
        ("S", "C", "Alpha", "CO", START + dt.timedelta(hours=hour), low, high, value) for hour, value in values.items()
    ]
    fact = spark.createDataFrame(
        rows,
        "state string, city string, station string, pollutant_id string, observation_time timestamp,"
        " pollutant_min double, pollutant_max double, pollutant_avg double",
    )
    return {
        int((r["observation_time"] - START).total_seconds() // 3600): r["fault"] for r in sensor_faults(fact).collect()
    }


def test_every_reading_of_a_stuck_run_is_flagged(spark):
    values = {0: 5.0, **{hour: 7.0 for hour in range(1, 8)}, 8: 6.0}
    assert found_faults(spark, values) == {hour: "stuck" for hour in range(1, 8)}


def test_a_missing_hour_ends_a_run(spark):
    assert found_faults(spark, {hour: 7.0 for hour in (0, 1, 2, 3, 4, 6, 7, 8, 9, 10)}) == {}
    assert found_faults(spark, {24 * day: 7.0 for day in range(8)}) == {}


def test_spike_against_the_day_before(spark):
    values = {hour: 10.0 + hour % 3 for hour in range(12)} | {12: 500.0}
    assert found_faults(spark, values) == {12: "spike"}


def test_fill_values_and_swapped_bounds(spark):
    assert found_faults(spark, {0: -999.0}) == {0: "sentinel"}
    assert found_faults(spark, {0: 5.0}, low=9.0, high=1.0) == {0: "min_above_max"}


def test_a_series_is_moved_once_and_sorted_once(spark):
    fact = spark.createDataFrame(
        [("S", "C", "Alpha", "CO", START, 7.0)],
        "state string, city string, station string, pollutant_id string, observation_time timestamp, pollutant_avg double",
    )
    plan = series_faults(fact)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count(" Sort [") == 1
