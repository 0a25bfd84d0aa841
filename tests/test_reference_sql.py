"""Spark plans against independent DuckDB formulations of the same tables."""

from __future__ import annotations

import pytest

from airlayer.plans import archive, audits, gold, live, readings, sketches
from airlayer.plans import reference_sql as ref
from tests.compare import assert_same_rows, duck
from tests.conftest import scale_dir

CLOCKS = ("bronze_ingested_at", "silver_processed_at", "ingested_at")

CASES = [
    (live.silver_live, ref.SILVER_LIVE_SQL),
    (live.silver_live_quality_report, ref.SILVER_LIVE_QUALITY_REPORT_SQL),
    (archive.silver_archive, ref.SILVER_ARCHIVE_SQL),
    (archive.silver_archive_all_measures, ref.SILVER_ARCHIVE_ALL_MEASURES_SQL),
    (gold.gold_unified_telemetry, ref.UNIFIED_SQL),
    (gold.harmonized_pollutant_labels, ref.HARMONIZED_SQL),
    (gold.gold_critical_alerts, ref.GOLD_CRITICAL_ALERTS_SQL),
    (gold.gold_city_daily_summary, ref.GOLD_CITY_DAILY_SUMMARY_SQL),
    (gold.city_daily_distinct_stations, ref.CITY_DAILY_DISTINCT_STATIONS_SQL),
    (gold.gold_state_ranking, ref.GOLD_STATE_RANKING_SQL),
    (gold.gold_station_daily, ref.GOLD_STATION_DAILY_SQL),
    (gold.monthly_trend, ref.MONTHLY_TREND_SQL),
    (gold.monthly_trend_by_state, ref.MONTHLY_TREND_BY_STATE_SQL),
    (gold.top_states, ref.TOP_STATES_SQL),
    (gold.top_states_per_pollutant, ref.TOP_STATES_PER_POLLUTANT_SQL),
    (gold.unified_city_daily, ref.UNIFIED_CITY_DAILY_SQL),
    (gold.city_pollutant_daily, ref.CITY_POLLUTANT_DAILY_SQL),
    (gold.alert_counts_daily, ref.ALERT_COUNTS_DAILY_SQL),
    (gold.station_exceedance_monthly, ref.STATION_EXCEEDANCE_MONTHLY_SQL),
    (gold.seasonal_profile, ref.SEASONAL_PROFILE_SQL),
    (gold.hour_of_day_profile, ref.HOUR_OF_DAY_PROFILE_SQL),
    (gold.state_yearly_trend, ref.STATE_YEARLY_TREND_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_reference_sql(spark, scale, plan, sql):
    folder = scale_dir(scale)
    df = plan(spark, folder)
    assert_same_rows(df, duck(folder), sql, ignore=CLOCKS)
