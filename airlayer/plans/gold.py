"""Gold tables: alerts, summaries, rankings, the unified fact and its rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlayer.functions.numbers import round_half_up
from airlayer.operators import enrich, rollups
from airlayer.plans.archive import silver_archive
from airlayer.plans.live import silver_live

# Readings strictly above this level raise an alert (one level for all pollutants).
ALERT_THRESHOLD = 80.0


def critical_alerts(live: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Readings strictly above the threshold (before rounding; NaN is above).

    Stateless, so it runs unchanged as an append-only stream; on stored silver
    the comparison is pushed into the Parquet scan.
    """
    return live.filter(F.col("pollutant_avg") > F.lit(threshold)).select(
        "station",
        "city",
        "state",
        "pollutant_id",
        round_half_up("pollutant_avg").alias("pollutant_avg"),
        "observation_time",
    )


def unified(spark: SparkSession, folder: str) -> DataFrame:
    """Live and archive silver stacked by column name."""
    return enrich.unify(silver_live(spark, folder), silver_archive(spark, folder))


def harmonized(spark: SparkSession, folder: str) -> DataFrame:
    """Unified rows with archive labels mapped to live pollutant codes."""
    return enrich.harmonize_labels(unified(spark, folder))


def geography(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.geography_dimension(silver_live(spark, folder))


def backfilled(spark: SparkSession, folder: str) -> DataFrame:
    """Unified facts with coordinates filled from the geography dimension.

    One silver live frame feeds both sides, so the landing shuffle is planned
    once and reused.
    """
    live = silver_live(spark, folder)
    fact = enrich.unify(live, silver_archive(spark, folder))
    return enrich.backfill_coordinates(fact, enrich.geography_dimension(live))


def gold_critical_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return critical_alerts(silver_live(spark, folder))


def gold_city_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.daily_city_summary(silver_live(spark, folder))


def city_daily_distinct_stations(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.daily_city_summary(silver_live(spark, folder), distinct_stations=True)


def gold_state_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.state_ranking(silver_live(spark, folder))


def gold_unified_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    return unified(spark, folder)


def gold_station_daily(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.daily_station_rollup(unified(spark, folder))


def harmonized_pollutant_labels(spark: SparkSession, folder: str) -> DataFrame:
    return harmonized(spark, folder)


def geography_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return geography(spark, folder)


def backfill_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return backfilled(spark, folder)


def station_daily_backfilled(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.daily_station_rollup(backfilled(spark, folder))


def pollutant_mix(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.pollutant_mix(unified(spark, folder))


def pollutant_mix_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.pollutant_mix(unified(spark, folder), by=("state",))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.monthly_trend(unified(spark, folder))


def monthly_trend_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.monthly_trend(unified(spark, folder), by=("state",))


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.top_groups(unified(spark, folder), "state", 10, "state_avg")


def top_states_per_pollutant(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.top_groups_per(harmonized(spark, folder), "pollutant_id", "state", 10, "state_avg")


def state_ranking_recent(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """States ranked over the last ``days`` days before the newest observation.

    The newest time is a scalar subquery, computed once and used as a value
    in the filter.
    """
    live = silver_live(spark, folder)
    newest = live.agg(F.max("observation_time")).scalar()
    recent = live.filter(
        (F.col("observation_time") > newest - F.expr(f"INTERVAL {int(days)} DAYS"))
        & (F.col("observation_time") <= newest)
    )
    means = rollups.mean_by(recent, ["state"], "state_avg")
    return rollups.ranked(means, "state_avg").select("rank", "state", "state_avg")


def city_pollutant_daily(spark: SparkSession, folder: str) -> DataFrame:
    live = silver_live(spark, folder)
    return live.groupBy("state", "city", "pollutant_id", rollups.obs_date().alias("date")).agg(
        round_half_up(F.min("pollutant_min")).alias("daily_min"),
        round_half_up(F.avg("pollutant_avg")).alias("daily_avg"),
        round_half_up(F.max("pollutant_max")).alias("daily_max"),
        F.count(F.lit(1)).alias("reading_count"),
    )


def unified_city_daily(spark: SparkSession, folder: str) -> DataFrame:
    fact = harmonized(spark, folder)
    return fact.groupBy("state", "city", "pollutant_id", rollups.obs_date().alias("date")).agg(
        round_half_up(F.avg("pollutant_avg")).alias("daily_avg"),
        round_half_up(F.max("pollutant_avg")).alias("daily_max"),
        F.count("pollutant_avg").alias("reading_count"),
        F.count_distinct("station").alias("station_count"),
    )


def _timed_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Harmonised rows with a time and a level."""
    return harmonized(spark, folder).filter(
        F.col("observation_time").isNotNull() & F.col("pollutant_avg").isNotNull()
    )


def seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    return (
        _timed_levels(spark, folder)
        .groupBy("pollutant_id", F.month("observation_time").alias("month_of_year"))
        .agg(
            round_half_up(F.avg("pollutant_avg")).alias("mean_level"),
            F.count(F.lit(1)).alias("reading_count"),
        )
    )


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    return (
        _timed_levels(spark, folder)
        .groupBy("pollutant_id", F.hour("observation_time").alias("hour_of_day"))
        .agg(
            round_half_up(F.avg("pollutant_avg")).alias("mean_level"),
            F.count(F.lit(1)).alias("reading_count"),
        )
    )


def state_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return (
        _timed_levels(spark, folder)
        .groupBy("state", "pollutant_id", F.year("observation_time").alias("year"))
        .agg(
            round_half_up(F.avg("pollutant_avg")).alias("mean_level"),
            F.count(F.lit(1)).alias("reading_count"),
            F.count_distinct("station").alias("station_count"),
        )
    )


def station_exceedance_monthly(spark: SparkSession, folder: str, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    fact = harmonized(spark, folder).filter(F.col("pollutant_avg").isNotNull())
    counts = fact.groupBy(
        "state", "city", "station", "pollutant_id", rollups.obs_month().alias("month")
    ).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count_if(F.col("pollutant_avg") > F.lit(threshold)).alias("exceed_count"),
    )
    return counts.withColumn(
        "exceed_pct",
        round_half_up(F.lit(100.0) * F.col("exceed_count") / F.col("reading_count")),
    )


def alert_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    alerts = gold_critical_alerts(spark, folder)
    return alerts.groupBy("state", rollups.obs_date().alias("date"), "pollutant_id").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.count_distinct("station").alias("station_count"),
    )
