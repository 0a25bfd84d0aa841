"""Live reading analytics: duplicates, latest values, lateness, freshness, episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlayer.functions.numbers import round_half_up
from airlayer.functions.paths import poll_time_from_name
from airlayer.plans.gold import ALERT_THRESHOLD
from airlayer.plans.live import silver_live, silver_live_with_landing

# Identity of one reading: where, what and when.
READING_KEY = ("state", "city", "station", "pollutant_id", "observation_time")
STATION_KEY = ("state", "city", "station")
SERIES_KEY = ("state", "city", "station", "pollutant_id")

# Readings observed at least this many hours before their poll are late.
LATE_HOURS = 3.0

# Alert readings further apart than this many hours start a new episode.
EPISODE_GAP_HOURS = 3


def _hours_between(later: F.Column, earlier: F.Column) -> F.Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def duplicate_readings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that arrive more than once, with value and file disagreement counts."""
    live = silver_live(spark, folder)
    return (
        live.groupBy(*READING_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("pollutant_avg").alias("value_count"),
            F.count_distinct("source_file").alias("file_count"),
        )
        .filter(F.col("copies") > 1)
    )


def deduplicate_readings(live: DataFrame) -> DataFrame:
    """One row per reading from its latest-landed copy.

    ``live`` carries ``landed_at``.  The winning copy is the maximum of
    (landed_at, source_file, pollutant_avg, ...) -- NaN ranks highest and
    null lowest -- so every value comes from one row.
    """
    best = F.max(
        F.struct(
            "landed_at",
            "source_file",
            "pollutant_avg",
            "latitude",
            "longitude",
            "pollutant_min",
            "pollutant_max",
        )
    )
    return live.groupBy(*READING_KEY).agg(best.alias("_b"), F.count(F.lit(1)).alias("copies")).select(
        *READING_KEY,
        F.col("_b.latitude").alias("latitude"),
        F.col("_b.longitude").alias("longitude"),
        F.col("_b.pollutant_min").alias("pollutant_min"),
        F.col("_b.pollutant_max").alias("pollutant_max"),
        F.col("_b.pollutant_avg").alias("pollutant_avg"),
        F.col("_b.source_file").alias("source_file"),
        "copies",
    )


def deduplicated_live_readings(spark: SparkSession, folder: str) -> DataFrame:
    return deduplicate_readings(silver_live_with_landing(spark, folder))


def late_readings_report(spark: SparkSession, folder: str, min_hours: float = LATE_HOURS) -> DataFrame:
    """Readings observed at least ``min_hours`` before the poll that delivered them."""
    live = silver_live(spark, folder).filter(F.col("observation_time").isNotNull())
    with_poll = live.select(
        "source_file",
        "state",
        "city",
        "station",
        "pollutant_id",
        "observation_time",
        poll_time_from_name("source_file").alias("poll_time"),
    ).withColumn("lateness_hours", _hours_between(F.col("poll_time"), F.col("observation_time")))
    return with_poll.filter(F.col("lateness_hours") >= F.lit(min_hours))


def latest_station_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Latest time and level of every live station and pollutant."""
    live = silver_live(spark, folder).filter(F.col("observation_time").isNotNull())
    latest = F.max(F.struct("observation_time", "pollutant_avg"))
    return live.groupBy(*SERIES_KEY).agg(latest.alias("_l"), F.count(F.lit(1)).alias("reading_count")).select(
        *SERIES_KEY,
        F.col("_l.observation_time").alias("latest_time"),
        round_half_up(F.col("_l.pollutant_avg")).alias("latest_avg"),
        "reading_count",
    )


def station_data_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Last observation and delivery per station, and its lag behind the newest file."""
    live = silver_live_with_landing(spark, folder)
    per_station = live.groupBy(*STATION_KEY).agg(
        F.max("observation_time").alias("last_observation"),
        F.max("landed_at").alias("last_landed"),
        F.count(F.lit(1)).alias("reading_count"),
    )
    newest = per_station.agg(F.max("last_landed")).scalar()
    lag = _hours_between(newest.cast("timestamp"), F.col("last_landed").cast("timestamp"))
    return per_station.select(
        *STATION_KEY, "last_observation", "last_landed", lag.alias("stale_hours"), "reading_count"
    )


def alert_episodes(
    spark: SparkSession, folder: str, threshold: float = ALERT_THRESHOLD, gap_hours: int = EPISODE_GAP_HOURS
) -> DataFrame:
    """Runs of alert readings per station and pollutant, split by gaps over ``gap_hours``.

    Alert readings are first reduced to one row per (series, time), so the
    per-series window orders distinct alert hours only.
    """
    live = silver_live(spark, folder)
    level = F.col("pollutant_avg")
    alerts = live.filter(
        F.col("observation_time").isNotNull() & (level > F.lit(threshold)) & ~F.isnan(level)
    )
    hours = alerts.groupBy(*SERIES_KEY, "observation_time").agg(F.max("pollutant_avg").alias("peak"))
    w = Window.partitionBy(*SERIES_KEY).orderBy("observation_time")
    prev = F.lag("observation_time").over(w)
    starts = F.when(
        prev.isNull() | (_hours_between(F.col("observation_time"), prev) > F.lit(float(gap_hours))), 1
    ).otherwise(0)
    numbered = hours.withColumn("_start", starts).withColumn(
        "_episode", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*SERIES_KEY, "_episode").agg(
        F.min("observation_time").alias("episode_start"),
        F.max("observation_time").alias("episode_end"),
        F.count(F.lit(1)).alias("alert_hours"),
        round_half_up(F.max("peak")).alias("peak_avg"),
    ).drop("_episode")


def first_arrivals(live: DataFrame) -> DataFrame:
    """One row per reading from its first copy to arrive.

    Arrival order is (landed_at, source_file, record_pos); ``live`` carries
    those columns.  The batch counterpart of the first-arrival stream.
    """
    first = F.min(
        F.struct(
            "landed_at",
            "source_file",
            "record_pos",
            "latitude",
            "longitude",
            "pollutant_min",
            "pollutant_max",
            "pollutant_avg",
        )
    )
    return live.groupBy(*READING_KEY).agg(first.alias("_f")).select(
        *READING_KEY,
        *[F.col(f"_f.{c}").alias(c) for c in ("latitude", "longitude", "pollutant_min", "pollutant_max", "pollutant_avg")],
        F.col("_f.source_file").alias("source_file"),
    )


def first_arrival_readings(spark: SparkSession, folder: str) -> DataFrame:
    return first_arrivals(silver_live_with_landing(spark, folder))
