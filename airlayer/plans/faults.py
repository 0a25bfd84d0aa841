"""Sensor-fault flags on unified readings.

Row-level checks (sentinel values, a minimum above the maximum) run on every
reading.  Series checks (a value stuck for hours, a spike far outside the
recent spread) run on the hourly series, one row per series and hour, so a
station with many repeated readings does not inflate a window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlayer.plans.gold import harmonized

SERIES_KEY = ("state", "city", "station", "pollutant_id")

# Values at or below this are instrument fill values, not measurements.
SENTINEL_LEVEL = -999.0

# A value repeated over this many hours in a row, with no hour missing, is stuck.
STUCK_HOURS = 6

# A value further than this many standard deviations from the trailing day is a spike.
SPIKE_SIGMAS = 5.0
SPIKE_MIN_POINTS = 6

_HOUR_US = 3_600_000_000

FAULT_COLUMNS = (*SERIES_KEY, "observation_time", "value", "fault")


def row_faults(fact: DataFrame) -> DataFrame:
    level = F.col("pollutant_avg")
    fault = (
        F.when(level <= F.lit(SENTINEL_LEVEL), F.lit("sentinel"))
        .when(F.col("pollutant_min") > F.col("pollutant_max"), F.lit("min_above_max"))
    )
    return fact.select(
        *SERIES_KEY, "observation_time", level.alias("value"), fault.alias("fault")
    ).filter(F.col("fault").isNotNull())


def series_faults(fact: DataFrame) -> DataFrame:
    """Stuck runs, every reading of them flagged, and spikes."""
    level = F.col("pollutant_avg")
    hourly = (
        fact.filter(
            F.col("observation_time").isNotNull()
            & level.isNotNull()
            & ~F.isnan(level)
            & (level > F.lit(SENTINEL_LEVEL))
        )
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, "observation_time")
        .agg(F.avg("pollutant_avg").alias("value"))
    )
    # Readings are moved once and sorted once: every window is over a series in this order.
    series = Window.partitionBy(*SERIES_KEY).orderBy("_time")
    trailing = series.rangeBetween(-(24 * _HOUR_US), -1)
    ahead = series.rangeBetween(0, STUCK_HOURS * _HOUR_US - 1)

    timed = hourly.withColumn("_time", F.unix_micros("observation_time"))
    hour = F.floor(F.col("_time") / _HOUR_US)
    continues = (F.col("value") == F.lag("value").over(series)) & (hour - F.lag(hour).over(series) <= 1)
    marked = timed.select(
        *SERIES_KEY,
        "observation_time",
        "value",
        "_time",
        F.when(continues, None).otherwise(F.col("_time")).alias("_start"),
        F.avg("value").over(trailing).alias("_mean"),
        F.stddev_samp("value").over(trailing).alias("_sd"),
        F.count("value").over(trailing).alias("_m"),
    )
    scored = marked.withColumn("_start", F.last("_start", ignorenulls=True).over(series))
    # No hour is missing in a run, so a long one is seen to be long within these hours after each reading.
    is_long = hour - F.floor(F.col("_start") / _HOUR_US) + 1 >= STUCK_HOURS
    stuck = F.min(F.when(is_long, F.col("_start"))).over(ahead) == F.col("_start")
    spike = (
        (F.col("_m") >= SPIKE_MIN_POINTS)
        & (F.col("_sd") > 0)
        & (F.abs(F.col("value") - F.col("_mean")) > F.lit(SPIKE_SIGMAS) * F.col("_sd"))
    )
    fault = F.when(stuck, F.lit("stuck")).when(spike, F.lit("spike"))
    return scored.select(*SERIES_KEY, "observation_time", "value", fault.alias("fault")).filter(
        F.col("fault").isNotNull()
    )


def sensor_faults(fact: DataFrame) -> DataFrame:
    return row_faults(fact).unionByName(series_faults(fact)).select(*FAULT_COLUMNS)


def sensor_fault_detection(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_faults(harmonized(spark, folder))
