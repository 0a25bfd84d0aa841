"""Next-day level forecasts per station and pollutant.

The forecast for day D is the mean of the series' daily values over the 30
days before D, a trailing window that smooths the day-to-day noise that makes
"same as yesterday" a weak predictor.  Each series is one window partition
holding one row per day of its history, so partitions stay small however
many readings feed a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlayer.plans.gold import harmonized

SERIES_KEY = ("state", "city", "station", "pollutant_id")

# Days of history averaged into a forecast.
TRAILING_DAYS = 30

# Forecasts are produced for this many most recent days with live readings.
TARGET_DAYS = 30


def daily_values(fact: DataFrame) -> DataFrame:
    """Mean level per series and day, with whether any live reading fed it."""
    level = F.col("pollutant_avg")
    usable = fact.filter(F.col("observation_time").isNotNull() & level.isNotNull() & ~F.isnan(level))
    return usable.groupBy(*SERIES_KEY, F.to_date("observation_time").alias("date")).agg(
        F.avg("pollutant_avg").alias("actual"),
        F.max(F.col("source_file").isNotNull()).alias("_live"),
    )


def forecasts(daily: DataFrame, trailing_days: int = TRAILING_DAYS, target_days: int = TARGET_DAYS) -> DataFrame:
    """Trailing-mean forecast and the naive yesterday forecast for target days."""
    day = F.datediff(F.col("date"), F.lit("1970-01-01"))
    w = Window.partitionBy(*SERIES_KEY).orderBy(day)
    scored = daily.select(
        *SERIES_KEY,
        "date",
        "actual",
        F.avg("actual").over(w.rangeBetween(-trailing_days, -1)).alias("forecast"),
        F.first("actual").over(w.rangeBetween(-1, -1)).alias("naive"),
    )
    # The target days are a bounded list (``target_days`` rows), safe to broadcast.
    targets = (
        daily.filter("_live").select("date").distinct().orderBy(F.col("date").desc()).limit(target_days)
    )
    return scored.join(F.broadcast(targets), "date").filter(F.col("naive").isNotNull()).select(
        *SERIES_KEY, "date", "forecast", "actual", "naive"
    )


def next_day_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts(daily_values(harmonized(spark, folder)))
