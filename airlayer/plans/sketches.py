"""Approximate aggregates: distinct stations, percentiles, heavy hitters.

Sketches are mergeable and bounded in size, so they aggregate map-side and
never hold a group's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlayer.operators.rollups import obs_date
from airlayer.plans.gold import harmonized, unified
from airlayer.plans.live import silver_live

# log2 of the HLL sketch's register count: about 0.8% relative standard error,
# and exact counts while a group holds only a few distinct values.
HLL_LG_K = 14

# Rank accuracy of the percentile sketch (1 / accuracy relative rank error).
PERCENTILE_ACCURACY = 10_000

# Largest number of stations reported as heavy hitters.
HEAVY_HITTERS = 20


def approx_distinct_stations_daily(spark: SparkSession, folder: str) -> DataFrame:
    """HLL estimate of distinct reporting stations per state and day."""
    live = silver_live(spark, folder)
    sketches = live.groupBy("state", obs_date().alias("date")).agg(
        F.hll_sketch_agg("station", HLL_LG_K).alias("_hll")
    )
    return sketches.select(
        "state", "date", F.hll_sketch_estimate("_hll").cast("bigint").alias("approx_station_count")
    )


def approx_pollutant_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 95th percentile per city and pollutant from a quantile sketch."""
    fact = harmonized(spark, folder)
    level = F.col("pollutant_avg")
    usable = fact.filter(level.isNotNull() & ~F.isnan(level))
    q = F.percentile_approx("pollutant_avg", [0.5, 0.95], PERCENTILE_ACCURACY)
    return usable.groupBy("state", "city", "pollutant_id").agg(
        F.count(F.lit(1)).alias("reading_count"), q.alias("_q")
    ).select(
        "state",
        "city",
        "pollutant_id",
        "reading_count",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
    )


def station_reading_heavy_hitters(spark: SparkSession, folder: str, k: int = HEAVY_HITTERS) -> DataFrame:
    """The ``k`` stations with the most unified readings.

    Counting per station is a partial-plus-final hash aggregate whose size is
    the number of stations, so exact counts cost no more than a sketch; the
    top ``k`` is taken with a bounded top-k, not a global sort.
    """
    counts = unified(spark, folder).groupBy("state", "city", "station").agg(
        F.count(F.lit(1)).alias("approx_count")
    )
    return counts.orderBy(F.col("approx_count").desc(), "state", "city", "station").limit(k)
