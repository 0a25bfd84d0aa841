"""Summaries over readings: daily, monthly and overall means, maxima and counts.

Every mean and maximum is rounded half up to two decimals.  Spark's ``avg``
and ``max`` already give NaN for a group holding a NaN and ignore nulls; all
aggregates run as partial (map-side) plus final hash aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlayer.functions.numbers import round_half_up


def obs_date(col: str = "observation_time") -> Column:
    return F.to_date(F.col(col))


def obs_month(col: str = "observation_time") -> Column:
    """First day of the calendar month, null for a null time."""
    return F.trunc(F.col(col), "month")


def daily_city_summary(live: DataFrame, distinct_stations: bool = False) -> DataFrame:
    """Per state, city and observation date: mean level, peak maximum, count.

    ``active_stations_count`` counts readings with a station by default, or
    distinct station texts with ``distinct_stations=True``.
    """
    stations = (
        F.count_distinct(F.col("station")) if distinct_stations else F.count(F.col("station"))
    )
    return live.groupBy("state", "city", obs_date().alias("date")).agg(
        round_half_up(F.avg("pollutant_avg")).alias("city_daily_avg"),
        round_half_up(F.max("pollutant_max")).alias("city_daily_max"),
        stations.alias("active_stations_count"),
    )


def mean_by(df: DataFrame, keys: Sequence[str | Column], name: str, value: str = "pollutant_avg") -> DataFrame:
    """Rounded mean of non-null ``value`` per group."""
    return df.groupBy(*keys).agg(round_half_up(F.avg(value)).alias(name))


def ranking_order(value: str, key: str = "state") -> list[Column]:
    """Highest first (NaN above every number, null last), ties by key."""
    return [F.col(value).desc_nulls_last(), F.col(key).asc_nulls_last()]


def ranked(df: DataFrame, value: str, key: str = "state", partition: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` (1-based position by ``ranking_order``) within partitions."""
    w = Window.partitionBy(*partition).orderBy(*ranking_order(value, key))
    return df.withColumn("rank", F.row_number().over(w))


def state_ranking(live: DataFrame, name: str = "state_overall_avg") -> DataFrame:
    """Every state ranked by the mean of its readings.

    The aggregate leaves one row per state, so the single ranking window sorts
    a handful of rows, not the readings.
    """
    means = mean_by(live, ["state"], name)
    return ranked(means, name).select("rank", "state", name)


def top_groups(df: DataFrame, key: str = "state", k: int = 10, name: str = "state_avg") -> DataFrame:
    """The ``k`` groups with the highest rounded mean, ranked."""
    means = mean_by(df, [key], name)
    top = means.orderBy(*ranking_order(name, key)).limit(k)
    return ranked(top, name, key).select("rank", key, name)


def top_groups_per(
    df: DataFrame, per: str, key: str = "state", k: int = 10, name: str = "state_avg"
) -> DataFrame:
    """Within each ``per`` value, the ``k`` groups with the highest rounded mean."""
    means = mean_by(df, [per, key], name)
    return ranked(means, name, key, [per]).filter(F.col("rank") <= k).select(per, "rank", key, name)


def daily_station_rollup(fact: DataFrame, value: str = "pollutant_avg") -> DataFrame:
    """Per station, coordinates, pollutant and date: rounded mean and maximum."""
    return fact.groupBy(
        "state", "city", "station", "latitude", "longitude", "pollutant_id", obs_date().alias("date")
    ).agg(
        round_half_up(F.avg(value)).alias("daily_avg"),
        round_half_up(F.max(value)).alias("daily_max"),
    )


def pollutant_mix(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each pollutant label's share of the summed means, within ``by`` groups.

    One aggregate per (by, label); the share divides by a window sum over the
    already aggregated labels, so the window sees a few rows per group.
    """
    means = fact.groupBy(*by, "pollutant_id").agg(F.avg("pollutant_avg").alias("_mean"))
    total = F.sum("_mean").over(Window.partitionBy(*by))
    return means.select(
        *by,
        "pollutant_id",
        round_half_up(F.col("_mean")).alias("mean_level"),
        F.when(
            F.col("_mean").isNotNull(),
            round_half_up(F.try_divide(F.lit(100.0) * F.col("_mean"), total)),
        ).alias(
            "share_pct"
        ),
    )


def monthly_trend(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rounded mean level per calendar month and pollutant label."""
    return fact.groupBy(*by, obs_month().alias("month"), "pollutant_id").agg(
        round_half_up(F.avg("pollutant_avg")).alias("mean_level")
    )
