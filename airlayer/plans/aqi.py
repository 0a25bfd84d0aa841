"""Daily air-quality index per station from averaged concentrations.

Each pollutant's daily mean is mapped to a sub-index by linear interpolation
inside the breakpoint band it falls in; the station's index is the worst
sub-index and the pollutant that sets it is reported.  Bands follow India's
National Air Quality Index (2014); concentrations are in ug/m3, CO in mg/m3.
The band table is joined to the daily means as data, not spelled out as
branching expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlayer.plans.gold import harmonized

# Index bands shared by every pollutant.
INDEX_BANDS = ((0, 50), (51, 100), (101, 200), (201, 300), (301, 400), (401, 500))

# Concentration bands per pollutant code, in the order of INDEX_BANDS.
CONCENTRATION_BANDS = {
    "PM10": ((0, 50), (51, 100), (101, 250), (251, 350), (351, 430), (431, 1000)),
    "PM2.5": ((0, 30), (31, 60), (61, 90), (91, 120), (121, 250), (251, 500)),
    "NO2": ((0, 40), (41, 80), (81, 180), (181, 280), (281, 400), (401, 1000)),
    "OZONE": ((0, 50), (51, 100), (101, 168), (169, 208), (209, 748), (749, 1500)),
    "CO": ((0, 1.0), (1.1, 2.0), (2.1, 10), (10.1, 17), (17.1, 34), (34.1, 100)),
    "SO2": ((0, 40), (41, 80), (81, 380), (381, 800), (801, 1600), (1601, 3000)),
    "NH3": ((0, 200), (201, 400), (401, 800), (801, 1200), (1201, 1800), (1801, 3000)),
}

STATION_DAY = ("state", "city", "station", "date")


def band_table(spark: SparkSession) -> DataFrame:
    """The breakpoint bands as a small lookup table.

    A level falls in a band when it is above the previous band's upper
    concentration and at most this band's; above the last band the index is
    500.  The table has one row per pollutant and band (49 rows), a fixed size.
    """
    rows = []
    for code, bands in CONCENTRATION_BANDS.items():
        below = -1e-12
        for (c_lo, c_hi), (i_lo, i_hi) in zip(bands, INDEX_BANDS):
            slope = (i_hi - i_lo) / (c_hi - c_lo)
            rows.append((code, float(below), float(c_hi), float(c_lo), float(i_lo), float(slope)))
            below = c_hi
        rows.append((code, float(below), float("inf"), float(below), 500.0, 0.0))
    schema = "pollutant_id string, above double, upto double, c_lo double, i_lo double, slope double"
    return spark.createDataFrame(rows, schema)


#: What stations send for a missing measure.
FILL_VALUE = -999


def daily_index(fact: DataFrame) -> DataFrame:
    level = F.col("pollutant_avg")
    usable = fact.filter(
        F.col("observation_time").isNotNull() & level.isNotNull() & ~F.isnan(level) & (level != FILL_VALUE)
        & F.col("pollutant_id").isin(*CONCENTRATION_BANDS)
    )
    means = usable.groupBy("state", "city", "station", F.to_date("observation_time").alias("date"), "pollutant_id").agg(
        F.avg("pollutant_avg").alias("mean")
    )
    bands = band_table(fact.sparkSession).withColumnRenamed("pollutant_id", "_band_pollutant")
    # The band table has a fixed 49 rows, so broadcasting it is bounded.
    scored = means.join(
        F.broadcast(bands),
        (F.col("pollutant_id") == F.col("_band_pollutant"))
        & (F.col("mean") > F.col("above"))
        & (F.col("mean") <= F.col("upto")),
    ).withColumn(
        "sub_index",
        F.greatest(F.col("i_lo"), F.col("i_lo") + (F.col("mean") - F.col("c_lo")) * F.col("slope")),
    )
    worst = F.max(F.struct("sub_index", "pollutant_id"))
    has_pm = F.max(F.col("pollutant_id").isin("PM10", "PM2.5"))
    return scored.groupBy(*STATION_DAY).agg(
        worst.alias("_w"), F.count(F.lit(1)).alias("pollutant_count"), has_pm.alias("_pm")
    ).select(
        *STATION_DAY,
        F.round(F.col("_w.sub_index")).cast("int").alias("aqi"),
        F.col("_w.pollutant_id").alias("dominant_pollutant"),
        "pollutant_count",
        ((F.col("pollutant_count") >= 3) & F.col("_pm")).alias("meets_coverage"),
    )


def station_daily_air_quality_index(spark: SparkSession, folder: str) -> DataFrame:
    return daily_index(harmonized(spark, folder))


def city_daily_index(station_days: DataFrame) -> DataFrame:
    """Worst station index per city and day, with the station and pollutant that set it."""
    worst = F.max(F.struct("aqi", "station", "dominant_pollutant"))
    return station_days.filter(F.col("meets_coverage")).groupBy("state", "city", "date").agg(
        worst.alias("_w"), F.count(F.lit(1)).alias("station_count")
    ).select(
        "state",
        "city",
        "date",
        F.col("_w.aqi").alias("aqi"),
        F.col("_w.station").alias("worst_station"),
        F.col("_w.dominant_pollutant").alias("dominant_pollutant"),
        "station_count",
    )


def city_daily_air_quality_index(spark: SparkSession, folder: str) -> DataFrame:
    """City-level daily index: the worst index among the city's stations that
    measured at least three pollutants including a particulate one."""
    return city_daily_index(daily_index(harmonized(spark, folder)))
