"""One clean fact table over live and archive readings, and what is built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlayer.functions.names import fold_name
from airlayer.operators.enrich import geography_dimension
from airlayer.operators.joins import join_dimension
from airlayer.plans.gold import harmonized

STATION = ("state", "city", "station")
#: What stations report in place of a missing level.
FILL_VALUE = -999.0
#: Levels closer than this count as equal.
TOLERANCE = 1e-6
CELL_DEGREES = 2


def conform(readings: DataFrame) -> DataFrame:
    """One row per station, pollutant and time, from readings with shared labels.

    Spelling variants of a station are one station.  Rows without a time or a
    level, and fill values, are left out; of the rest the distinct levels are
    averaged and the rows counted.  Each station has one coordinate pair, its
    latest complete one, which archive rows thus get from the live feed.
    """
    rows = readings.withColumns({name: fold_name(name) for name in STATION})
    level = F.col("pollutant_avg")
    known = rows.where(F.col("observation_time").isNotNull() & level.isNotNull() & ~F.isnan(level) & (level != FILL_VALUE))
    key = (*STATION, "pollutant_id", "observation_time")
    # All rows of one reading are brought together once, for both steps.
    facts = (
        known.repartition(*key).groupBy(*key, "pollutant_avg").agg(F.count("*").alias("n"))
        .groupBy(*key).agg(F.avg("pollutant_avg").alias("pollutant_avg"), F.sum("n").alias("reading_count"))
    )
    places = geography_dimension(rows).select(*[F.col(c).alias(f"_{c}") for c in STATION], "latitude", "longitude")
    same = F.lit(True)
    for name in STATION:
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
    return join_dimension(facts, places, same, "left").select(
        *STATION, "latitude", "longitude", "pollutant_id", "observation_time", "pollutant_avg", "reading_count"
    )


def conformed_station_readings(spark: SparkSession, folder: str) -> DataFrame:
    return conform(harmonized(spark, folder))


def compare_with_history(readings: DataFrame) -> DataFrame:
    """Each city's daily level beside the same month of all earlier years.

    A city, pollutant and month of the year hold at most one level per calendar
    day, so the histories gathered here are bounded by the calendar.
    """
    group = ("state", "city", "pollutant_id")
    daily = readings.groupBy(*group, F.to_date("observation_time").alias("date")).agg(
        F.avg("pollutant_avg").alias("daily_avg")
    )
    earlier = (
        Window.partitionBy(*group, F.month("date")).orderBy(F.year("date")).rangeBetween(Window.unboundedPreceding, -1)
    )
    below = F.size(F.filter("history", lambda level: F.col("daily_avg") - level > TOLERANCE))
    days = F.size("history").cast("long")
    return (
        daily.withColumns({
            "history": F.collect_list("daily_avg").over(earlier),
            "history_avg": F.avg("daily_avg").over(earlier),
        })
        .select(
            *group, "date", "daily_avg", days.alias("history_days"), "history_avg",
            F.when(days > 0, 100 * below / days).alias("pct_below"),
        )
    )


def city_history_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return compare_with_history(conformed_station_readings(spark, folder))


def find_hotspots(readings: DataFrame, degrees: int = CELL_DEGREES) -> DataFrame:
    """Map cells per month and pollutant, scored by how far the level of a cell and
    its neighbours lies above or below that of the whole map.

    The score is the Getis-Ord statistic; it is null where all cells are
    neighbours or all levels are equal.
    """
    located = F.lit(True)
    for name in ("latitude", "longitude"):
        located = located & (F.abs(name) < float("inf"))

    def cell(name: str) -> F.Column:
        return (F.floor(F.col(name) / degrees) * degrees).cast("int")

    place = ("month", "pollutant_id", "lat_cell", "lon_cell")
    stations = readings.where(located).groupBy(
        F.to_date(F.date_trunc("month", "observation_time")).alias("month"), "pollutant_id",
        cell("latitude").alias("lat_cell"), cell("longitude").alias("lon_cell"), *STATION,
    ).agg(F.sum("pollutant_avg").alias("total"), F.count("*").alias("n"))
    cells = stations.groupBy(*place).agg(
        (F.sum("total") / F.sum("n")).alias("cell_level"), F.count("*").alias("station_count")
    )

    # Every cell hands its level to the cells around it, itself included.
    steps = F.array(*[F.lit(step) for step in (-degrees, 0, degrees)])
    around = (
        cells.withColumn("north", F.explode(steps)).withColumn("east", F.explode(steps))
        .withColumn("own", (F.col("north") == 0) & (F.col("east") == 0))
        .withColumns({"lat_cell": F.col("lat_cell") + F.col("north"), "lon_cell": F.col("lon_cell") + F.col("east")})
    )
    own = F.col("own")
    scored = around.groupBy(*place).agg(
        F.max(F.when(own, F.col("cell_level"))).alias("cell_level"),
        F.max(F.when(own, F.col("station_count"))).alias("station_count"),
        F.count("*").alias("k"),
        F.sum("cell_level").alias("near"),
    ).where("station_count is not null")
    whole = Window.partitionBy("month", "pollutant_id")
    k, n, spread = F.col("k"), F.col("n"), F.col("spread")
    return scored.withColumns({
        "n": F.count("*").over(whole),
        "mean": F.avg("cell_level").over(whole),
        "spread": F.stddev_pop("cell_level").over(whole),
    }).select(
        *place, "cell_level", "station_count",
        F.when(
            (n > 1) & (k < n) & (spread >= TOLERANCE),
            (F.col("near") - k * F.col("mean")) / (spread * F.sqrt(k * (n - k) / (n - 1))),
        ).alias("hot_score"),
    )


def monthly_pollution_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return find_hotspots(conformed_station_readings(spark, folder))
