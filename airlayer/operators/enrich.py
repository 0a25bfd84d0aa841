"""Enrichment: unified facts, label harmonisation, geography and backfill."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlayer.operators.joins import join_dimension

# Column order of the unified fact table (the live silver columns).
UNIFIED_COLUMNS = (
    "country",
    "state",
    "city",
    "station",
    "latitude",
    "longitude",
    "observation_time",
    "pollutant_id",
    "pollutant_min",
    "pollutant_max",
    "pollutant_avg",
    "source_file",
    "bronze_ingested_at",
    "silver_processed_at",
)

# Archive column labels and the live feed's code for the same pollutant.
ARCHIVE_TO_LIVE_LABELS = {
    "PM2.5 (ug/m3)": "PM2.5",
    "PM10 (ug/m3)": "PM10",
    "NO2 (ug/m3)": "NO2",
    "CO (mg/m3)": "CO",
    "Ozone (ug/m3)": "OZONE",
    "SO2 (ug/m3)": "SO2",
    "NH3 (ug/m3)": "NH3",
}


def unify(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Live rows then archive rows, matched by name; missing columns are null."""
    return live.unionByName(archive, allowMissingColumns=True).select(*UNIFIED_COLUMNS)


def harmonize_labels(df: DataFrame, labels: Mapping[str, str] = ARCHIVE_TO_LIVE_LABELS) -> DataFrame:
    """Map archive labels to live codes exactly; other labels stay unchanged."""
    pid = F.col("pollutant_id")
    mapped = None
    for src, dst in labels.items():
        mapped = (F.when(pid == src, F.lit(dst)) if mapped is None else mapped.when(pid == src, F.lit(dst)))
    mapped = mapped.otherwise(pid) if mapped is not None else pid
    return df.withColumn("pollutant_id", mapped)


def geography_dimension(live: DataFrame) -> DataFrame:
    """One coordinate pair per (state, city, station): the latest complete pair.

    Rows with both coordinates are ranked by observation time (null earliest),
    then latitude, then longitude; the top row's pair is kept, so both values
    always come from one reading.  Readings are first reduced to one row per
    station and pair by a hash aggregate, so only those few rows are sorted.
    """
    complete = live.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pairs = complete.groupBy("state", "city", "station", "latitude", "longitude").agg(
        F.max("observation_time").alias("observation_time")
    )
    best = F.max(
        F.struct(
            F.col("observation_time").alias("t"),
            F.col("latitude").alias("lat"),
            F.col("longitude").alias("lon"),
        )
    )
    return pairs.groupBy("state", "city", "station").agg(best.alias("_best")).select(
        "state",
        "city",
        "station",
        F.col("_best.lat").alias("latitude"),
        F.col("_best.lon").alias("longitude"),
    )


def backfill_coordinates(fact: DataFrame, geo: DataFrame) -> DataFrame:
    """Fill a row's coordinate pair from the dimension when either is missing.

    Exact equality on state, city and station (a null never matches); the row
    count is unchanged because the dimension has one row per key.
    """
    dim = geo.select(
        F.col("state").alias("_g_state"),
        F.col("city").alias("_g_city"),
        F.col("station").alias("_g_station"),
        F.col("latitude").alias("_g_lat"),
        F.col("longitude").alias("_g_lon"),
    )
    cond = (
        (F.col("state") == F.col("_g_state"))
        & (F.col("city") == F.col("_g_city"))
        & (F.col("station") == F.col("_g_station"))
    )
    joined = join_dimension(fact, dim, cond, "left")
    incomplete = F.col("latitude").isNull() | F.col("longitude").isNull()
    fill = incomplete & F.col("_g_station").isNotNull()
    out = joined.withColumn("latitude", F.when(fill, F.col("_g_lat")).otherwise(F.col("latitude")))
    out = out.withColumn("longitude", F.when(fill, F.col("_g_lon")).otherwise(F.col("longitude")))
    return out.select(*fact.columns)
