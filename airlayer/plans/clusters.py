"""Stations grouped by the shape of their daily and seasonal profiles.

A station's profile is its mean level by hour of day (24 values) and by
month of year (12 values), each divided by the station's overall mean for
that pollutant and then averaged over its pollutants, so stations cluster by
shape rather than by how polluted they are.  Hours or months without data
count as flat (1.0).  K-means from Spark ML groups the profile vectors; the
profile table has one row per station, however many readings feed it.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlayer.plans.gold import harmonized
from airlayer.operators.lineage import cut_lineage

STATION_KEY = ("state", "city", "station")
CLUSTERS = 4
SEED = 7

_HOURS = list(range(24))
_MONTHS = list(range(1, 13))


def station_profiles(fact: DataFrame) -> DataFrame:
    level = F.col("pollutant_avg")
    usable = fact.filter(
        F.col("observation_time").isNotNull() & level.isNotNull() & ~F.isnan(level) & (level >= 0)
    ).withColumn("_hour", F.hour("observation_time")).withColumn("_month", F.month("observation_time"))
    series = (*STATION_KEY, "pollutant_id")
    overall = usable.groupBy(*series).agg(F.avg("pollutant_avg").alias("_all"), F.count(F.lit(1)).alias("_n"))

    def shaped(part: str, values: list[int], prefix: str) -> DataFrame:
        means = usable.groupBy(*series, F.col(part).alias("_k")).agg(F.avg("pollutant_avg").alias("_m"))
        rel = means.join(overall, list(series)).filter(F.col("_all") > 0).withColumn(
            "_r", F.col("_m") / F.col("_all")
        )
        wide = rel.groupBy(*STATION_KEY).pivot("_k", values).agg(F.avg("_r"))
        return wide.select(
            *STATION_KEY, *[F.coalesce(F.col(f"`{v}`"), F.lit(1.0)).alias(f"{prefix}{v}") for v in values]
        )

    hours = shaped("_hour", _HOURS, "h")
    months = shaped("_month", _MONTHS, "m")
    counts = overall.groupBy(*STATION_KEY).agg(F.sum("_n").alias("reading_count"))
    return hours.join(months, list(STATION_KEY)).join(counts, list(STATION_KEY))


def cluster_stations(profiles: DataFrame, k: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    features = [f"h{h}" for h in _HOURS] + [f"m{m}" for m in _MONTHS]
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select(*STATION_KEY, F.col("cluster").cast("int"), "reading_count")


def station_clusters(spark: SparkSession, folder: str) -> DataFrame:
    # K-means passes over the profiles many times; they are cut from the
    # readings plan once (one row per station, a bounded table).
    return cluster_stations(cut_lineage(station_profiles(harmonized(spark, folder))))
