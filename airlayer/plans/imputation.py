"""Model-based estimates for missing archive hourly values.

For every station hour where some of the five archive measures are present
and others are missing, each missing value is estimated by a linear model of
that pollutant trained on the station hours where it is present.  The
features are the other pollutants at the same hour, the same pollutant one
hour before and after, and the station's mean for the pollutant.  Missing
features fall back to the station mean.  One model is trained per
pollutant, with Spark ML on the distributed table.  A seeded 80/20 split
measures held-out error against the station-mean baseline, and both errors
are reported with the estimates.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlayer.operators.lineage import cut_lineage
from airlayer.plans import series
from airlayer.plans.aqi import FILL_VALUE
from airlayer.plans.archive import SILVER_MEASURES, silver_archive

STATION_KEY = ("state", "city", "station")
SEED = 11
HOLDOUT_FRACTION = 0.2

_NAMES = {m: f"p{i}" for i, m in enumerate(SILVER_MEASURES)}


def station_hours(hourly: DataFrame) -> DataFrame:
    """One row per station and hour with a column per measure (null when missing)."""
    return series.station_hours(hourly, SILVER_MEASURES).select(
        *STATION_KEY, "observation_time", *[F.col(f"`{m}`").alias(_NAMES[m]) for m in SILVER_MEASURES]
    )


def with_features(wide: DataFrame) -> DataFrame:
    """Station means, and each measure one hour before and after."""
    station = Window.partitionBy(*STATION_KEY)
    order = station.orderBy("observation_time")
    hour = F.expr("INTERVAL 1 HOUR")
    cols = []
    for c in _NAMES.values():
        mean = F.avg(c).over(station)
        prev_t, next_t = F.lag("observation_time").over(order), F.lead("observation_time").over(order)
        prev_v, next_v = F.lag(c).over(order), F.lead(c).over(order)
        cols += [
            mean.alias(f"{c}_mean"),
            F.when(prev_t == F.col("observation_time") - hour, prev_v).alias(f"{c}_prev"),
            F.when(next_t == F.col("observation_time") + hour, next_v).alias(f"{c}_next"),
        ]
    return wide.select("*", *cols)


def _feature_columns(target: str) -> list:
    mean = F.col(f"{target}_mean")
    feats = [
        F.coalesce(F.col(f"{target}_prev"), mean).alias("f_prev"),
        F.coalesce(F.col(f"{target}_next"), mean).alias("f_next"),
        mean.alias("f_mean"),
    ]
    for other in _NAMES.values():
        if other != target:
            feats.append(F.coalesce(F.col(other), F.col(f"{other}_mean"), F.lit(0.0)).alias(f"f_{other}"))
    return feats


def impute(featured: DataFrame) -> DataFrame:
    rows = []
    for measure, c in _NAMES.items():
        usable = featured.filter(F.col(f"{c}_mean").isNotNull())
        data = usable.select(
            *STATION_KEY, "observation_time", F.col(c).alias("label"), *_feature_columns(c)
        )
        inputs = [x for x in data.columns if x.startswith("f_")]
        vec = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="skip")
        present = vec.transform(data.filter(F.col("label").isNotNull()))
        train, test = present.randomSplit([1 - HOLDOUT_FRACTION, HOLDOUT_FRACTION], seed=SEED)
        model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01).fit(train)
        scored = model.transform(test)
        holdout = scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).scalar()
        baseline = scored.agg(F.sqrt(F.avg((F.col("f_mean") - F.col("label")) ** 2))).scalar()
        missing = vec.transform(data.filter(F.col("label").isNull()))
        estimates = model.transform(missing).select(
            *STATION_KEY,
            F.lit(measure).alias("pollutant_id"),
            "observation_time",
            F.col("prediction").alias("estimate"),
            holdout.alias("holdout_rmse"),
            baseline.alias("baseline_rmse"),
        )
        rows.append(estimates)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def archive_gap_imputation(spark: SparkSession, folder: str) -> DataFrame:
    # The featured table feeds five model fits and their scoring; it is
    # materialised once in the shared checkpoint folder.
    # Fill values are gaps, too.
    measured = silver_archive(spark, folder).where(F.col("pollutant_avg") != FILL_VALUE)
    featured = cut_lineage(with_features(station_hours(series.hourly_series(measured))))
    return impute(featured)
