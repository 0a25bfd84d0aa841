"""Station dimension kept current by merging registry rows as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlayer.plans.audits import station_dimension
from airlayer.streaming.store import (
    BATCH_COLUMN,
    LayerStore,
    earlier_batches,
    run_until_caught_up,
    write_batch,
)

STATION_DIMENSION = "station_dimension"

_DIM_COLUMNS = ("file_name", "state", "city", "station_location", "landed_at", "version_count")


def merge_stations(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """MERGE registry rows into the dimension by key.

    A newer row updates the key, an older one leaves it; version counts add
    up.  The winner is the maximum of (landed_at, source_file, state, city,
    station_location), so any order or batching of rows ends in one table.
    """
    rows = incoming.select(
        "file_name", "state", "city", "station_location", "source_file", "landed_at",
        F.lit(1).cast("bigint").alias("version_count"),
    )
    if current is not None:
        rows = current.select(
            "file_name", "state", "city", "station_location", "source_file", "landed_at", "version_count"
        ).unionByName(rows)
    best = F.max(F.struct("landed_at", "source_file", "state", "city", "station_location"))
    return rows.groupBy("file_name").agg(best.alias("_b"), F.sum("version_count").alias("version_count")).select(
        "file_name",
        F.col("_b.state").alias("state"),
        F.col("_b.city").alias("city"),
        F.col("_b.station_location").alias("station_location"),
        F.col("_b.source_file").alias("source_file"),
        F.col("_b.landed_at").alias("landed_at"),
        "version_count",
    )


def refresh_station_dimension(spark: SparkSession, registry: DataFrame, store: LayerStore) -> None:
    target = store.table(STATION_DIMENSION)

    def run(batch: DataFrame, batch_id: int) -> None:
        prior = earlier_batches(spark, target, batch_id)
        current = None
        if prior is not None:
            last = prior.agg(F.max(BATCH_COLUMN)).first()[0]
            if last is not None:
                current = prior.filter(F.col(BATCH_COLUMN) == F.lit(last)).drop(BATCH_COLUMN)
        write_batch(merge_stations(current, batch), target, batch_id)

    writer = registry.writeStream.foreachBatch(run)
    run_until_caught_up(writer, store.checkpoint(STATION_DIMENSION))


def station_dimension_table(spark: SparkSession, store: LayerStore) -> DataFrame:
    versions = spark.read.parquet(store.table(STATION_DIMENSION))
    last = versions.agg(F.max(BATCH_COLUMN)).first()[0]
    return versions.filter(F.col(BATCH_COLUMN) == F.lit(last)).select(*_DIM_COLUMNS)


__all__ = ["merge_stations", "refresh_station_dimension", "station_dimension", "station_dimension_table"]
