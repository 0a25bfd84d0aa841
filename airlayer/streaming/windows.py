"""Hourly event-time windows per live station and pollutant.

A watermark trails the newest observation time; a window is emitted once,
when the watermark passes its end, and readings that arrive after that are
dropped.  State is bounded by the windows still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlayer.functions.numbers import round_half_up
from airlayer.streaming.readings import silver_stream
from airlayer.streaming.store import LayerStore, run_until_caught_up, write_batch

HOURLY_WINDOWS = "stream_hourly_station_windows"

# How far behind the newest observation a reading may arrive and still count.
ALLOWED_LATENESS = "6 hours"


def hourly_windows(silver: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    timed = silver.filter(F.col("observation_time").isNotNull())
    return (
        timed.withWatermark("observation_time", lateness)
        .groupBy(
            F.window("observation_time", "1 hour"), "state", "city", "station", "pollutant_id"
        )
        .agg(F.avg("pollutant_avg").alias("_mean"), F.count(F.lit(1)).alias("reading_count"))
        .select(
            "state",
            "city",
            "station",
            "pollutant_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            round_half_up("_mean").alias("mean_level"),
            "reading_count",
        )
    )


def refresh_hourly_windows(spark: SparkSession, store: LayerStore) -> None:
    """Append finished windows.

    Every silver file spans many observation times, so all new files are read
    together; in smaller bites the first would close the windows of the rest.
    """
    target = store.table(HOURLY_WINDOWS)

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    writer = hourly_windows(silver_stream(spark, store)).writeStream.outputMode("append").foreachBatch(run)
    run_until_caught_up(writer, store.checkpoint(HOURLY_WINDOWS))


def hourly_windows_table(spark: SparkSession, store: LayerStore) -> DataFrame:
    return spark.read.parquet(store.table(HOURLY_WINDOWS)).drop("batch_id")
