"""Incremental live refresh: landed files -> bronze -> silver -> alerts.

The landing source is a stream of file-listing rows (path, modification
time, length, content), as Spark's ``binaryFile`` source yields for the
landing folder.  Bronze takes each path once, as its first landed version:
a rewrite of an ingested path is not read again.  Silver flattens, types and
rule-checks each new bronze batch and records the rule counts of the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airlayer.operators.joins import join_dimension
from airlayer.operators.quality import (
    LIVE_DROP_RULES,
    LIVE_WARN_RULES,
    enforce,
    monitor,
    observed_report,
    quality_report,
)
from airlayer.functions.paths import partition_value
from airlayer.sources.files import relative_path
from airlayer.plans.gold import critical_alerts
from airlayer.plans.live import SILVER_LIVE_COLUMNS, readings_from_bronze
from airlayer.sources.landing import json_object, normalize_listing, parse_documents, path_versions
from airlayer.streaming.catalog import append_stream
from airlayer.streaming.store import (
    BATCH_COLUMN,
    LayerStore,
    earlier_batches,
    read_table,
    run_until_caught_up,
    whole_documents,
    write_batch,
)

LISTING_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content string"

BRONZE_LIVE = "bronze_live"
LIVE_QUARANTINE = "corrupt_landing_files"
SILVER_LIVE = "silver_live"
LIVE_QUALITY = "silver_live_quality"
GOLD_ALERTS = "gold_critical_alerts"
ABOUT_ALERTS = ("Live readings above the alert threshold, appended as they arrive", "gold")


def listing_stream(spark: SparkSession, listing_dir: str, max_files: int | None = None) -> DataFrame:
    """Stream of landed-file rows from a folder of listing files."""
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(listing_dir)


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landing_folder_stream(spark: SparkSession, landing_root: str, pattern: str = "*.json") -> DataFrame:
    """Stream of landed JSON files read straight from the landing folder.

    The file source lists each path once, so a rewritten file is not read
    again; ``path`` is made relative to the landing root.
    """
    raw = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(landing_root)
    )
    listing = normalize_listing(raw)
    return listing.withColumn("path", relative_path(F.col("path"), landing_root)).withColumn(
        "modification_time", F.col("modification_time").cast("timestamp_ntz")
    )


POLL_DAY = "poll_day"


def poll_day(path: F.Column) -> F.Column:
    """The landing folder's date (``year=/month=/day=`` in the path), or null."""
    parts = [partition_value(path, k) for k in ("year", "month", "day")]
    day = F.concat_ws("-", *parts)
    return F.when((parts[0] != "") & (parts[1] != "") & (parts[2] != ""), day)


def bronze_live_batch(spark: SparkSession, store: LayerStore):
    """foreachBatch body: append first versions of paths not ingested before.

    Bronze is partitioned by the landing folder's date, and a path never
    changes folder, so the check for earlier ingests reads only the dates the
    batch touches rather than the whole history.  Unreadable files are also
    listed in the quarantine table, in every version that landed.
    """
    target, quarantine = store.table(BRONZE_LIVE), store.table(LIVE_QUARANTINE)

    def run(batch: DataFrame, batch_id: int) -> None:
        listing = normalize_listing(batch)
        corrupt = listing.where(json_object(F.col("content")).isNull())
        write_batch(corrupt.select("path", "modification_time", "length"), quarantine, batch_id)
        new = path_versions(listing, "earliest").withColumn(POLL_DAY, poll_day(F.col("path")))
        prior = earlier_batches(spark, target, batch_id)
        if prior is not None:
            paths = listing.select("path", poll_day(F.col("path")).alias(POLL_DAY)).distinct()
            days = [r[0] for r in paths.select(POLL_DAY).distinct().collect()]
            known = [d for d in days if d is not None]
            scope = F.col(POLL_DAY).isin(*known) if known else F.lit(False)
            if len(known) < len(days):
                scope = scope | F.col(POLL_DAY).isNull()
            seen = prior.filter(scope).select(F.col("source_file").alias("path"))
            new = join_dimension(new, paths.select("path").join(seen, "path", "left_semi"), "path", "left_anti")
        rows = parse_documents(new).select(
            F.col("path").alias("source_file"),
            F.col("modification_time").alias("landed_at"),
            F.col("length"),
            F.col("document"),
            F.when(F.col("document").isNull(), F.col("content")).alias("corrupt_record"),
            F.current_timestamp().alias("bronze_ingested_at"),
            F.col(POLL_DAY),
        )
        # Each date's documents are gathered, or every task would write a file for every date.
        with whole_documents(rows.sparkSession):
            write_batch(rows.hint("rebalance", F.col(POLL_DAY)), target, batch_id, partition_by=(POLL_DAY,))

    return run


def refresh_bronze_live(spark: SparkSession, arrivals: DataFrame, store: LayerStore) -> None:
    writer = arrivals.writeStream.foreachBatch(bronze_live_batch(spark, store))
    run_until_caught_up(writer, store.checkpoint(BRONZE_LIVE))


def silver_live_batch(spark: SparkSession, store: LayerStore):
    """foreachBatch body: silver rows, and the batch's rule counts, taken while they
    are written.  Only if an earlier attempt stopped between the two writes are
    the readings counted by themselves."""
    target, quality = store.table(SILVER_LIVE), store.table(LIVE_QUALITY)

    def run(batch: DataFrame, batch_id: int) -> None:
        readings = readings_from_bronze(batch.drop(BATCH_COLUMN, POLL_DAY), extra=("landed_at",))
        counts = Observation()
        watched = monitor(readings, LIVE_DROP_RULES | LIVE_WARN_RULES, counts)
        silver = enforce(watched, LIVE_DROP_RULES).select(*SILVER_LIVE_COLUMNS, "landed_at", "record_pos")
        if write_batch(silver, target, batch_id):
            report = observed_report(spark, counts.get)
        else:
            report = quality_report(readings)
        write_batch(report, quality, batch_id)

    return run


def refresh_silver_live(spark: SparkSession, store: LayerStore) -> None:
    bronze = read_table(spark, store.table(BRONZE_LIVE))
    if bronze is None:
        return
    stream = spark.readStream.schema(bronze.schema).parquet(store.table(BRONZE_LIVE))
    writer = stream.writeStream.foreachBatch(silver_live_batch(spark, store))
    run_until_caught_up(writer, store.checkpoint(SILVER_LIVE))


def refresh_gold_alerts(spark: SparkSession, store: LayerStore) -> None:
    """Append-only alert table: a stateless stream over new silver rows."""
    silver = read_table(spark, store.table(SILVER_LIVE))
    if silver is None:
        return
    stream = spark.readStream.schema(silver.schema).parquet(store.table(SILVER_LIVE))
    append_stream(critical_alerts(stream), store, GOLD_ALERTS, ABOUT_ALERTS)


def refresh_live(spark: SparkSession, arrivals: DataFrame, store: LayerStore) -> None:
    """One run: bronze, then silver, each from its own saved progress."""
    refresh_bronze_live(spark, arrivals, store)
    refresh_silver_live(spark, store)


def silver_live_table(spark: SparkSession, store: LayerStore) -> DataFrame:
    """Stored silver live rows in the silver column order."""
    return spark.read.parquet(store.table(SILVER_LIVE)).select(*SILVER_LIVE_COLUMNS)
