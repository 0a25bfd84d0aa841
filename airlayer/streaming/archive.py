"""Incremental archive refresh: station rows and CSV lines -> bronze -> silver.

Station rows are refreshed before archive silver, and each archive file
joins only registry rows that had landed by the time the file landed, so a
late registry row never rewrites history.  Which file met which station row is
recorded, so that ``repair_late_stations`` can add what was missed, once.
Malformed lines are set aside in a quarantine table with the reason, batch by
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlayer.plans.archive import (
    SILVER_ARCHIVE_COLUMNS,
    SILVER_MEASURES,
    file_dimension,
    joined_lines,
    wide_readings,
    with_positions,
)
from airlayer.operators.lineage import cut_lineage
from airlayer.operators.reshape import drop_missing, to_tall
from airlayer.sources.archive import FROM_DATE
from airlayer.sources.files import ARCHIVE_PATTERN, file_blocks, numbered_lines, station_rows_of_files
from airlayer.streaming.live import BINARY_FILE_SCHEMA
from airlayer.streaming.quarantine import quarantine_lines
from airlayer.streaming.store import (
    BATCH_COLUMN,
    LayerStore,
    committed_folders,
    read_table,
    run_until_caught_up,
    write_batch,
)

LINES_SCHEMA = "file_path string, line_no bigint, line string, landed_at timestamp_ntz"
REGISTRY_SCHEMA = (
    "file_name string, state string, city string, station_location string, "
    "source_file string, landed_at timestamp_ntz"
)

BRONZE_ARCHIVE = "bronze_archive"
BRONZE_ARCHIVE_HEADERS = "bronze_archive_headers"
BRONZE_STATIONS = "bronze_stations"
SILVER_ARCHIVE = "silver_archive"
ARCHIVE_QUARANTINE = "archive_quarantine"
#: Archive files and the station rows that silver has joined them to.
JOINED_STATIONS = "silver_archive_stations"


def lines_stream(spark: SparkSession, lines_dir: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(lines_dir)


def registry_stream(spark: SparkSession, registry_dir: str) -> DataFrame:
    return spark.readStream.schema(REGISTRY_SCHEMA).parquet(registry_dir)


def archive_folder_stream(spark: SparkSession, archive_root: str, pattern: str = ARCHIVE_PATTERN) -> DataFrame:
    """Stream of archive CSV files from their folder, line by line.

    Each new file is read once, when it lands; its lines are numbered on ingest.
    """
    return file_blocks(spark.readStream, archive_root, pattern)


def station_folder_stream(spark: SparkSession, stations_root: str) -> DataFrame:
    """Stream of station-mapping CSV rows from their folder, with lineage."""
    raw = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .load(stations_root)
    )
    return station_rows_of_files(raw)


def _append_as_landed(store: LayerStore, name: str):
    target = store.table(name)

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("bronze_ingested_at", F.current_timestamp()), target, batch_id)

    return run


def refresh_bronze_stations(spark: SparkSession, arrivals: DataFrame, store: LayerStore) -> None:
    """Registry rows appended as landed: nothing trimmed, merged or dropped."""
    writer = arrivals.writeStream.foreachBatch(_append_as_landed(store, BRONZE_STATIONS))
    run_until_caught_up(writer, store.checkpoint(BRONZE_STATIONS))


def _append_lines(store: LayerStore):
    rows, headers = store.table(BRONZE_ARCHIVE), store.table(BRONZE_ARCHIVE_HEADERS)

    def run(batch: DataFrame, batch_id: int) -> None:
        stamped = numbered_lines(batch).withColumn("bronze_ingested_at", F.current_timestamp()).persist()
        try:
            write_batch(stamped.filter(F.col("line_no") == 0), headers, batch_id)
            write_batch(stamped.filter((F.col("line_no") >= 1) & (F.col("line") != "")), rows, batch_id)
        finally:
            stamped.unpersist()

    return run


def refresh_bronze_archive(spark: SparkSession, arrivals: DataFrame, store: LayerStore) -> None:
    """Archive data rows appended as landed (empty lines skipped, as a CSV
    reader does), with each file's header line kept in a companion table."""
    writer = arrivals.writeStream.foreachBatch(_append_lines(store))
    run_until_caught_up(writer, store.checkpoint(BRONZE_ARCHIVE))


def silver_archive_batch(
    spark: SparkSession, store: LayerStore, as_of: bool = False, measures=SILVER_MEASURES
):
    """foreachBatch body: quarantine, station join, unpivot.

    The join sees every station row ingested so far, like a stream-static
    join.  With ``as_of`` it further keeps only station rows that had landed
    by the time the file landed, so runs of any size give the result of
    processing every arrival in landing order.
    """
    target, quarantine = store.table(SILVER_ARCHIVE), store.table(ARCHIVE_QUARANTINE)

    def run(batch: DataFrame, batch_id: int) -> None:
        lines = batch.drop(BATCH_COLUMN, "bronze_ingested_at").persist()
        try:
            # Headers of the batch's files, wherever in bronze they landed.
            all_headers = read_table(spark, store.table(BRONZE_ARCHIVE_HEADERS))
            files = lines.select("file_path").distinct()
            headers = all_headers.join(files, "file_path", "left_semi").select(
                "file_path", "line_no", "line", "landed_at"
            )
            body = lines.filter(F.col("line_no") >= 1)
            with_headers = headers.unionByName(body)
            write_batch(quarantine_lines(with_headers), quarantine, batch_id)
            stations = read_table(spark, store.table(BRONZE_STATIONS))
            if stations is None:
                return
            write_batch(file_dimension(headers, stations, as_of=as_of), store.table(JOINED_STATIONS), batch_id)
            write_batch(joined_readings(spark, store, body, batch_id, measures), target, batch_id)
        finally:
            lines.unpersist()

    return run


def joined_readings(
    spark: SparkSession, store: LayerStore, lines: DataFrame, batch_id: int, measures=SILVER_MEASURES
) -> DataFrame:
    """Silver rows of ``lines`` by the station rows that a batch recorded for their files."""
    files = spark.read.parquet(f"{store.table(JOINED_STATIONS)}/{BATCH_COLUMN}={batch_id}")
    wide = wide_readings(joined_lines(lines, with_positions(files, (FROM_DATE, *measures))), measures, ("file_path",))
    tall = to_tall(wide, ["file_path", "state", "city", "station", "observation_time"], list(measures))
    silver = drop_missing(tall).withColumn("silver_processed_at", F.current_timestamp())
    return silver.select("file_path", *SILVER_ARCHIVE_COLUMNS)


def repair_late_stations(spark: SparkSession, store: LayerStore, as_of: bool = False) -> None:
    """Add to silver the readings of files whose station rows came too late for them.

    Silver is first brought up to date.  Pairs of a file and a station row that it
    has not joined are then recorded as a batch below zero, and only the lines of
    those files are read again.  A stopped repair is finished by the next one, and
    running it again adds nothing.
    """
    refresh_silver_archive(spark, store, as_of)
    headers, stations, bronze = (
        read_table(spark, store.table(name)) for name in (BRONZE_ARCHIVE_HEADERS, BRONZE_STATIONS, BRONZE_ARCHIVE)
    )
    if headers is None or stations is None or bronze is None:
        return
    pairs, silver = store.table(JOINED_STATIONS), store.table(SILVER_ARCHIVE)
    missed, joined = file_dimension(headers, stations), read_table(spark, pairs)
    if joined is not None:
        missed = missed.exceptAll(joined.select(*missed.columns))
    missed = cut_lineage(missed)
    repairs = [name for name in committed_folders(spark, pairs) if name.startswith(f"{BATCH_COLUMN}=-")]
    if not missed.isEmpty():
        repairs.append(f"{BATCH_COLUMN}={-1 - len(repairs)}")
        write_batch(missed, pairs, -len(repairs))
    for name in set(repairs) - set(committed_folders(spark, silver)):
        batch_id = int(name.partition("=")[2])
        files = spark.read.parquet(f"{pairs}/{name}").select("file_path").distinct()
        lines = bronze.drop(BATCH_COLUMN, "bronze_ingested_at").join(files, "file_path", "left_semi")
        write_batch(joined_readings(spark, store, lines, batch_id), silver, batch_id)


def repaired_readings(spark: SparkSession, store: LayerStore) -> DataFrame:
    """The silver rows that repairs have added, with the archive file they come from."""
    return spark.read.parquet(store.table(SILVER_ARCHIVE)).where(F.col(BATCH_COLUMN) < 0).select("file_path", *SILVER_ARCHIVE_COLUMNS)


def refresh_silver_archive(spark: SparkSession, store: LayerStore, as_of: bool = False) -> None:
    bronze = read_table(spark, store.table(BRONZE_ARCHIVE))
    if bronze is None:
        return
    stream = spark.readStream.schema(bronze.schema).parquet(store.table(BRONZE_ARCHIVE))
    writer = stream.writeStream.foreachBatch(silver_archive_batch(spark, store, as_of))
    run_until_caught_up(writer, store.checkpoint(SILVER_ARCHIVE))


def refresh_archive(
    spark: SparkSession, lines: DataFrame, registry: DataFrame, store: LayerStore, as_of: bool = True
) -> None:
    """One run: stations, then archive lines, then silver (landing-time join)."""
    refresh_bronze_stations(spark, registry, store)
    refresh_bronze_archive(spark, lines, store)
    refresh_silver_archive(spark, store, as_of)


def silver_archive_table(spark: SparkSession, store: LayerStore) -> DataFrame:
    return spark.read.parquet(store.table(SILVER_ARCHIVE)).select(*SILVER_ARCHIVE_COLUMNS)
