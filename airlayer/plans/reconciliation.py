"""Accounts for every reading of every input file, from raw to silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlayer.functions.paths import file_key
from airlayer.operators.joins import join_dimension
from airlayer.operators.quality import LIVE_DROP_RULES, holds
from airlayer.plans.archive import (
    SILVER_MEASURES,
    bronze_stations,
    joined_lines,
    silver_from_lines,
    wide_readings,
    with_positions,
)
from airlayer.plans.live import bronze_live, readings_from_bronze, silver_from_bronze
from airlayer.sources.archive import FROM_DATE, archive_headers, header_names
from airlayer.sources.landing import records_of
from airlayer.sources.raw import read_raw


def count_of(name: str) -> F.Column:
    """A joined count, zero where the file had nothing to count."""
    return F.coalesce(F.col(name).cast("long"), F.lit(0).cast("long")).alias(name)


def live_accounts(bronze: DataFrame) -> DataFrame:
    """Per landed file: its records, those without station or pollutant, and its silver rows."""
    passed = F.lit(True)
    for rule in LIVE_DROP_RULES.values():
        passed = passed & holds(rule)
    arrived = bronze.select("source_file", F.greatest(F.size(records_of("document")), F.lit(0)).alias("input_readings"))
    rejected = readings_from_bronze(bronze).groupBy("source_file").agg(F.count_if(~passed).alias("rejected_readings"))
    stored = silver_from_bronze(bronze).groupBy("source_file").agg(F.count("*").alias("silver_rows"))
    return arrived.join(rejected, "source_file", "left").join(stored, "source_file", "left").select(
        F.lit("live").alias("source"), "source_file",
        count_of("input_readings"),
        count_of("rejected_readings"),
        F.lit(1).cast("long").alias("station_matches"),
        count_of("silver_rows"),
    )


def archive_accounts(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Per archive file: its numbers, the station rows of its key, and its silver rows."""
    nowhere = {name: F.lit(None).cast("string") for name in ("state", "city", "station")}
    headers = archive_headers(lines).select("file_path", header_names("header").alias("names")).withColumns(nowhere)
    wide = wide_readings(
        joined_lines(lines, with_positions(headers, (FROM_DATE, *SILVER_MEASURES))), keep=("file_path",)
    )
    numbers = sum((F.col(f"`{m}`").isNotNull().cast("long") for m in SILVER_MEASURES), F.lit(0))
    arrived = wide.groupBy("file_path").agg(F.sum(numbers).alias("input_readings"))
    stored = silver_from_lines(lines, stations, keep=("file_path",)).groupBy("file_path").agg(
        F.count("*").alias("silver_rows")
    )
    matches = stations.groupBy(F.col("file_name").alias("key")).agg(F.count("*").alias("station_matches"))
    files = lines.select("file_path").distinct().withColumn("key", file_key("file_path"))
    return (
        join_dimension(files, matches, "key", "left")
        .join(arrived, "file_path", "left").join(stored, "file_path", "left")
        .select(
            F.lit("archive").alias("source"), F.col("file_path").alias("source_file"),
            count_of("input_readings"),
            F.lit(0).cast("long").alias("rejected_readings"),
            count_of("station_matches"),
            count_of("silver_rows"),
        )
    )


def source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """One row per input file.  Where nothing was lost or invented, silver_rows is
    (input_readings - rejected_readings) * station_matches."""
    raw = read_raw(spark, folder)
    return live_accounts(bronze_live(spark, folder)).unionByName(
        archive_accounts(raw.archive, bronze_stations(raw.registry))
    )


def unaccounted_files(accounts: DataFrame) -> DataFrame:
    """Files whose silver rows differ from what their readings should give."""
    return accounts.where("silver_rows != (input_readings - rejected_readings) * station_matches")
