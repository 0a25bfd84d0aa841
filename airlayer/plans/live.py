"""Live path: landed poll documents -> bronze envelopes -> silver readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlayer.operators.quality import LIVE_DROP_RULES, LIVE_WARN_RULES, enforce, quality_report
from airlayer.operators.reshape import (
    RECORD_FIELDS,
    explode_records,
    flatten_record,
    type_reading_columns,
    typed_readings,
)
from airlayer.sources.landing import (
    bronze_documents,
    field,
    normalize_listing,
    parse_documents,
    path_versions,
    records_of,
)
from airlayer.sources.raw import read_raw

# Columns of a silver live reading, in order.
SILVER_LIVE_COLUMNS = (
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


def readings_from_bronze(
    bronze: DataFrame,
    processed_at: Column | None = None,
    strict: bool = False,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Every record of every bronze document as a typed reading, before any rule.

    ``extra`` carries further bronze columns (such as ``landed_at``) along;
    ``record_pos`` is each record's position in its document.
    """
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    keep = ("source_file", "bronze_ingested_at", *extra, "record_pos")
    flat = flatten_record(explode_records(bronze, keep=keep[:-1]), keep=keep)
    readings = typed_readings(flat, keep=keep, strict=strict)
    return readings.withColumn("silver_processed_at", stamp)


def silver_from_bronze(
    bronze: DataFrame,
    processed_at: Column | None = None,
    strict: bool = False,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Silver live rows: typed readings that pass the drop rules.

    Extra columns named in ``extra`` (and ``record_pos``) follow the silver
    columns when asked for.
    """
    readings = readings_from_bronze(bronze, processed_at, strict, extra)
    tail = (*extra, "record_pos") if extra else ()
    return enforce(readings, LIVE_DROP_RULES).select(*SILVER_LIVE_COLUMNS, *tail)


def bronze_live(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze live table: one row per landed path (first version), corrupt included."""
    return bronze_documents(read_raw(spark, folder).landing)


def bronze_live_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze live rows with their envelope fields lifted out of the document."""
    bronze = bronze_live(spark, folder)
    doc = F.col("document")
    recs = records_of(doc)
    return bronze.select(
        "source_file",
        "landed_at",
        "length",
        field(doc, "title").alias("title"),
        field(doc, "status").alias("status"),
        field(doc, "total", "bigint").alias("total"),
        field(doc, "count", "bigint").alias("count"),
        F.when(recs.isNotNull(), F.size(recs)).alias("record_count"),
        doc.isNull().alias("is_corrupt"),
        "bronze_ingested_at",
    )


def file_envelopes(bronze: DataFrame) -> DataFrame:
    """One row per ingested file: its envelope fields and number of records.

    All of them are null for a corrupt file.
    """
    doc = F.col("document")
    fields = ("title", "status", "total", "count", "limit", "offset", "version", "updated_date")
    records = records_of(doc)
    return bronze.select(
        "source_file",
        "landed_at",
        doc.isNull().alias("is_corrupt"),
        *[field(doc, name, "bigint" if name in ("total", "count") else "string").alias(name) for name in fields],
        F.when(records.isNotNull(), F.size(records)).alias("record_count"),
        "bronze_ingested_at",
    )


def silver_live(spark: SparkSession, folder: str) -> DataFrame:
    """Live readings flattened, typed and rule-checked."""
    return silver_from_bronze(bronze_live(spark, folder))


def silver_live_with_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Silver live rows plus ``landed_at`` (first-version modification time) and
    ``record_pos`` (position in the document's records)."""
    return silver_from_bronze(bronze_live(spark, folder), extra=("landed_at",))


def silver_live_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pass and fail counts per live rule, over all readings before any drop."""
    readings = readings_from_bronze(bronze_live(spark, folder))
    return quality_report(readings, LIVE_DROP_RULES, LIVE_WARN_RULES)


def batch_flatten_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The landing folder as a fresh batch read sees it, flattened without rules.

    Each path's latest version is read; ``last_update`` stays text.
    """
    listing = path_versions(normalize_listing(read_raw(spark, folder).landing), "latest")
    docs = parse_documents(listing).filter(F.col("document").isNotNull())
    flat = flatten_record(explode_records(docs, keep=("path",)), keep=("path",))
    typed = type_reading_columns()
    return flat.select(
        "country",
        "state",
        "city",
        "station",
        typed["latitude"].alias("latitude"),
        typed["longitude"].alias("longitude"),
        "last_update",
        "pollutant_id",
        typed["pollutant_min"].alias("pollutant_min"),
        typed["pollutant_max"].alias("pollutant_max"),
        typed["pollutant_avg"].alias("pollutant_avg"),
        F.current_timestamp().alias("ingested_at"),
        F.col("path").alias("source_file"),
    )


__all__ = [
    "RECORD_FIELDS",
    "SILVER_LIVE_COLUMNS",
    "batch_flatten_preview",
    "bronze_live",
    "readings_from_bronze",
    "silver_from_bronze",
    "silver_live",
    "silver_live_quality_report",
]
