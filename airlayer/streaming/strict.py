"""Strict load of live readings: one text that is no number fails it, and is named."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlayer.functions.numbers import parse_measure
from airlayer.operators.lineage import cut_lineage
from airlayer.operators.reshape import MEASURE_FIELDS, explode_records, flatten_record
from airlayer.plans.live import bronze_live, readings_from_bronze
from airlayer.streaming.catalog import replace_whole
from airlayer.streaming.store import LayerStore, fresh_folder

STRICT_READINGS = "strict_live_readings"
ABOUT_STRICT = ("Live readings whose measures and coordinates are all numbers or missing", "silver")


def failing_texts(bronze: DataFrame) -> DataFrame:
    """Each text that is not a number, per field, with its readings and files."""
    flat = flatten_record(explode_records(bronze, keep=("source_file",)), keep=("source_file",))
    texts = flat.unpivot("source_file", list(MEASURE_FIELDS.values()), "column_name", "bad_text")
    key = ("column_name", "bad_text")
    # Counted per file first, as a few texts make up most failures.
    return (
        texts.where(F.col("bad_text").isNotNull() & parse_measure("bad_text").isNull())
        .groupBy(*key, "source_file").agg(F.count("*").alias("n"))
        .groupBy(*key).agg(F.sum("n").alias("reading_count"), F.count("*").alias("file_count"))
    )


def load_strictly(bronze: DataFrame, store: LayerStore) -> DataFrame:
    """Store the typed readings if every text is a number; otherwise store nothing.

    Returns the failing texts: no rows mean that the load succeeded.
    """
    failing = cut_lineage(failing_texts(bronze))
    if failing.isEmpty():
        replace_whole(readings_from_bronze(bronze, strict=True), store, STRICT_READINGS, ABOUT_STRICT)
    return failing


def strict_cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    return load_strictly(bronze_live(spark, folder), LayerStore(fresh_folder(spark, "strict_readings")))
