"""Stored layer tables: Parquet folders read whole or as a stream of appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_layer(
    spark: SparkSession, path: str, streaming: bool = False, schema: StructType | None = None
) -> DataFrame:
    """Read a layer table as it is now, or as a stream of its appended rows."""
    if streaming:
        reader = spark.readStream
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    return spark.read.parquet(path)
