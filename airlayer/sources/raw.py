"""Access to the three raw inputs as stored Parquet tables.

``landing_files`` is a file listing with contents (path, modification_time,
length, content), the shape Spark's ``binaryFile`` source produces for the live
landing folder.  ``archive_lines`` holds the archive CSV files one text line per
row, and ``station_registry`` the rows of the station-mapping CSV files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLE = "landing_files"
ARCHIVE_TABLE = "archive_lines"
REGISTRY_TABLE = "station_registry"


@dataclass(frozen=True)
class RawTables:
    """Lazily read raw inputs under one folder (``<folder>/<table>.parquet``)."""

    spark: SparkSession
    folder: str

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @property
    def landing(self) -> DataFrame:
        return self._read(LANDING_TABLE)

    @property
    def archive(self) -> DataFrame:
        return self._read(ARCHIVE_TABLE)

    @property
    def registry(self) -> DataFrame:
        return self._read(REGISTRY_TABLE)


def read_raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(spark, folder)
