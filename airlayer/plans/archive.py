"""Archive path: CSV lines -> typed tall readings joined to station details.

Each data line is read through its own file's header.  The per-file facts
(header names and registry rows for the file's station key) form a small
"file dimension" that is joined to the lines once, broadcast when its size
allows; the measures are then unpivoted to one row per reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlayer.functions.numbers import parse_measure
from airlayer.functions.paths import base_name, file_key
from airlayer.functions.times import ARCHIVE_TIME_FORMAT, parse_time
from airlayer.operators.joins import join_dimension
from airlayer.operators.partitioning import spread
from airlayer.operators.reshape import drop_missing, to_tall
from airlayer.sources.archive import (
    FROM_DATE,
    TO_DATE,
    archive_headers,
    data_lines,
    header_names,
    split_cells,
)
from airlayer.sources.raw import read_raw

# The five archive measure columns that silver keeps, by header name.
SILVER_MEASURES = (
    "PM2.5 (ug/m3)",
    "PM10 (ug/m3)",
    "NO2 (ug/m3)",
    "CO (mg/m3)",
    "Ozone (ug/m3)",
)

SILVER_ARCHIVE_COLUMNS = (
    "state",
    "city",
    "station",
    "pollutant_id",
    "pollutant_avg",
    "observation_time",
    "silver_processed_at",
)


def bronze_stations(registry: DataFrame) -> DataFrame:
    """Bronze station rows: the mapping rows as landed, nothing merged."""
    return registry.select(
        "file_name", "state", "city", "station_location", "source_file", "landed_at"
    )


def bronze_archive_lines(lines: DataFrame) -> DataFrame:
    """Bronze archive rows: every non-empty data line as written, with its file
    name (a CSV reader skips the header and empty lines the same way)."""
    return lines.filter((F.col("line_no") >= 1) & (F.col("line") != "")).select(
        "file_path",
        base_name("file_path").alias("file_name"),
        "line_no",
        "line",
        "landed_at",
        F.current_timestamp().alias("bronze_ingested_at"),
    )


def lines_with_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Stored archive lines that aren't blank, each beside its file's name and header."""
    known = archive_headers(headers).select("file_path", "header").dropDuplicates(["file_path"])
    return join_dimension(lines.where(F.col("line").rlike(r"\S")), known, "file_path", "left").select(
        "file_path", base_name("file_path").alias("file_name"), "line_no", "header", "line", "landed_at"
    )


def bronze_archive(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_archive_lines(read_raw(spark, folder).archive)


def bronze_station_table(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_stations(read_raw(spark, folder).registry)


def file_dimension(lines: DataFrame, stations: DataFrame, as_of: bool = False, late: bool = False) -> DataFrame:
    """Per archive file and matching registry row: header names and station details.

    Files whose key has no registry row vanish; a key listed n times gives n
    rows.  With ``as_of`` a registry row only matches files that landed at or
    after it, as an incremental ingest would have seen them; with ``late`` it
    only matches the files that landed before it, which such an ingest missed.
    """
    headers = archive_headers(lines).select(
        "file_path",
        header_names("header").alias("names"),
        file_key("file_path").alias("file_key"),
        F.col("landed_at").alias("file_landed_at"),
    )
    reg = stations.select(
        F.col("file_name"),
        F.col("state"),
        F.col("city"),
        F.col("station_location").alias("station"),
        F.col("landed_at").alias("station_landed_at"),
    )
    cond = headers["file_key"] == reg["file_name"]
    if as_of:
        cond = cond & (reg["station_landed_at"] <= headers["file_landed_at"])
    if late:
        cond = cond & (reg["station_landed_at"] > headers["file_landed_at"])
    return join_dimension(headers, reg, cond).select(
        "file_path", "names", "state", "city", "station"
    )


def with_positions(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the 1-based position of each named column in the file's header
    (0 when absent), computed once per file rather than once per line."""
    return files.withColumn(
        "positions", F.array(*[F.array_position("names", F.lit(c)).cast("int") for c in columns])
    )


def cell_at(cells: Column, positions: Column, i: int) -> Column:
    """Cell under the i-th looked-up column; null when absent or the line is short."""
    pos = positions.getItem(i)
    return F.when(pos > 0, F.try_element_at(cells, pos))


def joined_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Data lines with their file's header names and station details."""
    body = spread(data_lines(lines).select("file_path", "line_no", "line"), "file_path", "line_no")
    body = body.select("file_path", split_cells("line").alias("cells"))
    return join_dimension(body, files, "file_path")


def wide_readings(
    joined: DataFrame, measures: Sequence[str] = SILVER_MEASURES, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per joined line with a typed column per measure.

    ``joined`` carries ``positions`` for From Date followed by the measures.
    """
    cells, pos = F.col("cells"), F.col("positions")
    return joined.select(
        *keep,
        "state",
        "city",
        "station",
        parse_time(cell_at(cells, pos, 0), ARCHIVE_TIME_FORMAT).alias("observation_time"),
        *[parse_measure(cell_at(cells, pos, i + 1)).alias(m) for i, m in enumerate(measures)],
    )


def silver_from_lines(
    lines: DataFrame,
    stations: DataFrame,
    processed_at: Column | None = None,
    measures: Sequence[str] = SILVER_MEASURES,
    as_of: bool = False,
    late: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Silver archive rows: join, type, unpivot, drop null measures.

    ``keep`` names columns of the lines, such as ``file_path``, to put in front.
    """
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    files = with_positions(file_dimension(lines, stations, as_of, late), (FROM_DATE, *measures))
    wide = wide_readings(joined_lines(lines, files), measures, keep)
    tall = to_tall(wide, [*keep, "state", "city", "station", "observation_time"], list(measures))
    return drop_missing(tall).withColumn("silver_processed_at", stamp).select(*keep, *SILVER_ARCHIVE_COLUMNS)


def silver_all_measures_from_lines(
    lines: DataFrame, stations: DataFrame, processed_at: Column | None = None
) -> DataFrame:
    """Like ``silver_from_lines`` but every header column except the two time
    columns is a measure, labelled by its trimmed header name."""
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    files = with_positions(file_dimension(lines, stations), (FROM_DATE,))
    joined = joined_lines(lines, files)
    cells, names = F.col("cells"), F.col("names")
    pairs = joined.select(
        "state",
        "city",
        "station",
        parse_time(cell_at(cells, F.col("positions"), 0), ARCHIVE_TIME_FORMAT).alias(
            "observation_time"
        ),
        F.explode(F.arrays_zip(names.alias("name"), cells.alias("cell"))).alias("pair"),
    )
    measure = F.col("pair.name")
    return (
        pairs.filter(measure.isNotNull() & ~measure.isin(FROM_DATE, TO_DATE))
        .select(
            "state",
            "city",
            "station",
            measure.alias("pollutant_id"),
            parse_measure(F.col("pair.cell")).alias("pollutant_avg"),
            "observation_time",
            stamp.alias("silver_processed_at"),
        )
        .filter(F.col("pollutant_avg").isNotNull())
    )


def silver_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive readings joined to station details and reshaped into tall rows."""
    raw = read_raw(spark, folder)
    return silver_from_lines(raw.archive, bronze_stations(raw.registry))


def silver_archive_all_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive readings with every measure column the files carry."""
    raw = read_raw(spark, folder)
    return silver_all_measures_from_lines(raw.archive, bronze_stations(raw.registry))


def archive_late_station_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows that incremental refreshes missed, as their station row landed
    after the archive file; together with theirs they are all of silver."""
    raw = read_raw(spark, folder)
    return silver_from_lines(raw.archive, bronze_stations(raw.registry), late=True, keep=("file_path",))
