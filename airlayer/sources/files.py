"""Raw inputs read straight from their landing folders.

These readers produce the same shapes the rest of the library consumes:

* the live landing folder as a file listing with contents (path relative to
  the landing root, modification time, length, text);
* archive CSV files as text lines (file path, 0-based line number, line,
  landing time), one row per line, so headers that differ between files are
  read per file later on;
* station-mapping CSV files as rows, with the source file kept as lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlayer.operators.joins import join_dimension
from airlayer.sources.landing import normalize_listing


def relative_path(path_col: F.Column, root: str) -> F.Column:
    """Path below ``root``, whatever scheme prefix the listing adds."""
    marker = (root.rstrip("/") + "/").split(":", 1)[-1].lstrip("/")
    return F.substring_index(path_col, marker, -1)


def landing_listing(spark: SparkSession, landing_root: str, pattern: str = "*.json") -> DataFrame:
    """Every landed file under the root (all date folders) with its text."""
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(landing_root)
    )
    listing = normalize_listing(raw)
    return listing.withColumn("path", relative_path(F.col("path"), landing_root)).withColumn(
        "modification_time", F.col("modification_time").cast("timestamp_ntz")
    )


def file_blocks(reader, root: str, pattern: str) -> DataFrame:
    """The lines of the text files below ``root`` by ``reader`` (batch or streaming),
    each with the block of the file that it was read from.

    Large files are read block by block, by many tasks.
    """
    raw = (
        reader.format("text").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
        .option("lineSep", "\n").load(root)
    )
    # The scan gives paths with escapes; a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return raw.select(
        relative_path(path, root).alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
        F.regexp_replace("value", "\r$", "").alias("line"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Lines of ``file_blocks`` with their 0-based number in the file.

    A task reads a block's lines in order, so a line's number is its place in the
    block after the lines of the blocks before.  One row per block is enough for
    that, and no line moves.  Lines that have a number keep it.
    """
    if "line_no" in lines.columns:
        return lines
    placed = lines.withColumn("place", F.monotonically_increasing_id())
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("file_path", "block").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "file_path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")
    )
    return join_dimension(placed, blocks, ["file_path", "block"]).select(
        "file_path", (F.col("place") + F.col("shift")).alias("line_no"), "line", "landed_at"
    )


#: What every station-mapping file holds.
STATION_COLUMNS = ("file_name", "state", "city", "station_location")

ARCHIVE_PATTERN = "*.[cC][sS][vV]"


def archive_file_lines(spark: SparkSession, archive_root: str, pattern: str = ARCHIVE_PATTERN) -> DataFrame:
    """Archive CSV files as one row per text line.

    A final line break does not make an extra empty line, and an empty file has
    no lines.
    """
    return numbered_lines(file_blocks(spark.read, archive_root, pattern))


# A comma and the cell after it; commas inside double quotes belong to the cell.
_CELL = r',((?:"[^"]*"|[^,"]+|")*+)'


def quoted_cells(line: str) -> F.Column:
    """The cells of a CSV line without their quotes; empty cells are null."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), F.col(line)), F.lit(_CELL), F.lit(1))

    def plain(cell: F.Column) -> F.Column:
        inner = F.replace(F.regexp_extract(cell, r'(?s)^"(.*)"$', 1), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(cell.startswith('"') & cell.endswith('"') & (F.length(cell) > 1), inner).otherwise(cell), F.lit(""))

    return F.transform(cells, plain)


def station_file_rows(spark: SparkSession, stations_root: str) -> DataFrame:
    """Station-mapping CSV rows, read as text columns, with their source file."""
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(stations_root)
    return station_rows_of_files(raw)


def station_rows_of_files(raw: DataFrame) -> DataFrame:
    """Station rows of ``binaryFile`` rows (batch or streaming), by header name.

    Columns may stand in any order and files may have more of them; those
    are kept by name in ``other_columns``.  Of equal names in one header the
    first counts.  Blank lines are no rows.
    """
    lines = F.split(F.regexp_replace(F.col("content").cast("string"), "^\ufeff", ""), r"\r?\n")
    rows = (
        raw.select("path", "modificationTime", lines.alias("lines"))
        .withColumn("first", F.col("lines")[0])
        .withColumn("line", F.explode(F.expr("slice(lines, 2, size(lines))")))
        .where(F.trim("line") != "")
        .withColumn("names", F.transform(quoted_cells("first"), lambda name: F.trim(name)))
        .withColumn("cells", quoted_cells("line"))
    )
    first_named = F.filter(
        F.arrays_zip("names", "cells"), lambda x, i: (x["names"] != "") & (F.array_position("names", x["names"]) == i + 1)
    )
    named = F.map_from_entries(first_named)
    rows = rows.withColumn("named", named)
    return rows.select(
        *[F.col("named")[name].alias(name) for name in STATION_COLUMNS],
        F.col("path").alias("source_file"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.map_filter("named", lambda name, _: ~name.isin(*STATION_COLUMNS)).alias("other_columns"),
    )
