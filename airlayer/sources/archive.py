"""Archive CSV files held as text lines: headers, cells and station keys.

Files differ in their header: columns come in varying order and sets, so every
data line is read through the header of its own file, by column name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlayer.functions.paths import file_key

FROM_DATE = "From Date"
TO_DATE = "To Date"


def archive_headers(lines: DataFrame) -> DataFrame:
    """(file_path, header, landed_at): line 0 of every file, as written."""
    return lines.filter(F.col("line_no") == 0).select(
        "file_path", F.col("line").alias("header"), "landed_at"
    )


def header_names(header: Column | str) -> Column:
    """Column names of a header line, each trimmed of surrounding spaces."""
    h = F.col(header) if isinstance(header, str) else header
    return F.transform(F.split(h, ",", -1), lambda x: F.trim(x))


def split_cells(line: Column | str) -> Column:
    """Comma-separated cells of a line, keeping empty trailing cells."""
    x = F.col(line) if isinstance(line, str) else line
    return F.split(x, ",", -1)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header (line_no of at least 1)."""
    return lines.filter(F.col("line_no") >= 1)


def cell_named(cells: Column, names: Column, name: str) -> Column:
    """The cell under a named column, null when the file lacks it or the line is short."""
    pos = F.array_position(names, F.lit(name))
    return F.when(pos > 0, F.try_element_at(cells, pos.cast("int")))


def with_file_key(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    return df.withColumn("file_key", file_key(F.col(path_col)))
