"""Archive line quarantine shared by the batch audit and the incremental refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlayer.functions.times import ARCHIVE_TIME_FORMAT, parse_time
from airlayer.operators.joins import join_dimension
from airlayer.operators.partitioning import spread
from airlayer.sources.archive import FROM_DATE, archive_headers, header_names, split_cells


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Non-empty data lines with the wrong cell count or a bad From Date.

    ``lines`` must hold each file's header (line 0) alongside its data lines.
    """
    headers = archive_headers(lines).select(
        "file_path",
        F.size(header_names("header")).alias("width"),
        F.array_position(header_names("header"), F.lit(FROM_DATE)).cast("int").alias("from_pos"),
    )
    body = spread(
        lines.filter((F.col("line_no") >= 1) & (F.col("line") != "")).select("file_path", "line_no", "line"),
        "file_path",
        "line_no",
    ).withColumn("cells", split_cells("line"))
    joined = join_dimension(body, headers, "file_path")
    cell = F.when(F.col("from_pos") > 0, F.try_element_at("cells", F.col("from_pos")))
    valid_time = parse_time(cell, ARCHIVE_TIME_FORMAT).isNotNull()
    reason = F.when(F.size("cells") != F.col("width"), F.lit("cell_count")).when(
        ~F.coalesce(valid_time, F.lit(False)), F.lit("bad_time")
    )
    return joined.select("file_path", "line_no", "line", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
