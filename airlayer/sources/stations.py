"""Station-mapping CSV files held as text lines, read by header name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlayer.operators.joins import join_dimension
from airlayer.sources.files import STATION_COLUMNS, quoted_cells


def station_details(lines: DataFrame) -> DataFrame:
    """Every non-blank data line of the station files, by its own file's header.

    ``lines`` has file_path, line_no and line.  Cells under other names than the
    usual four are kept as sorted NAME=cell texts; missing cells are null and
    surplus ones are ignored.  A file without a header has null cells only.
    """
    headers = lines.where("line_no = 0").select(
        "file_path", F.transform(quoted_cells("line"), lambda name: F.trim(name)).alias("names")
    ).dropDuplicates(["file_path"])
    rows = lines.where((F.col("line_no") >= 1) & F.col("line").rlike(r"\S")).select(
        "file_path", "line_no", quoted_cells("line").alias("cells")
    )
    place = {name: F.array_position("names", F.lit(name)).cast("int") for name in STATION_COLUMNS}
    others = F.filter(
        F.arrays_zip("names", "cells"),
        lambda x: x["names"].isNotNull() & x["cells"].isNotNull() & ~x["names"].isin(*STATION_COLUMNS),
    )
    listed = F.array_sort(F.transform(others, lambda x: F.concat(x["names"], F.lit("="), x["cells"])))
    return join_dimension(rows, headers, "file_path", "left").select(
        "file_path", "line_no",
        *[F.when(at > 0, F.try_element_at("cells", at)).alias(name) for name, at in place.items()],
        F.coalesce(listed, F.array().cast("array<string>")).alias("other_columns"),
    )


def station_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return station_details(spark.read.parquet(f"{folder.rstrip('/')}/station_lines.parquet"))
