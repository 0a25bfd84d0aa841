"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Rows dealt evenly over the shuffle partitions, for work heavier than the scan.

    A table of at least that many files already scans in parallel and keeps
    its layout, so large tables are not shuffled.
    """
    wanted = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df if len(df.inputFiles()) >= wanted else df.repartition(wanted)


def keyed_rows(documents: DataFrame) -> DataFrame:
    """Each row whole, as ``row``, under a hash of its doc_id and text.

    Rows with one key are repeats of each other.  Nothing that is added beside
    ``row`` can clash with a column of the table.
    """
    return documents.select(F.struct("*").alias("row"), "text", F.xxhash64("doc_id", "text").alias("row_key"))


def words(text: str | None) -> list[bytes]:
    """The text's words as UTF-8: runs without space, tab, line or page breaks."""
    return text.encode("utf-8", "replace").split() if text else []


def window_hashes(tokens: list[bytes], width: int) -> np.ndarray:
    """64-bit hashes of all runs of ``width`` consecutive words, in order."""
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    n = max(len(tokens) - width + 1, 0)
    hashes = np.zeros(n, np.uint64)
    for i in range(width):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    return hashes ^ (hashes >> np.uint64(32))


def computed(df: DataFrame, source: str, fields: str, compute: Callable[[str | None], tuple]) -> DataFrame:
    """Replace column ``source`` by the fields that ``compute`` derives from each value.

    The other columns pass through as they are.
    """
    rest = [f for f in df.schema.fields if f.name != source]
    added = StructType.fromDDL(fields)
    schema = StructType([*rest, *added.fields])
    names, types = [f.name for f in rest], to_arrow_schema(added).types

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [compute(v.as_py()) for v in batch.column(source)]
            columns = zip(*values) if values else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=schema.names,
            )

    return df.mapInArrow(rows, schema)
