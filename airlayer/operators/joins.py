"""Joins against dimensions whose size is checked before they are broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlayer.operators.lineage import cut_lineage

# Session setting that bounds how many rows a dimension may have to be broadcast.
BROADCAST_ROWS_SETTING = "airlayer.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 250_000


def broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def sized_broadcast(dim: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``dim`` for broadcast when it holds at most ``max_rows`` rows.

    The dimension is first materialised once in the shared checkpoint folder,
    so counting it and then joining it do not compute it twice.  The count is
    a real bound measured on the data: a dimension that grows past it falls
    back to a shuffled join instead of exhausting executor memory.
    """
    limit = broadcast_limit(dim) if max_rows is None else max_rows
    dim = cut_lineage(dim)
    n = dim.count()
    return F.broadcast(dim) if n <= limit else dim


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join a large fact frame to a dimension, broadcasting it when it is small."""
    return fact.join(sized_broadcast(dim, max_rows), on, how)
