"""Input parallelism for scans that arrive in too few splits."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-spread rows over the cluster's parallelism when the scan gives fewer
    partitions than there are cores (one large row group, a handful of files).

    Hashing on the given columns keeps the spread deterministic on task
    retries.  A scan that already splits well is returned untouched, so on
    large inputs this adds no shuffle.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to the cluster context keep the scan as is.
        return df
    if current >= target:
        return df
    return df.repartition(target, *cols)
