"""Where layer tables and stream checkpoints live, and batch-folder writes."""

from __future__ import annotations

import os
import time
import uuid
import zlib
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlayer.operators.lineage import work_root

BATCH_COLUMN = "batch_id"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return os.path.join(work_root(spark), purpose, uuid.uuid4().hex)


@dataclass(frozen=True)
class LayerStore:
    """Tables and checkpoints of one deployment, under one root folder.

    Its tables are named in a database of Spark's catalog.  Unless one is given,
    each root has its own.
    """

    root: str
    database: str = ""

    def __post_init__(self):
        if not self.database:
            object.__setattr__(self, "database", f"airlayer_{zlib.crc32(self.root.rstrip('/').encode()):08x}")

    def named(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None when nothing was written yet."""
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path)


def earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (the batch's own earlier
    attempt is excluded, so a replay sees what the first attempt saw)."""
    df = read_table(spark, path)
    if df is None or BATCH_COLUMN not in df.columns:
        return None
    return df.filter(F.col(BATCH_COLUMN) < F.lit(batch_id))


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> bool:
    """Write the output of one micro-batch exactly once; tell whether this call wrote it.

    A batch replayed after its output was committed (``_SUCCESS`` present)
    writes nothing.  A batch whose earlier attempt died before committing
    replaces that attempt's partial folder, which only this job writes.
    """
    folder = f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"
    if _exists(df.sparkSession, f"{folder}/_SUCCESS"):
        return False
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return True


SNAPSHOT_PREFIX = "version="


def replace_table(df: DataFrame, path: str) -> str:
    """Store a fresh computation of a snapshot table as its newest version.

    Earlier versions stay where they are; readers take the newest committed
    one, so a reader never sees a half-written table.
    """
    folder = f"{path.rstrip('/')}/{SNAPSHOT_PREFIX}{time.time_ns():020d}"
    df.write.parquet(folder)
    return folder


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path`` whose write was committed, in order."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return sorted(
        st.getPath().getName()
        for st in fs.listStatus(root)
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    )


def latest_snapshot(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version of a snapshot table."""
    versions = [name for name in committed_folders(spark, path) if name.startswith(SNAPSHOT_PREFIX)]
    return f"{path.rstrip('/')}/{versions[-1]}" if versions else None


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    folder = latest_snapshot(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(folder)


def run_until_caught_up(writer, checkpoint: str):
    """Start a stream that processes everything available, and wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


@contextmanager
def one_state_part_per_core(spark: SparkSession):
    """Streams first started in here keep their group state in as many parts as there are cores.

    Every micro-batch opens and saves each part, however little it holds, which
    costs more than the work on a small state.  A stream started before keeps
    the number of parts in its checkpoint.
    """
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, min(int(usual), spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


@contextmanager
def whole_documents(spark: SparkSession):
    """VARIANT columns written in here keep each document in one value.

    Spark otherwise splits documents into a column per field.  That makes smaller
    files, but writing takes twice as long, and reading whole documents longer, too.
    """
    setting = "spark.sql.variant.inferShreddingSchema"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, usual)
