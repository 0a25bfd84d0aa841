"""Materialising small intermediate results in the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def work_root(spark) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only when the session names none (a local session, as in tests) is a
    fresh local folder taken and recorded in the session.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or "local-cluster" in spark.sparkContext.master:
            raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="airlayer-")
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and return a frame
    that reads it back, so later actions do not recompute its whole plan.

    A reliable checkpoint survives the loss of the executors that computed it.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(work_root(df.sparkSession), "rdd-checkpoints"))
    return df.checkpoint(eager=True)
