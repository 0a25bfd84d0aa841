"""Hard negatives: rows of other labels that score almost as high as a positive.

Scores are integer inner products.  Each vector is summarised in segments, by
the segment's mean and its deviation from it.  Two vectors' segments multiply
to the product of their means, give or take the product of their deviations,
and that bounds the score.  Pairs which the whole vector's summary cannot rule
out are bounded by finer segments, and only what is left is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlayer.llm.common import read_table
from airlayer.operators.lineage import cut_lineage

#: Positives of an anchor, and negatives of a positive.
KEPT = 5
#: Segments of a vector, level by level.
LEVELS = (1, 4, 16)
#: Anchors that are compared with all rows at a time.  Only they are sent to the tasks.
ANCHORS = 8192
#: Pairs that a task bounds at a time.
PAIRS = 1 << 21
#: Share of pairs from which a level is computed for all of them at once.
DENSE = 0.05
#: Components count up to this size, so that scores are exact in double precision.
LARGEST = 1 << 20


class Vectors:
    """Whole-number vectors with their labels and segment summaries."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        self.ids, self.labels, self.values = ids, labels, values
        self.norms = np.sqrt((values**2).sum(1))
        self.levels = [self.summary(min(n, values.shape[1])) for n in LEVELS]

    def summary(self, segments: int) -> tuple[np.ndarray, np.ndarray]:
        """Means and deviations, scaled so that their products add up to scores."""
        starts = np.arange(segments) * self.values.shape[1] // segments
        sizes = np.diff(starts, append=self.values.shape[1])
        means = np.add.reduceat(self.values, starts, axis=1) / sizes
        off = self.values - np.repeat(means, sizes, axis=1)
        return means * np.sqrt(sizes), np.sqrt(np.add.reduceat(off**2, starts, axis=1))

    def part(self, start: int, stop: int) -> Vectors:
        out = object.__new__(Vectors)
        out.ids, out.labels, out.values, out.norms = (
            v[start:stop] for v in (self.ids, self.labels, self.values, self.norms)
        )
        out.levels = [(m[start:stop], d[start:stop]) for m, d in self.levels]
        return out


def products(rows: np.ndarray, anchors: np.ndarray, r: np.ndarray, a: np.ndarray) -> np.ndarray:
    """Inner products of the given pairs."""
    if len(r) > DENSE * len(rows) * len(anchors):
        return (rows @ anchors.T)[r, a]
    return np.einsum("ij,ij->i", rows[r], anchors[a])


def pairs_between(
    rows: Vectors, anchors: Vectors, allowed: np.ndarray, least: np.ndarray, most: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Allowed pairs (row, anchor, score) that score from ``least`` to ``most`` of their anchor."""
    r, a = np.nonzero(allowed & (least <= most))
    slack = 1e-12 * rows.norms.max(initial=0) * anchors.norms.max(initial=0)
    for (row_means, row_offs), (means, offs) in zip(rows.levels, anchors.levels):
        middle, reach = products(row_means, means, r, a), products(row_offs, offs, r, a) + slack
        able = (middle + reach >= least[a]) & (middle - reach <= most[a])
        r, a = r[able], a[able]
    scores = products(rows.values, anchors.values, r, a)
    able = (scores >= least[a]) & (scores <= most[a])
    return r[able], a[able], scores[able]


class Best:
    """The highest scores of each slot so far, ties by smaller id."""

    def __init__(self, slots: int):
        self.slot, self.id, self.score = (np.zeros(0, t) for t in (np.int64, np.int64, np.float64))
        self.least = np.full(slots, -np.inf)

    def add(self, slot: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(slot):
            return
        slot, ids, scores = (
            np.concatenate(c) for c in ((self.slot, slot), (self.id, ids), (self.score, scores))
        )
        order = np.lexsort((ids, -scores, slot))
        slot = slot[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = place < KEPT
        self.slot, self.id, self.score = slot[kept], ids[order][kept], scores[order][kept]
        full = place == KEPT - 1
        self.least[slot[full]] = scores[order][full]


def read_vectors(batch: pa.RecordBatch) -> Vectors:
    """A batch of (vec_id, label, embedding), with components as floor(256 x)."""
    flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = np.clip(np.floor(256 * flat), -LARGEST, LARGEST).reshape(batch.num_rows, -1)
    return Vectors(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), values)


def best_of_all(rows: DataFrame, anchors: Vectors, positives: np.ndarray | None = None) -> DataFrame:
    """The highest-scoring rows of each slot: (slot, rank, vec_id, score).

    Without ``positives`` a slot is an anchor and takes other rows of its label.
    With them, an array of scores for each anchor, every positive has a slot: it
    takes rows of other labels with 80 to 100 % of its score.
    """
    n = len(anchors.ids)
    # 80 p <= 100 s, in whole numbers.
    floor = np.full((n, 1), -np.inf) if positives is None else np.ceil(4 * positives / 5)
    ceiling = np.full((n, 1), np.inf) if positives is None else positives
    width = floor.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(n * width)
        for batch in filter(len, batches):
            whole, step = read_vectors(batch), max(1, PAIRS // n)
            for start in range(0, batch.num_rows, step):
                rows = whole.part(start, start + step)
                same = rows.labels[:, None] == anchors.labels
                allowed = same & (rows.ids[:, None] != anchors.ids) if positives is None else ~same
                needed = np.where(floor <= ceiling, np.maximum(floor, best.least.reshape(n, width)), np.inf)
                highest = np.where(floor <= ceiling, ceiling, -np.inf).max(1)
                r, a, scores = pairs_between(rows, anchors, allowed, needed.min(1), highest)
                for j in range(width):
                    able = (scores >= needed[a, j]) & (scores <= ceiling[a, j])
                    best.add(a[able] * width + j, rows.ids[r[able]], scores[able])
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.slot), pa.array(best.id), pa.array(best.score.astype(np.int64))],
            names=["slot", "vec_id", "score"],
        )

    order = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id")
    return (
        rows.mapInArrow(search, "slot long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= KEPT)
    )


def labelled_vectors(table: DataFrame) -> DataFrame:
    """One vector per vec_id, all of the commonest length: (vec_id, label, embedding).

    Rows take no part if their id, label or vector is null, or if the vector is
    empty, of another length or holds a null or non-finite component.  Of rows
    with one vec_id the smallest label and vector count.
    """
    spark = table.sparkSession
    sound = (
        "vec_id is not null and label is not null and size(embedding) > 0"
        " and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = cut_lineage(
        table.where(F.expr(sound)).select("vec_id", "label", "embedding").repartition(parts, "vec_id")
        .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("row.label").cast("long").alias("label"), "row.embedding")
    )
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == lengths["n"]) if lengths else rows


def mine_negatives(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    Both tables hold labelled vectors.  An anchor's positives are the ``KEPT``
    other rows of its label that score highest; a positive's negatives are the
    highest-scoring rows of other labels with 80 to 100 % of its score.  Anchors
    are a stated set, compared with all rows block by block; ties go to the
    smaller id.  Components beyond ``LARGEST`` count as ``LARGEST``.
    """
    spark = vectors.sparkSession
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    blocks, found = -(-anchors.count() // ANCHORS), []
    for block in range(blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow()
        if not chosen.num_rows:
            continue
        held = read_vectors(chosen.combine_chunks().to_batches()[0])
        first = best_of_all(vectors, held).toPandas()
        scores, ids = np.full((len(held.ids), KEPT), -1.0), np.zeros((len(held.ids), KEPT), np.int64)
        scores[first["slot"], first["rank"] - 1], ids[first["slot"], first["rank"] - 1] = first["score"], first["vec_id"]
        slots = spark.createDataFrame(
            pd.DataFrame({
                "slot": np.arange(ids.size), "anchor_id": np.repeat(held.ids, KEPT),
                "positive_id": ids.ravel(), "positive_score": scores.ravel().astype(np.int64),
            })
        )
        found.append(cut_lineage(
            best_of_all(vectors, held, scores).join(F.broadcast(slots), "slot").select(
                "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score"),
            )
        ))
    result = spark.createDataFrame([], schema)
    for part in found:
        result = result.unionByName(part)
    return result


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, with every seventh label moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = labelled_vectors(read_table(spark, folder, "embeddings")).withColumn("label", moved)
    return mine_negatives(vectors, vectors.where("vec_id % 100 = 0"))
