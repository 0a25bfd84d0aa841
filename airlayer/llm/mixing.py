"""Mixing sources to target weights by fitting a subset sum.

Documents are counted by source and exact length.  Per source, whole passes
over all documents come first; of what remains of the word budget every length gets its
share, and a bounded-knapsack program picks the last few documents so that
the taken words meet the target.  Which documents of a
length are taken follows from a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlayer.llm.common import keyed_rows, read_table
from airlayer.operators.lineage import cut_lineage

WEIGHTS = (5, 2, 1)
#: No source, and so no document, is taken more often than this.
MOST_PASSES = 3
#: Documents of average length that are left to choose for an exact fit (or the
#: longest one's words, if more), and the most words that they are fitted to.
FITTED, EXACT_WORDS = 8, 1 << 16
#: Choices that are tried until one meets the budget exactly.
DRAWS = 16
#: Hash groups that the documents of one source and length are dealt into.
GROUPS = 256


def share_targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_PASSES) -> list[float]:
    """Split the sum of ``sizes`` by weight, with no part above ``most`` times its size.

    What the capped parts leave is reshared by weight among the others.
    """
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), list(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        capped = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in capped or open_:
            targets[i] = float(most * sizes[i]) if capped else unit * weights[i]
        if not capped:
            break
        left -= sum(targets[i] for i in capped)
        open_ = [i for i in open_ if i not in capped]
    return targets


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int | Sequence[int] = 0) -> np.ndarray:
    """How many documents of each length to take so that their words come as
    near to ``budget`` as possible without passing it.

    ``lengths`` are positive, distinct and ascending.  Every length gives the same
    share of its documents, rounded up or down at random; what rounding takes too
    much or too little is made good at the next shorter length.  Only the last
    few documents are chosen to fit.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    random, best = np.random.default_rng(seed), np.zeros(len(lengths), np.int64)
    for _ in range(DRAWS):
        taken = draw_budget(lengths, counts, budget, random)
        best = max(best, taken, key=lambda t: int((lengths * t).sum()))
        if (lengths * best).sum() == budget:
            break
    return best


def draw_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, random: np.random.Generator) -> np.ndarray:
    """One random choice for ``fill_budget``, which may miss the budget if few documents are left to fit."""
    total = int((lengths * counts).sum())
    fitted = max(FITTED * total / counts.sum(), int(lengths[-1]))
    share, draws, due = max(budget - fitted, 0) / total, random.random(len(lengths)), 0.0
    taken = np.zeros(len(lengths), np.int64)
    for i in reversed(range(len(lengths))):
        length = int(lengths[i])
        due += share * length * int(counts[i])
        taken[i] = min(max(int(due / length + draws[i]), 0), int(counts[i]))
        due -= int(taken[i]) * length
    left = budget - int((lengths * taken).sum())
    for i in range(len(lengths)):
        back = min(int(taken[i]), max(-(left // int(lengths[i])), 0))
        taken[i] -= back
        left += back * int(lengths[i])
    for i in reversed(range(len(lengths))):
        if left <= EXACT_WORDS:
            break
        more = min(int(counts[i] - taken[i]), (left - EXACT_WORDS // 2) // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])

    # by[s] is the item that first made the sum s; items hold 1, 2, 4, ... documents.
    items, by = [], np.full(left + 1, -1, np.int64)
    by[0] = 0
    for i in random.permutation(len(lengths)):
        spare, size = int(counts[i] - taken[i]), 1
        while spare > 0 and size * lengths[i] <= left and by[left] < 0:
            size = min(size, spare)
            items.append((i, size))
            step = size * int(lengths[i])
            reached = by >= 0
            by[step:][reached[:-step] & ~reached[step:]] = len(items)
            spare -= size
            size *= 2
    at = int(np.flatnonzero(by >= 0)[-1])
    while at:
        i, size = items[by[at] - 1]
        taken[i] += size
        at -= size * int(lengths[i])
    return taken


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 0
) -> DataFrame:
    """How many words of each document a mix of the original total size takes.

    ``weights`` repeat over the sources in code-point order, a null source
    last.  A document is taken whole, once more or less often than others of
    its source; one without words takes nothing.  Rows that are equal in doc_id
    and text may be swapped for one another.  The sources' totals, one row per
    source, pass through the driver.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = cut_lineage(
        documents.select(
            "doc_id", "source", size.alias("size"),
            F.xxhash64("doc_id", "text").alias("row_key"),
        ).withColumn("draw", F.xxhash64("row_key", F.lit(seed)))
    )
    totals = [(r[0], int(r[1])) for r in sized.groupBy("source").agg(F.sum("size")).collect()]
    totals.sort(key=lambda t: (t[0] is None, t[0] or ""))
    cycle = [weights[i % len(weights)] for i in range(len(totals))]
    targets = share_targets([t[1] for t in totals], cycle)
    sources = spark.createDataFrame(
        [(i, name, total, target) for i, ((name, total), target) in enumerate(zip(totals, targets))],
        "source_no int, source string, source_size long, target double",
    )

    def fit(key: tuple, lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size")
        total, target = int(lengths["source_size"].iloc[0]), float(lengths["target"].iloc[0])
        passes = min(int(target // total), MOST_PASSES) if total else 0
        rest = round(target) - passes * total if passes < MOST_PASSES else 0
        taken = np.zeros(len(lengths), np.int64)
        some = (lengths["size"] > 0).to_numpy()
        taken[some] = fill_budget(
            lengths["size"].to_numpy()[some], lengths["n"].to_numpy()[some], max(rest, 0), [seed, key[0]]
        )
        return pd.DataFrame(
            {"source_no": key[0], "size": lengths["size"], "passes": passes, "extra": taken}
        )

    grouped = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"])).select(
        "doc_id", "row_key", "size", "draw", "source_no", "source_size", "target",
        F.pmod("draw", F.lit(GROUPS)).alias("group"),
    )
    counts = grouped.groupBy("source_no", "size", "group").agg(
        F.count("*").alias("n"), F.first("source_size").alias("source_size"), F.first("target").alias("target")
    )
    plan = (
        counts.groupBy("source_no", "size")
        .agg(F.sum("n").alias("n"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
        .groupBy("source_no")
        .applyInPandas(fit, "source_no int, size long, passes int, extra long")
    )
    before = Window.partitionBy("source_no", "size").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (
        counts.select("source_no", "size", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
        .join(plan, ["source_no", "size"])
        .select("source_no", "size", "group", "passes", (F.col("extra") - F.col("before")).alias("quota"))
    )
    place = F.row_number().over(Window.partitionBy("source_no", "size", "group").orderBy("draw", "doc_id"))
    return (
        grouped.withColumn("place", place)
        .join(quotas, ["source_no", "size", "group"])
        .select(
            "doc_id", "row_key", "size", "source_size", "target",
            (F.col("passes") + (F.col("place") <= F.col("quota")).cast("int")).alias("times"),
        )
        .withColumn("taken", F.col("size") * F.col("times"))
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix over all documents."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def take_mix(documents: DataFrame) -> DataFrame:
    """The rows of the mix, each unchanged and as often as the mix takes it."""
    times = mix_sources(documents).groupBy("row_key").agg(F.sum("times").alias("times")).where("times > 0")
    return (
        keyed_rows(documents).drop("text").dropDuplicates(["row_key"]).join(times, "row_key")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times"))))
        .select("row.*")
    )
