"""Near-duplicate documents by a chosen-path join on word shingles.

Equal shingle sets are joined first.  Every other set has a sketch of minimum
hashes, and sets are split again and again on a sampled sketch coordinate, so
that similar sets keep meeting.  Buckets small enough are compared pair by
pair; larger ones are split further.  Several runs with other samples bring the
chance of missing a link close to nothing.  Sets that are connected in this way
are at last compared exactly, on their whole shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlayer.llm.common import computed, keyed_rows, read_table, spread, window_hashes, words
from airlayer.llm.graphs import components
from airlayer.operators.lineage import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Minimum hashes in a sketch, and the share that must agree to try a pair.
COORDINATES = 64
SKETCH_AGREEMENT = 0.6
RUNS = 8
#: Splits of a bucket before its members are compared in any case.
DEPTH = 4
#: Sets that are compared with one another at a time.
BLOCK = 512
#: Rows handed to one Python call; a call holds whole blocks.
ROWS_PER_CALL = 4000

_seeds = np.random.default_rng(20)
FACTORS = _seeds.integers(0, 1 << 32, COORDINATES, np.uint32) | np.uint32(1)
SHIFTS = _seeds.integers(0, 1 << 32, COORDINATES, np.uint32)


def shingles(text: str | None) -> np.ndarray:
    """The text's distinct five-word runs, hashed and sorted.

    A shorter text is one shingle, and one without words has none.
    """
    tokens = words(text)
    return np.unique(window_hashes(tokens, min(SHINGLE_WORDS, len(tokens)))) if tokens else np.empty(0, np.uint64)


def sketch(text: str | None) -> tuple[bytes | None, int, bytes | None]:
    """A digest of the shingle set, its size, and its minimum hashes."""
    found = shingles(text)
    if not len(found):
        return None, 0, None
    low = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(found), 4096):
        part = (found[at : at + 4096] >> np.uint64(16)).astype(np.uint32)
        np.minimum(low, (part[:, None] * FACTORS + SHIFTS).min(0), out=low)
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest(), len(found), low.tobytes()


def split(rows: DataFrame) -> DataFrame:
    """Send each set (node, sketch, path) on along one sampled coordinate of its
    path, and in a quarter of the cases along a second."""
    first = f"pmod(xxhash64(path, 1), {COORDINATES})"
    second = f"pmod({first} + 1 + pmod(xxhash64(path, 2), {COORDINATES - 1}), {COORDINATES})"
    further = 100 / SIMILARITY - 100
    chosen = f"if(pmod(xxhash64(path, 3), 100) < {further}, array({first}, {second}), array({first}))"
    return rows.select("node", "sketch", "path", F.explode(F.expr(chosen)).alias("at")).select(
        "node", F.expr("xxhash64(path, at, substring(sketch, int(4 * at + 1), 4))").alias("path")
    )


def in_blocks(rows: DataFrame, group: str) -> DataFrame:
    """Deal each group's ``n`` rows into blocks in which every two of them meet.

    A group beyond the block size is cut into parts, and each pair of parts is
    a block of its own, so no task holds a whole large group.
    """
    parts = f"ceil(n / {BLOCK})"
    placed = rows.withColumn("part", F.expr(f"int(pmod(xxhash64(node, 7), {parts}))"))
    return placed.withColumn("other", F.explode(F.expr(f"sequence(0, int({parts}) - 1)"))).select(
        "*",
        F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other")).alias("block"),
        (F.col("part") != F.col("other")).alias("across"),
    )


def per_block(rows: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``compare`` to each block, with many small blocks to a Python call."""
    calls = max(1, rows.count() // ROWS_PER_CALL)

    def call(group: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([compare(block) for _, block in group.groupby("block", sort=False)])

    return rows.groupBy(F.pmod("block", F.lit(calls)).alias("call")).applyInPandas(call, schema)


def join_up(labels: np.ndarray, at: int, others: np.ndarray) -> None:
    """Give ``others`` and all they are joined to the label of ``at``."""
    for label in np.unique(labels[others]):
        if label != labels[at]:
            labels[labels == label] = labels[at]


def similar_sketches(block: pd.DataFrame) -> pd.DataFrame:
    """Link each set to one that it resembles, directly or over others."""
    sketches = np.frombuffer(b"".join(block["sketch"]), np.uint32).reshape(len(block), COORDINATES)
    labels = np.arange(len(block))
    for i in range(len(block) - 1):
        alike = (sketches[i + 1 :] == sketches[i]).sum(1) >= SKETCH_AGREEMENT * COORDINATES
        join_up(labels, i, i + 1 + np.flatnonzero(alike))
        if (labels == labels[0]).all():
            break
    nodes = block["node"].to_numpy()
    linked = labels != np.arange(len(block))
    return pd.DataFrame({"a": nodes[linked], "b": nodes[labels[linked]]})


def candidate_links(nodes: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all sets whose sketches are much alike."""
    runs = F.explode(F.array(*[F.lit(r).cast("long") for r in range(RUNS)]))
    rows, links = nodes.select("node", "sketch", runs.alias("path")), None
    for depth in range(DEPTH):
        paths = split(rows)
        shared = paths.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        met = cut_lineage(paths.join(shared, "path").join(nodes.select("node", "sketch"), "node"))
        last = depth == DEPTH - 1
        ready = in_blocks(met if last else met.where(F.col("n") <= BLOCK), "path")
        found = per_block(ready.select("node", "sketch", "block"), similar_sketches, "a binary, b binary")
        links = found if links is None else links.union(found)
        rows = met.where(F.col("n") > BLOCK).select("node", "sketch", "path")
        if last or rows.isEmpty():
            return links


def exact_links(block: pd.DataFrame) -> pd.DataFrame:
    """Per set of a block: the documents behind the sets it is similar to, and
    one set that it is joined to.  Pairs within a part are left to that part's own block."""
    sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    part, copies, nodes = (block[c].to_numpy() for c in ("part", "copies", "node"))
    across = bool(block["across"].iloc[0])
    marked, labels, links = np.zeros(codes.max() + 1, bool), np.arange(len(sets)), np.zeros(len(sets), np.int64)
    for i, start in enumerate(starts[:-1]):
        own = codes[start : start + sizes[i]]
        marked[own] = True
        common = np.add.reduceat(marked[codes[starts[i + 1] :]], starts[i + 1 :] - starts[i + 1], dtype=np.int64)
        marked[own] = False
        alike = common >= SIMILARITY * (sizes[i] + sizes[i + 1 :] - common)
        if across:
            alike &= part[i + 1 :] != part[i]
        others = i + 1 + np.flatnonzero(alike)
        links[i] += copies[others].sum()
        links[others] += copies[i]
        join_up(labels, i, others)
    return pd.DataFrame({"node": nodes, "joined": nodes[labels], "links": links})


def link_documents(documents: DataFrame) -> DataFrame:
    """Near-duplicate classes of ``documents`` (doc_id, text).

    Two documents are linked if the Jaccard similarity of their five-word
    shingle sets is at least 0.8; classes are what links connect.  Returns, per
    row: doc_id, row_key (a hash of doc_id and text), class_id (the smallest doc_id of the class),
    n_links (how many other rows it is linked to) and stays (true for all rows
    that equal the one chosen from the class).  Null, empty and blank texts link
    to nothing.
    """
    keyed = cut_lineage(
        computed(
            spread(documents.select("doc_id", "text")).withColumn("row_key", F.xxhash64("doc_id", "text")),
            "text", "node binary, size int, sketch binary", sketch,
        )
    )
    nodes = cut_lineage(
        keyed.where("size > 0").groupBy("node").agg(
            F.count("*").alias("copies"),
            F.min(F.struct("doc_id", "row_key")).alias("first"),
            F.min("sketch").alias("sketch"),
        )
    )
    grouped = components(candidate_links(nodes))
    sizes = grouped.groupBy("root").agg(F.count("*").alias("n"))
    wanted = cut_lineage(grouped.join(sizes, "root").join(nodes.drop("sketch"), "node"))

    # Only texts that may be linked are read again for their whole shingle sets.
    texts = (
        documents.select("text", F.xxhash64("doc_id", "text").alias("row_key"))
        .join(wanted.select("first.row_key"), "row_key", "left_semi")
        .dropDuplicates(["row_key"])
    )
    sets = computed(texts, "text", "shingles binary", lambda text: (shingles(text).tobytes(),))
    blocks = in_blocks(
        wanted.select("*", "first.row_key").join(sets, "row_key"), "root"
    ).select("node", "part", "across", "copies", "shingles", "block")
    links = cut_lineage(per_block(cut_lineage(blocks), exact_links, "node binary, joined binary, links long"))
    roots = components(links.select(F.col("node").alias("a"), F.col("joined").alias("b")))

    near = links.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (
        nodes.select("node", "copies", "first")
        .join(near, "node", "left")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    chosen = classes.groupBy("root").agg(F.min("first").alias("chosen"))
    known = classes.join(chosen, "root").select(
        "node", "chosen", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return keyed.select("doc_id", "row_key", "node").join(known, "node", "left").select(
        "doc_id", "row_key",
        F.when(F.col("chosen").isNull(), F.col("doc_id")).otherwise(F.col("chosen.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.col("row_key") == F.col("chosen.row_key"), F.lit(True)).alias("stays"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near copies of every document."""
    return link_documents(read_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each class, unchanged; documents without near copies all stay."""
    staying = link_documents(documents).where("stays").select("row_key")
    return keyed_rows(documents).drop("text").join(staying, "row_key", "left_semi").dropDuplicates(
        ["row_key"]
    ).select("row.*")
