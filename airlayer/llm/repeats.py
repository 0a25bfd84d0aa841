"""Removal of long byte strings that occur more than once in a corpus.

A full suffix array would shuffle every suffix of the corpus.  Instead only
suffixes at content-chosen anchors are kept, about one in fifty, and dealt out
by their leading bytes.  An anchor whose whole surroundings recur settles all
strings around it.  Only where surroundings differ are the strings themselves
sorted, digit by digit, and compared with their neighbours.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlayer.llm.anchors import GRAM, LENGTH, PLACES, anchors, prefix_hashes, range_hashes
from airlayer.llm.common import computed, read_table
from airlayer.operators.lineage import cut_lineage

#: Different surroundings of one gram that a task sorts by itself; of more,
#: Spark counts the strings one by one.
SORTED_TOGETHER = 20_000
ROWS_PER_CALL = 5_000
HALF = LENGTH // 2


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def reach(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The range of all strings of ``LENGTH`` bytes that may have their anchor at ``at``."""
    return np.maximum(at - PLACES + 1, 0), np.minimum(at + LENGTH, size)


def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each text: hashes of their gram and surroundings, and where
    they are.  Equal anchors of one text share a row, so a text that repeats one
    line over and over gives few."""
    for batch in batches:
        found = []
        for key, text in zip(batch.column("row_key").to_pylist(), batch.column("text")):
            data = np.frombuffer(as_bytes(text.as_py()), np.uint8)
            if len(data) >= LENGTH:
                prefix = prefix_hashes(data)
                at, grams = anchors(prefix)
                start, end = reach(at, len(data))
                around = range_hashes(prefix, start, end) + (at - start).astype(np.uint64)
                order = np.lexsort((around, grams))
                grams, around = grams[order], around[order]
                new = np.append(True, (grams[1:] != grams[:-1]) | (around[1:] != around[:-1]))
                sizes = np.diff(np.append(np.flatnonzero(new), len(at)))
                keys = np.full(len(sizes), key)
                found.append((grams[new].view(np.int64), around[new].view(np.int64), keys, sizes, at[order]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 5
        *hashes, sizes, at = columns
        places = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), at.astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in hashes), places], names=["gram", "around", "row_key", "at"]
        )


def surroundings(page: dict) -> tuple[list[dict]]:
    """The bytes around the given anchors of one text."""
    data = as_bytes(page["text"])
    out = []
    for anchor in page["anchors"]:
        start, end = max(anchor["at"] - PLACES + 1, 0), min(anchor["at"] + LENGTH, len(data))
        out.append({**anchor, "start": start, "near": data[start:end]})
    return (out,)


def strings_of(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """All strings of ``LENGTH`` bytes in the surroundings: the row each belongs
    to, how far before the anchor it starts, and its two halves, hashed."""
    sizes = rows["near"].map(len).to_numpy()
    ends = np.cumsum(sizes)
    prefix = prefix_hashes(np.frombuffer(b"".join(rows["near"]), np.uint8))
    counts = sizes - LENGTH + 1
    row = np.repeat(np.arange(len(rows)), counts)
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    first = (ends - sizes)[row] + inside
    before = (rows["at"] - rows["start"]).to_numpy()[row] - inside
    halves = range_hashes(prefix, first, first + HALF), range_hashes(prefix, first + HALF, first + LENGTH)
    return row, before, halves


def covered(rows: pd.DataFrame, row: np.ndarray, before: np.ndarray) -> pd.DataFrame:
    """Byte ranges of the texts that the given strings cover, joined up."""
    order = np.lexsort((-before, row))
    row, start = row[order], rows["at"].to_numpy()[row[order]] - before[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] > start[:-1] + LENGTH)
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(row)) - 1 if len(row) else firsts
    return pd.DataFrame(
        {"row_key": rows["row_key"].to_numpy()[row[firsts]], "start": start[firsts], "end": start[lasts] + LENGTH}
    )


def sorted_repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Sort the strings around equal grams by their digits; neighbours that are
    equal throughout are repeats."""
    rows = rows.drop_duplicates(["gram", "around"]).reset_index(drop=True)
    row, before, halves = strings_of(rows)
    key = rows["gram"].to_numpy().view(np.uint64)[row] + before.astype(np.uint64)
    # Only strings that tie in one digit are sorted by the next.
    at = np.arange(len(row))
    for digit in halves:
        key = key * np.uint64(0x9E3779B97F4A7C15) + digit[at]
        order = np.argsort(key)
        equal = key[order][1:] == key[order][:-1]
        tied = np.zeros(len(key), bool)
        tied[order[1:][equal]] = tied[order[:-1][equal]] = True
        at, key = at[tied], key[tied]
    return covered(rows, row[at], before[at])


def counted_repeats(rows: DataFrame) -> DataFrame:
    """As ``sorted_repeats``, with one row per string counted by Spark, for grams
    that stand in too many different surroundings."""

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, before, halves = strings_of(batch)
            yield pd.DataFrame({
                "gram": batch["gram"].to_numpy()[row], "before": before,
                "first": halves[0].view(np.int64), "second": halves[1].view(np.int64),
                "row_key": batch["row_key"].to_numpy()[row], "start": batch["at"].to_numpy()[row] - before,
            })

    single = cut_lineage(
        rows.dropDuplicates(["gram", "around"]).mapInPandas(
            strings, "gram long, before long, first long, second long, row_key long, start long"
        )
    )
    string = ["gram", "before", "first", "second"]
    again = single.groupBy(*string).count().where("count > 1").drop("count")
    return single.join(again, string).select("row_key", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """Byte ranges (row_key, start, end) of ``texts`` (row_key, text) that repeated
    strings cover.  Ranges of one text may overlap."""
    gram, same = Window.partitionBy("gram"), Window.partitionBy("gram", "around")
    found = cut_lineage(
        texts.select("row_key", "text")
        .mapInArrow(anchor_rows, "gram long, around long, row_key long, at array<int>")
        .repartition("gram")
        .withColumn("same", F.sum(F.size("at")).over(same))
        .withColumn("place", F.row_number().over(same.orderBy("row_key")))
        .withColumn("total", F.sum(F.size("at")).over(gram))
        .withColumn("kinds", F.sum((F.col("place") == 1).cast("long")).over(gram))
        .where("total > 1")
    )
    whole = found.where("same > 1").select("row_key", F.explode("at").alias("at")).selectExpr(
        "row_key", f"greatest(at - {PLACES - 1}, 0L) as start", f"at + {LENGTH}L as end"
    )
    asked = found.where("kinds > 1 and place = 1").groupBy("row_key").agg(
        F.collect_list(F.struct("gram", "around", F.col("at")[0].cast("long").alias("at"), "kinds")).alias("anchors")
    )
    fields = "gram long, around long, at long, kinds long, start long, near binary"
    fetched = computed(
        texts.join(asked, "row_key").select("row_key", F.struct("text", "anchors").alias("page")),
        "page", f"found array<struct<{fields.replace(' ', ':').replace(',:', ',')}>>", surroundings,
    ).select("row_key", F.explode("found").alias("f")).select("row_key", "f.*")
    calls = max(1, found.where("kinds > 1 and place = 1").count() // ROWS_PER_CALL)
    few = (
        fetched.where(F.col("kinds") <= SORTED_TOGETHER)
        .groupBy(F.pmod(F.xxhash64("gram"), F.lit(calls)).alias("call"))
        .applyInPandas(sorted_repeats, "row_key long, start long, end long")
    )
    ranges = whole.union(few)
    if found.where(F.col("kinds") > SORTED_TOGETHER).isEmpty():
        return ranges
    return ranges.union(counted_repeats(fetched.where(F.col("kinds") > SORTED_TOGETHER)))


def without_ranges(page: dict) -> tuple[int, int, int, str]:
    """Size of a text, bytes and runs removed from it, and a digest of the rest."""
    data, kept, removed, spans, at = as_bytes(page["text"]), [], 0, 0, 0
    last = -1
    for start, end in sorted((r["start"], r["end"]) for r in page["ranges"] or ()):
        end = min(end, len(data))
        spans += start > last
        if start > at:
            kept.append(data[at:start])
        removed += max(end - max(start, at), 0)
        at, last = max(at, end), max(last, end)
    kept.append(data[at:])
    return len(data), removed, spans, hashlib.sha256(b"".join(kept)).hexdigest()


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What is left of each of ``documents`` (doc_id, text) without its repeats.

    Every byte goes that lies in a string of 200 bytes which also starts
    elsewhere, in the same text or another; no copy is spared.  Null and empty
    texts have nothing to remove.  The texts are stored once, bucketed by row,
    so that later steps join them without moving them again.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"texts_{uuid.uuid4().hex}"
    documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key")).repartition(
        parts, "row_key"
    ).write.bucketBy(parts, "row_key").option("compression", "zstd").format("parquet").saveAsTable(table)
    texts = spark.table(table)
    ranges = repeated_ranges(texts).groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    return computed(
        texts.join(ranges, "row_key", "left").select("doc_id", F.struct("text", "ranges").alias("page")),
        "page", "n_bytes long, n_removed long, n_spans long, kept_sha256 string", without_ranges,
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without their repeated strings."""
    return remove_repeats(read_table(spark, folder, "documents"))
